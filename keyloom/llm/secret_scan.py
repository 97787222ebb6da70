"""Secret detection using three regex rules, plus a character-level CNN for other key-like strings.

A candidate is a rule match, any value after a prefix such as ``pwd:`` or in the userinfo of a URL, or a run of at
least ten key characters with a letter/digit or lowercase-to-uppercase transition. The network scores each candidate
in full, along with its surrounding context.
"""

from __future__ import annotations

import re
import warnings
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    prepare_for_udfs,
    select_id_and_text,
    stored,
    make_text_udf,
)
from keyloom.llm.char_cnn import CharCnn, Excerpt
from keyloom.llm.spans import matching_texts
from keyloom.llm.training import (
    fit_logistic,
    sample_by_class,
    sigmoid,
    deterministic_uniform,
)

RULE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"
CHARS_BEFORE, CHARS_AFTER = 32, 12

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?:{_SECRET_KEYWORDS})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_KEY_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9][A-Za-z0-9+/_.-]{8,}[A-Za-z0-9+/_-]={0,2}"
)
_MIXED_CHARS_PATTERN = re.compile(
    r"[0-9][+/_.-]*[A-Za-z]|[A-Za-z][+/_.-]*[0-9]|[a-z][A-Z]"
)
_PREFIX_KEYWORDS = (
    "pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?|auth(?:orization)?"
)
_PREFIX_PATTERN = rf"""(?:{_PREFIX_KEYWORDS})(?:["']?[ \t]*(?:=>|[:=]+)|[ \t]+is:?[ \t])|(?:bearer|password|passphrase)[ \t]"""
_PREFIXED_VALUE_PATTERN = re.compile(
    rf"""(?:(?:{_PREFIX_PATTERN})[ \t]*+)+(?:basic +)?(?:"([^"\n]++)"|'([^'\n]++)'|["']?([^\s"]*[^\s"'.,;]))""",
    re.IGNORECASE | re.ASCII,
)
_URL_CREDENTIALS_PATTERN = re.compile(r"://([^\s/:@]++)?(?::([^\s/]+)?)?@")
# Texts that don't match this pattern cannot contain a candidate.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_KEYWORDS}|{_PREFIX_PATTERN})|://|AKIA|[0-9a-f]{{24}}|{_MIXED_CHARS_PATTERN.pattern}"

_CALIBRATION_SHARE = 0.25
# Logits are clipped to this range and binned in steps of 1/16, so the histogram stays small for any input size.
_LOGIT_STEPS, _LOGIT_RANGE = 16, 40
_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("probability", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class SecretModel:
    """A network, the ``slope`` and ``intercept`` that calibrate its logits, and the probability threshold."""

    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, excerpts: list[Excerpt]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(excerpts) + self.intercept)


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    max_examples: int = 20_000,
    steps: int = 400,
) -> SecretModel | None:
    """Train on labelled findings with a ``value``, its context ``before`` and ``after``, ``kind`` and ``is_secret``.

    A quarter of the values are held out, and the network trains on at most ``max_examples`` of the remaining
    findings. The full holdout set is used for Platt scaling and to choose the threshold: 0.5, lowered as needed to
    reach ``recall`` for every kind of secret. Findings are deduplicated, and those with a null value or label are
    dropped. Returns None unless both splits contain positive and negative examples.

    A secret counts as detected only if a span from ``find_candidate_spans`` covers it. If too many secrets of a kind
    have no such span, the threshold is set to flag all the rest, and a warning reports the achievable recall.
    """
    prepared_columns = {
        "before": F.right(F.coalesce("before", F.lit("")), F.lit(CHARS_BEFORE)),
        "after": F.left(F.coalesce("after", F.lit("")), F.lit(CHARS_AFTER)),
        "is_secret": F.col("is_secret").cast("boolean"),
        "kept_back": deterministic_uniform("value") < _CALIBRATION_SHARE,
    }
    labelled_df = findings.select(
        "before", "value", "after", "kind", "is_secret"
    ).dropna(subset=["value", "is_secret"])
    labelled_df = stored(labelled_df.withColumns(prepared_columns).distinct())
    split_sizes = labelled_df.groupBy("kept_back", "is_secret").count().collect()
    if len(split_sizes) < 4:
        return None
    excerpt_columns = ["before", "value", "after"]
    train_sizes = {
        label: size for is_holdout, label, size in split_sizes if not is_holdout
    }
    sampled_df = sample_by_class(
        labelled_df.where("NOT kept_back"),
        "is_secret",
        deterministic_uniform(*excerpt_columns),
        train_sizes,
        max_examples,
    )
    sample = sampled_df.orderBy("priority", "is_secret").limit(max_examples).toArrow()
    network = CharCnn.fit(
        _zip_excerpts(*sample.select(excerpt_columns).columns),
        sample["is_secret"].to_numpy(),
        steps,
    )

    def compute_binned_logit(
        score_fn: Callable[[CharCnn, list[Excerpt]], np.ndarray],
    ) -> Column:
        logit = make_text_udf(
            lambda *columns: pa.array(score_fn(network, _zip_excerpts(*columns))),
            "double",
        )(*excerpt_columns)
        bin_index = F.floor(
            F.greatest(F.least(logit, F.lit(_LOGIT_RANGE)), F.lit(-_LOGIT_RANGE))
            * _LOGIT_STEPS
        )
        return F.when(~F.isnan(logit), bin_index / _LOGIT_STEPS)

    logits = {
        "logit": compute_binned_logit(CharCnn.logits),
        "scanned": compute_binned_logit(_max_candidate_logits),
    }
    scored_df = prepare_for_udfs(labelled_df.where("kept_back")).withColumns(logits)
    counts = (
        scored_df.groupBy("kind", "is_secret", *logits).count().toArrow().to_pandas()
    )
    counts = counts.sort_values(
        ["scanned", "logit", "is_secret", "kind"], ascending=False
    )
    class_counts = [
        (counts["count"] * (counts.is_secret == label)).to_numpy()
        for label in (True, False)
    ]
    slope, intercept = fit_logistic(
        counts[["logit"]].to_numpy() + 0.5 / _LOGIT_STEPS, *class_counts
    )
    threshold_logit = _LOGIT_RANGE
    for kind, group in counts[counts.is_secret].groupby("kind", dropna=False):
        covered = group.dropna(subset="scanned")
        n_covered = covered["count"].sum()
        n_secrets = group["count"].sum()
        if n_covered < recall * n_secrets:
            warnings.warn(
                f"only {n_covered} of {n_secrets} secrets of kind {kind} can be recalled",
                stacklevel=2,
            )
        if n_covered:
            threshold_logit = min(
                threshold_logit,
                covered.scanned[
                    covered["count"].cumsum() >= min(recall * n_secrets, n_covered)
                ].iloc[0],
            )
    return SecretModel(
        network,
        slope,
        intercept,
        min(float(sigmoid(slope * threshold_logit + intercept)), 0.5),
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel | None, *, with_names: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with ``kind``, ``start``, ``end`` and calibrated ``probability``.

    The rules detect ``assign``, a value of six or more characters assigned to a name such as ``token``; ``access``,
    a cloud access key ID; and ``hex``, 24 or more hexadecimal digits. Rule matches are always returned. Any other
    candidate is added as ``learned`` if it reaches the threshold and no rule match covers it. Offsets are in code
    points, and the end is exclusive. Spans are sorted by start, then by kind in the order listed here.
    ``with_names`` extends an ``assign`` span to the whole match, from the name to the end of the value.

    Null or empty text has no spans. Without a model, only the rules apply and the probability is null.
    """
    return select_id_and_text(docs).select(
        "doc_id", secret_spans("text", model, with_names=with_names).alias("spans")
    )


def secret_spans(
    text: Column | str, model: SecretModel | None, *, with_names: bool = False
) -> Column:
    """Return the ``spans`` array described in ``scan_secrets`` for any text column."""
    return_type = (
        "array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return make_text_udf(
        partial(_scan_batch, model=model, with_names=with_names), return_type, 1 << 22
    )(text)


def find_candidate_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each candidate the network should score, sorted by start and then kind."""
    spans = [
        ("assign", *match.span(1))
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= 6
    ]
    spans += [("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)]
    spans += [("hex", *match.span()) for match in _HEX_PATTERN.finditer(text)]
    spans.sort(key=lambda span: span[1])
    starts = [span[1] for span in spans]
    covered_until = list(accumulate((span[2] for span in spans), max, initial=0))
    heuristic_spans = {
        match.span()
        for match in _KEY_CANDIDATE_PATTERN.finditer(text)
        if _MIXED_CHARS_PATTERN.search(match[0])
    }
    for match in (
        *_PREFIXED_VALUE_PATTERN.finditer(text),
        *_URL_CREDENTIALS_PATTERN.finditer(text),
    ):
        heuristic_spans.update(
            match.span(group) for group, value in enumerate(match.groups(), 1) if value
        )
    for start, end in sorted(heuristic_spans):
        if covered_until[bisect_left(starts, start + 1)] < end:
            spans.append((LEARNED_KIND, start, end))
    return sorted(spans, key=lambda span: span[1])


def _max_candidate_logits(network: CharCnn, findings: list[Excerpt]) -> np.ndarray:
    """Return the maximum logit among the candidates covering each finding's value, or NaN if none covers it."""
    row_indices = []
    excerpts = []
    max_logits = np.full(len(findings), np.nan)
    for row, (before, value, after) in enumerate(findings):
        text = before + value + after
        for _, start, end in find_candidate_spans(text):
            if start <= len(before) and end >= len(before) + len(value):
                row_indices.append(row)
                excerpts.append(_extract_excerpt(text, start, end))
    if row_indices:
        np.fmax.at(max_logits, row_indices, network.logits(excerpts))
    return max_logits


def _extract_excerpt(text: str, start: int, end: int) -> Excerpt:
    return (
        text[max(start - CHARS_BEFORE, 0) : start],
        text[start:end],
        text[end : end + CHARS_AFTER],
    )


def _zip_excerpts(before: pa.Array, value: pa.Array, after: pa.Array) -> list[Excerpt]:
    return list(zip(before.to_pylist(), value.to_pylist(), after.to_pylist()))


def _scan_batch(
    texts: pa.Array, model: SecretModel | None, with_names: bool = False
) -> pa.Array:
    spans, excerpts = [], []
    for row, text in matching_texts(texts, _PREFILTER_PATTERN):
        name_starts = (
            {
                ("assign", match.start(1)): match.start()
                for match in _ASSIGNMENT_PATTERN.finditer(text)
            }
            if with_names
            else {}
        )
        for kind, start, end in sorted(
            find_candidate_spans(text),
            key=lambda span: name_starts.get(span[:2], span[1]),
        ):
            spans.append((row, kind, name_starts.get((kind, start), start), end))
            excerpts.append(_extract_excerpt(text, start, end))
    probabilities = (
        model.probabilities(excerpts).tolist() if model else [None] * len(spans)
    )
    spans_by_row = [[] for _ in range(len(texts))]
    for (row, kind, start, end), probability in zip(spans, probabilities):
        if kind != LEARNED_KIND or model and probability >= model.threshold:
            spans_by_row[row].append((kind, start, end, probability))
    return pa.array(spans_by_row, _SPANS_TYPE)
