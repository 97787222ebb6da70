"""Toxic span detection with a linear-chain conditional random field (CRF), and document scores from its marginals.

Tokens are runs of letters and digits. The CRF features are the lowercased token, its prefixes (which approximate
stems), and the previous and next tokens.

The model trains on labelled tokens. When a toxic document has no span annotations, they are inferred: a word or stem
is a toxic feature if it is many times more frequent in toxic documents than in clean ones, and the document's tokens
with such a feature become its spans. Frequencies count distinct trigram contexts, so duplicates add no weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyloom.llm.batches import (
    select_id_and_text,
    plain,
    chunk_slices,
    stored,
    make_text_udf,
)
from keyloom.llm.crf import ChainCrf
from keyloom.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    normalize_code_points,
    hash_seeds,
    split_words,
)
from keyloom.llm.training import (
    fit_logistic,
    sample_by_class,
    sigmoid,
    deterministic_uniform,
)

STEM_CHARS = (3, 4, 5, 6, 7, 8)
_FEATURE_BITS = 20
# The bias feature shared by all tokens, and its initial weight, which is negative because spans are rare.
_BIAS, _FIRST_BIAS = 1, -6.0
# Minimum lift in toxic text for a feature to count as toxic, and the required margin in standard errors.
_CUE_LIFT, _CUE_ERRORS = 4.0, 2.5
# Per-document overhead charged to the sample's character budget, on top of the text length.
_ROW_CHARS = 100
_EPOCHS = 3
_LEAST_BATCHES = 16
_SPAN = pa.schema(
    [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]
)


@dataclass(frozen=True)
class Tokens:
    """Features, code point offsets and context hashes for the tokens in a batch of texts."""

    features: Ragged
    starts: np.ndarray
    ends: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        symbols = normalize_code_points(texts)
        words = split_words(symbols)
        word_hash = words.hashes.values
        lengths = words.ends - words.starts
        is_first = words.hashes.places == 0
        prev_hash = np.roll(word_hash, 1) * ~is_first
        next_hash = np.roll(word_hash * ~is_first, -1)
        templates = [word_hash]
        stem_hash = np.zeros(len(word_hash), np.uint64)
        for n_chars in range(1, max(STEM_CHARS) + 1):
            stem_hash = (
                stem_hash
                + symbols.values.take(words.starts + (n_chars - 1), mode="clip")
            ) * GOLDEN_GAMMA
            if n_chars in STEM_CHARS:
                templates.append(stem_hash * (lengths >= n_chars))
        templates += [prev_hash, next_hash]
        columns = np.full((len(templates) + 1, len(word_hash)), _BIAS, np.int32)
        for column, template, seed in zip(
            columns, templates, hash_seeds(len(templates))
        ):
            column[:] = template * seed >> 64 - _FEATURE_BITS
        offsets = np.repeat(symbols.bounds[:-1], words.hashes.lengths)
        contexts = (prev_hash * GOLDEN_GAMMA + word_hash) * GOLDEN_GAMMA + next_hash
        return cls(
            words.hashes.holding(columns.T),
            words.starts - offsets,
            words.ends - offsets,
            contexts,
        )

    @property
    def own_features(self) -> np.ndarray:
        """The features that describe the token itself: the word and its stems."""
        return self.features.values[:, : 1 + len(STEM_CHARS)]


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF and the calibration weights that map document-level features to a toxicity probability."""

    field: ChainCrf
    calibration: np.ndarray

    def tag(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        tokens = Tokens.of(texts)
        marginals = tokens.features.holding(
            self.field.posterior(tokens.features).marginals
        )
        in_span = marginals.values >= 0.5
        continues_span = in_span & np.roll(in_span, 1) & (marginals.places > 0)
        first_tokens = np.flatnonzero(in_span & ~continues_span)
        last_tokens = np.flatnonzero(in_span & ~np.roll(continues_span, -1))
        fields = [
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
            np.maximum.reduceat(marginals.values, first_tokens),
        ]
        spans = pa.record_batch(fields, _SPAN).to_struct_array()
        return {
            "score": sigmoid(
                _document_features(marginals) @ self.calibration[:-1]
                + self.calibration[-1]
            ),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(first_tokens, marginals.bounds).astype(np.int32), spans
            ),
        }


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_chars: int = 6_000_000
) -> ToxicityModel:
    """Train on ``docs`` joined to ``labels`` on ``doc_id``, where ``toxic`` is 1/true or 0/false.

    ``labels`` may include ``spans``, an array of ``start`` and ``end``; missing or null spans are inferred.
    The model is fitted on a hash-based sample of whole documents totalling at most ``max_chars`` characters, with
    classes balanced as far as possible. Null labels and IDs are ignored, and a document with several labels is toxic
    if any of them is. With only one class, or no labels, the model predicts no spans.
    """
    has_spans = (
        isinstance(labels.schema["spans"].dataType, ArrayType)
        if "spans" in labels.columns
        else False
    )
    spans = (
        F.transform("spans", lambda span: F.array(span.start, span.end))
        if has_spans
        else F.lit(None)
    )
    label_aggs = F.max(F.col("toxic").cast("boolean")).alias("toxic"), F.max(
        spans.cast("array<array<int>>")
    ).alias("spans")
    doc_labels_df = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(*label_aggs)
    text_hash = F.xxhash64("text").alias("text_hash")
    size = (F.coalesce(F.length("text"), F.lit(0)) + _ROW_CHARS).alias("size")
    labelled_df = stored(
        docs.select("doc_id", text_hash, size).join(doc_labels_df, "doc_id").distinct()
    )
    class_sizes = dict(labelled_df.groupBy("toxic").sum("size").collect())
    if not class_sizes:
        return train(pa.array([], pa.string()), np.zeros(0, bool), [], {})
    sampled_df = sample_by_class(
        labelled_df,
        "toxic",
        deterministic_uniform("doc_id", "text_hash"),
        class_sizes,
        max_chars,
    )
    sort_keys = ["priority", "doc_id", "text_hash"]
    # Every row has a minimum size, so ``max_chars`` bounds both this single-partition window and the broadcast.
    cumulative_size = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy(*sort_keys)
    )
    eligible_df = (
        sampled_df.where(F.col("size") <= max_chars)
        .orderBy(*sort_keys)
        .limit(max_chars // _ROW_CHARS)
    )
    selected_df = eligible_df.withColumn("so_far", cumulative_size).where(
        F.col("so_far") <= max_chars
    )
    train_df = docs.select("doc_id", text_hash, "text").join(
        F.broadcast(selected_df), ["doc_id", "text_hash"]
    )
    sample = (
        train_df.dropDuplicates(["doc_id", "text_hash"])
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_keys])
    )
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    sample_sizes = {
        label: sample["size"].to_numpy()[is_toxic == label].sum()
        for label in class_sizes
    }
    class_weights = {
        label: class_sizes[label] / max(sample_sizes[label], 1) for label in class_sizes
    }
    return train(
        plain(sample["text"]), is_toxic, sample["spans"].to_pylist(), class_weights
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, its toxicity probability as ``score``, and its toxic ``spans``.

    A span is a run of tokens that each have a toxicity probability of at least 0.5. It has a ``start`` and an
    exclusive ``end`` in code points, and the maximum ``probability`` of its tokens. Scoring uses only the text. Null
    or empty text has no spans and gets the baseline score for a text with no evidence of toxicity.
    """
    tag_udf = make_text_udf(
        model.tag,
        "score double, spans array<struct<start: int, end: int, probability: double>>",
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", tag_udf("text").alias("tagged"))
        .select("doc_id", "tagged.*")
    )


def train(
    texts: pa.Array, is_toxic: np.ndarray, spans: list, class_weights: dict[bool, float]
) -> ToxicityModel:
    """Fit the model on a sample. ``class_weights`` holds the inverse sampling rate of each label."""
    initial_weights = np.zeros(1 << _FEATURE_BITS)
    initial_weights[_BIAS] = _FIRST_BIAS
    if not len(texts):
        return ToxicityModel(ChainCrf(initial_weights, np.zeros((2, 2))), np.zeros(3))
    batch_slices = list(
        chunk_slices(texts, min(texts.nbytes // _LEAST_BATCHES + 1, 1 << 17))
    )
    batches = [Tokens.of(texts[row_slice]) for row_slice in batch_slices]
    toxic_doc_masks = [
        is_toxic[row_slice][tokens.features.owners]
        for row_slice, tokens in zip(batch_slices, batches)
    ]
    is_toxic_feature = _select_toxic_features(batches, toxic_doc_masks)
    examples = []
    for row_slice, tokens, in_toxic_doc in zip(batch_slices, batches, toxic_doc_masks):
        tags = tokens.features.holding(
            in_toxic_doc & is_toxic_feature[tokens.own_features].any(axis=1)
        )
        for row, annotated_spans in enumerate(spans[row_slice]):
            if annotated_spans is not None:
                starts, ends = (
                    tags.holding(tokens.starts)[row],
                    tags.holding(tokens.ends)[row],
                )
                tags[row][:] = np.any(
                    [(starts < end) & (ends > start) for start, end in annotated_spans],
                    axis=0,
                )
        examples.append((tokens.features, tags.values.astype(np.int8)))
    crf = ChainCrf.fit(examples, initial_weights, _EPOCHS)
    doc_features = np.vstack(
        [
            _document_features(features.holding(crf.posterior(features).marginals))
            for features, _ in examples
        ]
    )
    counts = [
        (is_toxic == label) * class_weights.get(label, 1.0) for label in (True, False)
    ]
    scale = len(is_toxic) / np.sum(counts)
    return ToxicityModel(
        crf, fit_logistic(doc_features, counts[0] * scale, counts[1] * scale)
    )


def _document_features(marginals: Ragged) -> np.ndarray:
    """Return the smoothed logs of each document's expected toxic token count and total token count."""
    return np.log(np.column_stack([marginals.reduce() + 0.5, marginals.lengths + 100]))


def _select_toxic_features(
    batches: list[Tokens], toxic_doc_masks: list[np.ndarray]
) -> np.ndarray:
    """Return a mask of toxic features, using the Wilson lower bound of each one's share of occurrences in toxic text."""
    in_toxic_doc = np.concatenate(toxic_doc_masks)
    _, unique_indices = np.unique(
        np.concatenate([tokens.contexts for tokens in batches]) + in_toxic_doc,
        return_index=True,
    )
    features, in_toxic_doc = (
        np.vstack([tokens.own_features for tokens in batches])[unique_indices],
        in_toxic_doc[unique_indices],
    )
    n_toxic, n_total = (
        np.bincount(subset.ravel(), minlength=1 << _FEATURE_BITS)
        for subset in (features[in_toxic_doc], features)
    )
    margin = _CUE_ERRORS * np.sqrt(
        n_toxic * (n_total - n_toxic) / np.maximum(n_total, 1) + _CUE_ERRORS**2 / 4
    )
    lower_bound = (n_toxic + _CUE_ERRORS**2 / 2 - margin) / (n_total + _CUE_ERRORS**2)
    is_toxic_feature = lower_bound * (~in_toxic_doc).sum() > _CUE_LIFT * (
        1 - lower_bound
    ) * max(in_toxic_doc.sum(), 1)
    is_toxic_feature[0] = False
    return is_toxic_feature
