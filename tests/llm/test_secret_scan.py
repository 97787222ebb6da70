"""Tests for the secret detection rules and the CNN that catches what they miss. All keys are synthetic."""

import random
import string
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import secret_scan
from keyloom.llm.char_cnn import CharCnn
from keyloom.llm.secret_scan import fit_secret_model, scan_secrets
from tests.llm.corpus import documents, generate_text
from tests.llm.reports import find_secrets_by_rule
from tests.support import by_first, create_df

FINDINGS_SCHEMA = (
    "before string, value string, after string, kind string, is_secret boolean"
)
FRAGMENTS = [
    *"=: \"'é.",
    "ToKen",
    "api_key",
    "ſecret",
    "AKIA",
    "ABCDEFG8",
    "0123456789ab",
    "xY",
]


def finding(seed):
    """Generate a labeled finding. Keys and checksums share a format and differ only in the preceding text."""
    rng = random.Random(seed)
    token = (
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 30))
        )
        + "x7"
    )
    prefix, value, kind, is_secret = rng.choice(
        [
            ("", f"demo_{token}", "vendor", True),
            ("login with ", token, "key", True),
            ("checksum ", token, "checksum", False),
            (
                "",
                f"{generate_text(seed, 3).replace(' ', '-')}-release-v{rng.randrange(9999)}",
                "name",
                False,
            ),
        ]
    )
    return (
        f"{generate_text(seed, 9)} {prefix}",
        value,
        f" {generate_text(-seed, 4)}",
        kind,
        is_secret,
    )


def compute_detection_rate(spark, model, findings):
    spans = by_first(
        scan_secrets(documents(spark, ["".join(row[:3]) for row in findings]), model)
    )
    return mean(
        any(
            (span.start, span.end) == (len(before), len(before + value))
            for span in spans[doc_id]
        )
        for doc_id, (before, value, *_) in enumerate(findings)
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_patterns(text):
    (spans,) = secret_scan._scan_batch(pa.array([text]), None).to_pylist()
    assert [
        (span["kind"], span["start"], span["end"]) for span in spans
    ] == find_secrets_by_rule(text)


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "secret = ", "0123456789abcdef" * 2]), max_size=14
    ).map("".join)
)
def test_with_names_returns_full_match_spans(text):
    (spans,) = secret_scan._scan_batch(
        pa.array([text]), None, with_names=True
    ).to_pylist()
    assert [
        (span["kind"], span["start"], span["end"]) for span in spans
    ] == find_secrets_by_rule(text, whole_matches=True)


@pytest.mark.parametrize(
    "before, value, after",
    [
        ("pwd: ", "Tr0ub4dor&3", ", then"),
        ("db://admin:", "hunter22", "@host/x"),
        ("Authorization: Bearer ", "a1!", "\n"),
        ('{"password": "', "two words", '"}'),
        ("my key is ", "x#9", "."),
    ],
)
def test_scores_short_and_multi_token_values_after_credential_prefix(
    before, value, after
):
    always_positive_model = secret_scan.SecretModel(
        CharCnn.untrained(np.random.default_rng(0)), 1, 0, 0
    )
    (spans,) = secret_scan._scan_batch(
        pa.array([before + value + after]), always_positive_model
    ).to_pylist()
    assert (len(before), len(before + value)) in [
        (span["start"], span["end"]) for span in spans
    ]


def test_non_candidate_secrets_count_as_false_negatives(spark):
    non_candidates = [
        ("it was ", str(n), " then", "pin", True) for n in range(1000, 1060)
    ]
    with pytest.warns(UserWarning, match=r"only 0 of \d+ secrets of kind pin"):
        fit_secret_model(
            create_df(
                spark, FINDINGS_SCHEMA, [*map(finding, range(200)), *non_candidates]
            ),
            steps=10,
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = CharCnn.untrained(rng).weights
    network = CharCnn(
        {
            name: values + rng.normal(0, 0.05, values.shape)
            for name, values in initial_weights.items()
        }
    )
    excerpts = [("key = ", "aaaaaaaaB3", ""), ("", "é9", " x")]
    labels = np.array([1, 0])

    def compute_loss(name, step):
        logits = CharCnn(network.weights | {name: network.weights[name] + step}).logits(
            excerpts
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(excerpts, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_batched_logits_match_individual_logits():
    network = CharCnn.untrained(np.random.default_rng(0))
    excerpts = [finding(n)[:3] for n in range(70)]
    assert network.logits(excerpts) == pytest.approx(
        [network.logits([excerpt])[0] for excerpt in excerpts], abs=1e-5
    )


def test_long_candidate_is_not_truncated():
    network = CharCnn.untrained(np.random.default_rng(0))
    segments = ["a" * 1024, "Zq7/" * 256]
    max_logit = network.logits([("", segment, "") for segment in segments]).max()
    long_excerpts = [
        ("", first * 300 + last, "") for first, last in (segments, segments[::-1])
    ]
    assert network.logits(long_excerpts) == pytest.approx(
        [max_logit, max_logit], abs=1e-4
    )


def test_model_classifies_held_out_findings_by_format_and_context(spark):
    edge_cases = [
        (None, "abc", None, None, False),
        ("", None, "", "key", True),
        ("", "abc", "", "key", None),
        finding(0),
    ]
    model = fit_secret_model(
        create_df(spark, FINDINGS_SCHEMA, [*map(finding, range(2000)), *edge_cases]),
        steps=150,
    )
    held_out = [finding(n) for n in range(5000, 5400)]
    assert (
        compute_detection_rate(spark, model, [row for row in held_out if row[-1]])
        >= 0.98
    )
    assert (
        compute_detection_rate(spark, model, [row for row in held_out if not row[-1]])
        <= 0.02
    )


def test_threshold_is_lowered_to_meet_recall_for_rare_ambiguous_kind(spark):
    rows = [finding(n) for n in range(4000)]
    rows = [
        (*row[:3], "hidden", True) if row[3] == "checksum" and n % 5 == 0 else row
        for n, row in enumerate(rows)
    ]
    model = fit_secret_model(
        create_df(spark, FINDINGS_SCHEMA, rows), recall=0.95, steps=100
    )
    checksums = [row for row in map(finding, range(5000, 5800)) if row[3] == "checksum"]
    assert (
        model.threshold < 0.3
        and compute_detection_rate(spark, model, checksums) >= 0.85
    )
    excerpts = [
        (before[-secret_scan.CHARS_BEFORE :], value, after[:12])
        for before, value, after, *_ in checksums
    ]
    assert model.probabilities(excerpts).mean() == pytest.approx(0.2, abs=0.08)


def test_falls_back_to_rules_without_training_data(spark):
    model = fit_secret_model(create_df(spark, FINDINGS_SCHEMA, []))
    spans_df = scan_secrets(
        documents(spark, [f"😀 token: {'ab12' * 6} demo_Xy7Xy7Xy7", None]), model
    )
    assert by_first(spans_df) == {
        0: [("assign", 9, 33, None), ("hex", 9, 33, None)],
        1: [],
    }
