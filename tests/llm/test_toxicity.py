"""Tests for exact CRF inference and span learning from token or document labels. All insults are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import jobs, toxicity
from keyloom.llm.crf import ChainCrf
from keyloom.llm.ragged import Ragged
from keyloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import documents, generate_text, words
from tests.support import by_first, create_df, run_sql

LABELS_SCHEMA = "doc_id bigint, toxic int"


def compute_tag_sequence_probabilities(crf, features):
    sequences = np.array(list(product((0, 1), repeat=len(features))))
    scores = sequences @ crf.weights[features].sum(axis=1)
    scores += crf.transitions[sequences[:, :-1], sequences[:, 1:]].sum(axis=1)
    return sequences, np.exp(scores) / np.exp(scores).sum()


@pytest.fixture
def small_field():
    rng = np.random.default_rng(0)
    features = Ragged.of_lengths(rng.integers(12, size=(17, 2)), [9, 0, 1, 7])
    return ChainCrf(rng.normal(size=12), np.array([[2.0, -2.5], [-1.0, 3.0]])), features


def test_marginals_match_brute_force(small_field):
    crf, features = small_field
    expected = [
        probs @ sequences
        for sequences, probs in (
            compute_tag_sequence_probabilities(crf, features[i]) for i in (0, 2, 3)
        )
    ]
    assert crf.posterior(features).marginals == pytest.approx(np.concatenate(expected))


def test_gradients_match_finite_differences(small_field):
    crf, features = small_field
    tags = features.holding(np.arange(17) % 3 // 2)
    rng = np.random.default_rng(1)
    steps = 1e-6 * rng.normal(size=12), 1e-6 * rng.normal(size=(2, 2))

    def compute_loss(sign):
        perturbed_crf = ChainCrf(
            crf.weights + sign * steps[0], crf.transitions + sign * steps[1]
        )
        distributions = {
            i: compute_tag_sequence_probabilities(perturbed_crf, features[i])
            for i in (0, 2, 3)
        }
        return -sum(
            np.log(probs[(sequences == tags[i]).all(axis=1)][0])
            for i, (sequences, probs) in distributions.items()
        )

    slope = sum(
        (gradient * step).sum()
        for gradient, step in zip(crf.gradients(features, tags.values), steps)
    )
    assert (compute_loss(1) - compute_loss(-1)) / 2 == pytest.approx(slope, rel=1e-4)


def generate_post(seed):
    """Generate a post, adding three toxic words with a shared stem and random suffixes for every fourth seed."""
    rng = random.Random(seed)
    tokens = words(rng, rng.randint(20, 120))
    for _ in range(3 * (seed % 4 == 0)):
        tokens.insert(
            rng.randrange(len(tokens)),
            rng.choice(["Grobz", "grobz"]) + "".join(rng.choices("aeiouy", k=3)),
        )
    return " ".join(tokens)


def test_learns_spans_from_document_labels(spark):
    texts = [generate_post(n) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (301, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, labels)
    )
    held_out = [*texts[300:], "😀 Grobzuuu!", "", None]
    for doc_id, (score, spans) in by_first(
        score_toxicity(documents(spark, held_out), model)
    ).items():
        toxic_words = [
            word.strip("!")
            for word in (held_out[doc_id] or "").split()
            if word.lower().startswith("grobz")
        ]
        assert " ".join(
            held_out[doc_id][span.start : span.end] for span in spans
        ) == " ".join(toxic_words)
        assert 0 <= score <= 1 and (
            len(toxic_words) == 1 or (score >= 0.7) == bool(toxic_words)
        )


def test_learns_toxic_phrase_of_benign_words_from_span_labels(spark):
    phrases = [
        "soggy turnip" if n % 2 else f"soggy {generate_text(-n, 2)} turnip"
        for n in range(600)
    ]
    texts = [
        f"{generate_text(n, 9)} {phrase} {generate_text(n, 3)}"
        for n, phrase in enumerate(phrases)
    ]
    starts = [len(generate_text(n, 9)) + 1 for n in range(600)]
    labels = [
        (n, n % 2 == 1, [{"start": start, "end": start + 12}] * (n % 2))
        for n, start in enumerate(starts[:500])
    ]
    labels_df = create_df(
        spark,
        "doc_id bigint, toxic boolean, spans array<struct<start: int, end: int>>",
        labels,
    )
    docs_df = documents(spark, texts)
    predictions = by_first(
        score_toxicity(
            docs_df.where("doc_id >= 500"), fit_toxicity_model(docs_df, labels_df)
        )
    )
    assert {
        n: [span[:2] for span in spans] for n, (_, spans) in predictions.items()
    } == {n: [(starts[n], starts[n] + 12)] * (n % 2) for n in range(500, 600)}


def test_training_sample_respects_max_chars_and_balances_classes(spark, monkeypatch):
    sample = {}
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, toxic, *_: sample.update(zip(texts.to_pylist(), toxic)),
    )
    docs_df = documents(spark, [generate_text(n, 60) for n in range(2000)])
    fit_toxicity_model(
        docs_df,
        docs_df.select("doc_id", (F.col("doc_id") % 20 == 0).alias("toxic")),
        max_chars=50_000,
    )
    assert (
        25_000 < sum(map(len, sample)) <= 50_000
        and 0.35 < np.mean(list(sample.values())) < 0.65
    )


@pytest.mark.parametrize(
    "verdicts, low, high", [([], 0.5, 0.5), ([0, 0], 0, 0.4), ([1, 1], 0.6, 1)]
)
def test_empty_or_single_class_labels_produce_no_spans(spark, verdicts, low, high):
    docs_df = documents(spark, [generate_post(0), None])
    predictions = by_first(
        score_toxicity(
            docs_df,
            fit_toxicity_model(
                docs_df, create_df(spark, LABELS_SCHEMA, list(enumerate(verdicts)))
            ),
        )
    )
    assert all(
        low <= score <= high and not spans for score, spans in predictions.values()
    )


def test_job_is_accurate_on_held_out_split(spark, larger_sample_dir):
    true_labels = dict(
        run_sql(larger_sample_dir, "SELECT doc_id, toxic FROM labels")[1]
    )
    held_out = (
        jobs.tag_toxic_spans(spark, larger_sample_dir).where("held_out").collect()
    )
    predictions_by_label = [
        [row.predicted for row in held_out if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.02
        and np.mean(predictions_by_label[1]) >= 0.8
    )
