"""Test language model scores against a reference PPM (prediction by partial matching) model with exclusion."""

import math
from collections import Counter, defaultdict

import pytest

from keyloom.llm import jobs, jobs_sql, lm_scoring
from keyloom.llm.lm_scoring import fit_language_models, score_texts
from tests.llm.corpus import tokenize_ascii, documents, generate_text
from tests.support import (
    assert_matches_sql,
    to_multiset,
    by_first,
    get_largest_task_share,
    get_physical_plan,
)

BOUNDARY_SYMBOL = 256


def extract_ngrams(text, order):
    symbols = (
        (BOUNDARY_SYMBOL,) * order + tuple((text or "").encode()) + (BOUNDARY_SYMBOL,)
    )
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def compute_reference_score(train_texts, text, order):
    context_counts = defaultdict(Counter)
    for context, symbol in (
        ngram
        for train_text in train_texts
        for ngram in extract_ngrams(train_text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][symbol] += 1
    score = 0
    for context, symbol in extract_ngrams(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            denominator = len(counts) + sum(
                n for candidate, n in counts.items() if candidate not in excluded
            )
            score += math.log10((counts[symbol] or len(counts)) / denominator)
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            score -= math.log10(255 - len(excluded))
    return score


def compute_unigram_stats(train_texts, text):
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*tokenize_ascii(train_text), None]
    )
    tokens = [*tokenize_ascii(text), None]
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    return (
        len(tokens),
        sum(t in counts for t in tokens),
        sum(math.log10((counts[t] + 0.1) / denominator) for t in tokens),
    )


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_scores_match_reference_ppm(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "_HELD_COUNTS", 50)
    train_texts = (
        [generate_text(n, 12, lang) for n in range(8) for lang in ("aa", "cc")]
        + ["abracadabra"] * 2
        + ["", None]
    )
    texts = [
        *train_texts[:3],
        generate_text(99, 30),
        generate_text(99, 9, "bb"),
        "ABRA cadabra\x00😀",
        "",
        None,
    ]
    actual = by_first(
        score_texts(
            documents(spark, texts),
            fit_language_models(documents(spark, train_texts), order),
            200,
        )
    )
    for n, text in enumerate(texts):
        score = compute_reference_score(train_texts, text, order)
        bits_per_byte = -score * math.log2(10) / len(extract_ngrams(text, order))
        assert actual[n] == pytest.approx(
            (score, bits_per_byte, *compute_unigram_stats(train_texts, text))
        )


def test_model_trained_on_empty_corpus_is_uniform(spark):
    actual = by_first(
        score_texts(documents(spark, ["ab"]), fit_language_models(documents(spark, [])))
    )
    assert actual[0] == pytest.approx((-3 * math.log10(255), math.log2(255), 2, 0, 0))


def test_unseen_text_has_lower_bits_per_byte_than_reversed_text(spark):
    models = fit_language_models(
        documents(spark, [generate_text(n, 200) for n in range(30)])
    )
    scored = score_texts(
        documents(spark, [generate_text(99, 99), generate_text(99, 99)[::-1]]), models
    )
    assert "Broadcast" not in get_physical_plan(scored)
    bits_per_byte = by_first(scored.select("doc_id", "bits_per_byte"))
    assert bits_per_byte[0] < 2.5 < 5 < bits_per_byte[1]


def test_rejects_ngram_order_that_overflows_keys(spark):
    with pytest.raises(ValueError, match="order"):
        fit_language_models(documents(spark, []), 7)


def test_job_unigram_scores_match_reference_sql(spark, larger_sample_dir):
    result = jobs.score_likelihood(spark, larger_sample_dir).drop(
        "score", "bits_per_byte"
    )
    assert_matches_sql(result, larger_sample_dir, jobs_sql.WORD_MODEL_SCORES)


def test_duplicate_rows_with_null_ids_do_not_skew_blocks(spark):
    docs = spark.range(12_000).selectExpr(
        "if(id < 6000, NULL, id) AS doc_id", "'abra' AS text"
    )
    scored = score_texts(
        docs,
        fit_language_models(documents(spark, ["abracadabra"]), 2),
        block_bytes=30_000,
    )
    (((score,), n_rows),) = to_multiset(scored.select("score")).items()
    assert (score, n_rows) == pytest.approx(
        (compute_reference_score(["abracadabra"], "abra", 2), 12_000)
    )
    assert get_largest_task_share(scored) < 1 / 4
