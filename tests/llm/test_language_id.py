"""Test language identification for held-out accuracy, model sparsity and probability calibration."""

import math
import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import jobs, language_id
from keyloom.llm.language_id import (
    FtrlConfig,
    count_ngrams,
    fit_language_model,
    identify_languages,
    keep_languages,
)
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import by_first, create_df, run_sql

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 3 + n % 40, lang), lang)
        for lang, size in zip(SYLLABLES, (900, 200, 25))
        for n in range(size)
    ]
    return create_df(
        spark, LABELLED_SCHEMA, [*rows, (None, "dd"), ("no label", None), ("", "aa")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_examples=300)


def test_ngram_counts_match_brute_force():
    features, counts = count_ngrams(pa.array(["Abab, ab!", "", "é"]))
    text = "abab ab "
    ngrams = [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
    assert sorted(features.holding(counts)[0]) == sorted(map(ngrams.count, set(ngrams)))
    assert features.lengths.tolist()[1:] == [0, 3]


def test_document_frequencies_use_all_rows_despite_sampling(spark):
    docs = create_df(
        spark, LABELLED_SCHEMA, [("q" if n < 30 else "z", "aa") for n in range(100)]
    )
    max_idf = max(
        fit_language_model(docs, max_examples=2).idf[
            count_ngrams(pa.array(["q"]))[0].values
        ]
    )
    assert max_idf == pytest.approx(1 + math.log(101 / 31))


def test_classifies_unseen_texts_in_common_and_rare_languages(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(60)]
    unseen_docs = documents(
        spark, [generate_text(5000 + n, 4, lang) for n, lang in enumerate(expected)]
    )
    predictions = by_first(identify_languages(unseen_docs, model))
    assert (
        model.languages == tuple(SYLLABLES)
        and [predictions[n][0] for n in range(len(expected))] == expected
    )


def test_l1_penalty_removes_features(labelled, model):
    assert (
        0
        < len(fit_language_model(labelled, 300, FtrlConfig(l1=0.2)).features)
        < len(model.features) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language_id._fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_scores_reflect_label_noise(spark):
    rng = random.Random(0)
    pairs = [rng.sample(["aa", "bb"], 2) for _ in range(2000)]
    rows = [
        (generate_text(n, 20, lang), lang if rng.random() < 0.8 else wrong_lang)
        for n, (lang, wrong_lang) in enumerate(pairs)
    ]
    texts = [generate_text(9000 + n, 20, pair[0]) for n, pair in enumerate(pairs[:200])]
    scores = fit_language_model(create_df(spark, LABELLED_SCHEMA, rows)).predict(
        pa.array(texts)
    )["score"]
    assert scores.mean() == pytest.approx(0.8, abs=0.07)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = documents(
        spark,
        [None, "", "12 ?! 😀", generate_text(0, 9, "bb"), generate_text(0, 9, "cc")],
    )
    assert [by_first(identify_languages(docs, model))[n] for n in range(3)] == [
        ("und", 0)
    ] * 3
    assert set(by_first(keep_languages(docs, model))) == {3, 4}
    assert set(by_first(keep_languages(docs, model, ["cc"]))) == {4}


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, [("text", None)])
    )
    docs = documents(spark, ["words", "42"])
    assert by_first(identify_languages(docs, empty_model)) == {
        0: ("und", 0),
        1: ("und", 0),
    }
    assert by_first(keep_languages(docs, empty_model)) == {0: "words"}


def test_job_is_accurate_on_held_out_split(spark, larger_sample_dir):
    expected = dict(run_sql(larger_sample_dir, "SELECT doc_id, lang FROM documents")[1])
    rows = jobs.predict_languages(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in expected
    }
    assert (
        mean(row.lang_pred == expected[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )
