"""Test the array helpers and edit distance kernels against pure Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.batches import chunk_slices, stored
from keyloom.llm.edits import find_approximate_matches, within_edit_distance
from keyloom.llm.ragged import (
    normalize_code_points,
    hash_shingles,
    hash_whitespace_tokens,
    split_words,
)
from tests.llm.corpus import tokenize_ascii, compute_edit_distances

TEXTS = st.lists(
    st.text("aAbÉé1 \t\n\x00\x1f\xa0.😀", max_size=14), min_size=1, max_size=5
)
many_examples = settings(max_examples=300)


def assert_one_to_one(raw_rows, hashed):
    assert [len(row) for row in raw_rows] == hashed.lengths.tolist()
    pairs = set(
        zip((value for row in raw_rows for value in row), hashed.values.tolist())
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({hash_ for _, hash_ in pairs})
    )


@many_examples
@given(TEXTS, st.integers(1, 4))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    def build_shingles(words):
        return [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]

    hashed = hash_shingles(
        hash_whitespace_tokens(pa.array(["skipped", *texts])[1:]), width
    )
    assert_one_to_one([build_shingles(tokenize_ascii(text)) for text in texts], hashed)


def test_normalization_preserves_word_offsets():
    texts = ["İß, ÉTÉ 😀 été!", "", "x2"]
    words = split_words(normalize_code_points(pa.array(texts)))
    assert [" ".join(texts)[a:b] for a, b in zip(words.starts, words.ends)] == [
        "İß",
        "ÉTÉ",
        "été",
        "x2",
    ]
    assert (
        words.hashes.lengths.tolist() == [3, 0, 1]
        and words.hashes[0][1] == words.hashes[0][2]
    )


def test_chunks_cover_all_rows_with_bounded_size():
    texts = pa.array(
        ["x" * random.Random(n).choice([0, 10, 3000]) for n in range(500)] + [None]
    )
    chunks = list(chunk_slices(texts, 5000))
    assert np.concatenate(
        [np.arange(len(texts))[chunk] for chunk in chunks]
    ).tolist() == list(range(len(texts)))
    assert (
        max(
            sum(len(text or "") for text in texts[chunk].to_pylist())
            for chunk in chunks
        )
        < 5000 + 3000
    )


@many_examples
@given(st.text("ab ", max_size=90), st.text("ab ", max_size=90))
def test_edit_distance_threshold_is_exact(left, right):
    distance = compute_edit_distances(left, right)[-1]
    assert within_edit_distance(left, right, distance) and not within_edit_distance(
        left, right, distance - 1
    )


@many_examples
@given(
    st.text("abc", min_size=3, max_size=9),
    st.text("abc", max_size=30),
    st.integers(0, 2),
)
def test_approximate_matches_are_valid_and_include_best_match(pattern, text, limit):
    matches = list(find_approximate_matches(pattern, text, limit))
    min_distance = min(compute_edit_distances(pattern, text, anchored=False))
    assert all(
        compute_edit_distances(pattern, text[start:end])[-1] == edits <= limit
        for start, end, edits in matches
    )
    assert min((edits for _, _, edits in matches), default=None) == (
        min_distance if min_distance <= limit else None
    )


def test_materialization_preserves_shuffle_cleanup_config(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    assert stored(spark.range(9).repartition(3)).count() == 9
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == before
    )
