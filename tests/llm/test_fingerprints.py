"""Test that fingerprints give unbiased estimates of Jaccard similarity over character shingles."""

from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm.fingerprints import Fingerprinter, as_hex, fingerprint_documents
from keyloom.llm.ragged import code_points, hash_shingles
from tests.llm.corpus import documents, generate_text
from tests.support import by_first, create_df


def jaccard(left, right):
    a, b = ({text[i : i + 9] for i in range(len(text) - 8)} for text in (left, right))
    return len(a & b) / len(a | b)


def compute_similarities(spark, fingerprinter, pairs):
    df = create_df(spark, "left string, right string", pairs)
    return [
        value
        for (value,) in df.select(
            fingerprinter.likeness(*map(fingerprinter.fingerprint, df.columns))
        ).collect()
    ]


@pytest.mark.parametrize("n_words", [3, 200])
@pytest.mark.parametrize("bits, spread", [(1, 0.07), (4, 0.04), (16, 0.04)])
def test_estimates_match_brute_force_for_sparse_and_full_bins(
    spark, bits, spread, n_words
):
    pairs = [
        tuple(
            f"{generate_text(n, 3 * n_words)} {generate_text(n + k, n_words)}"
            for k in (500, 1000)
        )
        for n in range(300)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(
            compute_similarities(spark, Fingerprinter(bits=bits), pairs), pairs
        )
    ]
    assert abs(mean(errors)) < 0.012 and mean(map(abs, errors)) < spread


def test_bins_keep_min_hash_and_empty_bins_are_densified():
    texts = pa.array([generate_text(0, 12), "short"])
    hashes = hash_shingles(code_points(texts), 9)
    for row, bins in enumerate(Fingerprinter().minima(texts).tolist()):
        min_hashes = {
            value >> 56: value for value in np.sort(hashes[row])[::-1].tolist()
        }
        assert set(bins) == set(min_hashes.values()) and all(
            bins[bin_id] == value for bin_id, value in min_hashes.items()
        )


def test_similarity_of_identical_empty_and_unrelated_texts(spark):
    text = generate_text(0, 99)
    pairs = [
        ("x", "x"),
        (None, ""),
        (text, text),
        ("", "x"),
        ("x", "y"),
        (text, generate_text(0, 99, "cc")),
    ]
    similarities = compute_similarities(spark, Fingerprinter(), pairs)
    assert similarities[:3] == [1, 1, 1] and all(
        0 <= value < 0.07 for value in similarities[3:]
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    def compute_hex_fingerprints(texts):
        return by_first(
            fingerprint_documents(documents(spark, texts)).select(
                "doc_id", as_hex("fingerprint")
            )
        )

    batched = compute_hex_fingerprints(["ab", "", generate_text(0, 500), "ab"])
    assert batched[0] == batched[3] == compute_hex_fingerprints(["ab"])[0] and {
        len(value) for value in batched.values()
    } == {256}


def test_rejects_non_power_of_two_bit_width():
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bits=3)
