"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import jobs, jobs_sql, linking, near_duplicates, sieve
from keyloom.llm.batches import stored
from keyloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    rows_per_band,
    super_min_hash,
)
from keyloom.llm.ragged import Ragged, mix64, hash_seeds
from keyloom.operators.pairs import tiled_join
from tests.llm.corpus import (
    tokenize_ascii,
    documents,
    find_connected_components,
    generate_text,
    apply_word_edits,
)
from tests.support import assert_matches_sql, to_multiset, by_first, create_df


def deduplicate_brute_force(texts, width, threshold):
    def build_shingle_set(words):
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = [build_shingle_set(tokenize_ascii(text)) for text in texts]

    def is_near_duplicate(a, b):
        return bool(shingles[a]) and Fraction(
            len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])
        ) >= Fraction(str(threshold))

    return {
        i: (len(shingles[i]), min_id, i == min_id)
        for i, min_id in find_connected_components(
            range(len(texts)), is_near_duplicate
        ).items()
    }


def test_early_stopping_does_not_change_signature(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_ELEMENTS_AT_ONCE", 50)
    sets = [
        np.random.default_rng(size).integers(1 << 63, size=size).astype(np.uint64)
        for size in (1, 0, 5, 200)
    ]
    expected = np.full((len(sets), 16), np.iinfo(np.uint64).max, np.uint64)
    for signature, elements in zip(expected, sets):
        for element in elements:
            permutation = list(range(16))
            for rank, hash_value in enumerate(mix64(element + hash_seeds(16)).tolist()):
                swap_index = rank + ((hash_value >> 32) * (16 - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | hash_value & 0xFFFFFFFF
                )
    assert (super_min_hash(Ragged.of_rows(sets), 16) == expected).all()


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = (
        np.random.default_rng(0).integers(1 << 63, size=(1500, 40)).astype(np.uint64)
    )
    left, right = (
        super_min_hash(Ragged.of_rows(list(subsets)), 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8)])
def test_matches_brute_force_on_large_clusters_chains_and_shared_passages(
    spark, like_a_cluster, monkeypatch, width, threshold
):
    monkeypatch.setattr(linking, "TILE_ROWS", 16)
    monkeypatch.setattr(linking, "CROWD_ROWS", 16)
    rng = random.Random(width)
    texts = [
        apply_word_edits(rng, generate_text(0, 160), rng.randrange(9))
        for _ in range(150)
    ]
    texts.append(generate_text(1, 200))
    for _ in range(40):
        texts.append(apply_word_edits(rng, texts[-1], 3))
    texts += [f"{generate_text(2, 100)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [generate_text(3, 30)] * 60 + [
        generate_text(3, 30).upper(),
        "a b",
        "A\tb\n",
        "b a",
        "É",
        "é",
        "",
        " ",
        None,
        None,
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(documents(spark, texts), width, threshold)
    assert by_first(result) == deduplicate_brute_force(texts, width, threshold)


@pytest.mark.parametrize("n_own_words", [12, 40])
def test_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, n_own_words
):
    pair_counts = []

    def tiled_join_spy(*args):
        pair_counts.append(tiled_join(*args).count())
        return tiled_join(*args)

    monkeypatch.setattr(linking, "tiled_join", tiled_join_spy)
    monkeypatch.setattr(linking, "TILE_ROWS", 16)
    monkeypatch.setattr(linking, "CROWD_ROWS", 16)
    texts = [
        generate_text(0, 100) + "".join(f" own{n}x{k}" for k in range(n_own_words))
        for n in range(1500)
    ]
    result = find_near_duplicates(
        documents(spark, [*texts, f"{texts[7]} more"]), 3, 0.85
    )
    assert by_first(result.where("NOT kept").select("doc_id", "component_id")) == {
        1500: 7
    }
    assert sum(pair_counts) < len(texts)


def test_bloom_filter_has_no_false_negatives_when_saturated(spark, monkeypatch):
    def get_matching_ids():
        condition = sieve.build_bloom_filter(
            spark.range(2000), F.xxhash64("id")
        ).condition(F.xxhash64("id"))
        return set(by_first(spark.range(22_000).where(condition)))

    unsaturated_matches = get_matching_ids()
    monkeypatch.setattr(sieve, "MAX_WORDS", 40)
    assert (
        unsaturated_matches & get_matching_ids() >= set(range(2000))
        and len(unsaturated_matches) < 2300
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        make_numbered_text("a", 102),
        make_numbered_text("a", 87),
        make_numbered_text("b", 102),
        make_numbered_text("b", 86),
    ]
    result = find_near_duplicates(documents(spark, texts), 3, 0.85)
    assert by_first(result) == {
        0: (100, 0, True),
        1: (85, 0, False),
        2: (100, 2, True),
        3: (84, 3, True),
    }


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (4, "a b"), (4, "a b"), (7, "a b"), (7, "c d"), (9, None)]
    docs = create_df(spark, "doc_id bigint, text string", rows)
    expected = [
        (None, 1, None, True),
        *[(4, 1, 4, True)] * 2,
        (7, 1, 4, False),
        (7, 1, 7, True),
        (9, 0, 9, True),
    ]
    assert to_multiset(find_near_duplicates(docs)) == to_multiset(expected)
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        [(None, "a b"), (4, "a b"), (7, "c d"), (9, None)]
    )


def test_splitting_hot_bucket_preserves_connectivity(spark, like_a_cluster):
    bucket = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    nodes = stored(
        spark.range(4500).select(
            F.col("id").alias("node"), F.array(bucket).alias("buckets"), F.lit(0)
        )
    )
    nodes = nodes.toDF("node", "buckets", "sketch")
    assert (
        linking._shared_bucket_members(nodes, F.col("buckets"))
        .select("pivot")
        .distinct()
        .count()
        > 4
    )
    rule = linking.LinkRule(
        1, F.col("buckets"), lambda a, b: a == b, lambda a, b: F.abs(a - b) == 3
    )
    groups = linking.group_similar(
        nodes, lambda df: df.select("node", F.col("node").alias("text")), rule
    )
    assert by_first(groups.select("node", "group")) == dict.fromkeys(
        range(0, 4500, 3), 0
    )


@pytest.mark.parametrize("block_links", [25, 1000])
def test_union_find_within_and_across_blocks(spark, block_links):
    rng = random.Random(1)
    edges = {tuple(sorted(rng.sample(range(120), 2))) for _ in range(90)}
    expected = find_connected_components(
        {node for edge in edges for node in edge}, lambda *pair: pair in edges
    )
    assert (
        by_first(
            linking.union_find(
                create_df(spark, "a bigint, b bigint", list(edges)), block_links
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0, 0.01, 1.5])
def test_rejects_threshold_without_valid_lsh_banding(threshold):
    with pytest.raises(ValueError, match="threshold"):
        rows_per_band(threshold)


def test_job_matches_reference_sql(spark, larger_sample_dir):
    result = jobs.group_near_duplicates(spark, larger_sample_dir)
    assert_matches_sql(result, larger_sample_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
