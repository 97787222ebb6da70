"""Tests comparing the edit-distance join, range join and connected components with brute-force results."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from keyloom.operators.graph import connected_components
from keyloom.operators.intervals import least_covering
from keyloom.operators.similarity import find_fuzzy_duplicates, find_fuzzy_matches
from tests.support import to_multiset, by_first, create_df, settings


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def generate_random_texts(seed, count):
    """Generate (block, text) rows with many near matches, using a small alphabet and an optional shared prefix."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, 1, 1, 2]),
            rng.choice(["", "", "annabelle "])
            + "".join(rng.choices("ab🚲", k=rng.randrange(7))),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "max_edits, bucket_texts", [(2, 10**6), (2, 2), (1, 2), (3, 8)]
)
def test_fuzzy_matches_equal_brute_force(spark, max_edits, bucket_texts):
    left = generate_random_texts(1, 150)
    right = generate_random_texts(2, 150)
    distances = {
        (x[0], x[1], y[1]): edit_distance(x[1], y[1])
        for x, y in product(left, right)
        if x[0] == y[0]
    }
    dfs = [
        create_df(spark, "block int, text string", [*rows, (None, "ab"), (1, None)])
        for rows in (left, right)
    ]
    matches_df = find_fuzzy_matches(*dfs, ["block"], "text", max_edits, bucket_texts)
    assert to_multiset(matches_df) == to_multiset(
        (*pair, distance)
        for pair, distance in distances.items()
        if 0 < distance <= max_edits
    )


@pytest.mark.parametrize("bucket_texts", [10**6, 2])
def test_fuzzy_duplicates_equal_brute_force(spark, bucket_texts):
    rows = generate_random_texts(3, 250)
    pairs = [
        (x[0], x[1], y[1])
        for x, y in combinations(sorted(set(rows)), 2)
        if x[0] == y[0]
    ]
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair[1:])) <= 2
    ]
    duplicates_df = find_fuzzy_duplicates(
        create_df(spark, "block int, text string", rows),
        ["block"],
        "text",
        2,
        bucket_texts,
    )
    assert to_multiset(duplicates_df) == to_multiset(expected)


def test_long_strings_are_compared_without_truncation(spark):
    texts = ["x" * 4000 + suffix for suffix in ("abcd", "abce", "wyzw")]
    duplicates_df = find_fuzzy_duplicates(
        create_df(spark, "block int, text string", [(1, t) for t in texts]),
        ["block"],
        "text",
        2,
    )
    assert to_multiset(duplicates_df) == to_multiset([(1, texts[0], texts[1], 1)])


def test_large_block_with_shared_prefix_avoids_all_pairs_comparison(spark):
    name = F.concat(
        F.lit("annabelle "), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16)
    )
    names_df = spark.range(40_000).select(F.lit(1).alias("block"), name.alias("text"))
    duplicates_df = create_df(
        spark,
        names_df.schema,
        [(1, "annabelle montgomery-smith"), (1, "annabelle mantgomery-smyth")],
    )
    assert [
        row.distance
        for row in find_fuzzy_duplicates(
            names_df.union(duplicates_df), ["block"], "text", 2
        ).collect()
    ] == [2]


@pytest.mark.parametrize("direct_ranges", [0, 10, 1000])
def test_least_covering_equals_brute_force(spark, direct_ranges):
    rng = random.Random(4)
    ranges = [
        ("a", low, low + rng.randrange(-2, 40), n)
        for n, low in enumerate(rng.choices(range(-20, 320), k=25))
    ]
    ranges += [
        ("a", 290, None, 90),
        ("b", None, 7, 92),
        ("b", 7, 8, 91),
        ("c", None, None, 93),
        (None, 0, 9, 94),
    ]
    points = list(product(["a", "b", "c", "d", None], range(301)))
    expected = {}
    for (key, point), (range_key, low, high, value) in product(points, ranges):
        if (
            key
            and key == range_key
            and (low is None or low <= point)
            and (high is None or point <= high)
        ):
            expected[key, point] = min(value, expected.get((key, point), value))
    result_df = least_covering(
        create_df(spark, "key string, point int", [*points, ("a", None), ("c", 5)]),
        create_df(spark, "key string, low int, high int, value int", ranges),
        ["key"],
        max_point=300,
        direct_ranges=direct_ranges,
    )
    assert to_multiset(result_df) == to_multiset(
        (*point, value) for point, value in expected.items()
    )


def test_components_equal_brute_force(spark, like_a_cluster):
    rng = random.Random(5)
    edges = [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(110)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_df(spark, "x int, y int", [*edges, *edges[:5], (500, 500), (None, 501)])
    )
    assert by_first(result_df) == {
        node: (min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    }


def test_components_converge_on_long_chain_and_large_star(spark):
    chain_df = spark.range(5000).select("id", F.col("id") + 1)
    star_df = spark.range(10_000, 15_000).select("id", F.lit(20_000))
    components_df = connected_components(chain_df.union(star_df))
    assert to_multiset(components_df.select("component", "size")) == {
        (0, 5001): 5001,
        (10_000, 5001): 5001,
    }


def test_components_are_independent_of_arrow_batch_size(spark):
    chain_df = spark.range(2000).select(
        F.format_string("n%04d", "id"), F.format_string("n%04d", F.col("id") + 1)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert to_multiset(
            connected_components(chain_df).select("component", "size")
        ) == {("n0000", 2001): 2001}
