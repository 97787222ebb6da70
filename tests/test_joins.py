"""Tests that lookup and many-to-many joins match a plain join and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from keyloom.operators import joins
from keyloom.operators.joins import lookup_join, update_from_join
from keyloom.operators.pairs import join_conflict_pairs, tiled_join
from keyloom.operators.relational import with_salt
from tests.support import (
    to_multiset,
    by_first,
    create_df,
    get_largest_task_share,
    get_physical_plan,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(24_000, numPartitions=16).select(
        key.alias("key"), (F.col("id") % 2).alias("payload")
    )


@pytest.fixture
def table(spark):
    return create_df(
        spark,
        "key int, name string",
        [(None, "none"), *[(key, f"n{key}") for key in range(1, 900, 2)]],
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(
    like_a_cluster, skewed, table, how, null_safe
):
    salted_df = lookup_join(skewed, table, ["key"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(salted_df)
    join_condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if null_safe
        else F.col("key") == F.col("other")
    )
    assert to_multiset(salted_df) == to_multiset(
        skewed.join(table.withColumnRenamed("key", "other"), join_condition, how).drop(
            "other"
        )
    )


def test_lookup_reduces_skew_even_for_duplicate_rows(like_a_cluster, skewed, table):
    assert get_largest_task_share(skewed.join(table, "key", "left")) > 1 / 3
    assert get_largest_task_share(lookup_join(skewed, table, ["key"])) < 1 / 4


@pytest.mark.parametrize(
    "seed, n_partitions", [(0, 2), (1, 3), (2, 8), (3, 17), (4, 32)]
)
@pytest.mark.parametrize(
    "last_column", ["0", "id"], ids=["identical rows", "constant first column"]
)
def test_lookup_reduces_skew_regardless_of_seed_and_partition_count(
    spark, like_a_cluster, table, monkeypatch, seed, n_partitions, last_column
):
    monkeypatch.setattr(joins, "_PROBE_SEED", seed)
    df = spark.range(24_000, numPartitions=n_partitions).selectExpr(
        "7 AS key", "0 AS first", last_column
    )
    assert get_largest_task_share(lookup_join(df, table, ["key"])) < 1 / 4


def test_skew_detection_is_deterministic_and_salts_all_hot_keys(spark):
    df = spark.range(1_800_000).select((F.col("id") % 600).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        bucket_counts = [joins.salt_buckets_per_key(df, F.col("key")) for _ in range(2)]
    assert all(
        1 < first == second
        for first, second in spark.range(600)
        .toDF("key")
        .select(*bucket_counts)
        .collect()
    )


def test_salt_is_independent_of_row_order_within_partition(spark):
    rows = [
        (n % 5, None if n % 3 else 1, 1 if n % 3 else None, {"n": n % 2})
        for n in range(60)
    ]

    def get_rows_by_salt(input_rows):
        salted_df = with_salt(
            create_df(
                spark, "a int, b int, c int, m map<string, int>", input_rows
            ).coalesce(1),
            "turn",
        )
        return by_first(salted_df.select("turn", "a", "b", "c", "m"))

    assert get_rows_by_salt(rows) == get_rows_by_salt(rows[::-1])


def test_lookup_broadcasts_small_table_without_salting(skewed, table):
    plan = get_physical_plan(lookup_join(skewed, table, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_rejects_join_types_incompatible_with_salting(skewed, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, table, ["key"], "full")


@pytest.mark.parametrize("null_safe, for_null_key", [(False, 0), (True, 9)])
def test_update_assigns_nulls_and_preserves_unmatched_rows(
    spark, null_safe, for_null_key
):
    target_df = create_df(
        spark,
        "key string, value int",
        [("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)],
    )
    source_df = create_df(
        spark, "key string, value int", [("a", 1), ("b", None), (None, 9), ("z", 5)]
    )
    updated_df = update_from_join(
        target_df, source_df, ["key"], {"value": "value"}, null_safe=null_safe
    )
    assert to_multiset(updated_df) == to_multiset(
        [("a", 1), ("a", 1), ("b", None), ("c", 0), (None, for_null_key)]
    )


def test_update_rejects_duplicate_keys_and_unknown_columns(spark):
    df = create_df(spark, "key string, value int", [("a", 1), ("a", 1)])
    with pytest.raises(ValueError, match="several rows"):
        update_from_join(df, df, ["key"], {"value": "value"})
    with pytest.raises(ValueError, match="no such columns"):
        update_from_join(df, df, ["key"], {"nope": "value"})


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = create_df(
        spark,
        "key int, a int",
        [*[(1, n) for n in range(200)], (2, 0), (2, 0), (3, 0), (None, 0)],
    )
    right_df = create_df(
        spark,
        "key int, b int",
        [*[(1, n) for n in range(90)], (2, 0), (4, 0), (None, 0)],
    )
    tiled_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert to_multiset(tiled_df) == to_multiset(left_df.join(right_df, "key"))
    assert get_largest_task_share(tiled_df) < 1 / 4


@pytest.mark.parametrize("tile_rows", [4, 1000])
def test_conflict_pairs_match_brute_force(spark, tile_rows):
    rng = random.Random(3)
    rows = [
        (rng.randrange(5), rng.choice(["a", "a", "b", "", None]), rng.choice("1112345"))
        for _ in range(90)
    ]
    rows += [
        (1, "a", None),
        (2, "c", "1"),
        (3, "c", "1"),
        (4, "d", "1"),
        (None, "d", "2"),
    ]
    expected = [
        left + right
        for left in rows
        for right in rows
        if None not in (*left[1:], *right[1:])
        and left[1] == right[1]
        and left[2] != right[2]
    ]
    pairs_df = join_conflict_pairs(
        create_df(spark, "id int, street string, code string", rows),
        ["street"],
        "code",
        tile_rows,
    )
    assert pairs_df.columns == [
        "l_id",
        "l_street",
        "l_code",
        "r_id",
        "r_street",
        "r_code",
    ]
    assert to_multiset(pairs_df) == to_multiset(expected)


def test_conflict_pairs_scale_linearly_with_one_conflicting_row(spark):
    df = spark.range(300_000).select(
        "id", F.lit("a").alias("street"), (F.col("id") == 5).alias("code")
    )
    assert join_conflict_pairs(df, ["street"], "code").count() == 2 * 299_999
