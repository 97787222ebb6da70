"""Tests for surrogate keys, row numbering and placeholder dimension members."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.operators import keys
from keyloom.operators.hierarchy import Hierarchy
from keyloom.operators.ordering import number_rows, sort_into_slices
from keyloom.operators.validation import ConstraintViolationError, require_valid
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    by_first,
    create_df,
    records_shuffled,
    settings,
)

TEXTS = st.none() | st.text("aB é🚲￮", max_size=2)


def nulls_last(row):
    return [(value is None, value) for value in row]


@given(
    st.lists(st.tuples(TEXTS, TEXTS), max_size=40), st.sampled_from(["1", "4", "17"])
)
def test_ids_follow_sort_order_for_any_partition_count(spark, rows, partitions):
    expected_ids = {
        row: rank for rank, row in enumerate(sorted(set(rows), key=nulls_last), start=1)
    }
    with settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        keyed_df = keys.assign_ids(
            create_df(spark, "a string, b string", rows), ["a", "b"], "id"
        )
        assert to_multiset(keyed_df) == to_multiset(
            (*row, expected_ids[row]) for row in rows
        )


def test_row_numbering_is_balanced_with_skewed_leading_column(spark, like_a_cluster):
    df = spark.range(40_000).select(
        F.greatest(F.col("id") - 30_000, F.lit(0)).alias("lead"), "id"
    )
    slice_counts = by_first(
        sort_into_slices(df, ["lead", "id"]).groupBy("_slice").count()
    )
    assert max(slice_counts.values()) < 40_000 / 4
    numbered_df = number_rows(df, ["lead", "id"], "number", start=2**40)
    assert to_multiset(numbered_df.select(F.col("number") - F.col("id"))) == {
        (2**40,): 40_000
    }


def test_extend_ids_preserves_existing_ids_and_continues_from_max(spark):
    existing_df = create_df(
        spark, "name string, id bigint", [("m", 1), (None, 2), ("unused", 7)]
    )
    batch_df = create_df(spark, "name string", [("z",), ("m",), ("",), (None,), ("z",)])
    ids = keys.extend_ids(existing_df, batch_df, ["name"], "id")
    assert by_first(ids.added) == {"": 8, "z": 9}
    assert by_first(ids.delivered) == {"m": 1, None: 2, "": 8, "z": 9}


def test_extend_ids_starts_at_one_when_only_placeholder_exists(spark):
    dim_df = create_df(spark, "name string, id bigint", [("?", -1)])
    assert by_first(
        keys.extend_ids(
            dim_df, create_df(spark, "name string", [("a",)]), ["name"], "id"
        ).added
    ) == {"a": 1}


def test_adds_one_placeholder_per_orphan_key(spark):
    parent_df = create_df(spark, "id int, name string, age int", [(1, "Anna", 40)])
    child_df = create_df(spark, "buyer int", [(1,), (7,), (7,), (9,), (None,)])
    members_df = keys.add_placeholder_members(
        parent_df, "id", child_df, "buyer", {"name": "UNKNOWN"}
    )
    assert to_multiset(members_df) == to_multiset(
        [(1, "Anna", 40), (7, "UNKNOWN", None), (9, "UNKNOWN", None)]
    )


def test_hierarchy_tables_contain_level_value_and_parent_key(spark):
    hierarchy = Hierarchy({"states": "state", "countries": "country"})
    tables = hierarchy.split(
        create_df(
            spark,
            "state string, country string",
            [("N", "A"), ("N", "B"), (None, None)],
        )
    )
    assert tables["states"].columns == ["state_id", "state", "country_id"]
    assert by_first(tables["states"]) == {1: ("N", 1), 2: ("N", 2), 3: (None, 3)}
    assert by_first(tables["countries"]) == {1: "A", 2: "B", 3: None}
    require_valid(tables, hierarchy.specs)
    with pytest.raises(
        ConstraintViolationError, match=r"foreign_key of states\(country_id\): 1 rows"
    ):
        require_valid(
            {**tables, "countries": tables["countries"].where("country_id < 3")},
            hierarchy.specs,
        )


def test_large_batch_joins_existing_ids_in_one_shuffle(spark, like_a_cluster):
    existing_df = spark.range(2000).selectExpr("id AS code", "id + 1 AS n")
    batch_df = spark.range(500, 2002).toDF("code")
    with records_shuffled(spark) as shuffle_counts:
        ids = keys.extend_ids(existing_df, batch_df, ["code"], "n")
    assert by_first(ids.delivered) == {code: code + 1 for code in range(500, 2002)}
    assert (
        by_first(ids.added) == {2000: 2001, 2001: 2002} and sum(shuffle_counts) < 6000
    )
