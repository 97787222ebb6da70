"""Tests for the basic relational operators, with a focus on null handling."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType

from keyloom import Field, TableSpec
from keyloom.operators import relational
from tests.support import to_multiset, create_df, settings

NARROW_SPEC = TableSpec(
    "narrow",
    (
        Field("id", IntegerType()),
        Field("day", DateType()),
        Field("code", StringType(), 4),
        Field("price", DecimalType(4, 2)),
    ),
)


@pytest.fixture
def texts(spark):
    return create_df(
        spark,
        "text string",
        [("b",), (None,), ("",), (" ",), ("b",), ("🚲",), ("￮",), ("B",)],
    )


def test_filters_distinguish_null_from_empty_string(texts):
    assert to_multiset(relational.filter_null(texts, "text")) == to_multiset([(None,)])
    assert to_multiset(relational.filter_blank(texts, "text")) == to_multiset(
        [(None,), ("",)]
    )
    assert to_multiset(relational.filter_equals(texts, "text", "b")) == to_multiset(
        [("b",), ("b",)]
    )
    assert relational.filter_equals(texts, "text", None).isEmpty()


def test_without_nulls_keeps_nan(spark):
    assert (
        relational.without_nulls(
            create_df(spark, "x double", [(float("nan"),), (None,)]), ["x"]
        ).count()
        == 1
    )


def test_row_and_distinct_counts(texts):
    assert relational.count_rows(texts).first().n_rows == 8
    assert relational.count_distinct(texts, "text").first().n_distinct == 6
    assert relational.distinct_rows(texts, ["text"]).count() == 7


def test_count_each_includes_empty_dataframes(texts):
    assert to_multiset(
        relational.count_each({"all": texts, "none": texts.where("false")})
    ) == to_multiset([("all", 8), ("none", 0)])


def test_sorts_by_code_point_with_nulls_last(texts):
    sorted_texts = [
        row.text
        for row in relational.sort_rows(texts.repartition(5), ["text"]).collect()
    ]
    assert sorted_texts == ["", " ", "B", "b", "b", "￮", "🚲", None]


def test_exists_flag_returns_at_most_one_row(texts):
    assert to_multiset(
        relational.exists_flag(texts, F.col("text") == "b", found="b")
    ) == to_multiset([("b",)])
    assert relational.exists_flag(texts, F.col("text") == "c", found="c").isEmpty()


@pytest.mark.parametrize(
    "excluded, expected", [([1], [2, None]), ([1, None, None], [2]), ([], [1, 2, None])]
)
def test_except_distinct_is_null_safe(spark, excluded, expected):
    left_df = create_df(spark, "id int", [(1,), (2,), (2,), (None,)])
    right_df = create_df(spark, "other int", [(value,) for value in excluded])
    assert to_multiset(relational.except_distinct(left_df, right_df)) == to_multiset(
        (value,) for value in expected
    )


def test_union_all_resolves_by_position_and_keeps_duplicates(spark):
    union_df = relational.union_all(
        [
            create_df(spark, "a int, b int", [(1, 2)]),
            create_df(spark, "b int, a int", [(1, 2)]),
        ]
    )
    assert (union_df.columns, to_multiset(union_df)) == (
        ["a", "b"],
        to_multiset([(1, 2), (1, 2)]),
    )


def test_rename_can_swap_column_names(spark):
    swapped_df = relational.project_rename(
        create_df(spark, "a int, b int, c int", [(1, 2, 3)]), {"b": "a", "a": "b"}
    )
    assert swapped_df.first().asDict() == {"a": 2, "b": 1}


def test_recode_boolean_requires_exact_match(spark):
    flags_df = create_df(
        spark, "flag string", [("Y",), ("y",), ("Y ",), ("",), (None,)]
    )
    recoded_df = relational.recode_boolean(flags_df, {"flag": "Y"})
    assert [row.flag for row in recoded_df.collect()] == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_insert_values_casts_to_column_types(spark):
    df = create_df(spark, "id bigint, day date, note string", [(1, None, "a")])
    result_df = relational.insert_values(df, [{"id": -1, "day": "0001-01-01"}])
    assert result_df.dtypes == df.dtypes
    assert to_multiset(result_df) == to_multiset(
        [(1, None, "a"), (-1, date(1, 1, 1), None)]
    )
    with pytest.raises(ValueError, match="no such columns"):
        relational.insert_values(df, [{"nope": 1}])


def test_add_column_default_requires_unique_name(texts):
    assert to_multiset(
        relational.add_column_default(texts, "key", "bigint", 0).select("key")
    ) == to_multiset([(0,)] * 8)
    with pytest.raises(ValueError, match="already exists"):
        relational.add_column_default(texts, "TEXT", "bigint", 0)


def test_conform_types_reorders_casts_and_adds_missing_columns(spark):
    df = create_df(
        spark,
        "CODE string, day string, id bigint",
        [("🚲🚲🚲🚲", "0001-01-01", 2**31 - 1)],
    )
    assert to_multiset(relational.conform_types(df, NARROW_SPEC)) == to_multiset(
        [(2**31 - 1, date(1, 1, 1), "🚲🚲🚲🚲", None)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "column, value",
    [
        ("id bigint", 2**31),
        ("day string", "2023-02-29"),
        ("code string", "abcd "),
        ("price decimal", Decimal(100)),
    ],
)
def test_conform_types_rejects_values_that_violate_schema(spark, ansi, column, value):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit narrow"
    ):
        relational.conform_types(
            create_df(spark, column, [(value,)]), NARROW_SPEC
        ).collect()
