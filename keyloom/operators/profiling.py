"""Exact table and column profiling. Each operator reads every column it needs once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import (
    any_of,
    is_empty,
    is_missing,
    is_only_spaces,
    is_missing_token,
    concat_matching_labels,
)
from keyloom.functions.text import character_shape
from keyloom.operators.relational import (
    constant,
    count_by,
    count_each,
    group_by_including_empty,
    most_frequent,
    alias_columns,
    stack_labelled,
    total,
    union_all,
)


def measure_columns(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute aggregates for multiple columns in one pass, returning one row per ``column_name``."""
    entries = [
        F.struct(*alias_columns({"column_name": name, **aggs}))
        for name, aggs in metrics.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def stack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of the same type into ``column_name`` and ``value``.

    Each column is scanned separately. With a columnar format this reads no more data than ``unpivot``, and a
    task that processes a single column aggregates its values much faster.
    """
    return stack_labelled(
        {name: df.select(F.col(name).alias("value")) for name in columns}, "column_name"
    )


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return ``column_name`` and ``n_rows`` for each condition that matches at least one row."""
    counts = measure_columns(
        df,
        {
            name: {"n_rows": F.count_if(condition)}
            for name, condition in conditions.items()
        },
    )
    return counts.where(F.col("n_rows") > 0)


def audit_missing(
    tables: Mapping[str, DataFrame], extra_tokens: Sequence[str] = ()
) -> DataFrame:
    """Return ``table_name`` and ``column_name`` for columns with nulls, empty strings or missing-value tokens."""

    def find_incomplete_columns(df: DataFrame) -> DataFrame:
        conditions = {field.name: is_missing(field) for field in df.schema}
        if extra_tokens:
            conditions = {
                f.name: conditions[f.name] | is_missing_token(f, extra_tokens)
                for f in df.schema
            }
        return count_where(df, conditions).select("column_name")

    return stack_labelled(
        {name: find_incomplete_columns(df) for name, df in tables.items()}
    )


def count_missing_by_kind(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Count the rows, nulls, empty strings, space-only strings and missing-value tokens in each column."""
    metrics = {
        field.name: {
            "n_rows": F.count("*"),
            "n_null": F.count_if(F.isnull(field.name)),
            "n_empty": F.count_if(is_empty(field)),
            "n_spaces": F.count_if(is_only_spaces(field)),
            "n_token": F.count_if(is_missing_token(field, tokens)),
        }
        for field in df.schema
    }
    return measure_columns(df, metrics)


def incomplete_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Return ``record_id``, ``missing_columns`` and ``n_missing`` for each row with a missing value."""
    missing = {field.name: is_missing(field) for field in df.schema}
    return df.where(any_of(missing.values())).select(
        F.col(id_column).alias("record_id"),
        concat_matching_labels(missing).alias("missing_columns"),
        sum(condition.cast("int") for condition in missing.values()).alias("n_missing"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null and distinct counts, plus its min, max and most frequent value as strings.

    Values are compared in their original type. Ties for the most frequent value resolve to the smallest.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        columns_by_type.setdefault(data_type, []).append(name)
    is_not_null = F.isnotnull("value")
    n_rows = F.col("n_rows")

    def build_profile(columns: Sequence[str]) -> DataFrame:
        frequencies = count_by(stack_columns(df, columns), ["column_name", "value"])
        return group_by_including_empty(frequencies, "column_name", columns).agg(
            total(F.when(~is_not_null, n_rows)).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
            most_frequent(F.col("value"), "n_rows").cast("string").alias("top_value"),
            F.coalesce(F.max(F.when(is_not_null, n_rows)), F.lit(0)).alias("top_count"),
        )

    return union_all(map(build_profile, columns_by_type.values()))


def profile_shapes(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Count rows, distinct values and rows with a leading zero per group and ``shape`` of a string column."""
    value_counts = count_by(df, [*group_by, column], "_n")
    return value_counts.groupBy(*group_by, character_shape(column).alias("shape")).agg(
        F.sum("_n").alias("n_rows"),
        F.count(column).alias("n_values"),
        total(F.when(F.col(column).startswith("0"), F.col("_n"))).alias(
            "n_leading_zero"
        ),
    )


def profile_drift(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's missing rate on both sides, count of new values in ``after``, and ``distance``.

    The distance is the total variation distance between the two distributions: 0 if they are identical, 1 if
    they are disjoint. Rates are null for an empty table.
    """
    sides = {"before": before, "after": after}
    as_strings = [F.col(column).cast("string") for column in columns]
    values = stack_labelled(
        {s: stack_columns(df.select(as_strings), columns) for s, df in sides.items()},
        "side",
    )
    frequencies = values.groupBy("column_name", "value").agg(
        *alias_columns({s: F.count_if(F.col("side") == s) for s in sides})
    )
    row_counts = {side: F.lit(df.count()) for side, df in sides.items()}
    missing = is_missing(values.schema["value"])
    missing_rates = {
        f"missing_share_{s}": F.try_divide(
            total(F.when(missing, F.col(s))), row_counts[s]
        )
        for s in sides
    }
    abs_diff = F.abs(
        F.try_divide("before", row_counts["before"])
        - F.try_divide("after", row_counts["after"])
    )
    return group_by_including_empty(frequencies, "column_name", columns).agg(
        *alias_columns(missing_rates),
        F.count_if(F.isnotnull("value") & (F.col("before") == 0)).alias("n_new_values"),
        (F.sum(abs_diff) / 2).alias("distance"),
    )


def reconcile_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Compare each table's ``n_rows`` with ``n_expected``, setting ``ok`` if they match."""
    n_expected = constant(dict(expected), "map<string, bigint>")[F.col("table_name")]
    return count_each(tables).withColumns(
        {"n_expected": n_expected, "ok": F.col("n_rows") == n_expected}
    )
