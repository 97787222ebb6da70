"""Data quality checks for declared constraints. Unless noted otherwise, a check returns no rows for a valid table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import (
    any_of,
    is_unsafe_cast,
    concat_matching_labels,
    row_violation_conditions,
)
from keyloom.operators.profiling import count_where
from keyloom.operators.relational import alias_columns, total, union_all, without_nulls
from keyloom.operators.screening import records_with_invalid_key
from keyloom.spec import TableSpec


def check_key_unique(df: DataFrame, column: str) -> DataFrame:
    """Always return one row: ``n_rows``, the exact ``n_distinct``, and ``is_unique`` (also false if any key is null)."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"), F.count_distinct(column).alias("n_distinct")
    )
    return counts_df.withColumn("is_unique", F.col("n_rows") == F.col("n_distinct"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and ``n_rows`` for each of the columns that contains nulls. Empty strings are valid."""
    return count_where(df, {column: F.isnull(column) for column in columns})


def check_type_bounds(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``column_name`` and ``n_rows`` for each column with values that violate its type or length in ``spec``."""
    return count_where(
        df, {f.name: is_unsafe_cast(f, df.schema[f.name].dataType) for f in spec.fields}
    )


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate or null key with ``n_rows`` and ``n_versions`` (distinct rows; 1 means exact duplicates)."""
    invalid_df = records_with_invalid_key(df, key)
    return invalid_df.groupBy(*key).agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_versions")
    )


def explain_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``n_versions`` and ``differing_columns`` for each non-null key with multiple distinct rows."""
    non_key_columns = [column for column in df.columns if column not in key]
    # Wrap values in a struct to make the comparison null-safe.
    diff_flags = {
        column: F.min(F.struct(column)) != F.max(F.struct(column))
        for column in non_key_columns
    }
    conflicts_df = records_with_invalid_key(df, key).where("conflict")
    diffs_df = conflicts_df.groupBy(*key).agg(
        F.count("*").alias("n_versions"), *alias_columns(diff_flags)
    )
    return diffs_df.select(
        *key,
        "n_versions",
        concat_matching_labels({c: F.col(c) for c in non_key_columns}).alias(
            "differing_columns"
        ),
    )


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each row that has exact duplicates, with its count in ``n_copies``.

    ``key`` affects only performance: the closer it is to unique, the fewer rows need a full comparison.
    """
    return (
        records_with_invalid_key(df, key).where(F.col("n_copies") > 1).drop("conflict")
    )


def check_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``foreign_key`` value that has no matching ``parent_key``, with its ``n_rows``."""
    references_df = without_nulls(child_df, [foreign_key]).select(
        foreign_key, F.lit(False).alias("_known")
    )
    by_key = union_all(
        [references_df, parent_df.select(parent_key, F.lit(True))]
    ).groupBy(foreign_key)
    counts_df = by_key.agg(
        F.count("*").alias("n_rows"), F.bool_or("_known").alias("_known")
    )
    return counts_df.where(~F.col("_known")).drop("_known")


def count_invalid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Always return one row: ``n_rows``, and ``n_bad``, the count of rows that violate ``spec`` or share a primary key."""
    counts_df = df.groupBy(*spec.primary_key).agg(
        F.count("*").alias("_n"),
        F.count_if(any_of(row_violation_conditions(spec).values())).alias("_faulty"),
    )
    n_bad = F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.col("_faulty"))
    return counts_df.agg(total("_n").alias("n_rows"), total(n_bad).alias("n_bad"))
