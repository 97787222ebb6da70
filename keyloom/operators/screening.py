"""Validate raw rows against a table's key and column constraints, splitting them into accepted and rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import (
    any_of,
    concat_matching_labels,
    row_violation_conditions,
)
from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import count_by, union_all, without_nulls
from keyloom.sources.scratch import materialize
from keyloom.spec import TableSpec


def deduplicate_with_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows, adding ``n_copies`` and ``conflict`` (true if a different row has the same non-null key).

    Keys are counted separately first, so only rows with a duplicate or null key, usually few, need a full-row
    comparison.
    """
    return union_all(_split_valid_and_suspect(df, key, F.lit(False)))


def non_conflicting_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row for each non-null key that has exactly one distinct row."""
    return (
        deduplicate_with_conflicts(without_nulls(df, key), key)
        .where(~F.col("conflict"))
        .select(*df.columns)
    )


def records_with_invalid_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``deduplicate_with_conflicts`` whose key is duplicated or null in ``df``."""
    return _split_valid_and_suspect(df, key, F.lit(False))[1]


def validate_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate and validate rows, adding ``n_copies`` and rejection ``reasons`` (an empty string if valid).

    The reasons are ``conflict``, ``length:<column>`` and ``null:<column>``, sorted and comma-separated.
    """
    violations = row_violation_conditions(spec)
    valid, suspect = _split_valid_and_suspect(
        df.select(*spec.columns), spec.primary_key, any_of(violations.values())
    )
    reasons = concat_matching_labels({"conflict": F.col("conflict"), **violations})
    return (
        valid.withColumn("reasons", F.lit(""))
        .union(suspect.withColumn("reasons", reasons))
        .drop("conflict")
    )


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows with no row-level violations. Intended for feeds, where keys can legitimately repeat."""
    return df.where(~any_of(row_violation_conditions(spec).values()))


def filter_rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows excluded by ``filter_valid_rows``, with their rejection ``reasons``."""
    violations = row_violation_conditions(spec)
    return df.where(any_of(violations.values())).withColumn(
        "reasons", concat_matching_labels(violations)
    )


def filter_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with only their original columns."""
    return validated.where(F.col("reasons") == "").drop("n_copies", "reasons")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with all columns including ``reasons``."""
    return validated.where(F.col("reasons") != "")


def _split_valid_and_suspect(
    df: DataFrame, key: Sequence[str], is_invalid: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows with a unique non-null key and the deduplicated remaining rows."""
    has_null_key = any_of(map(F.isnull, key))
    invalid_keys = count_by(df, key, "_n_with_key").where(
        (F.col("_n_with_key") > 1) | has_null_key
    )
    flagged = lookup_join(df, materialize(invalid_keys), key, null_safe=True)
    is_suspect = F.isnotnull("_n_with_key") | is_invalid
    valid = flagged.where(~is_suspect).withColumns(
        {"n_copies": F.lit(1).cast("bigint"), "conflict": F.lit(False)}
    )
    deduped = count_by(flagged.where(is_suspect), flagged.columns, "n_copies")
    suspect = deduped.withColumn(
        "conflict",
        ~has_null_key & (F.col("n_copies") < F.coalesce("_n_with_key", F.lit(1))),
    )
    return valid.drop("_n_with_key"), suspect.drop("_n_with_key")
