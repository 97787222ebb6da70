"""Detect anomalies that violate no constraint, such as inconsistent spellings and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import normalize_text, collapse_spaces
from keyloom.operators.joins import lookup_join
from keyloom.operators.profiling import stack_columns
from keyloom.operators.relational import count_by, most_frequent, without_nulls
from keyloom.sources.scratch import materialize


def find_inconsistent_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find strings that differ only in case and spacing from a more frequent value in the same column.

    Returns ``column_name``, ``spelling``, its ``n_rows``, and the ``usual_spelling`` (the smallest value on a tie).
    """
    spelling = F.col("spelling")
    group_keys = ["column_name", "_plain"]
    cells = without_nulls(stack_columns(df, columns), ["value"]).withColumnRenamed(
        "value", "spelling"
    )
    spellings = materialize(
        count_by(cells, cells.columns).withColumn(
            "_plain", normalize_text(collapse_spaces(spelling))
        )
    )
    groups = spellings.groupBy(*group_keys).agg(
        most_frequent(spelling, "n_rows").alias("usual_spelling"),
        F.count("*").alias("_n_spellings"),
    )
    conflicts = groups.where(F.col("_n_spellings") > 1).drop("_n_spellings")
    return (
        lookup_join(spellings, conflicts, group_keys, "inner")
        .where(spelling != F.col("usual_spelling"))
        .drop("_plain")
    )


def find_outlier_amounts(
    df: DataFrame, by: Sequence[str], column: str, factor: int
) -> DataFrame:
    """Return rows whose amount is ``not_positive``, or ``too_high`` or ``too_low`` by ``factor`` for their group.

    Adds the reason as ``finding`` and the mode of the group's positive amounts as ``usual`` (the smallest on
    a tie). Unlike the mean, the mode is robust to data entry errors.
    """
    amount, mode = F.col(column), F.col("usual")
    frequencies = count_by(df.where(amount > 0), [*by, column], "_n")
    group_modes = materialize(
        frequencies.groupBy(*by).agg(most_frequent(amount, "_n").alias("usual"))
    )
    finding = (
        F.when(amount <= 0, "not_positive")
        .when(amount >= mode * factor, "too_high")
        .when(amount * factor <= mode, "too_low")
    )
    return without_nulls(
        lookup_join(df, group_modes, by, null_safe=True).withColumn("finding", finding),
        ["finding"],
    )
