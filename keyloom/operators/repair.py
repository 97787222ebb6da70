"""Repair functional dependency violations using the most frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import any_of, is_missing
from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import (
    count_by,
    most_frequent,
    alias_columns,
    without_nulls,
)
from keyloom.sources.scratch import materialize


def most_frequent_tuples(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent tuple without missing values per non-null key. Ties resolve to the smallest.

    ``n_rows`` counts all rows for the key and ``n_corrected`` those that differ from the selected tuple. Keys
    with no complete tuple are omitted.
    """
    tuple_counts = count_by(without_nulls(df, key), [*key, *columns], "_n")
    is_complete = ~any_of(is_missing(df.schema[column]) for column in columns)
    sort_key = F.when(is_complete, F.struct((-F.col("_n")).alias("_against"), *columns))
    modes = tuple_counts.groupBy(*key).agg(
        F.min(sort_key).alias("_winner"), F.sum("_n").alias("n_rows")
    )
    return modes.where(F.isnotnull("_winner")).select(
        *key,
        *[F.col("_winner")[column].alias(column) for column in columns],
        "n_rows",
        (F.col("n_rows") + F.col("_winner._against")).alias("n_corrected"),
    )


def build_consensus_records(
    df: DataFrame, key: Sequence[str], column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Build one record per key from the most frequent complete tuple of each column group.

    Ties resolve to the smallest tuple. A group's columns are selected together, and are null if no row
    populates all of them. ``n_rows`` counts the input rows for the key.
    """
    columns = [column for group in column_groups for column in group]
    counts = df.groupingSets(
        [[*key, *group] for group in column_groups], *key, *columns
    ).agg(F.count("*").alias("_n"))

    def select_mode(group: Sequence[str]) -> Column:
        # Rows from other grouping sets are null in these columns, so they are skipped like incomplete tuples.
        is_complete = ~any_of(is_missing(df.schema[column]) for column in group)
        return most_frequent(F.when(is_complete, F.struct(*group)), "_n")

    modes = {
        f"_part{index}": select_mode(group) for index, group in enumerate(column_groups)
    }
    n_rows = (F.sum("_n") / len(column_groups)).cast("bigint").alias("n_rows")
    return (
        counts.groupBy(*key)
        .agg(n_rows, *alias_columns(modes))
        .select(*key, "n_rows", *[f"{m}.*" for m in modes])
    )


def apply_corrections(
    df: DataFrame, corrections: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` from ``corrections`` by key, leaving unmatched rows unchanged.

    The ``former`` struct holds the previous values of changed rows and is null for all others.
    """
    joined = lookup_join(
        df, corrections.select(*key, F.struct(*columns).alias("_new")), key
    )
    return _apply_new_values(joined, columns)


def repair_chain(df: DataFrame, chain: Sequence[str]) -> DataFrame:
    """Repair values so that every column of ``chain`` functionally determines the next, making few changes.

    Finding the minimum repair is NP-hard. This heuristic works backwards through the chain: each value is mapped
    to the co-occurring successor whose already resolved downstream values leave the most cells in its rows
    unchanged. The first column never changes and no new values are introduced. A missing value does not
    determine a successor, and is imputed when its predecessor maps to one.

    Returns every row, with ``former`` as in ``apply_corrections``.
    """
    tuple_counts = materialize(count_by(df, chain, "_n"))
    is_present = {column: ~is_missing(df.schema[column]) for column in chain}
    # One lookup table per column, mapping each value to the resolved values of all downstream columns.
    lookups: dict[str, DataFrame] = {}
    for index in reversed(range(len(chain) - 1)):
        column, successor, *downstream = chain[index:]
        candidates = (
            tuple_counts.where(is_present[column] & is_present[successor])
            .select(column, successor)
            .distinct()
        )
        if downstream:
            candidates = lookup_join(
                candidates, lookups[successor], [successor], keys_from=tuple_counts
            )
        lookups[column] = materialize(
            _select_best_candidates(
                candidates, tuple_counts, column, [successor, *downstream]
            )
        )

    repaired = tuple_counts.select(F.struct(*chain).alias("_old"), *chain)
    for column, successor in zip(chain, chain[1:]):
        successor_lookup = lookups[column].select(
            column, F.col(successor).alias("_chosen")
        )
        repaired = lookup_join(
            repaired, successor_lookup, [column], keys_from=tuple_counts
        )
        repaired = repaired.withColumn(
            successor, F.coalesce("_chosen", successor)
        ).drop("_chosen")
    changes = repaired.select("_old", F.struct(*chain).alias("_new")).where(
        F.col("_old") != F.col("_new")
    )
    return _apply_new_values(
        lookup_join(
            df, materialize(changes.select("_old.*", "_new")), chain, null_safe=True
        ),
        chain,
    )


def repair_cycle(df: DataFrame, detail_column: str, chain: Sequence[str]) -> DataFrame:
    """Run ``repair_chain``, also requiring ``detail_column`` and ``chain[1:]`` to jointly determine ``chain[0]``.

    For example, street address, state and country determine the postcode, which in turn determines state and
    country. The first pass prepends this composite key to the chain to assign its postcode. The second pass
    reselects the postcode for keys that the first pass merged. All remaining candidates map to the same state,
    so the chain's dependencies still hold.
    """
    columns = [detail_column, *chain]
    key_columns = [detail_column, *chain[1:]]
    composite_key = F.when(
        ~any_of(is_missing(df.schema[column]) for column in key_columns),
        F.struct(*key_columns),
    )
    repaired = df.withColumn("_staged", F.struct(*columns))
    for dependents in (chain, chain[:1]):
        keyed = repaired.withColumn("_place", composite_key)
        repaired = materialize(
            repair_chain(keyed, ["_place", *dependents]).drop("_place", "former")
        )
    return repaired.withColumn("former", F.nullif("_staged", F.struct(*columns))).drop(
        "_staged"
    )


def _select_best_candidates(
    candidates: DataFrame,
    tuple_counts: DataFrame,
    column: str,
    dependents: Sequence[str],
) -> DataFrame:
    """For each value of ``column``, select the candidate ``dependents`` that match the most cells in its rows."""
    materialized = materialize(candidates)
    candidates = materialized
    for dependent in dependents:
        pair_counts = tuple_counts.groupBy(column, dependent).agg(
            F.sum("_n").alias(f"_keeps_{dependent}")
        )
        candidates = lookup_join(
            candidates, pair_counts, [column, dependent], keys_from=materialized
        )
    n_unchanged = sum(
        F.coalesce(f"_keeps_{dependent}", F.lit(0)) for dependent in dependents
    )
    best = F.min(F.struct((-n_unchanged).alias("_against"), *dependents))
    return (
        candidates.groupBy(column)
        .agg(best.alias("_best"))
        .select(column, "_best.*")
        .drop("_against")
    )


def _apply_new_values(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    old, new = F.struct(*columns), F.col("_new")
    is_changed = new.isNotNull() & (old != new)
    updates = {
        column: F.when(is_changed, new[column]).otherwise(F.col(column))
        for column in columns
    }
    return joined.withColumns({**updates, "former": F.when(is_changed, old)}).drop(
        "_new"
    )
