"""Surrogate ids for natural keys, and placeholder rows for missing parents.

Natural keys use null-safe equality and null differs from the empty string, so every distinct key gets its own id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.operators.joins import lookup_join, rows_matching
from keyloom.operators.ordering import number_rows
from keyloom.operators.relational import distinct_rows, except_distinct, without_nulls
from keyloom.operators.sizing import is_small
from keyloom.session import run_concurrently


class ExtendedIds(NamedTuple):
    """Ids for all natural keys in an incoming batch, and the newly added subset (ids above ``highest_known``)."""

    delivered: DataFrame
    added: DataFrame
    highest_known: int


def row_number_keys(
    rows: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the distinct natural keys in ``columns``, numbered 1 to N in sort order.

    The ids depend only on the set of keys, not on row order, duplicates or partitioning.
    """
    return number_rows(distinct_rows(rows, columns), columns, id_column)


def attach_ids(rows: DataFrame, ids: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each row's surrogate id by looking up its natural key in ``ids``."""
    return lookup_join(rows, ids, columns, null_safe=True)


def assign_ids(rows: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Generate surrogate ids with ``row_number_keys`` and attach them to every row."""
    return attach_ids(rows, row_number_keys(rows, columns, id_column), columns)


def highest_id(table: DataFrame, id_column: str) -> int:
    """Return the highest assigned id, or 0 if the table is empty or has only a negative placeholder id."""
    return table.agg(F.greatest(F.max(id_column), F.lit(0))).first()[0]


def extend_ids(
    existing: DataFrame,
    delivery: DataFrame,
    columns: Sequence[str],
    id_column: str,
    all_ids: DataFrame | None = None,
) -> ExtendedIds:
    """Assign ids to new keys in ``delivery``, continuing from the highest id. Keys in ``existing`` keep their ids.

    If ``existing`` has been prefiltered to the keys in ``delivery``, pass the unfiltered ids as ``all_ids``.
    """
    stored = existing.select(*columns, id_column)
    incoming = delivery.select(*columns)
    # Prefiltering by a large batch would shuffle both sides, and the aggregation would then shuffle them again.
    if is_small(incoming):
        stored = rows_matching(stored, incoming, columns)
    natural_keys = (
        stored.unionByName(
            incoming.withColumn("_delivered", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*columns)
        .agg(
            F.min(id_column).alias(id_column),
            F.bool_or("_delivered").alias("_delivered"),
        )
        .where("_delivered")
        .withColumn("_known", F.isnotnull(id_column))
    )
    numbered, max_id = run_concurrently(
        existing.sparkSession,
        # New keys sort first, so their positions are consecutive from 1.
        partial(number_rows, natural_keys, ["_known", *columns], "_position"),
        partial(highest_id, existing if all_ids is None else all_ids, id_column),
    )
    projection = [
        *columns,
        F.coalesce(id_column, F.col("_position") + max_id).alias(id_column),
    ]
    return ExtendedIds(
        numbered.select(*projection),
        numbered.where(~F.col("_known")).select(*projection),
        max_id,
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the distinct non-null values of ``child.column`` missing from ``parent.key``, aliased as ``key``."""
    referenced_keys = without_nulls(child, [column]).select(F.col(column).alias(key))
    return except_distinct(referenced_keys, parent.select(key))


def placeholder_rows(
    keys: DataFrame, schema: StructType, defaults: Mapping[str, Any]
) -> DataFrame:
    """Build one row of ``schema`` per row of ``keys``, filling the other columns from ``defaults`` or with null."""
    values = {**defaults, **{name: F.col(name) for name in keys.columns}}
    return keys.select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    )


def add_placeholder_members(
    parent: DataFrame,
    key: str,
    child: DataFrame,
    column: str,
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Append one placeholder row per orphan key to ``parent``, so that no child row has to be dropped."""
    orphans = find_orphan_keys(child, column, parent, key)
    return parent.unionByName(placeholder_rows(orphans, parent.schema, defaults))
