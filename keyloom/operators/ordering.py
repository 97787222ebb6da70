"""Row numbers, lead/lag, forward fill and medians without a single-partition window over all rows.

Rows are split into range partitions of similar size, called slices. Each slice is processed independently,
and only one or two boundary rows per slice are exchanged to combine the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.relational import ascending, constant, without_nulls
from keyloom.session import shuffle_partitions
from keyloom.sources.scratch import materialize


def sort_into_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding ``_slice`` (ordered partition id) and ``_place`` (consecutive per slice).

    Spark resamples the range bounds each time a plan runs, so the result is materialized to keep them stable.
    """
    sort_keys = ascending(order)
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_rows.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def one_task_per_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id for a per-slice window. Hash partitioning would put several slices in one task."""
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), "_slice")


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add the bigint column ``name`` with consecutive row numbers in ascending order, nulls last."""
    sliced = sort_into_slices(rows, order)
    # Collects only one row per slice, regardless of table size.
    slice_stats = sliced.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    offsets = [0] * (1 + max((slice_id for slice_id, _, _ in slice_stats), default=0))
    for slice_id, first_position, n_rows in sorted(slice_stats):
        offsets[slice_id] = start - first_position
        start += n_rows
    offset = F.get(constant(offsets, "array<bigint>"), F.col("_slice"))
    return sliced.select(*rows.columns, (F.col("_place") + offset).alias(name))


def with_adjacent_value(
    sliced: DataFrame, key: str, order: str, value: Column, name: str, step: int
) -> DataFrame:
    """Add ``value`` from the previous (``step`` -1) or next (``step`` 1) row with the same key, or null if none.

    ``sliced`` holds all or some rows of ``sort_into_slices(rows, [key, order])`` and must be unique on those
    two columns. A key may span any number of slices.
    """
    if step not in (-1, 1):
        raise ValueError("step must be -1 or 1")
    entry = F.struct(F.col(key), F.col(order), value.alias("_value"))
    boundary_rows = F.array(F.min_by(entry, "_place"), F.max_by(entry, "_place"))
    key_window = Window.partitionBy(key).orderBy(order)
    carryover = (
        sliced.groupBy("_slice")
        .agg(boundary_rows.alias("_ends"))
        .select("_slice", F.inline("_ends"))
        .select(
            key,
            "_slice",
            F.lead(F.struct("_slice", "_value"), step)
            .over(key_window)
            .alias("_outside"),
        )
        .where(F.col("_outside._slice") != F.col("_slice"))
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(order)
    local_neighbour = F.col("_inside")
    return (
        sliced.withColumn(
            "_inside", F.lead(F.struct(value.alias("_value")), step).over(slice_window)
        )
        # Safe to broadcast: there is at most one carryover row per slice.
        .join(F.broadcast(carryover), [key, "_slice"], "left")
        .withColumn(
            name,
            F.when(local_neighbour.isNull(), F.col("_outside._value")).otherwise(
                local_neighbour["_value"]
            ),
        )
        .select(*sliced.columns, name)
    )


def forward_fill(sliced: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a column of ``sort_into_slices`` output with the last non-null value, across slice boundaries."""
    last_value = F.last(column, ignorenulls=True)
    slice_ends = sliced.groupBy("_slice").agg(
        F.max_by(column, F.when(F.isnotnull(column), F.col("_place"))).alias(column)
    )
    # This window and the broadcast hold one row per slice, regardless of table size.
    earlier_slices = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carryover = F.broadcast(
        slice_ends.select("_slice", last_value.over(earlier_slices).alias("_carried"))
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = (
        one_task_per_slice(sliced)
        .withColumn(column, last_value.over(window))
        .join(carryover, "_slice")
    )
    return filled.withColumn(column, F.coalesce(column, "_carried")).select(
        *sliced.columns
    )


def weighted_medians(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Return each group's exact weighted median as ``value`` and its total ``weight``, ignoring null values.

    Weights must be positive. A median that falls between two values is their mean. A group may span many slices.
    """
    values = (
        without_nulls(rows, [value])
        .groupBy(*keys, value)
        .agg(F.sum(weight).alias(weight))
    )
    sliced = sort_into_slices(values, [*keys, value]).drop("_place")
    # In each slice, a group starts with an offset row holding its cumulative weight from earlier slices.
    subtotals = sliced.groupBy(*keys, "_slice").agg(F.sum(weight).alias(weight))
    by_group = Window.partitionBy(*keys)
    prior_weight = F.sum(weight).over(by_group.orderBy("_slice")) - F.col(weight)
    offsets = subtotals.select(
        *keys,
        "_slice",
        prior_weight.alias(weight),
        F.sum(weight).over(by_group).alias("_total"),
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(F.asc_nulls_first(value))
    ranked = one_task_per_slice(
        sliced.unionByName(offsets, allowMissingColumns=True)
    ).withColumns(
        {
            "_reached": F.sum(weight).over(slice_window),
            "_total": F.max("_total").over(slice_window),
        }
    )
    cum_weight = F.col("_reached")
    middle = without_nulls(ranked, [value]).where(
        F.col("_total").between(2 * (cum_weight - F.col(weight)), 2 * cum_weight)
    )
    return middle.groupBy(*keys).agg(
        F.avg(value).alias(value), F.max("_total").alias(weight)
    )
