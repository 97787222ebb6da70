"""Point-in-interval range join on integers, with bounded work per row.

For a key with few ranges, each point is compared with all of them. For a key with many, every range is
decomposed into aligned power-of-two blocks, only the minimum value per block is kept, and each point probes
the one block of each size that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import count_by, without_nulls
from keyloom.sources.scratch import materialize

DIRECT_RANGES = 32


def least_covering(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    max_point: int,
    direct_ranges: int = DIRECT_RANGES,
) -> DataFrame:
    """Return each distinct point covered by a range of its key, with the minimum ``value`` of those ranges.

    ``points`` has the key columns and ``point``, from 0 to ``max_point``. ``ranges`` has the key columns,
    ``value``, and the inclusive bounds ``low`` and ``high``, where null means unbounded.
    """
    block_sizes = F.lit(
        [2**power for power in range(max_point.bit_length() + 1)]
    ).cast("array<bigint>")
    clipped = without_nulls(ranges, on).select(
        *on,
        "value",
        F.greatest("low", F.lit(0)).cast("bigint").alias("low"),
        F.least("high", F.lit(max_point)).cast("bigint").alias("high"),
    )
    hot_keys = materialize(
        count_by(clipped, on, "_n_ranges").where(F.col("_n_ranges") > direct_ranges)
    )
    is_direct = F.isnull("_n_ranges")
    low, high, point, size = map(F.col, ("low", "high", "point", "_size"))

    def explode_block_sizes(df: DataFrame) -> DataFrame:
        """Replicate each row per block size. Keys that are compared directly get only size 0."""
        sizes_for_key = F.when(is_direct, F.array(F.lit(0))).otherwise(block_sizes)
        return lookup_join(df, hot_keys, on).withColumn(
            "_size", F.explode(sizes_for_key)
        )

    def block_start(position: Column) -> Column:
        return F.when(is_direct, 0).otherwise(position - F.pmod(position, size))

    # Together, the first and last fully contained blocks of each size cover the whole range.
    starts = F.array_distinct(
        F.array(block_start(low + size - 1), block_start(high + 1) - size)
    )
    start = F.col("_start")
    blocks = (
        explode_block_sizes(clipped)
        .withColumn("_start", F.explode(starts))
        .where(is_direct | ((start >= low) & (start + size - 1 <= high)))
        .groupBy(
            *on,
            "_size",
            "_start",
            F.when(is_direct, low).alias("low"),
            F.when(is_direct, high).alias("high"),
        )
        .agg(F.min("value").alias("value"))
    )
    distinct_points = materialize(
        without_nulls(points, [*on, "point"]).select(*on, "point").distinct()
    )
    probes = explode_block_sizes(distinct_points).withColumn(
        "_start", block_start(point)
    )
    joined = lookup_join(
        probes, materialize(blocks), [*on, "_size", "_start"], "inner", exploded=True
    )
    return (
        joined.where(~is_direct | point.between(low, high))
        .groupBy(*on, "point")
        .agg(F.min("value").alias("value"))
    )
