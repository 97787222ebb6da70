"""Detect gaps in a column of sequential ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.bits import WORD_BITS, set_bit_positions, bit_mask
from keyloom.operators.ordering import (
    one_task_per_slice,
    sort_into_slices,
    with_adjacent_value,
)
from keyloom.operators.relational import without_nulls


def find_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return each range of integers missing between two values: ``first_missing``, ``last_missing``, ``n_missing``.

    Ids are packed into 64-bit bitmaps before the shuffle, so only the bitmaps are sorted.
    ``n_missing`` is null if the gap length overflows a bigint.
    """
    id_value = F.col(column).cast("bigint")
    bits = F.col("bits")
    bitmaps = (
        without_nulls(df, [column])
        .groupBy(id_value.bitwiseAND(-WORD_BITS).alias("base"))
        .agg(F.bit_or(bit_mask(id_value)).alias("bits"))
    )

    def unpack_ids_except(mask: Column) -> Column:
        return F.transform(
            set_bit_positions(bits.bitwiseAND(F.bitwise_not(mask))),
            lambda pos: F.col("base") + pos,
        )

    sliced = sort_into_slices(
        bitmaps.withColumn("series", F.lit(0)), ["series", "base"]
    )
    run_starts = unpack_ids_except(F.shiftleft(bits, 1))
    run_ends = unpack_ids_except(F.shiftrightunsigned(bits, 1))
    with_next = with_adjacent_value(
        one_task_per_slice(sliced), "series", "base", run_starts[0], "in_next_word", 1
    )
    runs = with_next.withColumn("starts", run_starts).select(
        "*", F.posexplode(run_ends).alias("run", "end")
    )
    last_missing = F.coalesce(F.get("starts", F.col("run") + 1), "in_next_word") - 1
    return runs.where(last_missing > F.col("end")).select(
        (F.col("end") + 1).alias("first_missing"),
        last_missing.alias("last_missing"),
        F.try_subtract(last_missing, "end").alias("n_missing"),
    )
