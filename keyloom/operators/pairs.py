"""Many-to-many joins whose cost is proportional to the output size and balanced across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import (
    count_by,
    alias_columns,
    stack_labelled,
    with_salt,
    without_nulls,
)
from keyloom.session import shuffle_partitions
from keyloom.sources.scratch import materialize

TILE_ROWS = 1000


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames in which a key may have many rows on both sides.

    The cross product for such a key is split into tiles of about ``tile_rows`` by ``tile_rows`` rows, which
    are distributed across tasks. Both inputs are read twice, so they should be cheap to compute.
    """
    labelled_keys = stack_labelled(
        {"left": left.select(*on), "right": right.select(*on)}, "_side"
    )
    n_buckets = {
        f"_{side}_bands": F.ceil(F.count_if(F.col("_side") == side) / tile_rows)
        for side in ("left", "right")
    }
    hot_keys = materialize(
        labelled_keys.groupBy(*on)
        .agg(*alias_columns(n_buckets))
        .where(F.greatest(*n_buckets) > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, list(on))

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_salts, n_replicas = (
            F.greatest(f"_{side}_bands", F.lit(1)) for side in (this_side, other_side)
        )
        return (
            lookup_join(with_salt(df, "_draw"), hot_keys, on, keys_from=df)
            .withColumn(f"_{this_side}_band", F.pmod("_draw", n_salts))
            .withColumn(
                f"_{other_side}_band", F.explode(F.sequence(F.lit(0), n_replicas - 1))
            )
            .drop("_draw", *n_buckets)
            # Use a fixed partition count, because AQE sizes tasks by their input rather than their output.
            .repartition(
                shuffle_partitions(df.sparkSession), *on, "_left_band", "_right_band"
            )
        )

    join_keys = [*on, "_left_band", "_right_band"]
    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), join_keys
    )
    return joined.drop("_left_band", "_right_band")


def join_conflict_pairs(
    df: DataFrame, keys: Sequence[str], value_column: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ordered pairs of rows that match on ``keys`` but differ in ``value_column``, as ``l_*`` and ``r_*``.

    Rows with a null in these columns are excluded. Rows with their group's most frequent value are never
    compared with each other, so at least half of all comparisons yield a pair. The output can still be very
    large; ``check_dependency`` reports the same conflicts with one row per group.
    """
    non_null = without_nulls(df, [*keys, value_column])
    groups = (
        count_by(non_null, [*keys, value_column], "_n")
        .groupBy(*keys)
        .agg(
            F.max_by(value_column, "_n").alias("_usual"),
            F.count("*").alias("_n_values"),
        )
    )
    conflict_groups = materialize(
        groups.where(F.col("_n_values") > 1).drop("_n_values")
    )
    is_minority = F.col(value_column) != F.col("_usual")
    conflict_rows = materialize(
        lookup_join(non_null, conflict_groups, keys, "inner").select(
            *keys,
            # Distinguish duplicate rows so that they can be salted into different tiles.
            F.monotonically_increasing_id().alias("_serial"),
            F.struct(*df.columns).alias("_row"),
            is_minority.alias("_unusual"),
        )
    )
    minority_rows = (
        conflict_rows.where("_unusual")
        .drop("_unusual")
        .toDF(*keys, "_other_serial", "_other")
    )
    row, other = F.col("_row"), F.col("_other")
    joined = tiled_join(minority_rows, conflict_rows, keys, tile_rows).where(
        row[value_column] != other[value_column]
    )

    def pair(left: Column, right: Column) -> Column:
        return F.struct(left.alias("l"), right.alias("r"))

    # The join already produces both orderings when both rows have a minority value.
    pairs = F.when(F.col("_unusual"), F.array(pair(other, row))).otherwise(
        F.array(pair(other, row), pair(row, other))
    )
    columns = {
        f"{side}_{column}": F.col(side)[column]
        for side in ("l", "r")
        for column in df.columns
    }
    return joined.select(F.inline(pairs)).select(*alias_columns(columns))
