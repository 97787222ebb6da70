"""Approximate aggregations using mergeable sketches: scan once and shuffle sketches instead of raw values.

Sketches are merged in two stages, first into a few hundred groups of input partitions, so that no task has to
fetch a sketch from every partition of a very large table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from keyloom.functions.bits import bit_mask
from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import (
    count_by,
    group_by_including_empty,
    alias_columns,
    total,
    without_nulls,
)

_MERGE_GROUPS = 256
# 2**14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# A rank error below 0.05% in about 200 KB.
_KLL_SIZE = 8192
# Six bits per key in one 64-bit word, four keys per word: a false positive rate below 0.5%.
_FILTER_BITS_PER_KEY = 6
_FILTER_KEYS_PER_WORD = 4


def merge_group_key() -> Column:
    """Return the extra grouping key for the first of the two merge stages."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def distinct_sketch(hashed: Column) -> Column:
    """Aggregate non-null hash values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(hashed, _HLL_BITS)


def value_hash(column: str) -> Column:
    """Hash a column of any type, preserving nulls."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def tuple_hash(columns: Sequence[str]) -> Column:
    """Hash a tuple of columns. Plain ``xxhash64`` skips nulls, so (a, null) and (null, a) would collide."""
    return F.xxhash64(*[F.xxhash64(column) for column in columns])


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``n_filled``) and approximate count of distinct non-null values."""
    summaries = [
        F.struct(
            *alias_columns(
                {
                    "column_name": column,
                    "n": F.count(column),
                    "sketch": distinct_sketch(value_hash(column)),
                }
            )
        )
        for column in df.columns
    ]
    partials = (
        df.groupBy(merge_group_key())
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )
    return group_by_including_empty(partials, "column_name", df.columns).agg(
        total("n").alias("n_filled"),
        _estimate_distinct("sketch").alias("approx_distinct"),
    )


def estimate_distinct_tuples(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> list[int]:
    """Estimate the number of distinct tuples for each column set, treating null as a value."""
    hash_names = {column: f"hash{index}" for index, column in enumerate(df.columns)}
    hashed = df.select(
        *[F.xxhash64(column).alias(name) for column, name in hash_names.items()]
    )
    # Use one SQL expression: building hundreds of aggregates call by call takes longer than running them.
    sketches_sql = ", ".join(
        f"hll_sketch_agg(xxhash64({', '.join(map(hash_names.get, columns))}), {_HLL_BITS})"
        for columns in column_sets
    )
    partials = hashed.groupBy(merge_group_key()).agg(
        F.expr(f"array({sketches_sql})").alias("sketches")
    )
    by_set = partials.select(
        F.posexplode("sketches").alias("set_no", "sketch")
    ).groupBy("set_no")
    estimates = dict(by_set.agg(_estimate_distinct("sketch")).collect())
    return [estimates.get(index, 0) for index in range(len(column_sets))]


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return ``column_name``, ``key_value`` and ``approx_rows`` for each column's heavy hitters.

    Every non-null value with a relative frequency of at least ``min_support`` is reported, and none below half
    that threshold. The columns must have the same type.
    """

    def call_top_k(step: str, column: str, size: float) -> Column:
        return F.call_function(
            f"approx_top_k_{step}", F.col(column), F.lit(math.ceil(size))
        )

    # The sketch's error is at most 4 / max_tracked of the row count, or one eighth of min_support.
    max_tracked = 32 / min_support
    sketches = {
        column: call_top_k("accumulate", column, max_tracked) for column in columns
    }
    return (
        df.groupBy(merge_group_key())
        .agg(F.count("*").alias("_n"), *alias_columns(sketches))
        .unpivot("_n", list(columns), "column_name", "summary")
        .groupBy("column_name")
        .agg(
            F.sum("_n").alias("_n"),
            call_top_k("combine", "summary", max_tracked).alias("summary"),
        )
        .select(
            "*",
            F.inline(call_top_k("estimate", "summary", 2 / min_support)).alias(
                "key_value", "approx_rows"
            ),
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= 0.75 * min_support * F.col("_n"))
        )
        .drop("_n", "summary")
    )


def amount_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``n_values`` and the named approximate quantiles per group and ``measure``.

    Each quantile is an observed value. Measures must be decimals with a precision of at most 18. They are
    sketched as unscaled integers, because a round trip through floating point would lose precision.
    """
    amounts = without_nulls(
        df.unpivot(list(group_by), list(measures), "measure", "amount"), ["amount"]
    )
    amount_type = amounts.schema["amount"].dataType
    if not isinstance(amount_type, DecimalType) or amount_type.precision > 18:
        raise ValueError(
            f"amounts must be decimals of up to 18 digits, not {amount_type.simpleString()}"
        )
    scale_factor = 10**amount_type.scale
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * scale_factor).cast("bigint"), _KLL_SIZE
    )
    partials = amounts.groupBy(*group_by, "measure", merge_group_key()).agg(
        sketch.alias("_kll")
    )
    merged = partials.groupBy(*group_by, "measure").agg(
        F.kll_merge_agg_bigint("_kll", _KLL_SIZE).alias("_kll")
    )
    estimates = {
        name: (
            F.kll_sketch_get_quantile_bigint("_kll", F.lit(rank)).cast("decimal(18)")
            / scale_factor
        ).cast(amount_type)
        for name, rank in quantiles.items()
    }
    return merged.select(
        *group_by,
        "measure",
        F.kll_sketch_get_n_bigint("_kll").alias("n_values"),
        *alias_columns(estimates),
    )


def running_distinct(sketch_column: str, period_column: str) -> Column:
    """Estimate the cumulative distinct count up to and including each period.

    The window is unpartitioned and runs in a single task, so use it only on tables with one row per calendar period.
    """
    cumulative_window = Window.orderBy(period_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column).over(cumulative_window))


def build_key_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over an integer column, using two bytes of filter per key.

    The filter is a table of 64-bit words rather than a single value, so it can scale beyond one machine's memory.
    """
    keys = without_nulls(df, [column])
    n_words = keys.count() // _FILTER_KEYS_PER_WORD + 1
    by_word = keys.groupBy(_filter_word(column, n_words).alias("word"))
    return by_word.agg(
        F.bit_or(_filter_bits(column)).alias("bits", metadata={"n_words": n_words})
    )


def absent_from_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the non-null values that are definitely not in the Bloom filter, with their ``n_rows``.

    False positives hide a few absent values. Bits are tested before grouping, so if the filter can be
    broadcast, only the absent values are shuffled.
    """
    n_words = bloom_filter.schema["bits"].metadata["n_words"]
    probe_columns = {
        "word": _filter_word(column, n_words),
        "wanted": _filter_bits(column),
    }
    probed = lookup_join(
        without_nulls(df, [column]).select(column, *alias_columns(probe_columns)),
        bloom_filter,
        ["word"],
    )
    return count_by(probed.where("NOT (bits & wanted <=> wanted)"), [column])


def _estimate_distinct(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def _filter_word(column: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(n_words))


def _filter_bits(column: str) -> Column:
    key_hash = F.xxhash64(F.lit("bits"), F.col(column).cast("bigint"))
    masks = [
        bit_mask(F.shiftright(key_hash, 6 * index))
        for index in range(_FILTER_BITS_PER_KEY)
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
