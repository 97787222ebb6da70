"""Skew-resistant joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.relational import count_by, with_salt, without_nulls
from keyloom.operators.sizing import is_small
from keyloom.session import shuffle_partitions

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
_PROBE_FRACTION = 0.01
_PROBE_SEED = 0
_MIN_SIGHTINGS = 5
# A key is hot if its row count exceeds the average rows per task divided by this value.
_KEYS_PER_TASK = 4
# Salt buckets are hash-partitioned across tasks, which balances only if each task gets many.
_PIECES_PER_TASK = 32


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with one or a few rows per key.

    The result has the columns of ``df``, then the non-key columns of ``table``. ``how`` is ``left``,
    ``inner``, ``semi`` or ``anti``. With ``null_safe``, null keys match each other.

    A table within the session's broadcast threshold is broadcast. Otherwise, unless ``df`` is within it, the
    join keys of ``df`` are sampled eagerly and hot keys are salted, replicating their lookup rows per bucket.
    If ``df`` is expensive to compute, pass the stored table its keys come from as ``keys_from`` to sample
    that instead. Set ``exploded`` if ``df`` comes from a generator such as ``explode``: Spark's size estimate
    ignores the fan-out, so such input is never treated as small.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = list(on)
    sample_source = df if keys_from is None else keys_from
    if is_small(table):
        table = F.broadcast(table)
    elif exploded or not is_small(sample_source):
        n_buckets = salt_buckets_per_key(sample_source, _key_hash(df, table, on))
        if n_buckets is not None:
            df = with_salt(df, "_salt").withColumn("_salt", F.pmod("_salt", n_buckets))
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
            )
            join_keys.append("_salt")
        if exploded:
            table = table.hint("merge")
    aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        "_salt", *aliases.values()
    )


def salt_buckets_per_key(df: DataFrame, key: Column) -> Column | None:
    """Return the number of salt buckets for each value of the bigint ``key``, or None if no value is hot."""
    n_tasks = shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(key.alias("key"))
        .sample(fraction=_PROBE_FRACTION, seed=_PROBE_SEED)
        .rollup("key")
        .count()
    )
    # At most this many keys can be hot. The extra row is the rollup total.
    top_counts = dict(
        key_counts.orderBy(F.desc("count")).take(_KEYS_PER_TASK * n_tasks + 1)
    )
    rows_per_task = top_counts.pop(None, 0) / n_tasks
    # Rounding bucket counts up to powers of two leaves only a few key sets, each tested with one hash lookup.
    tiers = defaultdict(list)
    for value, count in top_counts.items():
        if count > max(rows_per_task / _KEYS_PER_TASK, _MIN_SIGHTINGS):
            tiers[
                2
                ** math.ceil(
                    math.log2(min(count, _PIECES_PER_TASK * count / rows_per_task))
                )
            ].append(value)
    if not tiers:
        return None
    return F.coalesce(
        *[F.when(key.isin(values), n_buckets) for n_buckets, values in tiers.items()],
        F.lit(1),
    )


def rows_matching(
    stored: DataFrame, delivery: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows whose key occurs in ``delivery``, using a null-safe semi join."""
    keys = delivery.select(*on)
    return lookup_join(
        stored, keys if is_small(keys) else keys.distinct(), on, "semi", null_safe=True
    )


def prefilter_for_lookup(
    stored: DataFrame, delivery: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` to the keys in ``delivery`` before a lookup. A small table is returned unfiltered.

    Spark cannot broadcast the preserved side of an outer or anti join, so joining a small batch to a large
    table would shuffle the table. Prefiltering the table requires only a scan.
    """
    return stored if is_small(stored) else rows_matching(stored, delivery, on)


def update_from_join(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Update columns of ``target`` from the matching row of ``source``; unmatched rows keep their values.

    ``assignments`` maps target columns to source columns. A null in a matching source row is assigned like
    any other value. Duplicate source keys that could match raise ``ValueError``, as they would fan out the join.
    """
    unknown_columns = set(assignments) - set(target.columns)
    if unknown_columns:
        raise ValueError(f"no such columns: {sorted(unknown_columns)}")
    if not null_safe:
        source = without_nulls(source, on)
    duplicate_key = count_by(source, on, "_n").where("_n > 1").drop("_n").first()
    if duplicate_key is not None:
        raise ValueError(
            f"the source has several rows for the key {duplicate_key.asDict()}"
        )
    values = F.struct(
        *[
            F.col(source_column).alias(column)
            for column, source_column in assignments.items()
        ]
    )
    joined = lookup_join(
        target, source.select(*on, values.alias("_new")), on, null_safe=null_safe
    )
    new_row = F.col("_new")
    updates = {
        column: F.when(new_row.isNull(), F.col(column)).otherwise(new_row[column])
        for column in assignments
    }
    return joined.withColumns(updates).drop("_new")


def _key_hash(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to their common types, so equal keys hash the same on both sides."""
    common_schema = df.select(*keys).union(table.select(*keys)).schema
    return F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )
