"""An exact edit-distance join with a bounded number of comparisons per string, regardless of block size.

Based on the pigeonhole argument of Pass-Join (Li, Deng, Wang and Feng, VLDB 2012): if a string is split into
k + 1 segments, any string within k edits contains one of them unchanged, near the same position. Strings are
therefore indexed into buckets by segment, and only strings that share a bucket are compared.

A segment can be common, such as a popular first name. Two matching strings are still within k edits after
their shared segment is removed, so oversized buckets are split recursively in the same way. The initial
bucket is the block itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.bits import character_bitmask, count_bits_not_in
from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import (
    constant,
    count_by,
    distinct_rows,
    alias_columns,
    union_all,
    without_nulls,
)
from keyloom.session import shuffle_partitions
from keyloom.sources.scratch import materialize

# Up to this size, filtering a bucket by bitmask is cheaper than shuffling the segments of another split.
BUCKET_TEXTS = 256


def find_fuzzy_matches(
    left: DataFrame,
    right: DataFrame,
    blocking_key: Sequence[str],
    column: str,
    max_edits: int,
    max_bucket_size: int = BUCKET_TEXTS,
) -> DataFrame:
    """Match each distinct string in ``left`` to strings in ``right`` in the same block and within ``max_edits``.

    Returns the ``blocking_key`` columns, ``column``, ``match`` and ``distance``, excluding exact matches. An edit
    inserts, deletes or substitutes one code point. Buckets larger than ``max_bucket_size`` are split further.
    """
    length_diffs = range(-max_edits, max_edits + 1)
    probes = _texts(left, blocking_key, column)
    indexed = _texts(right, blocking_key, column)
    matches = _search_matches(
        probes, indexed, blocking_key, length_diffs, max_edits, max_bucket_size
    )
    return matches.withColumnRenamed("_text", column).distinct()


def find_fuzzy_duplicates(
    df: DataFrame,
    blocking_key: Sequence[str],
    column: str,
    max_edits: int,
    max_bucket_size: int = BUCKET_TEXTS,
) -> DataFrame:
    """Self-join as in ``find_fuzzy_matches``, returning each pair once with ``column`` sorting before ``match``."""
    strings = _texts(df, blocking_key, column)
    # Only the longer string of a pair needs to probe for the other.
    matches = _search_matches(
        strings, strings, blocking_key, range(max_edits + 1), max_edits, max_bucket_size
    )
    ordered_pair = [
        F.least("_text", "match").alias(column),
        F.greatest("_text", "match").alias("match"),
    ]
    return matches.select(*blocking_key, *ordered_pair, "distance").distinct()


def _texts(df: DataFrame, blocking_key: Sequence[str], column: str) -> DataFrame:
    strings = distinct_rows(
        without_nulls(df, [column, *blocking_key]), [column, *blocking_key]
    ).withColumnRenamed(column, "_text")
    repartitioned = strings.repartition(shuffle_partitions(df.sparkSession))
    return materialize(repartitioned.withColumn("_letters", character_bitmask("_text")))


def _search_matches(
    probes: DataFrame,
    indexed: DataFrame,
    blocking_key: Sequence[str],
    length_diffs: range,
    max_edits: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return matches, possibly duplicated. Each probe looks up indexed strings ``_gap`` code points shorter."""
    initial_bucket = {"_bucket": F.xxhash64(*blocking_key), "_rest": F.col("_text")}
    probes = probes.withColumns(initial_bucket)
    indexed = indexed.withColumns({**initial_bucket, "_gap": F.lit(0)})
    matches = []
    while not (
        oversized := _find_oversized_buckets(indexed, max_edits, max_bucket_size)
    ).isEmpty():
        matches.append(
            _compare_candidates(
                probes,
                lookup_join(indexed, oversized, ["_bucket"], "anti"),
                blocking_key,
                max_edits,
            )
        )
        probes = lookup_join(probes, oversized, ["_bucket"], "semi", exploded=True)
        if "_gap" in probes.columns:
            probes = materialize(probes.distinct())
        else:
            probes = probes.withColumn("_gap", F.explode(F.lit(list(length_diffs))))
        probes = _split_buckets(probes, max_edits, shifted=True)
        indexed = materialize(
            _split_buckets(
                lookup_join(indexed, oversized, ["_bucket"], "semi"),
                max_edits,
                shifted=False,
            )
        )
    return union_all(
        [*matches, _compare_candidates(probes, indexed, blocking_key, max_edits)]
    )


def _find_oversized_buckets(
    indexed: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    # Remainders no longer than max_edits all match each other, so splitting them would not prune any candidates.
    bucket_sizes = count_by(indexed.where(F.length("_rest") > max_edits), ["_bucket"])
    return materialize(bucket_sizes.where(F.col("n_rows") > max_bucket_size))


def _split_buckets(df: DataFrame, max_edits: int, *, shifted: bool) -> DataFrame:
    """Assign each row to one sub-bucket per segment and, if ``shifted``, per possible segment offset."""
    n_segments = max_edits + 1
    # The first unedited segment is preceded by no more edits than segments; the remaining edits come after it.
    splits_by_length_diff = [
        [
            {"_piece": segment, "_shift": shift}
            for segment in range(n_segments)
            for shift in (range(-segment, segment + 1) if shifted else [0])
            if abs(length_diff - shift) <= max_edits - segment
        ]
        for length_diff in range(-max_edits, max_edits + 1)
    ]
    splits = F.get(
        constant(
            splits_by_length_diff, "array<array<struct<_piece: int, _shift: int>>>"
        ),
        F.col("_gap") + max_edits,
    )

    remainder = F.col("_rest")
    segment = F.col("_piece")
    length = F.col("_filed_length")
    start = (segment * length / n_segments).cast("int") + F.col("_shift")
    end = ((segment + 1) * length / n_segments).cast("int") + F.col("_shift")
    sub_bucket = {
        "_bucket": F.xxhash64(
            "_bucket", length, segment, F.substr(remainder, start + 1, end - start)
        ),
        "_rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
    }
    return (
        df.withColumn("_filed_length", F.length(remainder) - F.col("_gap"))
        .select("*", F.inline(splits))
        .where((length >= 0) & (start >= 0) & (end <= length + F.col("_gap")))
        .withColumns(sub_bucket)
        .select(*df.columns)
    )


def _compare_candidates(
    probes: DataFrame, indexed: DataFrame, blocking_key: Sequence[str], max_edits: int
) -> DataFrame:
    match_columns = {
        "match": F.col("_text"),
        "_match_letters": F.col("_letters"),
        "_match_block": F.struct(*blocking_key),
    }
    probes = probes.select("_bucket", "_text", "_letters", *blocking_key)
    indexed = indexed.select("_bucket", *alias_columns(match_columns))
    candidates = lookup_join(probes, indexed, ["_bucket"], "inner", exploded=True)
    # Each character found in only one of the strings requires an edit, which prunes most pairs cheaply.
    probe_mask = F.col("_letters")
    match_mask = F.col("_match_letters")
    passes_prefilter = (
        F.greatest(
            count_bits_not_in(probe_mask, match_mask),
            count_bits_not_in(match_mask, probe_mask),
        )
        <= max_edits
    )
    # A hash collision could put strings from different blocks in the same bucket.
    is_eligible = (F.col("_text") != F.col("match")) & (
        F.struct(*blocking_key) == F.col("_match_block")
    )
    distance = F.when(
        passes_prefilter & is_eligible, F.levenshtein("_text", "match", max_edits)
    )
    return candidates.select(
        *blocking_key, "_text", "match", distance.alias("distance")
    ).where(F.col("distance") > 0)
