"""Cluster similar texts from hash buckets without materializing all pairs in each bucket.

The resulting groups match those from comparing every pair within each bucket. They are computed in two passes:

1. Compare each bucket member with a single pivot. This takes linear time and merges large sets of near-duplicates.
2. For buckets that still span several groups, compare members outside the largest group with all other members,
   using a tiled join to spread the work across tasks. Each pair is evaluated only in its first shared bucket, and
   its texts are fetched only if its sketches are close. When many members are outside the largest group (e.g. they
   only share a passage), pairs that provably cannot match are pruned before the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyloom.llm.batches import stored
from keyloom.operators.graph import connected_components
from keyloom.operators.joins import lookup_join, salt_buckets_per_key
from keyloom.operators.pairs import tiled_join
from keyloom.operators.relational import alias_columns

TILE_ROWS = 256
# With fewer rows outside a bucket's largest group, comparing sketches is cheaper than reading texts for pruning.
CROWD_ROWS = 1024
BLOCK_LINKS = 1_000_000


@dataclass(frozen=True)
class LinkRule:
    """Link two nodes if they share one of their ``n_buckets`` ``buckets`` and pass the sketch and text checks.

    ``find_aloof`` is an optional pruning step that takes the ``node``, ``group`` and ``text`` of large buckets'
    members. It returns a set of nodes in which no cross-group pair is similar, with ``hopeless`` flagging those
    that are not similar to any input node in another group.
    """

    n_buckets: int
    buckets: Column
    sketches_close: Callable[[Column, Column], Column]
    texts_similar: Callable[[Column, Column], Column]
    find_aloof: Callable[[DataFrame], DataFrame] | None = None


def group_similar(
    nodes: DataFrame, fetch_texts: Callable[[DataFrame], DataFrame], rule: LinkRule
) -> DataFrame:
    """Return the linked rows of ``nodes`` with ``group``, the minimum node ID in their connected component.

    ``nodes`` must be materialized and contain a unique bigint ``node``, its ``sketch``, and the columns used to
    compute its buckets. ``fetch_texts`` maps a subset of these rows to ``node`` and ``text``.
    """
    members = stored(_shared_bucket_members(nodes, rule.buckets))
    candidates = stored(_filter_nodes(nodes, members))

    def get_node_texts(subset: DataFrame) -> DataFrame:
        return fetch_texts(
            stored(_filter_nodes(candidates, subset).drop("buckets", "sketch"))
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        texts = stored(
            get_node_texts(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        )
        with_text_b = lookup_join(pairs, texts.toDF("b", "text_b"), ["b"], "inner")
        with_texts = lookup_join(
            with_text_b,
            texts.toDF("a", "text_a"),
            ["a"],
            "inner",
            keys_from=pairs,
            exploded=True,
        )
        return with_texts.where(
            rule.texts_similar(F.col("text_a"), F.col("text_b"))
        ).select("a", "b")

    groups = union_find(
        verify_pairs(stored(_pivot_candidate_pairs(members, candidates, rule)))
    )
    unresolved = stored(
        _mixed_bucket_members(members, groups, candidates, rule).withColumn(
            "aloof", F.lit(False)
        )
    )
    large_bucket_nodes = unresolved.where("crowded").select("node", "group")
    if rule.find_aloof and not large_bucket_nodes.isEmpty():
        prunable = rule.find_aloof(
            get_node_texts(large_bucket_nodes).join(
                large_bucket_nodes.distinct(), "node"
            )
        ).withColumn("crowded", F.lit(True))
        flagged = unresolved.join(prunable, ["node", "crowded"], "left").withColumn(
            "aloof", F.isnotnull("hopeless")
        )
        unresolved = stored(flagged.where("hopeless IS NOT TRUE"))
    cross_group_pairs = stored(_cross_group_candidate_pairs(unresolved, rule))
    if not cross_group_pairs.isEmpty():
        groups = union_find(groups.union(verify_pairs(cross_group_pairs)))
    return candidates.drop("buckets", "sketch").join(groups, "node")


def union_find(edges: DataFrame, edges_per_block: int = BLOCK_LINKS) -> DataFrame:
    """Return each edge endpoint as ``node`` with ``group``, the minimum node ID in its connected component.

    Each task runs union-find on about ``edges_per_block`` edges; the per-block forests are then merged.
    """
    edges = stored(edges.toDF("a", "b"))
    n_blocks = max(math.ceil(edges.count() / edges_per_block), 1)
    forests = edges.repartition(n_blocks).mapInArrow(
        _union_find_block, "node bigint, group bigint"
    )
    if n_blocks > 1:
        forests = connected_components(forests).select(
            "node", F.col("component").alias("group")
        )
    return stored(forests)


def salted_window(
    df: DataFrame, key: str, *extra_keys: str
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` and a window partitioned by the keys, salting hot values of the bigint ``key``.

    Rows with a hot key are flagged as ``split`` and distributed by a ``salt`` derived from ``node``.
    """
    n_salts = salt_buckets_per_key(df, F.col(key))
    if n_salts is None:
        return df.withColumn("split", F.lit(False)), Window.partitionBy(
            key, *extra_keys
        )
    salted = df.withColumns(
        {"split": n_salts > 1, "salt": F.pmod(F.xxhash64("node", key), n_salts)}
    )
    return salted, Window.partitionBy(key, *extra_keys, "salt")


def _filter_nodes(nodes: DataFrame, subset: DataFrame) -> DataFrame:
    return nodes.join(
        subset.select("node").distinct().hint("shuffle_hash"), "node", "semi"
    )


def _shared_bucket_members(nodes: DataFrame, buckets: Column) -> DataFrame:
    """Return the members of non-singleton buckets. Hot buckets are ``split``, with one ``pivot`` per salt."""
    members, window = salted_window(
        nodes.select("node", F.explode(buckets).alias("bucket")), "bucket"
    )
    with_pivots = members.withColumns(
        {"pivot": F.min("node").over(window), "n": F.count("*").over(window)}
    )
    return with_pivots.where("n > 1 OR split").select(
        "node", "bucket", "pivot", "split"
    )


def _pivot_candidate_pairs(
    members: DataFrame, candidates: DataFrame, rule: LinkRule
) -> DataFrame:
    """Pair each pivot ``a`` with the members ``b`` of its bucket that pass the sketch check."""
    sketches = candidates.select("node", "sketch")
    pairs = members.where("node != pivot").select(
        F.col("pivot").alias("a"), F.col("node").alias("b")
    )
    with_sketch_b = pairs.distinct().join(sketches.toDF("b", "sketch_b"), "b")
    with_sketches = lookup_join(
        with_sketch_b, sketches.toDF("a", "sketch_a"), ["a"], "inner", keys_from=pairs
    )
    return with_sketches.where(
        rule.sketches_close(F.col("sketch_a"), F.col("sketch_b"))
    ).select("a", "b")


def _mixed_bucket_members(
    members: DataFrame, groups: DataFrame, candidates: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return the members of buckets that span several groups, flagging those in the largest group as ``inside``."""
    # The pivot of an unsplit bucket has already been compared with every other member.
    pending = members.where("node != pivot OR split")
    labeled = pending.join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("group", "node").alias("group")
    )
    largest = F.max(F.struct("count", "group"))["group"]
    n_outside = F.sum("count") - F.max("count")
    sizes = labeled.groupBy("bucket", "group").count()
    mixed = (
        sizes.groupBy("bucket")
        .agg(largest.alias("largest"), n_outside.alias("n_outside"))
        .where("n_outside > 0")
    )
    flags = {
        "inside": F.col("group") == F.col("largest"),
        "crowded": F.col("n_outside") > CROWD_ROWS,
    }
    return (
        lookup_join(labeled, mixed, ["bucket"], "inner", keys_from=pending)
        .join(candidates, "node")
        .select(
            "bucket",
            "node",
            "group",
            "sketch",
            rule.buckets.alias("buckets"),
            *alias_columns(flags),
        )
    )


def _cross_group_candidate_pairs(unresolved: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the unique pairs ``a``, ``b`` that share a bucket, are not yet connected and pass the sketch check."""
    member = F.struct("node", "group", "inside", "buckets", "sketch")
    a = F.col("a")
    b = F.col("b")
    # Prunable (``aloof``) nodes outside the largest group use a separate ``lane`` key to join only non-prunable nodes.
    lanes = F.sequence(F.lit(0), (F.col("crowded") & ~F.col("aloof")).cast("int"))
    all_members = unresolved.select(
        "bucket", F.explode(lanes).alias("lane"), member.alias("a")
    )
    outside_largest = unresolved.where("NOT inside").select(
        "bucket", F.expr("int(aloof) AS lane"), member.alias("b")
    )
    pairs = tiled_join(all_members, outside_largest, ["bucket", "lane"], TILE_ROWS)
    first_shared = F.coalesce(
        *[
            F.when(a.buckets[i] == b.buckets[i], a.buckets[i])
            for i in range(rule.n_buckets)
        ]
    )
    should_compare = (a.inside | (a.group < b.group)) & (
        first_shared == F.col("bucket")
    )
    return pairs.where(should_compare & rule.sketches_close(a.sketch, b.sketch)).select(
        a.node.alias("a"), b.node.alias("b")
    )


def _union_find_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: repeatedly attach each root to its smallest adjacent root and compress paths."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "group": nodes[parent]})
