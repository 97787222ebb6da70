"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node reachable within a block of edges. On average this
removes at least a constant fraction of the nodes, so a chain of any length takes a logarithmic number of
iterations, each cheaper than the last. Looking beyond direct neighbours avoids many final iterations on tiny graphs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import lookup_join
from keyloom.sources.scratch import materialize

# With Spark's default of 10,000 rows per Arrow batch, a task holds a million edges at a time.
_BATCHES_PER_BLOCK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component`` (the smallest node in it) and component ``size``.

    ``edges`` must have two columns of the same type. Edge direction and duplicates are ignored.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        a_mapped = lookup_join(edges, leaders.toDF("a", "new_a"), ["a"])
        both_mapped = lookup_join(
            a_mapped, leaders.toDF("b", "new_b"), ["b"], keys_from=edges
        )
        edges = materialize(
            _normalize_edges(both_mapped.select("new_a", "new_b").toDF("a", "b"))
        )

    roots = leader_maps.pop().toDF("node", "root")
    for leader_map in reversed(leader_maps):
        joined = lookup_join(leader_map, roots.toDF("leader", "root"), ["leader"])
        roots = joined.select("node", F.coalesce("root", "leader").alias("root"))
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["root"]).drop("root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    ranked = edges.select(
        "a", "b", hash_node("a").alias("rank_a"), hash_node("b").alias("rank_b")
    )
    return (
        _local_leader_candidates(ranked)
        .groupBy("node")
        .agg(F.min_by("offer", hash_node("offer")).alias("leader"))
    )


def _local_leader_candidates(ranked: DataFrame) -> DataFrame:
    """For each block of edges, return every ``node`` with ``offer``, the lowest-hash node in its local component."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            a, b, rank_a, rank_b = (
                column.combine_chunks()
                for column in pa.Table.from_batches(block).columns
            )
            rank_order = np.argsort(np.concatenate([rank_a, rank_b]))
            endpoints = pa.concat_arrays([a, b]).take(rank_order).dictionary_encode()
            edges = endpoints.indices.to_numpy()[np.argsort(rank_order)].reshape(2, -1)
            parent = np.arange(len(endpoints.dictionary))
            while (edges[0] != edges[1]).any():
                np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                edges = parent[edges]
            yield pa.record_batch(
                {
                    "node": endpoints.dictionary,
                    "offer": endpoints.dictionary.take(parent),
                }
            )

    node_type = ranked.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(find_candidates, f"node {node_type}, offer {node_type}")
