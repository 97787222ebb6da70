"""Create a Spark session and run independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings never affect results, and no job modifies the configuration of the session it is given.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition fits, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the feed, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The JVM does not JIT-compile larger methods, which validating a very wide table could generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# These can only be set at Spark startup.
STARTUP_SETTINGS = {
    # Iterative and streaming jobs plan the same stages repeatedly, so cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream gets its own class loader and recompiles the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site per expression costs more than planning the wide audit queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scheduled jobs do not need to open a port for the web UI.
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying each recommended setting not already set by ``settings`` or the cluster.

    Omit ``master`` when running under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("keyloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so short jobs can use the capacity that long jobs leave idle.

    Returns the results in input order. An exception is raised only after all actions have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
