"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet: that survives the loss of any executor, lets later steps read single columns,
and tells Spark their true size when it chooses a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return sc.getCheckpointDir()


def unused_path(spark: SparkSession) -> str:
    """Return a unique default output path under the checkpoint directory."""
    return f"{shared_folder(spark)}/keyloom-output-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    _scope.get([]).append(temp_dir)
    return temp_dir.path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a ``scratch_folder`` and read it back, computing it once and truncating its lineage.

    Pass ``spark`` to move a micro-batch out of its streaming session, where adaptive query execution may be disabled.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch data created inside the block on exit."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
