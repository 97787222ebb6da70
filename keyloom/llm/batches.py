"""Helpers for running NumPy kernels on size-bounded chunks of text and materializing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import salt_buckets_per_key
from keyloom.operators.sizing import estimated_bytes
from keyloom.sources.scratch import materialize, scratch_folder, scratch_scope

# Kernels allocate dozens of bytes of temporary arrays per byte of text; this size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 18
# Per-row overhead added to the text size, which bounds the number of rows in a chunk.
_ROW_BYTES = 256
# Tables under the per-core threshold are scanned by few tasks; the per-task minimum justifies task startup cost.
_SMALL_BYTES_PER_CORE = 4 << 20
_MIN_TASK_BYTES = 64 << 10

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_for_udfs(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` for expensive UDFs by repartitioning a small table with too few files across the cores.

    Unless the session already sets a byte limit, this also caps its Arrow batches at 8 MB, not just 10,000 rows.
    """
    spark = rows.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(rows)
    n_tasks = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    needs_repartition = n_bytes < n_cores * _SMALL_BYTES_PER_CORE and n_tasks > max(
        len(rows.inputFiles()), 1
    )
    return rows.repartition(n_tasks) if needs_repartition else rows


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, then apply ``prepare_for_udfs``."""
    return prepare_for_udfs(docs.select("doc_id", "text"))


def repartition_into_blocks(
    rows: DataFrame, n_blocks: int, ids: Sequence[str], *content_cols: str
) -> DataFrame:
    """Add a ``block`` column, the hash of ``ids`` and ``content_cols`` modulo ``n_blocks``, and repartition by it.

    If an id is a hot key (null, for example), materialize and hash unique row ids instead to spread even duplicates.
    """
    row_hash = F.xxhash64(*ids, *content_cols)
    if n_blocks > 1 and salt_buckets_per_key(rows, F.xxhash64(*ids)) is not None:
        rows = stored(rows.withColumn("block", F.monotonically_increasing_id()))
        row_hash = F.xxhash64("block")
    return rows.withColumn(
        "block", F.pmod(row_hash, F.lit(n_blocks)).cast("int")
    ).repartitionById(n_blocks, "block")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide a batch into chunks of about ``chunk_bytes`` bytes without splitting any text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_bytes)) + 1
    )
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)]))


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert ``texts`` to the contiguous string array that kernels expect, replacing nulls with empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return combined.cast(pa.string()).fill_null("")


def make_text_udf(
    kernel: Callable[..., pa.Array | Mapping[str, pa.Array | np.ndarray]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF from a kernel that maps texts (converted by ``plain``) to an array or to struct fields."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        release_memory()
        texts = [plain(column) for column in columns]
        results = (
            kernel(*[column[chunk] for column in texts])
            for chunk in chunk_slices(texts[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [
                (
                    pa.record_batch(result).to_struct_array()
                    if isinstance(result, Mapping)
                    else result
                )
                for result in results
            ]
        )

    return F.arrow_udf(apply_kernel, return_type)


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``, releasing unused memory before each batch and after the last."""

    def iter_with_memory_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            yield batch

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(iter_with_memory_release(batches))
        release_memory()

    return rows.mapInArrow(apply_kernel, schema)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up the upstream shuffle files, which may be as large as the corpus."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str, *partition_cols: str
) -> DataFrame:
    """Append ``dfs`` to one zstd-compressed Parquet table partitioned by ``partition_cols``, and read it back.

    Each DataFrame's shuffle files are cleaned up before the next one is computed.
    """
    path = scratch_folder(spark)
    for df in dfs:
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(
                path,
                mode="append",
                partitionBy=list(partition_cols),
                compression="zstd",
            )
    return spark.read.schema(schema).parquet(path)


def materialize_result(compute: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, compute(*args))


def release_memory() -> None:
    """Release unused memory. Workers are reused, so the Arrow and NumPy allocators would each stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
