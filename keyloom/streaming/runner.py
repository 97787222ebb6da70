"""Run streaming queries with exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyloom.sources.scratch import scratch_scope
from keyloom.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 25


def commit_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and commits its changes to ``warehouse``.

    The query runs every ``trigger_interval``, such as ``"1 minute"``. If that is None, it processes the available
    data and stops. The checkpoint is stored in the warehouse directory, and the next run resumes from it.

    On restart, Spark replays the last batch unless it was acknowledged. Each commit records the batch id along
    with its changes, so a batch that was already committed is detected and skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.notes["last_batch"]:
            # Force evaluation: a stateful query only updates its state store when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in warehouse.tables:
                warehouse.compact(table)
        warehouse.commit(last_batch=batch_id)

    if "last_batch" not in warehouse.notes:
        warehouse.commit(last_batch=-1)
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_progress")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
