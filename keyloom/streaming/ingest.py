"""Streaming ingestion of sales and customer records into warehouse tables.

Each function takes streaming DataFrames from any replayable source, an output directory, and the trigger
interval ``every`` (see ``keyloom.streaming.runner.commit_each_batch``).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators.relational import literal_rows
from keyloom.sales import merge
from keyloom.sales.model import (
    ADDRESSES,
    CROSSWALK,
    CUSTOMERS,
    PRODUCTS,
    SALES_FEED,
    STAGED_SALES,
    UNKNOWN_ADDRESS,
)
from keyloom.sources.exports import Export, read_lines
from keyloom.sources.warehouse import Warehouse
from keyloom.spec import TableSpec
from keyloom.streaming.runner import commit_each_batch

MESSAGES = TableSpec("messages", SALES_FEED.pick("changed_at", *STAGED_SALES.columns))


def start_import(
    spark: SparkSession,
    export: Export,
    folder: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest export files exactly once as they land in ``folder``, quarantining malformed lines."""
    warehouse = Warehouse(spark, output)
    export.create_tables(warehouse, exist_ok=True)
    lines = read_lines(spark.readStream, folder, export.line_end)
    return commit_each_batch(
        lines, warehouse, partial(export.import_lines, warehouse), every
    )


def start_deduplication(
    sales: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate sales messages and append them to the ``messages`` table.

    Duplicates can arrive arbitrarily late, so there is no watermark and state grows with each distinct message.
    """
    warehouse = Warehouse(sales.sparkSession, output)
    warehouse.create_table(MESSAGES.name, MESSAGES.schema, exist_ok=True)
    # Partial aggregation collapses duplicates before the shuffle; dropDuplicates would send them all to one task.
    # The timestamp is fixed per micro-batch, even on replay, so it shows whether an earlier batch had the message.
    by_message = sales.withColumn("batch", F.current_timestamp()).groupBy(
        *MESSAGES.columns
    )
    new_messages = by_message.agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    ).where("is_new")
    return commit_each_batch(
        new_messages,
        warehouse,
        partial(warehouse.append, MESSAGES.name),
        every,
        "update",
    )


def start_sales_merge(
    sales: DataFrame, cards: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid version of each sale, registering new product variants as they appear.

    ``cards`` is a static table of staged customer records. On a customer's first sale, their record is inserted
    from it, falling back to a placeholder.
    """
    warehouse = Warehouse(sales.sparkSession, output)
    merge.SALES.create_tables(warehouse)
    for spec in (CROSSWALK, PRODUCTS, CUSTOMERS):
        warehouse.create_table(spec.name, spec.schema, exist_ok=True)
    if ADDRESSES.name not in warehouse.tables:
        warehouse.write(
            {
                ADDRESSES.name: literal_rows(
                    warehouse.spark, [UNKNOWN_ADDRESS], ADDRESSES.schema
                )
            }
        )
    store_buyers = partial(merge.add_buyers, cards=cards)
    return commit_each_batch(
        sales,
        warehouse,
        partial(merge.merge_sales, warehouse, store_buyers=store_buyers),
        every,
    )


def start_card_merge(
    cards: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert ``customers`` and ``addresses`` from customer updates that may arrive out of order."""
    warehouse = Warehouse(cards.sparkSession, output)
    merge.CARDS.create_tables(warehouse)
    warehouse.create_table(ADDRESSES.name, ADDRESSES.schema, exist_ok=True)
    return commit_each_batch(
        cards, warehouse, partial(merge.merge_cards, warehouse), every
    )
