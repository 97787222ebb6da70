"""Jobs that replay stored feeds through the streaming queries, for backfills or testing.

Stored rows are written to a landing directory in several batches. After each batch the query starts, processes the
available data and stops, as it would under a scheduler, so every run after the first resumes from a checkpoint.
Each job takes ``(spark, data_dir)`` and an optional new ``output`` directory, and returns its final output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import except_distinct, total, union_all
from keyloom.sales import merge, split
from keyloom.sales.model import (
    ADDRESSES,
    CUSTOMERS_FEED,
    CROSSWALK,
    CUSTOMERS,
    MONEY_TOTAL,
    PRODUCTS,
    REJECTED_CARDS,
    SALES_EXPORT,
    SALES_FEED,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    TRANSACTIONS,
)
from keyloom.session import run_concurrently
from keyloom.sources.exports import unpack_exports
from keyloom.sources.scratch import scratch_folder, scratch_scope
from keyloom.sources.tables import read_table
from keyloom.sources.warehouse import Warehouse
from keyloom.spec import TableSpec
from keyloom.streaming import ingest, monitors

DELIVERIES = 3


def stream_load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sales export files exactly once as they land, and return daily totals of the staged rows."""
    output = Warehouse.create(spark, output).root
    lines = read_table(spark, data_dir, SALES_EXPORT.packed)
    with scratch_scope():
        landing_dir = scratch_folder(spark)
        for batch_index in range(DELIVERIES):
            unpack_exports(
                lines.where(F.pmod(F.xxhash64("file_name"), DELIVERIES) == batch_index),
                landing_dir,
            )
            ingest.start_import(
                spark, SALES_EXPORT, landing_dir, output
            ).awaitTermination()
    by_date = SALES_EXPORT.staged_rows(Warehouse(spark, output)).groupBy(
        "transaction_date"
    )
    return by_date.agg(
        F.count("*").alias("n_rows"),
        total("list_price").cast(MONEY_TOTAL).alias("total_price"),
    )


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate sales messages from a feed with at-least-once delivery."""
    return _replay(
        spark, data_dir, [SALES_FEED], ingest.start_deduplication, output
    ).read(ingest.MESSAGES.name)


def stream_missing_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain missing-value counts for incoming sales, per change date and column."""
    return _replay(
        spark, data_dir, [SALES_FEED], monitors.start_missing_audit, output
    ).read(monitors.MISSING_AUDIT)


def stream_orphan_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return incoming sales with no customer record, allowing a one-day grace period for late records."""
    start = partial(
        monitors.start_orphan_watch,
        known_cards=read_table(spark, data_dir, STAGED_CUSTOMERS),
    )
    return _replay(spark, data_dir, [SALES_FEED, CUSTOMERS_FEED], start, output).read(
        monitors.ORPHAN_SALES
    )


def stream_dependency_breaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect when a product id in incoming sales first maps to a second product variant."""
    return _replay(
        spark, data_dir, [SALES_FEED], monitors.start_dependency_watch, output
    ).read(monitors.BROKEN_IDS)


def stream_normalize_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize incoming sales, then join the output tables to return the latest version of each sale.

    ``placeholder_buyer`` is true when the customer has no staged record at all, not even a rejected one.
    """
    start = partial(
        ingest.start_sales_merge, cards=read_table(spark, data_dir, STAGED_CUSTOMERS)
    )
    warehouse = _replay(spark, data_dir, [SALES_FEED], start, output)
    transactions = warehouse.read(TRANSACTIONS.name)
    variants = warehouse.read(PRODUCTS.name).join(
        warehouse.read(CROSSWALK.name), "product_id"
    )
    placeholder_ids = (
        warehouse.read(CUSTOMERS.name)
        .where(split.is_placeholder())
        .select("customer_id")
    )
    unmatched_ids = except_distinct(
        placeholder_ids, warehouse.read(REJECTED_CARDS).select("customer_id")
    )
    placeholders = unmatched_ids.withColumn("_placeholder", F.lit(True))
    sales = lookup_join(transactions, variants, ["product_id"])
    sales = lookup_join(sales, placeholders, ["customer_id"], keys_from=transactions)
    return sales.select(
        *STAGED_SALES.columns,
        "product_id_old",
        F.isnotnull("_placeholder").alias("placeholder_buyer"),
    )


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert customers and addresses from incoming updates, and return the current record for each customer."""
    warehouse = _replay(
        spark, data_dir, [CUSTOMERS_FEED], ingest.start_card_merge, output
    )
    customers = lookup_join(
        warehouse.read(CUSTOMERS.name), warehouse.read(ADDRESSES.name), ["address_id"]
    )
    versioned_customers = customers.join(
        warehouse.read(merge.CARDS.versions_table), "customer_id"
    )
    return versioned_customers.select(
        *STAGED_CUSTOMERS.columns, "address_id", "changed_at"
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[TableSpec],
    start: Callable[..., StreamingQuery],
    output: str | None,
) -> Warehouse:
    """Replay entire stored feeds in arrival order through ``start(*streams, output=...)``."""
    output = Warehouse.create(spark, output).root
    feed_dfs = [read_table(spark, data_dir, feed) for feed in feeds]
    with scratch_scope():
        landing_dirs = [scratch_folder(spark) for _ in feeds]
        streams = [
            spark.readStream.schema(feed.schema).parquet(path)
            for feed, path in zip(feeds, landing_dirs)
        ]
        for in_period in _arrival_periods(feed_dfs):
            writes = [
                partial(df.where(in_period).write.parquet, path, "append")
                for df, path in zip(feed_dfs, landing_dirs)
            ]
            run_concurrently(spark, *writes)
            start(*streams, output=output).awaitTermination()
    return Warehouse(spark, output)


def _arrival_periods(feeds: Sequence[DataFrame]) -> list[Column]:
    """Return predicates that split the ``received_at`` range into equal intervals."""
    arrivals = union_all(feed.select("received_at") for feed in feeds)
    min_time, max_time = arrivals.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    if min_time is None:
        return [F.lit(True)]
    cutoffs = [
        min_time + (max_time - min_time) * i / DELIVERIES for i in range(1, DELIVERIES)
    ]
    before = [
        F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in cutoffs
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in zip(
            [F.lit(False), *before], [*before, F.lit(True)]
        )
    ]
