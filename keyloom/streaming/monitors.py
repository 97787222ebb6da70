"""Streaming data quality checks on incoming sales.

No watermarks are used: late rows always count, so results do not depend on batch boundaries. State is
limited to one entry per day, product variant or customer, never a list of rows per key.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.faults import is_missing
from keyloom.operators.joins import lookup_join, prefilter_for_lookup, rows_matching
from keyloom.operators.relational import (
    count_by,
    distinct_rows,
    alias_columns,
    without_nulls,
)
from keyloom.sales.model import PRODUCT_KEY, STAGED_SALES
from keyloom.session import run_concurrently
from keyloom.sources.scratch import materialize
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.runner import commit_each_batch

MISSING_AUDIT = "missing_audit"
VARIANTS = "product_variants"
BROKEN_IDS = "broken_product_ids"
FIRST_CUSTOMER_RECORDS = "first_cards"
ORPHAN_SALES = "uncovered_sales"


def start_missing_audit(
    sales: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a report of ``n_rows`` and ``n_missing`` per change date and sales column."""
    column_stats = [
        F.struct(
            *alias_columns(
                {
                    "column_name": f.name,
                    "n_rows": F.count("*"),
                    "n_missing": F.count_if(is_missing(f)),
                }
            )
        )
        for f in STAGED_SALES.schema
    ]
    daily_stats = sales.groupBy(F.to_date("changed_at").alias("change_day")).agg(
        F.array(*column_stats).alias("counts")
    )
    report = daily_stats.select("change_day", F.inline("counts"))
    warehouse = Warehouse(sales.sparkSession, output)
    warehouse.create_table(MISSING_AUDIT, report.schema, exist_ok=True)
    return commit_each_batch(
        report, warehouse, partial(warehouse.replace, MISSING_AUDIT), every, "complete"
    )


def start_dependency_watch(
    sales: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Track product ids that map to multiple product variants, and when each violation first occurred."""
    events = without_nulls(sales, ["product_id"]).select(
        *PRODUCT_KEY, F.col("received_at").alias("seen_at")
    )
    warehouse = Warehouse(sales.sparkSession, output)
    warehouse.create_table(VARIANTS, events.schema, exist_ok=True)
    warehouse.create_table(
        BROKEN_IDS, _find_broken_ids(warehouse.read(VARIANTS)).schema, exist_ok=True
    )

    def process_batch(batch: DataFrame) -> None:
        updates = materialize(
            _first_seen_updates(batch, warehouse.read(VARIANTS)), warehouse.spark
        )
        warehouse.upsert(VARIANTS, updates, PRODUCT_KEY)
        affected = rows_matching(warehouse.read(VARIANTS), updates, ["product_id"])
        warehouse.remove_rows(
            BROKEN_IDS,
            distinct_rows(updates, ["product_id"]),
            adding=_find_broken_ids(affected),
        )

    return commit_each_batch(events, warehouse, process_batch, every)


def start_orphan_watch(
    sales: DataFrame,
    new_cards: DataFrame,
    known_cards: DataFrame,
    output: str,
    every: str | None = None,
    grace: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Track orphan sales, whose customer record is neither already known nor received by ``grace`` after the sale.

    ``sales`` and ``new_cards`` are streams; ``known_cards`` is static. A sale is reported immediately and retracted
    if a customer record received in time is processed later, so neither stream has to wait for the other.
    """
    sale_columns = ["feed_id", "transaction_id", "customer_id", "received_at"]
    customer_events = new_cards.select(
        "customer_id", F.col("received_at").alias("card_at")
    )
    events = sales.select(*sale_columns).unionByName(
        customer_events, allowMissingColumns=True
    )
    warehouse = Warehouse(sales.sparkSession, output)
    warehouse.create_table(
        FIRST_CUSTOMER_RECORDS, customer_events.schema, exist_ok=True
    )
    warehouse.create_table(
        ORPHAN_SALES, events.select(*sale_columns).schema, exist_ok=True
    )
    join_key = ["customer_id"]
    on_time = F.isnotnull("card_at") & (
        F.col("card_at") <= F.col("received_at") + grace
    )

    def process_batch(batch: DataFrame) -> None:
        known_ids = prefilter_for_lookup(
            known_cards.select(*join_key), batch, join_key
        ).distinct()
        unmatched = materialize(
            lookup_join(batch, known_ids, join_key, "anti"), warehouse.spark
        )
        incoming = without_nulls(unmatched, ["card_at"]).select(
            *join_key, "card_at", F.lit(True).alias("is_new")
        )
        existing = rows_matching(
            warehouse.read(FIRST_CUSTOMER_RECORDS), unmatched, join_key
        ).withColumn("is_new", F.lit(False))
        by_customer = existing.union(incoming).groupBy(*join_key)
        first_seen = materialize(
            by_customer.agg(
                F.min("card_at").alias("card_at"), F.bool_or("is_new").alias("is_new")
            )
        )
        updates = first_seen.where("is_new")

        def update_orphans() -> None:
            resolved = lookup_join(
                warehouse.read(ORPHAN_SALES), updates, join_key, "inner"
            ).where(on_time)
            new_sales = lookup_join(
                without_nulls(unmatched, ["feed_id"]).select(*sale_columns),
                first_seen,
                join_key,
            )
            warehouse.remove_rows(
                ORPHAN_SALES,
                materialize(resolved.select("feed_id")),
                adding=new_sales.where(~on_time),
            )

        run_concurrently(
            warehouse.spark,
            update_orphans,
            partial(warehouse.upsert, FIRST_CUSTOMER_RECORDS, updates, join_key),
        )

    return commit_each_batch(
        without_nulls(events, join_key), warehouse, process_batch, every
    )


def _first_seen_updates(events: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the earliest ``seen_at`` of each variant that is new or predates its entry in ``variants``."""
    existing = prefilter_for_lookup(variants, events, ["product_id"]).withColumnRenamed(
        "seen_at", "known_at"
    )
    combined = events.unionByName(existing, allowMissingColumns=True)
    first_seen = combined.groupBy(*PRODUCT_KEY).agg(
        F.min("seen_at").alias("seen_at"), F.min("known_at").alias("known_at")
    )
    return first_seen.where(
        F.isnull("known_at") | (F.col("seen_at") < F.col("known_at"))
    ).drop("known_at")


def _find_broken_ids(variants: DataFrame) -> DataFrame:
    # Spark also applies the row_number filter before the shuffle, so each task emits at most two rows per id.
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("seen_at")
    )
    earliest_two = variants.withColumn("place", row_number).where(F.col("place") <= 2)
    timestamps = earliest_two.groupBy("product_id").agg(
        F.min("seen_at").alias("first_seen_at"), F.max("seen_at").alias("broken_at")
    )
    return (
        count_by(variants, ["product_id"], "n_variants")
        .where(F.col("n_variants") > 1)
        .join(timestamps, "product_id")
    )
