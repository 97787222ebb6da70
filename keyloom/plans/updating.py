"""Jobs that inspect incremental feeds and apply them to stored tables.

Jobs that apply a feed first initialize their target tables from staging, unless they already exist in ``output``.
They are idempotent: reapplying the same feed to the same ``output`` changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import prefilter_for_lookup
from keyloom.operators.keys import ExtendedIds, attach_ids
from keyloom.operators.relational import recode_boolean, stack_labelled, union_all
from keyloom.operators.screening import non_conflicting_records
from keyloom.operators.versions import (
    changed_values,
    join_as_of,
    latest_versions,
    value_periods,
)
from keyloom.plans.inputs import check_staged_tables, read_customers, read_sales
from keyloom.sales import flat_updates, merge, publish, split
from keyloom.sales.model import (
    ADDRESS_KEY,
    ADDRESSES,
    CUSTOMERS_FEED,
    CROSSWALK,
    FEED_BY_TABLE,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
    SALES_FEED,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    TRUE_FLAGS,
    VERSION_ORDER,
)
from keyloom.sources.scratch import scratch_scope
from keyloom.sources.tables import read_table
from keyloom.sources.warehouse import Warehouse, store_table
from keyloom.spec import TableSpec

FLAT_SALES = "sales"
FLAT_CARDS = "cards"


def preview_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that merging the latest feed version of its record would overwrite.

    Ids with conflicting staged rows are skipped because they have no single old value; see ``explain_id_conflicts``.
    """

    def preview_changes(df: DataFrame, spec: TableSpec) -> DataFrame:
        key = spec.primary_key
        feed = read_table(spark, data_dir, FEED_BY_TABLE[spec])
        staged = non_conflicting_records(prefilter_for_lookup(df, feed, key), key)
        changes = changed_values(staged, latest_versions(feed, key, VERSION_ORDER), key)
        return changes.withColumnRenamed(*key, "record_id")

    return check_staged_tables(spark, data_dir, preview_changes)


def normalize_increment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the sales and customer feeds into the published model, preserving existing ids and key constraints."""
    warehouse = Warehouse(spark, output)
    publish.normalize(
        read_sales(spark, data_dir), read_customers(spark, data_dir), warehouse
    )
    sales = read_table(spark, data_dir, SALES_FEED)
    customers = read_table(spark, data_dir, CUSTOMERS_FEED)
    return merge.apply_increment(warehouse, sales, customers)


def append_new_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming sales subject to key constraints (insert only), and return the outcome for each row."""
    warehouse = _get_or_create_warehouse(
        spark, output, FLAT_SALES, lambda: {FLAT_SALES: read_sales(spark, data_dir)}
    )
    customer_ids = union_all(
        read_table(spark, data_dir, spec).select("customer_id")
        for spec in (STAGED_CUSTOMERS, CUSTOMERS_FEED)
    )
    return flat_updates.append_sales(
        warehouse, FLAT_SALES, read_table(spark, data_dir, SALES_FEED), customer_ids
    )


def upsert_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected sales into a stored table, keeping the latest version of each."""
    sales = read_sales(spark, data_dir)
    warehouse = _get_or_create_warehouse(
        spark,
        output,
        FLAT_SALES,
        lambda: {FLAT_SALES: flat_updates.build_initial_sales(sales)},
    )
    flat_updates.upsert_records(
        warehouse, FLAT_SALES, read_table(spark, data_dir, SALES_FEED), "transaction_id"
    )
    return warehouse.read(FLAT_SALES).select(*STAGED_SALES.columns, "origin")


def upsert_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and changed customers into a stored table, replacing placeholders when real records arrive."""
    customers = read_customers(spark, data_dir)
    sales = read_sales(spark, data_dir)
    warehouse = _get_or_create_warehouse(
        spark,
        output,
        FLAT_CARDS,
        lambda: {FLAT_CARDS: flat_updates.build_initial_customers(customers, sales)},
    )
    feed = recode_boolean(read_table(spark, data_dir, CUSTOMERS_FEED), TRUE_FLAGS)
    flat_updates.upsert_records(warehouse, FLAT_CARDS, feed, "customer_id")
    output_columns = [
        "customer_id",
        "origin",
        "first_name",
        "last_name",
        "address",
        "postcode",
        "owns_car",
    ]
    return warehouse.read(FLAT_CARDS).select(*output_columns)


def extend_product_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign ids to new product variants in the feed, and list every variant with its id before and after."""
    sales = read_sales(spark, data_dir)
    warehouse = _get_or_create_warehouse(
        spark,
        output,
        PRODUCTS.name,
        lambda: split.build_product_tables(split.build_product_ids(sales)),
    )

    ids = merge.extend_products(warehouse, read_table(spark, data_dir, SALES_FEED))
    is_new = F.col("product_id_new") > _commit_and_get_initial_max_id(
        warehouse, "product", ids
    )
    return split.recover_product_ids(
        warehouse.read(PRODUCTS.name), warehouse.read(CROSSWALK.name)
    ).select(
        F.col("product_id").alias("product_id_old"),
        *PRODUCT_ATTRIBUTES,
        is_new.alias("is_new"),
        F.when(~is_new, F.col("product_id_new")).alias("id_before"),
        F.col("product_id_new").alias("product_id"),
    )


def extend_address_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up the address id for each customer feed row, adding new addresses without changing existing ids."""

    def build_initial_tables() -> dict[str, DataFrame]:
        return {
            ADDRESSES.name: split.build_address_ids(
                read_customers(spark, data_dir)
            ).select(*ADDRESSES.columns)
        }

    warehouse = _get_or_create_warehouse(
        spark, output, ADDRESSES.name, build_initial_tables
    )
    feed = read_table(spark, data_dir, CUSTOMERS_FEED).select("feed_id", *ADDRESS_KEY)
    ids = merge.extend_addresses(warehouse, feed)
    is_new = (
        F.col("address_id") > _commit_and_get_initial_max_id(warehouse, "address", ids)
    ).alias("is_new")
    return attach_ids(feed, ids.delivered, ADDRESS_KEY).select(
        *feed.columns, is_new, "address_id"
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 address history from out-of-order customer record versions."""
    versions = read_table(spark, data_dir, CUSTOMERS_FEED)
    with scratch_scope():
        periods = value_periods(
            versions, "customer_id", "changed_at", "feed_id", ADDRESS_KEY
        )
        return store_table("address_history", periods, output)


def address_at_time_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming sale to the customer's address as of the sale date; the model keeps only the latest address.

    Sales have only a ``transaction_date``, so the end of that day is used, regardless of when the record was edited.
    The as-of join picks the latest customer version up to that time, falling back to the unambiguous staged record.
    ``address_source`` names the source table, and is null if neither matches or the sale has no date.
    """
    join_key = ["customer_id"]
    sales = read_table(spark, data_dir, SALES_FEED).select(
        "feed_id", "transaction_id", *join_key, "transaction_date"
    )
    end_of_day = F.col("transaction_date").cast("timestamp_ntz") + timedelta(
        days=1, microseconds=-1
    )
    initial_version = {
        "changed_at": F.lit("0001-01-01").cast("timestamp_ntz"),
        "feed_id": F.lit(0),
    }
    staged = non_conflicting_records(
        prefilter_for_lookup(read_customers(spark, data_dir), sales, join_key), join_key
    ).withColumns(initial_version)
    sources = {
        STAGED_CUSTOMERS.name: staged,
        CUSTOMERS_FEED.name: read_table(spark, data_dir, CUSTOMERS_FEED),
    }
    versions = {
        name: df.select(*join_key, *VERSION_ORDER, *ADDRESS_KEY)
        for name, df in sources.items()
    }
    timestamped_sales = sales.withColumn("changed_at", end_of_day)
    return join_as_of(
        timestamped_sales,
        stack_labelled(versions, "address_source"),
        *join_key,
        *VERSION_ORDER,
    ).drop("changed_at")


def _commit_and_get_initial_max_id(
    warehouse: Warehouse, entity: str, ids: ExtendedIds
) -> int:
    """Commit and return the maximum id from the initial load, which stays the same across reruns."""
    metadata_key = f"first_highest_{entity}_id"
    warehouse.commit(
        **{metadata_key: warehouse.notes.get(metadata_key, ids.highest_known)}
    )
    return warehouse.notes[metadata_key]


def _get_or_create_warehouse(
    spark: SparkSession,
    output: str | None,
    table: str,
    first_tables: Callable[[], Mapping[str, DataFrame]],
) -> Warehouse:
    """Return the warehouse at ``output``, initializing it from ``first_tables`` if ``table`` does not exist."""
    warehouse = Warehouse(spark, output)
    if table not in warehouse.tables:
        with scratch_scope():
            warehouse.write(first_tables())
        warehouse.commit()
    return warehouse
