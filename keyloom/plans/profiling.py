"""Jobs that profile the staged tables using exact statistics or approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import profiling, sketches
from keyloom.plans.inputs import check_staged_tables, read_customers, read_sales
from keyloom.sales import growth
from keyloom.sales.model import PRODUCT_ATTRIBUTES, SALES_FEED
from keyloom.sales.profile import build_staging_profile
from keyloom.sales.publish import PROFILE
from keyloom.sources.tables import read_table
from keyloom.sources.warehouse import store_table


def profile_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of row counts, key cardinality, functional dependency violations, orphans and missing values."""
    return store_table(
        PROFILE,
        build_staging_profile(
            read_sales(spark, data_dir), read_customers(spark, data_dir)
        ),
        output,
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every staged column to help choose types, keys and constraints."""
    return check_staged_tables(
        spark, data_dir, lambda df, _: profiling.profile_columns(df)
    )


def profile_postcode_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile postcode formats by country to show why postcodes must be stored as strings."""
    patterns = profiling.profile_shapes(
        read_customers(spark, data_dir), "postcode", ["country"]
    )
    return patterns.withColumnRenamed("n_values", "n_postcodes")


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the staged sales and the sales feed before merging."""
    columns = ["product_id", "online_order", "order_status", *PRODUCT_ATTRIBUTES]
    drift = profiling.profile_drift(
        read_sales(spark, data_dir), read_table(spark, data_dir, SALES_FEED), columns
    )
    return drift.withColumnsRenamed(
        {
            "missing_share_before": "missing_share_staged",
            "missing_share_after": "missing_share_feed",
        }
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every staged column to shortlist candidate keys for an exact check."""
    return check_staged_tables(
        spark, data_dir, lambda df, _: sketches.approx_distinct_profile(df)
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the customer and product ids with a large share of sales, which are often catch-all ids."""
    return sketches.frequent_values(
        read_sales(spark, data_dir), ["customer_id", "product_id"], min_share
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and cost quantiles per product line to help set thresholds for range checks."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    amount_columns = ["list_price", "standard_cost"]
    return sketches.amount_quantiles(
        read_sales(spark, data_dir), ["product_line"], amount_columns, quantiles
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a compact membership filter of customer ids and use it to find orphaned sales.

    Some orphans may be missed, but every reported orphan is real.
    """
    customer_id_filter = sketches.build_key_filter(
        read_customers(spark, data_dir), "customer_id"
    )
    stored_filter = store_table("customer_id_filter", customer_id_filter, output)
    return sketches.absent_from_filter(
        read_sales(spark, data_dir), "customer_id", stored_filter
    )


def approx_key_growth(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly summaries and use them to estimate the growth of the customer and product tables."""
    summaries = growth.monthly_summaries(read_sales(spark, data_dir))
    return growth.estimate_key_growth(
        store_table("monthly_summaries", summaries, output)
    )
