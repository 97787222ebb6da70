"""Estimate customer and product table growth from monthly summaries that can be merged incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.relational import without_nulls
from keyloom.operators.sketches import (
    distinct_sketch,
    merge_group_key,
    running_distinct,
    tuple_hash,
    value_hash,
)
from keyloom.sales.model import PRODUCT_KEY


def monthly_summaries(sales: DataFrame) -> DataFrame:
    """Return ``n_sales`` and HLL sketches of ``customers`` and product ``variants`` per ``sale_month``."""
    month = F.trunc("transaction_date", "month").alias("sale_month")
    partial_summaries = (
        without_nulls(sales, ["transaction_date"])
        .groupBy(month, merge_group_key())
        .agg(
            F.count("*").alias("n_sales"),
            distinct_sketch(value_hash("customer_id")).alias("customers"),
            distinct_sketch(tuple_hash(PRODUCT_KEY)).alias("variants"),
        )
    )
    return _merge_monthly_summaries(partial_summaries)


def estimate_key_growth(summaries: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, and cumulative distinct customers and product variants.

    Multiple summaries for the same month are merged.
    """
    return _merge_monthly_summaries(summaries).select(
        "sale_month",
        "n_sales",
        F.hll_sketch_estimate("customers").alias("approx_customers"),
        running_distinct("customers", "sale_month").alias("approx_customers_to_date"),
        running_distinct("variants", "sale_month").alias("approx_variants_to_date"),
    )


def _merge_monthly_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("sale_month").agg(
        F.sum("n_sales").alias("n_sales"),
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("variants").alias("variants"),
    )
