"""Ad hoc queries on the staged tables for investigating audit findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.faults import is_missing
from keyloom.operators import relational
from keyloom.plans.inputs import check_staged_tables, read_customers, read_sales
from keyloom.sales.model import (
    PRODUCT_KEY,
    SALES_FEED,
    STAGED,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    TRUE_FLAGS,
)
from keyloom.sources.tables import read_table


def count_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both staged tables for reconciliation with the source system's export counts."""
    return check_staged_tables(spark, data_dir, lambda df, _: relational.count_rows(df))


def count_distinct_values(
    spark: SparkSession,
    data_dir: str,
    table: str = STAGED_SALES.name,
    column: str = "product_id",
) -> DataFrame:
    """Return the exact count of distinct non-null values in a column (default: legacy product IDs)."""
    return relational.count_distinct(_staged(spark, data_dir, table), column)


def list_distinct_values(
    spark: SparkSession,
    data_dir: str,
    table: str = STAGED_SALES.name,
    column: str = "customer_id",
) -> DataFrame:
    """Return the distinct values of a column, including null (default: customer IDs in sales)."""
    return relational.distinct_rows(_staged(spark, data_dir, table), [column])


def list_null_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = STAGED_SALES.name,
    column: str = "standard_cost",
) -> DataFrame:
    """Return rows where a column is null (default: sales without a cost)."""
    return relational.filter_null(_staged(spark, data_dir, table), column)


def list_blank_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = STAGED_CUSTOMERS.name,
    column: str = "last_name",
) -> DataFrame:
    """Return rows where a column is null or an empty string (default: customers without a last name)."""
    return relational.filter_blank(_staged(spark, data_dir, table), column)


def probe_missing(
    spark: SparkSession,
    data_dir: str,
    table: str = STAGED_SALES.name,
    column: str = "brand",
) -> DataFrame:
    """Return one row if a column has any missing values, otherwise no rows. Scans only that column."""
    df = _staged(spark, data_dir, table)
    return relational.exists_flag(
        df, is_missing(df.schema[column]), table_name=table, column_name=column
    )


def sort_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all sales by product ID and attributes so that variants of the same ID are adjacent."""
    return relational.sort_rows(read_sales(spark, data_dir), PRODUCT_KEY)


def list_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged sales and the sales feed, keeping duplicates and labelling rows by source table."""
    sources = {
        spec.name: read_table(spark, data_dir, spec)
        for spec in (STAGED_SALES, SALES_FEED)
    }
    return relational.stack_labelled(
        {name: df.select(*STAGED_SALES.columns) for name, df in sources.items()}
    )


def recode_customer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records with their two string flags converted to booleans."""
    return relational.recode_boolean(read_customers(spark, data_dir), TRUE_FLAGS)


def _staged(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    specs = {spec.name: spec for spec in STAGED}
    if table not in specs:
        raise ValueError(f"{table} is not one of the staged tables {sorted(specs)}")
    return read_table(spark, data_dir, specs[table])
