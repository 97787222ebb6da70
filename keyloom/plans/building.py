"""Jobs for the individual normalization steps. They process all staged rows as is, without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import joins
from keyloom.operators.keys import assign_ids, row_number_keys
from keyloom.operators.relational import add_column_default, count_by, total
from keyloom.plans.inputs import read_customers, read_sales
from keyloom.sales import split
from keyloom.sales.model import (
    ADDRESS_KEY,
    ADDRESSES,
    CROSSWALK,
    CUSTOMERS,
    ID,
    MONEY_TOTAL,
    PRODUCT_KEY,
    PRODUCTS,
    STAGED_SALES,
    TRANSACTIONS,
)
from keyloom.sources.warehouse import store, store_table


def assign_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``product_id_new``, a deterministic surrogate key for the product variant, to each sale."""
    return assign_ids(read_sales(spark, data_dir), PRODUCT_KEY, "product_id_new")


def assign_address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``address_id``, a deterministic surrogate key for the address, to each customer record."""
    return assign_ids(read_customers(spark, data_dir), ADDRESS_KEY, "address_id")


def assign_ordered_address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct addresses in sort order so that other systems can reproduce the keys."""
    return row_number_keys(read_customers(spark, data_dir), ADDRESS_KEY, "address_no")


def build_products_and_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the products table and the crosswalk from new to legacy ids, and return them joined."""
    warehouse = store(
        split.build_product_tables(
            split.build_product_ids(read_sales(spark, data_dir))
        ),
        output,
    )
    return warehouse.read(CROSSWALK.name).join(
        warehouse.read(PRODUCTS.name), "product_id"
    )


def build_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated addresses, plus a placeholder row for unknown addresses."""
    addresses = split.build_addresses_table(
        split.build_address_ids(read_customers(spark, data_dir))
    )
    return store_table(ADDRESSES.name, addresses, output)


def build_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customers table with address ids, boolean flags, and a placeholder per orphan customer id.

    ``dob`` is stored as a date but returned as a string, because many tools cannot represent year 1.
    """
    staged_customers = read_customers(spark, data_dir)
    customers = split.customers_table(
        staged_customers,
        split.build_address_ids(staged_customers),
        read_sales(spark, data_dir),
    )
    return store_table(CUSTOMERS.name, customers, output).withColumn(
        "dob", F.col("dob").cast("string")
    )


def build_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the transactions table, replacing the legacy product id and attributes with the new product id."""
    sales = read_sales(spark, data_dir)
    return store_table(
        TRANSACTIONS.name,
        split.transactions_table(sales, split.build_product_ids(sales)),
        output,
    )


def update_from_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add ``product_id_new`` with default 0 to a stored copy of the sales, and backfill it from a lookup table.

    The join is not null-safe, so a sale with a null in its product key keeps 0 and has ``matched`` set to false.
    """
    table_name = STAGED_SALES.name
    warehouse = store({table_name: read_sales(spark, data_dir)}, output)
    stored_sales = warehouse.read(table_name)
    with_default_id = add_column_default(stored_sales, "product_id_new", ID, 0)
    id_lookup = row_number_keys(stored_sales, PRODUCT_KEY, "number")
    warehouse.replace(
        table_name,
        joins.update_from_join(
            with_default_id, id_lookup, PRODUCT_KEY, {"product_id_new": "number"}
        ),
    )
    warehouse.commit()
    return warehouse.read(table_name).withColumn(
        "matched", F.col("product_id_new") != 0
    )


def sales_by_old_product_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate normalized sales by legacy product id, for systems that still use those ids."""
    sales = read_sales(spark, data_dir)
    product_ids = split.build_product_ids(sales)
    tables = {
        **split.build_product_tables(product_ids),
        TRANSACTIONS.name: split.transactions_table(sales, product_ids),
    }
    warehouse = store(
        {spec.name: tables[spec.name] for spec in (CROSSWALK, TRANSACTIONS)}, output
    )
    crosswalk = warehouse.read(CROSSWALK.name)
    # Join on the new id, which is unique in the crosswalk. Joining on the legacy id would fan out the sales.
    with_old_ids = joins.lookup_join(
        warehouse.read(TRANSACTIONS.name), crosswalk, ["product_id"]
    )
    sales_metrics = with_old_ids.groupBy("product_id_old").agg(
        F.count("*").alias("n_sales"),
        F.count_distinct("customer_id").alias("n_customers"),
        total("list_price").cast(MONEY_TOTAL).alias("total_price"),
    )
    new_id_counts = count_by(crosswalk, ["product_id_old"], "n_new_ids")
    return joins.lookup_join(
        new_id_counts, sales_metrics, ["product_id_old"], null_safe=True
    )
