"""Normalize flat sales and customers into the five model tables, and denormalize them again. Performs no validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import lookup_join
from keyloom.operators.keys import (
    attach_ids,
    find_orphan_keys,
    placeholder_rows,
    row_number_keys,
)
from keyloom.operators.relational import insert_values, project_rename, recode_boolean
from keyloom.sales.model import (
    ADDRESS_KEY,
    ADDRESSES,
    CROSSWALK,
    CUSTOMERS,
    PLACEHOLDER_CUSTOMER,
    PRODUCT_KEY,
    PRODUCTS,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    TRANSACTIONS,
    TRUE_FLAGS,
    UNKNOWN_ADDRESS,
)
from keyloom.spec import TableSpec

# Maps the model's two product id columns to their names in the flat schema.
_FLAT_NAMES = {"product_id": "product_id_new", "product_id_old": "product_id"}


def build_product_ids(sales: DataFrame) -> DataFrame:
    """Assign the surrogate key ``product_id_new`` to each product variant."""
    return row_number_keys(sales, PRODUCT_KEY, "product_id_new")


def build_address_ids(cards: DataFrame) -> DataFrame:
    """Assign the surrogate key ``address_id`` to each distinct address."""
    return row_number_keys(cards, ADDRESS_KEY, "address_id")


def build_product_tables(product_ids: DataFrame) -> dict[str, DataFrame]:
    """Build the crosswalk from surrogate keys to source ids, and the products table with its attributes."""
    return {
        spec.name: _with_model_ids(product_ids, spec) for spec in (CROSSWALK, PRODUCTS)
    }


def build_addresses_table(address_ids: DataFrame) -> DataFrame:
    """Build the addresses table, including the placeholder row for unknown addresses."""
    return insert_values(address_ids.select(*ADDRESSES.columns), [UNKNOWN_ADDRESS])


def build_customer_rows(cards: DataFrame, address_ids: DataFrame) -> DataFrame:
    """Replace each customer's address columns with ``address_id`` and convert the text flags to booleans."""
    return recode_boolean(
        attach_ids(cards, address_ids, ADDRESS_KEY), TRUE_FLAGS
    ).select(*CUSTOMERS.columns)


def build_placeholder_customers(
    sales: DataFrame, known_customers: DataFrame
) -> DataFrame:
    """Build one placeholder customer for each customer id in ``sales`` that is missing from ``known_customers``."""
    orphans = find_orphan_keys(sales, "customer_id", known_customers, "customer_id")
    return placeholder_rows(orphans, CUSTOMERS.schema, PLACEHOLDER_CUSTOMER)


def is_placeholder() -> Column:
    """Check whether a stored customer or address is a placeholder. Real customers never get the unknown address id."""
    return F.col("address_id") == UNKNOWN_ADDRESS["address_id"]


def customers_table(
    cards: DataFrame, address_ids: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build the customers table, adding placeholders for orphan customer ids so that no sale has to be dropped."""
    return build_customer_rows(cards, address_ids).unionByName(
        build_placeholder_customers(sales, cards)
    )


def transactions_table(sales: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Build the transactions table, replacing the source product id and attributes with the surrogate key."""
    return _with_model_ids(attach_ids(sales, product_ids, PRODUCT_KEY), TRANSACTIONS)


def recover_product_ids(products: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Reconstruct the output of ``build_product_ids`` from the stored products and crosswalk tables."""
    variants = products.join(crosswalk, "product_id")
    return project_rename(
        variants,
        {column: _FLAT_NAMES.get(column, column) for column in variants.columns},
    )


def recover_address_ids(addresses: DataFrame) -> DataFrame:
    """Reconstruct the output of ``build_address_ids`` from the stored addresses table.

    The placeholder is excluded so that a customer whose address is literally UNKNOWN does not match it.
    """
    return addresses.where(~is_placeholder())


def flatten(model: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the five tables into one wide row per sale: the sale columns, then the customer columns."""
    transactions = model[TRANSACTIONS.name].withColumnRenamed(
        "product_id", "product_id_new"
    )
    variants = recover_product_ids(model[PRODUCTS.name], model[CROSSWALK.name])
    customers = lookup_join(
        model[CUSTOMERS.name], model[ADDRESSES.name], ["address_id"]
    )
    sales = lookup_join(transactions, variants, ["product_id_new"])
    denormalized = lookup_join(
        sales, customers, ["customer_id"], keys_from=transactions
    )
    return denormalized.select(*STAGED_SALES.columns, *STAGED_CUSTOMERS.columns[1:])


def _with_model_ids(df: DataFrame, spec: TableSpec) -> DataFrame:
    return project_rename(
        df, {_FLAT_NAMES.get(column, column): column for column in spec.columns}
    )
