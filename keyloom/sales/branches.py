"""Merge a branch model into the main model when each has assigned its own product and address ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import lookup_join, rows_matching
from keyloom.operators.keys import attach_ids, extend_ids
from keyloom.operators.relational import insert_values
from keyloom.operators.sizing import is_small
from keyloom.operators.validation import require_valid
from keyloom.sales import split
from keyloom.sales.model import (
    ADDRESS_KEY,
    ADDRESSES,
    CROSSWALK,
    CUSTOMERS,
    MODEL,
    PRODUCT_KEY,
    PRODUCTS,
    TRANSACTIONS,
    UNKNOWN_ADDRESS,
)
from keyloom.sales.publish import read_model
from keyloom.session import run_concurrently
from keyloom.sources.scratch import materialize, scratch_scope
from keyloom.sources.warehouse import Warehouse

# Each mapping table maps a ``branch_id`` to its merged id and flags products or addresses already in the main model.
PRODUCT_ID_MAPPING = "branch_product_ids"
ADDRESS_ID_MAPPING = "branch_address_ids"
MERGED_BRANCH_SALES = "branch_transaction_ids"
CONFLICTING_SALES = "overruled_branch_transactions"
CONFLICTING_CUSTOMERS = "overruled_branch_customers"


def merge_models(
    main: Mapping[str, DataFrame], branch: Mapping[str, DataFrame], target: Warehouse
) -> None:
    """Merge both models into an empty warehouse, validate key constraints, and publish in a single commit.

    Main ids never change; branch-only products and addresses get ids above the main model's maximum. On a sale or
    customer id conflict the main row takes precedence, except that a real customer record replaces a placeholder.
    Conflicting branch rows are stored separately with remapped ids.
    """
    variants = [
        split.recover_product_ids(model[PRODUCTS.name], model[CROSSWALK.name])
        for model in (main, branch)
    ]
    addresses = [
        split.recover_address_ids(model[ADDRESSES.name]) for model in (main, branch)
    ]
    with scratch_scope():
        (new_variants, product_ids), (new_addresses, address_ids) = run_concurrently(
            target.spark,
            partial(_remap_ids, *variants, PRODUCT_KEY, "product_id_new"),
            partial(_remap_ids, *addresses, ADDRESS_KEY, "address_id"),
        )
        unknown_mapping = dict.fromkeys(
            ["branch_id", "address_id"], UNKNOWN_ADDRESS["address_id"]
        ) | {"in_main": True}
        target.write(
            {
                PRODUCT_ID_MAPPING: product_ids.withColumnRenamed(
                    "product_id_new", "product_id"
                ),
                ADDRESS_ID_MAPPING: insert_values(address_ids, [unknown_mapping]),
            }
        )
        sales_tables, customer_tables = run_concurrently(
            target.spark,
            partial(
                _merge_sales,
                main[TRANSACTIONS.name],
                branch[TRANSACTIONS.name],
                target.read(PRODUCT_ID_MAPPING),
            ),
            partial(
                _merge_customers,
                main[CUSTOMERS.name],
                branch[CUSTOMERS.name],
                target.read(ADDRESS_ID_MAPPING),
            ),
        )
        new_rows = {
            **split.build_product_tables(new_variants),
            ADDRESSES.name: new_addresses,
        }
        target.write(
            {name: main[name].unionByName(df) for name, df in new_rows.items()}
            | sales_tables
            | customer_tables
        )
    require_valid(read_model(target), MODEL)
    target.commit(complete=True)


def _remap_ids(
    main: DataFrame, branch: DataFrame, key: Sequence[str], id_column: str
) -> tuple[DataFrame, ...]:
    """Return the branch-only natural keys with their new ids, and a mapping from every branch id to its merged id."""
    branch = materialize(branch.withColumnRenamed(id_column, "branch_id"))
    ids = extend_ids(main, branch, key, id_column)
    in_main = (F.col(id_column) <= ids.highest_known).alias("in_main")
    return ids.added, attach_ids(branch, ids.delivered, key).select(
        "branch_id", id_column, in_main
    )


def _remap_and_flag_conflicts(
    main: DataFrame, branch: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Remap each branch row's foreign key and set ``taken`` if its primary key already exists in ``main``."""
    key = branch.columns[:1]
    foreign_key = id_mapping.columns[1]
    existing_keys = main.select(*key, F.lit(True).alias("taken"))
    if is_small(branch.select(*key)):
        existing_keys = rows_matching(existing_keys, branch, key)
    remapped = lookup_join(
        branch.withColumnRenamed(foreign_key, "branch_id"), id_mapping, ["branch_id"]
    )
    return materialize(
        remapped.join(existing_keys, key, "left").select(
            *branch.columns, F.isnotnull("taken").alias("taken")
        )
    )


def _merge_sales(
    main: DataFrame, branch: DataFrame, product_ids: DataFrame
) -> dict[str, DataFrame]:
    sales = _remap_and_flag_conflicts(main, branch, product_ids)
    accepted, conflicting = (
        sales.where(F.col("taken") == has_conflict).drop("taken")
        for has_conflict in (False, True)
    )
    return {
        TRANSACTIONS.name: main.union(accepted),
        MERGED_BRANCH_SALES: accepted.select("transaction_id"),
        CONFLICTING_SALES: conflicting,
    }


def _merge_customers(
    main: DataFrame, branch: DataFrame, address_ids: DataFrame
) -> dict[str, DataFrame]:
    is_placeholder = split.is_placeholder()
    customers = _remap_and_flag_conflicts(
        main.where(~is_placeholder), branch, address_ids
    )
    accepted = customers.where(~F.col("taken")).drop("taken")
    # Placeholders with the same id are identical, so it is safe to keep the branch's copy.
    unresolved = main.where(is_placeholder).join(accepted, "customer_id", "anti")
    return {
        CUSTOMERS.name: main.where(~is_placeholder).union(unresolved).union(accepted),
        CONFLICTING_CUSTOMERS: customers.where(F.col("taken") & ~is_placeholder).drop(
            "taken"
        ),
    }
