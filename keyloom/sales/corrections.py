"""Reprocess quarantined rows after they have been corrected at the source.

A case table stores each quarantined row's original values in the ``old_`` columns, alongside its current values and
``outcome``. Corrections always reference the original values, so applying them is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import (
    any_of,
    concat_matching_labels,
    row_violation_conditions,
)
from keyloom.operators.joins import lookup_join, rows_matching
from keyloom.operators.relational import count_by, distinct_rows, without_nulls
from keyloom.operators.validation import require_valid_change
from keyloom.sales import merge, split
from keyloom.sales.model import (
    ADDRESSES,
    CUSTOMERS,
    MODEL,
    REJECTED_CARDS,
    REJECTED_SALES,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    TRANSACTIONS,
)
from keyloom.sales.publish import read_model
from keyloom.session import run_concurrently
from keyloom.sources.scratch import materialize, scratch_scope
from keyloom.sources.warehouse import Warehouse
from keyloom.spec import TableSpec

CASE_TABLES = {STAGED_SALES: "transaction_cases", STAGED_CUSTOMERS: "customer_cases"}
READMITTED = "readmitted"
_QUARANTINE_TABLES = {STAGED_SALES: REJECTED_SALES, STAGED_CUSTOMERS: REJECTED_CARDS}
_CORRECTION_ORDER = ("corrected_at", "correction_id")


def readmit(
    warehouse: Warehouse, sale_corrections: DataFrame, customer_corrections: DataFrame
) -> None:
    """Apply corrections to quarantined rows, merge those that are now valid, check key constraints, and commit.

    The latest correction is used for each row. The outcome is the first that applies: ``invalid``, ``id_taken``
    (by a sale or non-placeholder customer in the model), ``conflict`` (with a different quarantined row), or
    ``readmitted``. Rows that are still rejected stay in quarantine with updated reasons.
    """
    with scratch_scope():
        sales_changes, customer_changes = run_concurrently(
            warehouse.spark,
            partial(_readmit_sales, warehouse, sale_corrections),
            partial(_readmit_customers, warehouse, customer_corrections),
        )
        merge.add_placeholders(warehouse, sales_changes[TRANSACTIONS.name])
        require_valid_change(
            read_model(warehouse), MODEL, sales_changes | customer_changes
        )
    warehouse.commit()


def _readmit_sales(
    warehouse: Warehouse, corrections: DataFrame
) -> dict[str, DataFrame]:
    sales = _reevaluate_cases(
        warehouse, STAGED_SALES, corrections, warehouse.read(TRANSACTIONS.name)
    )
    ids = merge.extend_products(warehouse, sales)
    warehouse.append(TRANSACTIONS.name, split.transactions_table(sales, ids.delivered))
    return {**split.build_product_tables(ids.added), TRANSACTIONS.name: sales}


def _readmit_customers(
    warehouse: Warehouse, corrections: DataFrame
) -> dict[str, DataFrame]:
    customers = _reevaluate_cases(
        warehouse,
        STAGED_CUSTOMERS,
        corrections,
        warehouse.read(CUSTOMERS.name).where(~split.is_placeholder()),
    )
    ids = merge.extend_addresses(warehouse, customers)
    merge.CARDS.store(warehouse, split.build_customer_rows(customers, ids.delivered))
    return {ADDRESSES.name: ids.added, CUSTOMERS.name: customers}


def _reevaluate_cases(
    warehouse: Warehouse, spec: TableSpec, corrections: DataFrame, published: DataFrame
) -> DataFrame:
    """Correct and revalidate open cases, rewrite the case and quarantine tables, and return the rows to readmit."""
    original_columns = [f"old_{column}" for column in spec.columns]
    key = spec.primary_key
    if CASE_TABLES[spec] in warehouse.tables:
        cases = warehouse.read(CASE_TABLES[spec])
    else:
        quarantined = warehouse.read(_QUARANTINE_TABLES[spec]).withColumns(
            dict(zip(original_columns, map(F.col, spec.columns)))
        )
        cases = quarantined.withColumn("outcome", F.lit(""))
    is_readmitted = F.col("outcome") == READMITTED

    # Only case rows have ``n_copies``, so the null filter drops corrections that match no open case.
    latest_values = F.max_by(
        F.struct(*_CORRECTION_ORDER, *spec.columns), F.struct(*_CORRECTION_ORDER)
    )
    corrected = materialize(
        cases.where(~is_readmitted)
        .unionByName(corrections, allowMissingColumns=True)
        .groupBy(*original_columns)
        .agg(F.max("n_copies").alias("n_copies"), latest_values.alias("present"))
        .where(F.isnotnull("n_copies"))
        .select(*original_columns, "n_copies", "present.*")
    )
    key_counts = count_by(
        distinct_rows(without_nulls(corrected, key), spec.columns), key, "_n_claims"
    )
    existing_keys = rows_matching(published.select(*key), corrected, key).withColumn(
        "_taken", F.lit(True)
    )
    violations = row_violation_conditions(spec)
    key_conflicts = {
        "conflict": F.col("_n_claims") > 1,
        "id_taken": F.isnotnull("_taken"),
    }
    outcome = (
        F.when(any_of(violations.values()), "invalid")
        .when(key_conflicts["id_taken"], "id_taken")
        .when(key_conflicts["conflict"], "conflict")
        .otherwise(READMITTED)
    )
    evaluated = lookup_join(
        corrected, materialize(key_counts.join(existing_keys, list(key), "left")), key
    )
    evaluated = materialize(
        evaluated.select(
            *corrected.columns,
            concat_matching_labels(key_conflicts | violations).alias("reasons"),
            outcome.alias("outcome"),
        )
    )
    rejected = (
        evaluated.where(~is_readmitted)
        .groupBy(*spec.columns, "reasons")
        .agg(F.sum("n_copies").alias("n_copies"))
    )
    tables = {
        CASE_TABLES[spec]: evaluated.unionByName(
            cases.where(is_readmitted), allowMissingColumns=True
        ),
        _QUARANTINE_TABLES[spec]: rejected.select(*spec.columns, "n_copies", "reasons"),
    }
    run_concurrently(
        warehouse.spark,
        *[partial(warehouse.replace, name, df) for name, df in tables.items()],
    )
    return materialize(distinct_rows(evaluated.where(is_readmitted), spec.columns))
