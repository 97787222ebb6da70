"""Idempotent upserts and appends of feed batches to flat (denormalized) tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import any_of, row_violation_conditions
from keyloom.operators.joins import lookup_join, prefilter_for_lookup
from keyloom.operators.keys import add_placeholder_members
from keyloom.operators.relational import recode_boolean
from keyloom.operators.screening import non_conflicting_records
from keyloom.operators.versions import newer_versions
from keyloom.sales.model import (
    PLACEHOLDER_CUSTOMER,
    SALES_FEED,
    TRUE_FLAGS,
    UNKNOWN_ADDRESS,
    VERSION_ORDER,
)
from keyloom.session import run_concurrently
from keyloom.sources.scratch import materialize, scratch_scope
from keyloom.sources.warehouse import Warehouse

OUTCOMES = "delivery_outcomes"
REJECTED_DELIVERIES = "refused_deliveries"

# Maps a stored row's origin to its new value when an upsert overwrites the row. Other origins are unchanged.
_ORIGIN_AFTER_UPDATE = {"kept": "replaced", "placeholder": "resolved"}


def build_initial_sales(sales: DataFrame) -> DataFrame:
    """Return one row per transaction id that has exactly one distinct row, ready for ``upsert_records``."""
    return _initial_records(sales, "transaction_id")


def build_initial_customers(cards: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per customer id in either input, with text flags converted to booleans.

    An id keeps its record if it has exactly one distinct record, and otherwise gets a placeholder.
    """
    customers = recode_boolean(_initial_records(cards, "customer_id"), TRUE_FLAGS)
    ids = cards.select("customer_id").union(sales.select("customer_id"))
    defaults = {**UNKNOWN_ADDRESS, **PLACEHOLDER_CUSTOMER, "origin": "placeholder"}
    return add_placeholder_members(
        customers, "customer_id", ids, "customer_id", defaults
    )


def upsert_records(
    warehouse: Warehouse, table: str, delivery: DataFrame, key: str
) -> None:
    """Upsert the latest version of each key, replacing the entire stored row, and commit.

    ``origin`` records a row's provenance: ``kept`` or ``placeholder`` after the initial load, ``replaced`` or
    ``resolved`` once a batch has overwritten those, and ``inserted`` for a new key.
    """
    with scratch_scope():
        stored_versions = warehouse.read(table).select(key, *VERSION_ORDER, "origin")
        updates = newer_versions(
            delivery,
            prefilter_for_lookup(stored_versions, delivery, [key]),
            [key],
            VERSION_ORDER,
        )
        updates = updates.replace(_ORIGIN_AFTER_UPDATE, subset=["origin"]).fillna(
            {"origin": "inserted"}
        )
        warehouse.upsert(table, materialize(updates), [key])
    warehouse.commit()


def append_sales(
    warehouse: Warehouse, table: str, delivery: DataFrame, customers: DataFrame
) -> DataFrame:
    """Append the incoming sales that satisfy all constraints, quarantine the rest, and commit.

    Returns the ``outcome`` of every ``feed_id`` processed so far. In order of precedence: ``invalid``,
    ``unknown_customer``, ``duplicate_key`` (the id is already stored or arrived earlier) and ``inserted``.
    """
    warehouse.create_table(
        REJECTED_DELIVERIES, SALES_FEED.schema.add("outcome", "string"), exist_ok=True
    )
    outcome_columns = ["feed_id", "transaction_id", "outcome"]
    warehouse.create_table(
        OUTCOMES,
        warehouse.read(REJECTED_DELIVERIES).select(*outcome_columns).schema,
        exist_ok=True,
    )
    with scratch_scope():
        processed_ids = prefilter_for_lookup(
            warehouse.read(OUTCOMES).select("feed_id"), delivery, ["feed_id"]
        )
        classified = materialize(
            _assign_outcomes(
                delivery.join(processed_ids, "feed_id", "anti"),
                warehouse.read(table),
                customers,
            )
        )
        is_inserted = F.col("outcome") == "inserted"
        rows_by_table = {
            table: classified.where(is_inserted),
            REJECTED_DELIVERIES: classified.where(~is_inserted),
            OUTCOMES: classified,
        }
        run_concurrently(
            warehouse.spark,
            *[
                partial(warehouse.append, name, df)
                for name, df in rows_by_table.items()
            ],
        )
    warehouse.commit()
    return warehouse.read(OUTCOMES)


def _initial_records(df: DataFrame, key: str) -> DataFrame:
    null_version_columns = {
        field.name: F.lit(None).cast(field.type)
        for field in SALES_FEED.pick(*VERSION_ORDER)
    }
    return non_conflicting_records(df, [key]).withColumns(
        {**null_version_columns, "origin": F.lit("kept")}
    )


def _assign_outcomes(
    delivery: DataFrame, stored_sales: DataFrame, customers: DataFrame
) -> DataFrame:
    def get_existing_keys(df: DataFrame, column: str) -> DataFrame:
        return prefilter_for_lookup(df.select(column), delivery, [column]).distinct()

    known_customers = get_existing_keys(customers, "customer_id").withColumn(
        "_has_card", F.lit(True)
    )
    rejection_reason = F.when(
        any_of(row_violation_conditions(SALES_FEED).values()), "invalid"
    ).when(F.isnull("_has_card"), "unknown_customer")
    validated = materialize(
        lookup_join(delivery, known_customers, ["customer_id"]).withColumn(
            "_fault", rejection_reason
        )
    )
    earliest_feed_id = F.min_by("feed_id", F.struct("received_at", "feed_id")).alias(
        "feed_id"
    )
    accepted = (
        validated.where(F.isnull("_fault"))
        .groupBy("transaction_id")
        .agg(earliest_feed_id)
        .join(
            get_existing_keys(stored_sales, "transaction_id"), "transaction_id", "anti"
        )
        .select("feed_id", F.lit("inserted").alias("_admitted"))
    )
    outcome = F.coalesce("_fault", "_admitted", F.lit("duplicate_key"))
    return validated.join(accepted, "feed_id", "left").select(
        *SALES_FEED.columns, outcome.alias("outcome")
    )
