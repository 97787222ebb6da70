"""Jobs that ingest files into typed tables."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from keyloom.operators.declarations import suggest_types
from keyloom.operators.relational import stack_labelled
from keyloom.plans.inputs import (
    land_exports,
    read_customers,
    read_export_lines,
    read_sales,
)
from keyloom.sales import publish
from keyloom.sales.model import (
    CUSTOMERS_EXPORT,
    EXPORTS,
    ID,
    MONEY,
    SALES_EXPORT,
    SALES_FEED,
    STAGED_CUSTOMERS,
    TEXT,
)
from keyloom.sources import catalog
from keyloom.sources.exports import Export, parse_lines, raw_fields
from keyloom.sources.scratch import scratch_scope, unused_path
from keyloom.sources.tables import load_typed, read_table, save_typed
from keyloom.sources.warehouse import Warehouse
from keyloom.spec import Field, TableSpec

SALES_LEDGER = TableSpec(
    "sales_ledger",
    (
        Field("sale_id", ID),
        Field("buyer_id", ID),
        Field("sold_on", DateType()),
        Field("amount", MONEY),
        Field("note", TEXT),
    ),
)


def load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the sales export files into a new typed staging table, quarantining malformed lines."""
    return _load_once(spark, data_dir, SALES_EXPORT, output)


def load_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the customer export files into a new typed staging table, keeping postcodes as strings."""
    return _load_once(spark, data_dir, CUSTOMERS_EXPORT, output)


def load_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both exports and return a line count reconciliation for each file.

    Reruns against the same ``output`` are incremental: only files with new names are loaded.
    """
    with scratch_scope():
        return publish.import_exports(
            Warehouse(spark, output), land_exports(spark, data_dir, EXPORTS)
        )


def list_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected export lines with the reason and failing column, for reporting to the data provider."""
    parsed_dfs = {
        export.name: parse_lines(
            read_export_lines(spark, data_dir, export), export.spec
        )
        for export in EXPORTS
    }
    rejected_dfs = {
        name: df.where(F.isnotnull("reason")).select(
            "file_name", "line", "reason", "column_name"
        )
        for name, df in parsed_dfs.items()
    }
    return stack_labelled(rejected_dfs, "source_table")


def suggest_column_types(
    spark: SparkSession, data_dir: str, min_percent: int = 99
) -> DataFrame:
    """Infer a type for each export column from its raw values, as a starting point for the table schemas."""
    raw_dfs = {
        export.name: raw_fields(read_export_lines(spark, data_dir, export), export.spec)
        for export in EXPORTS
    }
    return stack_labelled(
        {name: suggest_types(df, min_percent) for name, df in raw_dfs.items()},
        "source_table",
    )


def export_customers_as_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_rows: int = 1_000_000,
) -> DataFrame:
    """Export customers as CSV and read them back with their schema to show that the round trip is lossless."""
    path = output or unused_path(spark)
    # Values may contain newlines, so the files are not splittable and each must be small enough for one task.
    save_typed(
        read_customers(spark, data_dir), path, "csv", maxRecordsPerFile=str(file_rows)
    )
    unbounded_spec = replace(
        STAGED_CUSTOMERS,
        fields=tuple(replace(field, length=None) for field in STAGED_CUSTOMERS.fields),
    )
    return load_typed(spark, path, unbounded_spec, "csv", multiLine="true")


def create_insert_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Create a sales ledger table in the catalog, append the staged sales and the sales feed, and read it back."""
    table = table or f"{SALES_LEDGER.name}_{uuid4().hex}"
    catalog.create_table(spark, table, SALES_LEDGER, output or unused_path(spark))
    staged_df = read_sales(spark, data_dir).select(
        "transaction_id", "customer_id", "transaction_date", "list_price"
    )
    catalog.insert_select(
        table, ["sale_id", "buyer_id", "sold_on", "amount"], staged_df
    )
    feed_df = read_table(spark, data_dir, SALES_FEED)
    feed_sales_df = feed_df.select(
        "order_status", "list_price", "customer_id", "transaction_id"
    )
    catalog.insert_select(
        table, ["note", "amount", "buyer_id", "sale_id"], feed_sales_df
    )
    return catalog.scan_table(spark, table)


def _load_once(
    spark: SparkSession, data_dir: str, export: Export, output: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, output)
    export.create_tables(warehouse)
    with scratch_scope():
        export.import_folder(
            warehouse, f"{land_exports(spark, data_dir, [export])}/{export.name}"
        )
    warehouse.commit()
    return export.staged_rows(warehouse)
