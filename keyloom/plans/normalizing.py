"""Jobs that publish and validate the full five-table model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.relational import count_each, alias_columns, total, union_all
from keyloom.operators.screening import validate_records
from keyloom.plans.inputs import land_exports, read_customers, read_sales
from keyloom.sales import publish, split
from keyloom.sales.model import (
    EXPORTS,
    MODEL,
    MONEY_TOTAL,
    REJECTED_CARDS,
    REJECTED_SALES,
    STAGED_SALES,
)
from keyloom.sources.scratch import scratch_scope
from keyloom.sources.warehouse import Warehouse

PUBLISHED_SALES = "published_transactions"


def normalize_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize sales and customers into five validated tables, quarantine invalid rows, and reconcile row counts."""
    return _publish(spark, data_dir, output).read(publish.RECONCILIATION)


def normalize_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the five tables only if every row is valid, and report the invalid row count per table."""
    warehouse = Warehouse.create(spark, output)
    return publish.normalize_strictly(
        read_sales(spark, data_dir), read_customers(spark, data_dir), warehouse
    )


def normalize_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the model from export files and return row counts for the staged, rejected and model tables."""
    with scratch_scope():
        warehouse = publish.normalize_files(
            spark, land_exports(spark, data_dir, EXPORTS), output
        )
    imported_tables = [
        table
        for export in EXPORTS
        for table in (export.staged_table, export.rejected_table)
    ]
    tables = [
        *imported_tables,
        REJECTED_SALES,
        REJECTED_CARDS,
        *[spec.name for spec in MODEL],
    ]
    return count_each({table: warehouse.read(table) for table in tables})


def normalize_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted normalization and return each sale joined to its product and address.

    If ``output`` has no previous run, first simulate one that stops after writing the product and address tables.
    """
    sales = read_sales(spark, data_dir)
    customers = read_customers(spark, data_dir)
    interrupted_warehouse = Warehouse(spark, output)
    if not interrupted_warehouse.tables:
        publish.normalize(sales, customers, interrupted_warehouse, stop_after_ids=True)
    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    publish.normalize(sales, customers, resumed_warehouse)
    flat_sales = split.flatten(publish.read_model(resumed_warehouse)).withColumnRenamed(
        "product_id", "product_id_old"
    )
    return flat_sales.select(
        "transaction_id",
        "customer_id",
        "product_id_old",
        "brand",
        "address",
        "postcode",
    )


def rebuild_flat_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the model and denormalize it back into flat sales to show that normalization is lossless.

    ``dob`` is cast to a string because many tools cannot represent the placeholder date in year 1.
    """
    flat_sales = split.flatten(publish.read_model(_publish(spark, data_dir, output)))
    return flat_sales.withColumn("dob", F.col("dob").cast("string"))


def reconcile_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile staged sales counts and amounts by month and outcome: published, rejected or dropped as a duplicate."""
    warehouse = Warehouse.create(spark, output)
    outcome_by_table = {PUBLISHED_SALES: "published", REJECTED_SALES: "rejected"}
    with scratch_scope():
        validated = validate_records(read_sales(spark, data_dir), STAGED_SALES)
        warehouse.create_table(PUBLISHED_SALES, validated.drop("reasons").schema)
        warehouse.create_table(REJECTED_SALES, validated.schema)
        warehouse.append_routed(
            validated,
            F.when(F.col("reasons") == "", PUBLISHED_SALES).otherwise(REJECTED_SALES),
        )
    warehouse.commit(complete=True)

    records = union_all(
        warehouse.read(table).select(
            F.lit(outcome).alias("own_fate"), *STAGED_SALES.columns, "n_copies"
        )
        for table, outcome in outcome_by_table.items()
    )
    month = F.trunc("transaction_date", "month").alias("sale_month")
    metrics = {
        "n_rows": F.count("*"),
        "total_price": total("list_price"),
        "total_cost": total("standard_cost"),
    }
    deduplicated_totals = records.groupBy(month, "own_fate", "n_copies").agg(
        *alias_columns(metrics)
    )
    # Each record counts once under its own outcome; its other source rows count as duplicates.
    weights = F.explode(
        F.create_map("own_fate", F.lit(1), F.lit("copy"), F.col("n_copies") - 1)
    )
    by_outcome = (
        deduplicated_totals.select("*", weights.alias("fate", "n"))
        .where(F.col("n") > 0)
        .groupBy("sale_month", "fate")
    )
    totals = by_outcome.agg(
        *[F.sum(F.col(metric) * F.col("n")).alias(metric) for metric in metrics]
    )
    return totals.withColumns(
        {
            column: F.col(column).cast(MONEY_TOTAL)
            for column in ("total_price", "total_cost")
        }
    )


def _publish(spark: SparkSession, data_dir: str, output: str | None) -> Warehouse:
    warehouse = Warehouse.create(spark, output)
    publish.normalize(
        read_sales(spark, data_dir), read_customers(spark, data_dir), warehouse
    )
    return warehouse
