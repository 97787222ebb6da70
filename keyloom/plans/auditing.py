"""Jobs that audit the staged tables for missing values and constraint violations."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from keyloom.operators import constraints, profiling
from keyloom.operators.gaps import find_gaps
from keyloom.operators.joins import lookup_join
from keyloom.operators.oddities import find_outlier_amounts, find_inconsistent_spellings
from keyloom.operators.relational import (
    count_by,
    except_distinct,
    alias_columns,
    project_literal,
    recode_boolean,
)
from keyloom.operators.screening import rejected, validate_records, filter_valid_rows
from keyloom.operators.validation import validate_model
from keyloom.operators.versions import latest_versions
from keyloom.plans.inputs import check_staged_tables, read_customers, read_sales
from keyloom.sales.model import (
    FEED_BY_TABLE,
    MISSING_TOKENS,
    ID,
    PRODUCT_KEY,
    REJECTED_CARDS,
    REJECTED_SALES,
    STAGED,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    TEXT,
    TRUE_FLAGS,
    VERSION_ORDER,
)
from keyloom.session import run_concurrently
from keyloom.sources.scratch import materialize, scratch_scope
from keyloom.sources.tables import read_table
from keyloom.sources.warehouse import Warehouse
from keyloom.spec import ForeignKey, TableSpec


def _build_key_spec(name: str, *primary_key: str, **parents: str) -> TableSpec:
    foreign_keys = tuple(
        ForeignKey((column,), parent) for column, parent in parents.items()
    )
    return TableSpec(name, primary_key=primary_key, foreign_keys=foreign_keys)


ORDER_MODEL = (
    _build_key_spec("region", "r_regionkey"),
    _build_key_spec("nation", "n_nationkey", n_regionkey="region"),
    _build_key_spec("customer", "c_custkey", c_nationkey="nation"),
    _build_key_spec("supplier", "s_suppkey", s_nationkey="nation"),
    _build_key_spec("part", "p_partkey"),
    _build_key_spec("orders", "o_orderkey", o_custkey="customer"),
    _build_key_spec(
        "lineitem",
        "l_orderkey",
        "l_linenumber",
        l_orderkey="orders",
        l_partkey="part",
        l_suppkey="supplier",
    ),
)


def audit_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged columns containing nulls or empty strings, to decide which target columns are nullable."""
    return profiling.audit_missing(
        {spec.name: read_table(spark, data_dir, spec) for spec in STAGED}
    )


def audit_missing_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, space-only and ``n/a`` values per column."""
    return check_staged_tables(
        spark,
        data_dir,
        lambda df, _: profiling.count_missing_by_kind(df, MISSING_TOKENS),
    )


def list_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged rows with missing values, along with the affected columns."""
    return check_staged_tables(
        spark,
        data_dir,
        lambda df, spec: profiling.incomplete_rows(df, *spec.primary_key),
    )


def audit_flag_recoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boolean each raw flag value maps to, exposing values that recoding would silently lose."""
    flag_counts = count_by(read_customers(spark, data_dir), list(TRUE_FLAGS))
    recoded = recode_boolean(
        flag_counts.withColumn("raw", F.struct(*TRUE_FLAGS)), TRUE_FLAGS
    )
    flag_structs = [
        F.struct(
            *alias_columns(
                {
                    "column_name": flag,
                    "raw_value": F.col("raw")[flag],
                    "recoded": F.col(flag),
                }
            )
        )
        for flag in TRUE_FLAGS
    ]
    unpivoted = recoded.select(F.inline(F.array(*flag_structs)), "n_rows")
    return unpivoted.groupBy("column_name", "raw_value", "recoded").agg(
        F.sum("n_rows").alias("n_rows")
    )


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged table's id column is unique by comparing exact row and distinct counts."""

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        (column,) = spec.primary_key
        return project_literal(
            constraints.check_key_unique(df, column), column_name=column
        )

    return check_staged_tables(spark, data_dir, check_table)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required columns that contain nulls in the staged tables."""
    return check_staged_tables(
        spark, data_dir, lambda df, spec: constraints.check_not_null(df, spec.required)
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate or null primary keys, distinguishing exact duplicates from conflicting records."""

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        return constraints.check_primary_key(df, spec.primary_key).toDF(
            "key_value", "n_rows", "n_versions"
        )

    return check_staged_tables(spark, data_dir, check_table)


def explain_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that differ between rows with the same id, to distinguish corrections from reused ids."""

    def explain_table_conflicts(df: DataFrame, spec: TableSpec) -> DataFrame:
        return constraints.explain_conflicts(df, spec.primary_key).withColumnRenamed(
            *spec.primary_key, "key_value"
        )

    return check_staged_tables(spark, data_dir, explain_table_conflicts)


def find_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the transaction id sequence, which suggest missing sales."""
    return find_gaps(read_sales(spark, data_dir), "transaction_id")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer ids that violate the foreign key from sales to customers, with their sales counts."""
    sales = read_sales(spark, data_dir)
    customers = read_customers(spark, data_dir)
    return constraints.check_foreign_key(sales, "customer_id", customers, "customer_id")


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids that have sales but no customer record, using a null-safe set difference."""
    sales = read_sales(spark, data_dir)
    customers = read_customers(spark, data_dir)
    return except_distinct(sales.select("customer_id"), customers.select("customer_id"))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that would not fit a database with the declared string lengths and 32-bit ids."""

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        narrowed_fields = tuple(
            replace(field, type=IntegerType()) if field.type == ID else field
            for field in spec.fields
        )
        return constraints.check_type_bounds(df, replace(spec, fields=narrowed_fields))

    return check_staged_tables(spark, data_dir, check_table)


def find_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exact duplicate sales rows, which violate first normal form."""
    return constraints.duplicate_rows(
        read_sales(spark, data_dir), STAGED_SALES.primary_key
    )


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that differ from a more frequent value only in case or spacing and would get separate ids."""

    def find_table_variants(df: DataFrame, spec: TableSpec) -> DataFrame:
        return find_inconsistent_spellings(
            df, [field.name for field in spec.fields if field.type == TEXT]
        )

    return check_staged_tables(spark, data_dir, find_table_variants)


def find_implausible_prices(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """List sales whose price is non-positive, or at least ``factor`` times above or below the variant's mode."""
    outliers = find_outlier_amounts(
        read_sales(spark, data_dir), PRODUCT_KEY, "list_price", factor
    )
    return outliers.select(
        "transaction_id",
        *PRODUCT_KEY,
        "list_price",
        F.col("usual").alias("usual_price"),
        "finding",
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write staged rows that fail validation to quarantine tables, and list them with all rejection reasons."""
    warehouse = Warehouse.create(spark, output)
    quarantine_tables = {
        STAGED_SALES.name: REJECTED_SALES,
        STAGED_CUSTOMERS.name: REJECTED_CARDS,
    }

    def quarantine(df: DataFrame, spec: TableSpec) -> DataFrame:
        with scratch_scope():
            warehouse.write(
                {quarantine_tables[spec.name]: rejected(validate_records(df, spec))}
            )
        record_id = F.col(*spec.primary_key).alias("record_id")
        return warehouse.read(quarantine_tables[spec.name]).select(
            record_id, "n_copies", "reasons"
        )

    report = check_staged_tables(spark, data_dir, quarantine)
    warehouse.commit(complete=True)
    return report


def find_quarantine_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the change feed contains a valid version of each rejected staged row.

    ``corrected_by`` and ``corrected_at`` identify the latest valid version, or are null if the source has sent none.
    """

    def find_corrections(df: DataFrame, spec: TableSpec) -> DataFrame:
        primary_key = spec.primary_key
        rejected_rows = materialize(
            rejected(validate_records(df, spec)).select(*primary_key, "reasons")
        )
        valid_versions = filter_valid_rows(
            read_table(spark, data_dir, FEED_BY_TABLE[spec]), spec
        ).select(*primary_key, *VERSION_ORDER)
        with_corrections = lookup_join(
            rejected_rows,
            latest_versions(valid_versions, primary_key, VERSION_ORDER),
            primary_key,
        )
        return with_corrections.toDF(
            "record_id", "reasons", "corrected_at", "corrected_by"
        )

    return check_staged_tables(spark, data_dir, find_corrections)


def validate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all primary and foreign keys of an existing model of orders and line items in one run."""
    tables = run_concurrently(
        spark, *[partial(read_table, spark, data_dir, spec) for spec in ORDER_MODEL]
    )
    return validate_model(
        {spec.name: df for spec, df in zip(ORDER_MODEL, tables)}, ORDER_MODEL
    )
