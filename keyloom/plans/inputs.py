"""Readers for the staged tables and exports in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.relational import stack_labelled
from keyloom.sales.model import STAGED, STAGED_CUSTOMERS, STAGED_SALES
from keyloom.session import run_concurrently
from keyloom.sources.exports import Export, read_lines, unpack_exports
from keyloom.sources.files import SharedPath
from keyloom.sources.scratch import scratch_folder
from keyloom.sources.tables import read_table
from keyloom.spec import TableSpec


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged sales table, which includes denormalized product attributes."""
    return read_table(spark, data_dir, STAGED_SALES)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged customer table, which includes denormalized address columns."""
    return read_table(spark, data_dir, STAGED_CUSTOMERS)


def check_staged_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    """Run ``check`` on the staged sales and customers and union the results, labelled by ``table_name``."""
    results = run_concurrently(
        spark,
        *[partial(check, read_table(spark, data_dir, spec), spec) for spec in STAGED],
    )
    return stack_labelled(
        {spec.name: result_df for spec, result_df in zip(STAGED, results)}
    )


def read_export_lines(spark: SparkSession, data_dir: str, export: Export) -> DataFrame:
    """Read an export as ``file_name`` and ``line`` from its text file directory, falling back to its packed table."""
    export_dir = f"{data_dir}/{export.name}"
    if SharedPath(spark, export_dir).exists():
        return read_lines(spark.read, export_dir, export.line_end)
    return read_table(spark, data_dir, export.packed)


def land_exports(spark: SparkSession, data_dir: str, exports: Sequence[Export]) -> str:
    """Return a landing directory with one subdirectory of text files per export.

    Uses ``data_dir`` if it already has all the subdirectories. Otherwise, unpacks its packed export tables
    into text files in a scratch directory.
    """
    if all(
        SharedPath(spark, f"{data_dir}/{export.name}").exists() for export in exports
    ):
        return data_dir
    landing_dir = scratch_folder(spark)
    packed_dfs = {
        export.name: read_table(spark, data_dir, export.packed) for export in exports
    }
    run_concurrently(
        spark,
        *[
            partial(unpack_exports, df, f"{landing_dir}/{name}")
            for name, df in packed_dfs.items()
        ],
    )
    return landing_dir
