"""Create Spark catalog tables, insert rows with schema enforcement, and publish snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keyloom.operators.relational import conform_types, count_each
from keyloom.operators.validation import ConstraintViolationError
from keyloom.session import run_concurrently
from keyloom.sources.files import SharedPath
from keyloom.spec import Field, TableSpec


def create_table(
    spark: SparkSession, name: str, spec: TableSpec, path: str | None = None
) -> None:
    """Create an empty Parquet table, failing if the name or ``path`` is already in use.

    Length and not-null constraints are stored with the table as column metadata.
    """
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    if path is not None:
        SharedPath(spark, path).make_new_folder()
    spark.catalog.createTable(
        name, path, "parquet", StructType([_with_limits(f) for f in spec.fields])
    )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Return all rows and columns of a catalog table."""
    return spark.table(name)


def insert_select(name: str, columns: Sequence[str], df: DataFrame) -> None:
    """Append ``df`` to the table, mapping its columns to ``columns`` by position. Unlisted columns are null.

    A type or length violation, or a null in a required column, fails the insert without appending any rows.
    """
    fields = [
        Field(f.name, f.dataType, **f.metadata.get("limits", {}))
        for f in df.sparkSession.table(name).schema
    ]
    spec = TableSpec(name, tuple(fields))
    target_columns = {column.lower() for column in columns}
    if len(columns) != len(df.columns):
        raise ValueError(
            f"{len(columns)} columns are listed, but the rows have {len(df.columns)}"
        )
    if len(target_columns) != len(columns) or not target_columns <= {
        column.lower() for column in spec.columns
    }:
        raise ValueError(f"{list(columns)} are not distinct columns of {name}")
    not_null_checks = {
        c: F.coalesce(c, F.raise_error(F.lit(f"{name}.{c} is required")))
        for c in spec.required
    }
    conform_types(df.toDF(*columns), spec).withColumns(
        not_null_checks
    ).write.insertInto(name)


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str, prefix: str = ""
) -> str:
    """Publish each DataFrame as the full contents of the catalog table ``<prefix><name>``, readable by any tool.

    Writes plain Parquet to a new versioned subfolder of ``folder`` and returns its path. Table locations are
    updated only after all writes finish and row counts match their sources; a ``_SUCCESS`` marker is written last.
    Earlier snapshots are left in place, so queries that are still reading them are unaffected.
    """
    spark = next(iter(tables.values())).sparkSession
    version = 1 + max(
        (int(name) for name in SharedPath(spark, folder).names() if name.isdecimal()),
        default=0,
    )
    snapshot_path = f"{folder}/{version:06d}"
    SharedPath(spark, snapshot_path).make_new_folder()
    paths = {
        name: SharedPath(spark, f"{snapshot_path}/{name}").qualified()
        for name in tables
    }
    writes = [partial(df.write.parquet, paths[name]) for name, df in tables.items()]
    expected_counts, *_ = run_concurrently(spark, count_each(tables).collect, *writes)
    written_counts = count_each(
        {
            name: spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        }
    )
    if mismatches := set(written_counts.collect()) - set(expected_counts):
        raise ConstraintViolationError(
            f"published tables do not have the size of their source: {sorted(mismatches)}"
        )
    for name, path in paths.items():
        if spark.catalog.tableExists(prefix + name):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'",
                {"name": prefix + name},
            )
        else:
            spark.catalog.createTable(
                prefix + name, path, "parquet", tables[name].schema
            )
    SharedPath(spark, f"{snapshot_path}/_SUCCESS").write_new_text("")
    return snapshot_path


def _with_limits(field: Field) -> StructField:
    constraints = {"required": field.required} | (
        {} if field.length is None else {"length": field.length}
    )
    return StructField(field.name, field.type, metadata={"limits": constraints})
