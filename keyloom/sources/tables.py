"""File I/O with explicit schemas. Types are not inferred, so a postcode like ``0042`` keeps its leading zeros."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.relational import conform_types
from keyloom.spec import TableSpec

# Preserve surrounding whitespace. An unquoted empty field is null; a quoted one is an empty string.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's default nullValue turns empty strings into nulls, so override it with a sentinel that no file contains.
_NO_NULL_MARKER = uuid4().hex
_TEXT_FORMATS = {"csv": _CSV_DIALECT, "json": {}}
_TYPED_FORMATS = ("parquet", "orc")


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without validation. If ``spec`` has no fields, read all columns."""
    reader = spark.read.schema(spec.schema) if spec.fields else spark.read
    return reader.parquet(f"{data_dir}/{spec.name}.parquet")


def load_typed(
    spark: SparkSession, path: str, spec: TableSpec, file_format: str, **options: str
) -> DataFrame:
    """Read CSV, JSON, Parquet or ORC with the schema of ``spec``, failing on the first nonconforming value.

    To quarantine malformed lines and continue, use ``keyloom.sources.exports``.
    """
    reader = spark.read.options(
        **{"nullValue": _NO_NULL_MARKER, **_format_options(file_format), **options}
    )
    if file_format in _TEXT_FORMATS:
        reader = reader.schema(spec.schema).options(
            mode="FAILFAST", enforceSchema="false"
        )
    return conform_types(reader.load(path, file_format).select(*spec.columns), spec)


def save_typed(df: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write ``df`` to a new directory using the format options that ``load_typed`` expects."""
    df.write.format(file_format).options(
        **{**_format_options(file_format), **options}
    ).save(path)


def _format_options(file_format: str) -> dict[str, str]:
    if file_format not in (*_TEXT_FORMATS, *_TYPED_FORMATS):
        raise ValueError(f"unknown file format {file_format}")
    return _TEXT_FORMATS.get(file_format, {})
