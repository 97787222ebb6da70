"""Import CSV export files into typed staging tables, quarantining lines that cannot be parsed.

An export is either a text file in a landing folder or a subfolder of part files written by ``unpack_exports``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from keyloom.functions.faults import is_too_long
from keyloom.functions.fields import split_fields, parse_typed_value
from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import constant, sort_rows, total
from keyloom.session import run_concurrently
from keyloom.sources.files import list_files
from keyloom.sources.warehouse import Warehouse
from keyloom.spec import Field, TableSpec

_PARTITION_COLUMN = "export"
# File systems limit folder names to 255 bytes.
_MAX_LABEL_CHARS = 200
# Precedes the content of each line in a part file. Never appears in an encoded file name.
_LINE_MARKER = ">"


def unpack_exports(lines: DataFrame, folder: str) -> None:
    """Write a table of ``file_name`` and ``line`` to a landing folder as text, partitioned by export.

    Multiple tasks can write to each export's subfolder, so a large export is not bottlenecked on one task. Every
    line is prefixed with a marker because any line may start a part file, where a leading U+FEFF would be read as
    a byte order mark. A file name too long to use as a folder name is stored before that marker.
    """
    encoded_name = _encode_name(F.col("file_name"))
    prefixed_line = F.concat(
        F.when(F.length(encoded_name) > _MAX_LABEL_CHARS, encoded_name).otherwise(""),
        F.lit(_LINE_MARKER),
        "line",
    )
    labelled_lines = lines.select(
        _partition_label(F.col("file_name")).alias(_PARTITION_COLUMN),
        prefixed_line.alias("line"),
    )
    # Sort first; otherwise every task could create a part file in every partition folder.
    sort_rows(labelled_lines, [_PARTITION_COLUMN]).write.mode("append").partitionBy(
        _PARTITION_COLUMN
    ).text(folder)


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], line_end: str
) -> DataFrame:
    """Read the exports under ``path`` as ``file_name`` and ``line``, using ``spark.read`` or ``spark.readStream``."""
    raw_lines = reader.options(recursiveFileLookup="true", lineSep=line_end).text(path)
    raw_lines = raw_lines.select(
        "value", _folder_label().alias("label"), _source_file_name().alias("own_name")
    )
    label = F.col("label")
    prefix = F.substring_index("value", _LINE_MARKER, 1)
    encoded_name = F.when(label.startswith("of-"), F.substr(label, F.lit(4))).otherwise(
        prefix
    )
    return raw_lines.select(
        F.nvl2(
            label,
            F.url_decode(F.replace(encoded_name, F.lit("~"), F.lit("%"))),
            "own_name",
        ).alias("file_name"),
        F.nvl2(label, F.substr("value", F.length(prefix) + 2), "value").alias("line"),
    )


def is_header(spec: TableSpec) -> Column:
    """Check whether ``line`` equals the comma-separated column names, ignoring case."""
    header = ",".join(spec.columns)
    return (F.octet_length("line") == len(header.encode())) & F.col("line").rlike(
        rf"(?iu)\A{re.escape(header)}\z"
    )


def raw_fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``column_name`` and the raw string ``value`` of every field, skipping headers and malformed lines."""
    raw_values = F.when(F.array_size("_texts") == len(spec.fields), F.col("_texts"))
    column_name = F.get(constant(spec.columns, "array<string>"), "_place").alias(
        "column_name"
    )
    return (
        _split_lines(lines, spec)
        .select(F.posexplode(raw_values).alias("_place", "value"))
        .select(column_name, "value")
    )


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse every non-header line into typed columns, plus a rejection ``reason`` and ``column_name``.

    ``reason`` is null for a valid line, ``shape`` for invalid quoting or a wrong field count, and otherwise
    ``length`` or ``type`` for the first invalid field, which is identified by ``column_name``.
    """
    tokenized = _split_lines(lines, spec)
    raw_values = [F.get("_texts", index) for index in range(len(spec.fields))]
    typed = tokenized.withColumns(
        {
            f.name: parse_typed_value(raw_value, f.type)
            for f, raw_value in zip(spec.fields, raw_values)
        }
    )

    violations = [
        (
            is_too_long(f, F.col(f.name))
            if isinstance(f.type, StringType)
            else F.isnull(f.name) & (raw_value != "")
        )
        for f, raw_value in zip(spec.fields, raw_values)
    ]
    is_malformed = ~F.array_size("_texts").eqNullSafe(len(spec.fields))
    outcomes = [
        {},
        {"reason": "shape"},
        *[
            {"reason": "type" if f.length is None else "length", "column_name": f.name}
            for f in spec.fields
        ],
    ]
    first_violation = F.array_position(F.array(is_malformed, *violations), True).cast(
        "int"
    )
    outcome = F.get(
        constant(outcomes, "array<struct<reason: string, column_name: string>>"),
        first_violation,
    )
    # The generator blocks predicate pushdown, so filtering on the outcome cannot make Spark parse a line twice.
    return typed.select("file_name", "line", *spec.columns, F.inline(F.array(outcome)))


@dataclass(frozen=True)
class Export:
    """An export file type and its target tables for valid rows, rejected lines and per-file counts."""

    name: str
    spec: TableSpec
    staged_table: str
    rejected_table: str
    line_end: str = "\n"

    @property
    def log_table(self) -> str:
        return f"{self.name}_log"

    @property
    def packed(self) -> TableSpec:
        """The spec for delivering these files as a table, with one row per line."""
        return TableSpec(
            self.name, (Field("file_name", StringType()), Field("line", StringType()))
        )

    def create_tables(self, warehouse: Warehouse, *, exist_ok: bool = False) -> None:
        """Create the staged, rejected and log tables. Staged rows include their source file name."""
        rejected_fields = [
            StructField(name, StringType())
            for name in ("file_name", "line", "reason", "column_name")
        ]
        schemas = {
            self.staged_table: self.spec.schema.add("file_name", "string"),
            self.rejected_table: StructType(rejected_fields),
            self.log_table: StructType.fromDDL(
                "file_name string, n_lines bigint, n_headers bigint"
            ),
        }
        for name, schema in schemas.items():
            warehouse.create_table(name, schema, exist_ok=exist_ok)

    def import_folder(self, warehouse: Warehouse, folder: str) -> None:
        """Import new exports from ``folder``. Those whose names are already logged are skipped without being opened."""
        spark = warehouse.spark
        imported_labels = warehouse.read(self.log_table).select(
            _partition_label(F.col("file_name")).alias("label")
        )
        paths = [folder]
        if not imported_labels.isEmpty():
            label = F.coalesce(_folder_label(), _partition_label(_source_file_name()))
            files = list_files(spark, [folder]).select("path", label.alias("label"))
            # Collects only file names, so the result is no larger than the listing Spark already holds for the scan.
            new_files = lookup_join(files, imported_labels, ["label"], "anti").collect()
            paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in new_files
            ]
        if paths:
            self.import_lines(warehouse, read_lines(spark.read, paths, self.line_end))

    def import_lines(self, warehouse: Warehouse, lines: DataFrame) -> None:
        """Parse the lines once, route them to the staged or rejected table, and count them separately for the log."""
        is_valid = F.isnull("reason")
        parsed = parse_lines(lines, self.spec).withColumn(
            "line", F.when(~is_valid, F.col("line"))
        )
        target_table = F.when(is_valid, self.staged_table).otherwise(
            self.rejected_table
        )
        counts = lines.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_header(self.spec)).alias("n_headers"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_routed(parsed, target_table),
            lambda: warehouse.append(self.log_table, counts),
        )

    def staged_rows(self, warehouse: Warehouse) -> DataFrame:
        """Return the staged rows with only the columns declared in the spec."""
        return warehouse.read(self.staged_table).select(*self.spec.columns)

    def reconcile(self, warehouse: Warehouse) -> DataFrame:
        """Reconcile each file's logged line and header counts with its staged and rejected row counts."""
        counts = warehouse.read(self.log_table)
        for table, count_column in (
            (self.rejected_table, "n_rejected"),
            (self.staged_table, "n_loaded"),
        ):
            row_indicators = warehouse.read(table).select(
                "file_name", F.lit(1).alias(count_column)
            )
            counts = counts.unionByName(row_indicators, allowMissingColumns=True)
        report = counts.groupBy("file_name").agg(
            *[total(name).alias(name) for name in counts.columns[1:]]
        )
        return report.withColumn(
            "complete", F.col("n_loaded") == F.col("n_lines") - F.col("n_headers")
        )


def _split_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return lines.where(~is_header(spec)).select(
        "file_name", "line", split_fields(F.col("line")).alias("_texts")
    )


def _encode_name(name: Column) -> Column:
    """Percent-encode a name with ``~`` in place of ``%``, so that file systems and URIs leave it unchanged."""
    return F.translate(
        F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), "%", "~"
    )


def _partition_label(name: Column) -> Column:
    """Build an export's partition label from its encoded name, or from a SHA-256 digest if that is too long."""
    name_label = F.concat(F.lit("of-"), _encode_name(name))
    digest_label = F.concat(F.lit("sha-"), F.sha2(name, 256))
    return F.when(
        F.length(_encode_name(name)) > _MAX_LABEL_CHARS, digest_label
    ).otherwise(name_label)


def _folder_label() -> Column:
    """Return the partition label of a part file's parent folder, or null for any other file."""
    parent = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return F.when(
        parent.startswith(f"{_PARTITION_COLUMN}="), F.substring_index(parent, "=", -1)
    )


def _source_file_name() -> Column:
    # Spark reports URI-encoded file names, where a plus sign is literal and must not be decoded as a space.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
