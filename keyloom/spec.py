"""Table specifications: column types, string lengths, nullability and key constraints.

Parquet enforces none of these, so they are declared here and validated by queries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition. ``length`` is the maximum in code points; ``required`` rejects nulls, not empty strings."""

    name: str
    type: DataType
    length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose non-null values must reference the primary key of the ``parent`` table."""

    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A named table with its columns and keys."""

    name: str
    fields: tuple[Field, ...] = ()
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so that invalid rows can be read and reported."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields for reuse in another table spec."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)
