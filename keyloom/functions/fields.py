"""Strict parsing of CSV fields.

Spark's CSV reader and casts are permissive: they repair stray quotes, trim numbers and accept ``1e3``,
``2024-1-5`` or ``yes``. Ingestion must reject those, so each field is validated against its format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# The only accepted format for each non-string type.
_TYPE_PATTERNS = {
    IntegerType: "-?[0-9]+",
    LongType: "-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]+)?",
    DateType: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BooleanType: "(?i:true|false)",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of field values, or return null if its quoting is malformed.

    An unquoted empty field becomes null, and a quoted empty field becomes an empty string.
    """
    terminated = F.concat(line, F.lit(","))
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )
    return F.transform(fields, _unquote_field)


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; null if malformed or out of range. Decimals round half away from zero."""
    if isinstance(data_type, StringType):
        return text
    if type(data_type) not in _TYPE_PATTERNS:
        raise ValueError(
            f"export files cannot hold a column of type {data_type.simpleString()}"
        )
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
