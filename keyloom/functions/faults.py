"""Data quality predicates for missing values and schema violations. They never evaluate to null."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from keyloom.functions.text import normalize_text
from keyloom.spec import Field, TableSpec

_INTEGER_BIT_WIDTHS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of the matching conditions, comma-separated in input order, or an empty string if none."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    # With concat_ws, all conditions would be fused into one generated method too large for the JIT compiler.
    return F.when(
        any_of(conditions.values()), F.array_join(F.array_compact(labels), ",")
    ).otherwise("")


def is_missing(field: StructField) -> Column:
    """Check for null or an empty string. Spaces and zero do not count as missing."""
    return F.isnull(field.name) | is_empty(field)


def is_empty(field: StructField) -> Column:
    """Check for an empty string."""
    return _string_only_condition(field, F.col(field.name) == "")


def is_only_spaces(field: StructField) -> Column:
    """Check for a non-empty string that contains only spaces."""
    return _string_only_condition(
        field, (F.col(field.name) != "") & (F.trim(field.name) == "")
    )


def is_missing_token(field: StructField, tokens: Sequence[str]) -> Column:
    """Check for a missing-value placeholder such as ``n/a``, ignoring case and surrounding spaces."""
    if not isinstance(field.dataType, StringType):
        return F.lit(False)
    lowercase_tokens = [token.lower() for token in tokens]
    # Lowercasing is slow and never shortens a string, so short-circuit on length first.
    is_short = F.length(F.trim(field.name)) <= max(
        map(len, lowercase_tokens), default=0
    )
    return (
        F.isnotnull(field.name)
        & is_short
        & normalize_text(field.name).isin(lowercase_tokens)
    )


def is_too_long(field: Field, value: Column) -> Column:
    """Check whether a string exceeds its declared length, counting trailing spaces."""
    if field.length is None:
        return F.lit(False)
    return value.isNotNull() & (F.length(value) > field.length)


def is_unsafe_cast(field: Field, source_type: DataType) -> Column:
    """Check whether a cast from ``source_type`` to the declared type would fail, or truncate a number or string."""
    value = F.col(field.name)
    if isinstance(source_type, IntegralType) and isinstance(field.type, IntegralType):
        # A cast that overflows throws internally, which is slow when most rows overflow.
        limit = 2 ** (_INTEGER_BIT_WIDTHS[field.type.simpleString()] - 1)
        return value.isNotNull() & ~value.between(-limit, limit - 1)
    cast_value = value.try_cast(field.type)
    if isinstance(source_type, FractionalType) and isinstance(field.type, IntegralType):
        return value.isNotNull() & (cast_value.isNull() | (value % 1 != 0))
    return (value.isNotNull() & cast_value.isNull()) | is_too_long(field, cast_value)


def row_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Return the row-level violation predicates for ``spec``, sorted by key: ``length:<column>``, ``null:<column>``."""
    violations = {f"null:{name}": F.isnull(name) for name in spec.required}
    for field in spec.fields:
        if field.length is not None:
            violations[f"length:{field.name}"] = is_too_long(field, F.col(field.name))
    return {reason: violations[reason] for reason in sorted(violations)}


def _string_only_condition(field: StructField, condition: Column) -> Column:
    return (
        F.isnotnull(field.name) & condition
        if isinstance(field.dataType, StringType)
        else F.lit(False)
    )
