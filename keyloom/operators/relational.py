"""Basic relational operators that follow SQL semantics for nulls and errors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from keyloom.functions.faults import any_of, is_unsafe_cast, is_missing
from keyloom.spec import TableSpec


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal to its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_rows(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of literal rows in the JVM. Columns omitted from a record are null."""
    unknown_columns = {name for row in records for name in row} - set(schema.names)
    if unknown_columns:
        raise ValueError(f"no such columns: {sorted(unknown_columns)}")
    structs = [
        F.struct(*[F.lit(row.get(f.name)).cast(f.dataType) for f in schema])
        for row in records
    ]
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(ArrayType(schema.toNullable())))
    )
    return df if records else df.where(F.lit(False))


def insert_values(df: DataFrame, records: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Append literal rows to ``df``."""
    return df.unionByName(literal_rows(df.sparkSession, records, df.schema))


def add_column_default(
    df: DataFrame, name: str, data_type: DataType | str, value: Any
) -> DataFrame:
    """Add a column set to ``value`` in every row. Raise if the name already exists (case-insensitive)."""
    if name.lower() in (column.lower() for column in df.columns):
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(value).cast(data_type))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns in one projection, so a column can reuse another's name."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def project_literal(df: DataFrame, **labels: Any) -> DataFrame:
    """Prepend literal columns, such as the name of the table that a result refers to."""
    return df.select(*alias_columns(labels), "*")


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return rows where ``column`` equals ``value``. Nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.where(F.isnull(column))


def filter_blank(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or an empty string."""
    return df.where(is_missing(df.schema[column]))


def without_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this keeps NaN and supports predicate pushdown."""
    return df.where(~any_of(map(F.isnull, columns)))


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single row with ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def count_each(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each DataFrame, counting all of them in one stage."""
    markers = stack_labelled(
        {name: df.select(F.lit(1).alias("_one")) for name, df in dfs.items()}
    )
    return group_by_including_empty(markers, "table_name", dfs).agg(
        F.count("_one").alias("n_rows")
    )


def count_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with ``n_distinct``, the exact number of distinct non-null values."""
    return df.agg(F.count_distinct(column).alias("n_distinct"))


def count_by(
    df: DataFrame, columns: Sequence[str], count_column: str = "n_rows"
) -> DataFrame:
    """Count the rows for each distinct tuple of ``columns``. Nulls compare equal."""
    return df.groupBy(*columns).agg(F.count("*").alias(count_column))


def group_by_including_empty(
    df: DataFrame, column: str, values: Iterable[Any]
) -> GroupedData:
    """Group by ``column``, adding a null-filled placeholder row for each of ``values`` so its group always exists."""
    group_keys = constant(
        list(values), f"array<{df.schema[column].dataType.simpleString()}>"
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(group_keys).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True).groupBy(column)


def total(column: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def most_frequent(value: Column, count_column: str) -> Column:
    """Aggregate to the non-null value with the highest ``count_column``. Ties resolve to the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(count_column), value.alias("value")))
    )["value"]


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct tuples of ``columns``. Nulls compare equal."""
    return df.select(*columns).distinct()


def exists_flag(df: DataFrame, predicate: Column, **labels: Any) -> DataFrame:
    """Return one row of ``labels`` if any row satisfies ``predicate``, otherwise an empty DataFrame."""
    return df.where(predicate).select(*alias_columns(labels)).limit(1)


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the library's standard sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def with_salt(df: DataFrame, salt_column: str) -> DataFrame:
    """Add a uniformly distributed per-row salt for spreading a skewed key across tasks.

    The salt hashes the row's position in its partition, so even identical rows get different salts. Partitions
    are sorted first, as in Spark's round-robin repartitioning, so task retries neither drop nor duplicate rows.
    """
    sort_keys = [
        F.col(f"`{column}`").cast("string") if "map<" in dtype else F.col(f"`{column}`")
        for column, dtype in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(F.xxhash64(*sort_keys), *sort_keys)
    return sorted_df.withColumn(
        salt_column, F.xxhash64(F.monotonically_increasing_id())
    )


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort rows in ``ascending`` order. Ties are salted so that a skewed key can span multiple tasks."""
    return with_salt(df, "_tie").orderBy(*ascending(columns), "_tie").drop("_tie")


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` that are not in ``right``. Nulls compare equal.

    ``subtract`` would join first, sending all duplicates of a row to one task. Here, partial aggregation
    collapses them before the only shuffle.
    """
    combined = union_all(
        [project_literal(left, _excluded=False), project_literal(right, _excluded=True)]
    )
    grouped = combined.groupBy(*left.columns).agg(
        F.bool_or("_excluded").alias("_excluded")
    )
    return grouped.where(~F.col("_excluded")).drop("_excluded")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates. Column names come from the first DataFrame."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def stack_labelled(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column with each one's key in the mapping."""
    return union_all(
        project_literal(df, **{label_column: name}) for name, df in dfs.items()
    )


def recode_boolean(df: DataFrame, true_values: Mapping[str, str]) -> DataFrame:
    """Convert string flags to booleans: true for an exact match, null for null, false otherwise."""
    return df.withColumns(
        {
            column: F.col(column) == true_value
            for column, true_value in true_values.items()
        }
    )


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform ``df`` to the column order and types of ``spec``, filling missing columns with null.

    A value that does not fit its type or length fails the query, regardless of ANSI mode.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns = {field.name: F.lit(None).cast(field.type) for field in spec.fields}
    for field in spec.fields:
        if field.name.lower() in source_types:
            value = F.col(field.name)
            error_message = F.concat(
                F.lit(f"value does not fit {spec.name}.{field.name}: "),
                value.cast("string"),
            )
            cast_guard = F.when(
                is_unsafe_cast(field, source_types[field.name.lower()]),
                F.raise_error(error_message),
            )
            columns[field.name] = cast_guard.otherwise(value.try_cast(field.type))
    return df.select(*alias_columns(columns))
