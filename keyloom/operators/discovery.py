"""Discover undeclared keys, functional dependencies and foreign keys. All reported counts are exact."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.bits import WORD_BITS, bit_mask
from keyloom.functions.faults import is_missing
from keyloom.operators.dependencies import (
    Dependency,
    collect_scores,
    count_projections,
    weigh_equally,
    weigh_tuples,
)
from keyloom.operators.relational import (
    constant,
    count_by,
    literal_rows,
    total,
    union_all,
)
from keyloom.operators.sketches import estimate_distinct_tuples
from keyloom.sources.scratch import materialize, scratch_scope

Candidate = TypeVar("Candidate")


def discover_minimal_keys(
    df: DataFrame, columns: Sequence[str], min_percent: int
) -> DataFrame:
    """Find the minimal column sets whose distinct count is at least ``min_percent`` of the row count.

    Returns ``key_columns``, ``n_columns`` and ``n_distinct``. Sketches estimate the boundary between keys
    and non-keys, so only the sets on either side of it need an exact count. A wrong estimate costs an
    extra pass but never changes the result.
    """
    schema = StructType.fromDDL("key_columns string, n_columns int, n_distinct bigint")
    candidates = subsets(columns)
    distinct_counts: dict[tuple[str, ...], int] = {}
    with scratch_scope():
        weighted = materialize(weigh_equally(df, columns))
        n_rows = weighted.count()

        def is_key(n_distinct: int) -> bool:
            return n_rows > 0 and n_distinct * 100 >= min_percent * n_rows

        def check_batch(batch: Sequence[tuple[str, ...]]) -> list[bool]:
            counts = dict(
                count_by(count_projections(weighted, batch), ["set_no"]).collect()
            )
            distinct_counts.update(
                {
                    column_set: counts.get(index, 0)
                    for index, column_set in enumerate(batch)
                }
            )
            return [is_key(distinct_counts[column_set]) for column_set in batch]

        predictions = dict(
            zip(candidates, map(is_key, estimate_distinct_tuples(weighted, candidates)))
        )
        keys = _find_minimal(candidates, frozenset, check_batch, predictions.get)
    records = [
        {
            "key_columns": ",".join(key),
            "n_columns": len(key),
            "n_distinct": distinct_counts[key],
        }
        for key in keys
    ]
    return literal_rows(df.sparkSession, records, schema)


def discover_minimal_dependencies(
    df: DataFrame, columns: Sequence[str], max_percent: int
) -> DataFrame:
    """Find the minimal functional dependencies that hold after removing at most ``max_percent`` of the rows.

    Returns ``determinant``, ``dependent`` and ``n_excess_rows``. A column that is not determined by all the
    others combined is pruned up front; for the rest, determinants grow by one column per pass.
    """
    schema = StructType.fromDDL(
        "determinant string, dependent string, n_excess_rows bigint"
    )
    candidates = [
        Dependency(left, right)
        for left in subsets(columns)
        for right in columns
        if right not in left
    ]
    excess_counts: dict[Dependency, int] = {}
    with scratch_scope():
        weighted = materialize(weigh_tuples(df, columns))
        (n_rows,) = weighted.agg(total("_weight")).first()

        def check_batch(batch: Sequence[Dependency]) -> list[bool]:
            excess_counts.update(
                {
                    dep: row.n_excess_rows
                    for dep, row in collect_scores(weighted, batch).items()
                }
            )
            return [
                n_rows > 0 and excess_counts[dep] * 100 <= max_percent * n_rows
                for dep in batch
            ]

        minimal = _find_minimal(
            candidates,
            lambda dep: frozenset(
                (column, dep.dependent) for column in dep.determinant
            ),
            check_batch,
            lambda dep: len(dep.determinant) < len(columns) - 1,
        )
    records = [
        {
            "determinant": ",".join(dep.determinant),
            "dependent": dep.dependent,
            "n_excess_rows": excess_counts[dep],
        }
        for dep in minimal
    ]
    return literal_rows(df.sparkSession, records, schema)


def discover_inclusions(tables: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Find cross-table column pairs where the parent has at least ``min_share`` of the child's distinct values.

    Covers all bigint and string columns, ignoring nulls and empty strings. One shuffle builds a bitmask of
    the columns containing each value, and all overlaps are derived from the value count per mask.
    """
    columns: list[dict[str, str]] = []
    values_by_type: dict[str, list[DataFrame]] = {}
    for table, df in tables.items():
        for column, data_type in df.dtypes:
            if data_type in ("bigint", "string"):
                values = df.where(~is_missing(df.schema[column])).select(
                    column, F.lit(len(columns))
                )
                values_by_type.setdefault(data_type, []).append(
                    values.toDF("value", "number")
                )
                columns.append({"table": table, "column": column})

    column_index = F.col("number")
    mask_words = [
        F.bit_or(
            F.when(
                column_index.between(offset, offset + WORD_BITS - 1),
                bit_mask(column_index),
            ).otherwise(0)
        )
        for offset in range(0, len(columns), WORD_BITS)
    ]
    masks = union_all(
        union_all(values)
        .groupBy("value")
        .agg(F.array(*mask_words).alias("mask"))
        .drop("value")
        for values in values_by_type.values()
    )
    columns_in_mask = F.filter(
        F.sequence(F.lit(0), F.lit(len(columns) - 1)),
        lambda n: F.getbit(F.get("mask", (n / WORD_BITS).cast("int")), n % WORD_BITS)
        == 1,
    )
    mask_counts = count_by(masks, ["mask"], "n")
    pairs = mask_counts.withColumn("child", F.explode(columns_in_mask)).withColumn(
        "parent", F.explode(columns_in_mask)
    )
    overlaps = materialize(
        pairs.groupBy("child", "parent").agg(F.sum("n").alias("n_shared"))
    )

    distinct_counts = overlaps.where(F.col("child") == F.col("parent")).select(
        "child", "n_shared"
    )
    column_metadata = constant(columns, "array<struct<table: string, column: string>>")
    child = F.get(column_metadata, "child")
    parent = F.get(column_metadata, "parent")
    return (
        overlaps.join(distinct_counts.toDF("child", "n_child"), "child")
        .join(distinct_counts.toDF("parent", "n_parent"), "parent")
        .where(
            (child["table"] != parent["table"])
            & (F.col("n_shared") >= min_share * F.col("n_child"))
        )
        .select(
            child["table"].alias("child_table"),
            child["column"].alias("child_column"),
            parent["table"].alias("parent_table"),
            parent["column"].alias("parent_column"),
            "n_child",
            "n_parent",
            "n_shared",
        )
    )


def subsets(
    columns: Sequence[str], max_size: int | None = None
) -> list[tuple[str, ...]]:
    """Return the non-empty subsets of ``columns``, smallest first, preserving column order within each."""
    return [
        subset
        for size in range(1, (max_size or len(columns)) + 1)
        for subset in combinations(columns, size)
    ]


def _find_minimal(
    candidates: Iterable[Candidate],
    as_set: Callable[[Candidate], frozenset],
    check_batch: Callable[[Sequence[Candidate]], Sequence[bool]],
    predict: Callable[[Candidate], bool],
) -> list[Candidate]:
    """Return the minimal candidates that pass a monotone check (if a set passes, so do all its supersets).

    Each iteration checks the smallest undecided candidates predicted to pass and the largest predicted to
    fail, because those results prune the most candidates.
    """
    sets = {candidate: as_set(candidate) for candidate in candidates}
    undecided = list(sets)
    passed: list[Candidate] = []
    while undecided:
        likely_pass = [c for c in undecided if predict(c)]
        likely_fail = [c for c in undecided if not predict(c)]
        batch = [
            c
            for c in likely_pass
            if not any(sets[other] < sets[c] for other in likely_pass)
        ]
        batch += [
            c
            for c in likely_fail
            if not any(sets[other] > sets[c] for other in likely_fail)
        ]
        for checked, holds in zip(batch, check_batch(batch)):
            if holds:
                passed.append(checked)
                undecided = [c for c in undecided if not sets[c] >= sets[checked]]
            else:
                undecided = [c for c in undecided if not sets[c] <= sets[checked]]
    return [c for c in passed if not any(sets[other] < sets[c] for other in passed)]
