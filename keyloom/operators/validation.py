"""Validate all constraints of a multi-table model with one scan per table, one shuffle and no joins.

Each row emits its primary key, plus each foreign key tagged with its parent table. Counting these entries
per key reveals both duplicate primary keys and orphaned foreign keys. Counts are partially aggregated before
the shuffle, so a skewed parent key costs no more than any other.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from keyloom.functions.faults import any_of, row_violation_conditions
from keyloom.operators.joins import rows_matching
from keyloom.operators.relational import (
    constant,
    count_each,
    except_distinct,
    alias_columns,
    stack_labelled,
    union_all,
)
from keyloom.operators.sizing import is_small
from keyloom.session import run_concurrently
from keyloom.sources.scratch import materialize
from keyloom.spec import TableSpec

_ROW_RULE_KINDS = {"null": "not_null", "length": "length"}


class ConstraintViolationError(Exception):
    """Raised when tables about to be published violate their constraints or fail reconciliation."""


class _Rule(NamedTuple):
    kind: str
    table: str
    columns: tuple[str, ...]
    # Entries are grouped by register (a key namespace) and key. A primary key uses counter 0 of its table's
    # register, and foreign keys referencing it use the following counters. Each row-level rule has its own register.
    register: int
    counter: int = 0
    fault: Column | None = None


def validate_model(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Return one result row per declared rule, including rules with no violations.

    The columns are ``kind`` (``primary_key``, ``foreign_key``, ``not_null`` or ``length``), ``table_name``,
    ``column_names``, ``n_rows``, ``n_violations`` and ``ok``. Every row with a duplicate primary key counts as
    a violation. A foreign key containing a null never does.
    """
    registers = {spec.name: index for index, spec in enumerate(specs)}
    rules = _build_rules(specs, registers)
    slot_types = _key_slot_types(tables, rules)
    entries = union_all(
        _build_key_entries(
            tables[name], [r for r in rules if r.table == name], slot_types
        )
        for name in registers
    )
    count_exprs = {
        f"n{i}": F.count_if(F.col("counter") == i)
        for i in range(1 + max(rule.counter for rule in rules))
    }
    key_counts = entries.groupBy("register", *slot_types).agg(
        *alias_columns(count_exprs)
    )

    pk_count, *fk_counts = map(F.col, count_exprs)
    has_null = any_of(map(F.isnull, slot_types))
    violation_counts = [
        F.when(has_null | (pk_count > 1), pk_count),
        *[F.when(~has_null & (pk_count == 0), n) for n in fk_counts],
    ]
    sums = F.struct(
        F.sum(pk_count).alias("n_rows"),
        F.array(*map(F.sum, violation_counts)).alias("violations"),
    )
    # The collected list has one element per register, so its size is bounded by the number of rules.
    totals = F.map_from_entries(F.collect_list(F.struct("register", "sums"))).alias(
        "totals"
    )
    summary = key_counts.groupBy("register").agg(sums.alias("sums")).agg(totals)

    rule_metadata = constant(
        [
            {**rule._asdict(), "fault": None, "own": registers[rule.table]}
            for rule in rules
        ],
        "array<struct<kind: string, table: string, columns: array<string>, register: int, counter: int, own: int>>",
    )
    n_violations = F.coalesce(
        F.get(F.try_element_at("totals", "register")["violations"], "counter"), F.lit(0)
    )
    return summary.select("totals", F.inline(rule_metadata)).select(
        "kind",
        F.col("table").alias("table_name"),
        F.array_join("columns", ",").alias("column_names"),
        F.coalesce(F.try_element_at("totals", "own")["n_rows"], F.lit(0)).alias(
            "n_rows"
        ),
        n_violations.alias("n_violations"),
        (n_violations == 0).alias("ok"),
    )


def require_valid(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> None:
    """Raise ``ConstraintViolationError`` listing every failed rule if the model is invalid."""
    failures = [
        result for result in validate_model(tables, specs).collect() if not result.ok
    ]
    if failures:
        raise ConstraintViolationError(
            "; ".join(
                f"{f.kind} of {f.table_name}({f.column_names}): {f.n_violations} rows"
                for f in failures
            )
        )


def require_valid_change(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    written_keys: Mapping[str, DataFrame],
    deleted_keys: Mapping[str, DataFrame] | None = None,
) -> None:
    """Run ``require_valid`` incrementally on the rows affected by a change to a previously valid model.

    ``written_keys`` and ``deleted_keys`` map table names to the primary keys the change wrote and deleted. Scans
    select the written rows, the rows referencing a deleted key, and all their parents. Only those rows are shuffled
    and validated. Every written key must exist in its table. ``specs`` must list parents before their children.
    """
    specs = _prune_passing_row_rules(tables, specs)
    primary_keys = {spec.name: list(spec.primary_key) for spec in specs}
    keys_to_check = defaultdict(
        list,
        {name: [df.select(*primary_keys[name])] for name, df in written_keys.items()},
    )
    affected_rows = {}
    deleted_keys = deleted_keys or {}
    for spec in reversed(specs):
        table = tables[spec.name].select(
            *dict.fromkeys(spec.columns + _key_columns(spec))
        )
        primary_key = primary_keys[spec.name]
        for fk in spec.foreign_keys:
            if fk.parent in deleted_keys:
                deleted_parent_keys = (
                    deleted_keys[fk.parent]
                    .select(*primary_keys[fk.parent])
                    .toDF(*fk.columns)
                )
                child_keys = materialize(
                    rows_matching(table, deleted_parent_keys, fk.columns).select(
                        *primary_key
                    )
                )
                if not child_keys.isEmpty():
                    keys_to_check[spec.name].append(child_keys)
        if not keys_to_check[spec.name]:
            affected_rows[spec.name] = table.where(F.lit(False))
            continue
        affected_rows[spec.name] = materialize(
            _rows_with_keys(table, union_all(keys_to_check[spec.name]))
        )
        for fk in spec.foreign_keys:
            keys_to_check[fk.parent].append(
                affected_rows[spec.name]
                .select(*fk.columns)
                .toDF(*primary_keys[fk.parent])
            )

    def stack_written_table_keys(dfs: Mapping[str, DataFrame]) -> DataFrame:
        return stack_labelled(
            {
                name: dfs[name].select(F.to_json(F.struct(*primary_keys[name])))
                for name in written_keys
            }
        )

    missing_keys = except_distinct(
        stack_written_table_keys(written_keys).toDF("table_name", "key"),
        stack_written_table_keys(affected_rows),
    )
    _, first_missing = run_concurrently(
        missing_keys.sparkSession,
        partial(require_valid, affected_rows, specs),
        missing_keys.first,
    )
    if first_missing:
        raise ConstraintViolationError(
            f"the rows of {first_missing.table_name} do not add up: {first_missing.key} was not stored"
        )


def _prune_passing_row_rules(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> list[TableSpec]:
    """Return the specs, keeping only key fields for tables where a scan finds no row-level violations."""
    invalid_rows = {
        spec.name: tables[spec.name].where(
            any_of([F.lit(False), *row_violation_conditions(spec).values()])
        )
        for spec in specs
    }
    invalid_counts = dict(count_each(invalid_rows).collect())

    def keep_key_fields(spec: TableSpec) -> TableSpec:
        return replace(
            spec,
            fields=tuple(
                field for field in spec.fields if field.name in _key_columns(spec)
            ),
        )

    return [
        spec if invalid_counts[spec.name] else keep_key_fields(spec) for spec in specs
    ]


def _key_columns(spec: TableSpec) -> list[str]:
    return [
        *spec.primary_key,
        *[column for fk in spec.foreign_keys for column in fk.columns],
    ]


def _rows_with_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on a primary key. Unlike ``rows_matching``, this needs no skew detection."""
    lookup_keys = keys.toDF(*[f"_wanted_{column}" for column in keys.columns])
    join_conditions = [
        F.col(left).eqNullSafe(F.col(right))
        for left, right in zip(keys.columns, lookup_keys.columns)
    ]
    return table.join(
        F.broadcast(lookup_keys) if is_small(lookup_keys) else lookup_keys.distinct(),
        join_conditions,
        "semi",
    )


def _build_rules(
    specs: Sequence[TableSpec], registers: Mapping[str, int]
) -> list[_Rule]:
    rules = []
    reference_counts: Counter[str] = Counter()
    for spec in specs:
        if not spec.primary_key:
            raise ValueError(f"{spec.name} declares no primary key")
        rules.append(
            _Rule("primary_key", spec.name, spec.primary_key, registers[spec.name])
        )
        for fk in spec.foreign_keys:
            if fk.parent not in registers:
                raise ValueError(
                    f"{spec.name} refers to {fk.parent}, which is not part of the model"
                )
            reference_counts[fk.parent] += 1
            rules.append(
                _Rule(
                    "foreign_key",
                    spec.name,
                    fk.columns,
                    registers[fk.parent],
                    reference_counts[fk.parent],
                )
            )
        for reason, condition in row_violation_conditions(spec).items():
            kind, column = reason.split(":", 1)
            rules.append(
                _Rule(
                    _ROW_RULE_KINDS[kind],
                    spec.name,
                    (column,),
                    len(specs) + len(rules),
                    fault=condition,
                )
            )
    return rules


def _key_slot_types(
    tables: Mapping[str, DataFrame], rules: Sequence[_Rule]
) -> dict[str, str]:
    """Return a common type for each key position: bigint if all its columns are integral, otherwise string."""
    slot_types: dict[str, str] = {}
    for rule in rules:
        if rule.fault is None:
            for position, field in enumerate(
                tables[rule.table].select(*rule.columns).schema
            ):
                slot_types.setdefault(f"key{position}", "bigint")
                if not isinstance(field.dataType, IntegralType):
                    slot_types[f"key{position}"] = "string"
    return slot_types


def _build_key_entries(
    df: DataFrame, rules: Sequence[_Rule], slot_types: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one entry per key rule and per failed row-level rule.

    Shorter keys are padded with zeros. A failed row-level rule emits a null key, which counts as a violation.
    """
    rule_ids = constant(
        [i for i, rule in enumerate(rules) if rule.fault is None], "array<int>"
    )
    conditions = {
        i: rule.fault for i, rule in enumerate(rules) if rule.fault is not None
    }
    if conditions:
        with_failed_rules = F.concat(
            rule_ids,
            F.array(*[F.when(condition, i) for i, condition in conditions.items()]),
        )
        rule_ids = F.when(any_of(conditions.values()), with_failed_rules).otherwise(
            rule_ids
        )
    entries = df.withColumn("_rule", F.explode_outer(rule_ids)).where(
        F.isnotnull("_rule")
    )
    slot_exprs: dict[str, list[Column]] = {slot: [] for slot in slot_types}
    for i, rule in enumerate(rules):
        if rule.fault is None:
            for slot, value in zip_longest(
                slot_types, map(F.col, rule.columns), fillvalue=F.lit(0)
            ):
                slot_exprs[slot].append(
                    F.when(F.col("_rule") == i, value.cast(slot_types[slot]))
                )
    return entries.select(
        F.get(constant([rule.register for rule in rules], "array<int>"), "_rule").alias(
            "register"
        ),
        F.get(constant([rule.counter for rule in rules], "array<int>"), "_rule").alias(
            "counter"
        ),
        *[F.coalesce(*exprs).alias(slot) for slot, exprs in slot_exprs.items()],
    )
