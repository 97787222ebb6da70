"""Normalize a hierarchy, such as country, state and postcode, into one table per level with foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from keyloom.operators.joins import lookup_join
from keyloom.operators.keys import attach_ids, row_number_keys
from keyloom.operators.ordering import number_rows
from keyloom.session import run_concurrently
from keyloom.spec import Field, ForeignKey, TableSpec


@dataclass(frozen=True)
class Hierarchy:
    """``levels`` maps table names to their value column, from leaf to root. Ids are named ``<column>_id``.

    A member's natural key is its value plus its ancestors' values, so a state name in two countries gets two ids.
    """

    levels: Mapping[str, str]

    @property
    def specs(self) -> list[TableSpec]:
        """One table spec per level, with its primary key and a required foreign key to its parent level."""
        specs: list[TableSpec] = []
        for name, column in reversed(list(self.levels.items())):
            foreign_keys = tuple(
                ForeignKey(parent.primary_key, parent.name) for parent in specs[-1:]
            )
            fields = tuple(
                Field(fk.columns[0], LongType(), required=True) for fk in foreign_keys
            )
            specs.append(TableSpec(name, fields, (f"{column}_id",), foreign_keys))
        return specs

    def split(self, leaves: DataFrame) -> dict[str, DataFrame]:
        """Split ``leaves`` (one row per leaf member) into a table per level. Extra columns stay in the leaf table."""
        columns = list(self.levels.values())
        leaf_table = number_rows(leaves, columns, f"{columns[0]}_id")
        jobs = [
            partial(row_number_keys, leaf_table, columns[n:], f"{columns[n]}_id")
            for n in range(1, len(columns))
        ]
        members = [leaf_table, *run_concurrently(leaves.sparkSession, *jobs)]
        tables = {}
        for level, (name, column) in enumerate(self.levels.items()):
            table, ancestor_columns = members[level], columns[level + 1 :]
            if ancestor_columns:
                table = attach_ids(table, members[level + 1], ancestor_columns).drop(
                    *ancestor_columns
                )
            tables[name] = table.select(
                f"{column}_id", *[c for c in table.columns if c != f"{column}_id"]
            )
        return tables

    def flatten(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Denormalize the tables into one row per leaf member with the values and ids of all levels."""
        (name, column), *lower_levels = reversed(list(self.levels.items()))
        flat = tables[name]
        for name, next_column in lower_levels:
            flat = lookup_join(tables[name], flat, [f"{column}_id"], "inner")
            column = next_column
        return flat
