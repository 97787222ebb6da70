"""A directory of Parquet tables with atomic multi-table commits.

Each change is written to a new subdirectory, and a small versioned manifest lists the paths that make up each
table. Changes become visible only when the next manifest is written, so a failed job leaves the previous
snapshot readable and partial writes are never exposed. Files are never overwritten or deleted.
Updates are merge-on-read: new rows are appended along with delete keys, which reads apply with an anti join.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.operators.joins import rows_matching
from keyloom.operators.relational import literal_rows, union_all
from keyloom.operators.sizing import estimated_bytes
from keyloom.session import run_concurrently
from keyloom.sources.files import SharedPath, list_files
from keyloom.sources.scratch import unused_path

# A (data path, delete keys path) pair. The delete keys apply to all earlier parts. Either path may be None.
Part = Sequence[str | None]


class Warehouse:
    """The latest committed snapshot of the tables under ``root``, plus changes made through this instance.

    Only one writer per directory is supported; a conflicting commit is rejected. ``root`` defaults to a new
    directory under ``spark.checkpoint.dir``. Pass ``version`` to read an earlier snapshot.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = str(root or unused_path(spark))
        self._lock, self._staged = Lock(), {}
        names = SharedPath(spark, f"{self.root}/_manifests").names()
        self.version = version or max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """An empty warehouse, refusing a folder that already exists."""
        warehouse = cls(spark, root)
        if SharedPath(spark, warehouse.root).exists():
            raise FileExistsError(f"{warehouse.root} already exists")
        return warehouse

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    @property
    def complete(self) -> bool:
        """Whether the job that populates this warehouse has finished."""
        return self.notes.get("complete", False)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later changes do not affect the returned DataFrame."""
        return self._read_parts(name, self._entry(name)["parts"])

    def read_matching(
        self, name: str, delivery: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Read the rows matching the batch ``delivery``, filtering first so deletes are applied only to matches."""
        return self._read_parts(
            name,
            self._entry(name)["parts"],
            partial(rows_matching, delivery=delivery, on=on),
        )

    def read_with_superseded(self, name: str) -> DataFrame:
        """Read a table without applying deletes. This avoids a join and is sufficient for detecting hot keys."""
        return self._read_paths(
            name,
            [data_path for data_path, _ in self._entry(name)["parts"] if data_path],
        )

    def read_since(self, baseline: Warehouse, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the table as of ``baseline`` and as of now, excluding rows that both read from the same file."""
        old_parts = baseline._entry(name)["parts"]
        new_parts = self._entry(name)["parts"]
        if baseline.root != self.root or list(map(tuple, old_parts)) != list(
            map(tuple, new_parts[: len(old_parts)])
        ):
            return baseline.read(name), self.read(name)
        delete_paths = [path for _, path in new_parts[len(old_parts) :] if path]
        before = baseline._read_paths(name, [])
        if delete_paths:
            before = rows_matching(
                baseline.read(name),
                self._read_paths(name, delete_paths),
                self._entry(name)["key"],
            )
        return before, self._read_parts(name, new_parts[len(old_parts) :])

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def create_table(
        self, name: str, schema: StructType, *, exist_ok: bool = False
    ) -> None:
        """Create an empty table."""
        if not (exist_ok and name in self._tables):
            self._refuse_existing(name)
            self._record({name: (schema, [])})

    def write(self, dfs: Mapping[str, DataFrame]) -> None:
        """Create tables from DataFrames concurrently. If any write fails, no table is created."""
        for name in dfs:
            self._refuse_existing(name)
        paths = run_concurrently(
            self.spark, *[partial(self._write_files, *table) for table in dfs.items()]
        )
        self._record(
            {
                name: (df.schema, [(path, None)])
                for (name, df), path in zip(dfs.items(), paths)
            }
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's data and schema with those of ``df``."""
        self._record({name: (df.schema, [(self._write_files(name, df), None)])})

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` without adding it to a table. Writing the returned DataFrame as ``name`` reuses its files."""
        path = self._write_files(name, df)
        self._staged[name] = (
            self.spark.read.schema(df.schema).parquet(f"{self.root}/{path}"),
            path,
        )
        return self._staged[name][0]

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` without modifying existing rows. Columns not in the table schema are ignored."""
        self._add(name, (self._write_files(name, self._fitted(name, df)), None))

    def append_routed(self, df: DataFrame, target_table: Column) -> None:
        """Append each row to the table named by ``target_table``, computing and writing ``df`` only once.

        ``df`` must contain the columns of all target tables; each table exposes only those in its own schema.
        """
        routed_dir = f"routed-{uuid4().hex}"
        df.withColumn("to", target_table).write.partitionBy("to").parquet(
            f"{self.root}/{routed_dir}"
        )
        for entry in SharedPath(self.spark, f"{self.root}/{routed_dir}").names():
            if entry.startswith("to="):
                name = entry.removeprefix("to=")
                self._fitted(name, df)
                self._add(name, (f"{routed_dir}/{entry}", None))

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df`` without reading any existing files. Its rows must be unique on ``key_columns``."""
        self._add(
            name, (self._write_files(name, self._fitted(name, df)),) * 2, key_columns
        )

    def remove_rows(
        self, name: str, keys: DataFrame, adding: DataFrame | None = None
    ) -> None:
        """Delete the rows that match ``keys`` on all of its columns, then append ``adding`` if given."""
        data_path = (
            None
            if adding is None
            else self._write_files(name, self._fitted(name, adding))
        )
        self._add(
            name,
            (
                data_path,
                self._write_files(name, self._fitted(name, keys, keys.columns)),
            ),
            keys.columns,
        )

    def compact(self, name: str) -> None:
        """Compact the newest parts into one, including each older part while it is at most twice their total size."""
        parts = self._entry(name)["parts"]
        start, total_bytes = len(parts), 0
        for data_path, delete_path in reversed(parts):
            part_bytes = estimated_bytes(
                self._read_paths(name, [data_path or delete_path])
            )
            if start < len(parts) and part_bytes > 2 * total_bytes:
                break
            start, total_bytes = start - 1, total_bytes + part_bytes
        if len(parts) - start > 1:
            key = self._entry(name).get("key")
            deletes = [path for _, path in parts[start:] if path and start]
            data_path = self._write_files(
                name, self._read_parts(name, parts[start:]).hint("rebalance")
            )
            delete_path = deletes and self._write_files(
                name, self._read_paths(name, deletes).select(*key).distinct()
            )
            parts[start:] = [(data_path, delete_path or None)]

    def unused_files(self) -> DataFrame:
        """Return the ``path`` of each unreferenced data file. Delete these only while no job uses the warehouse."""
        live_paths = [
            path
            for table in self._tables.values()
            for part in table["parts"]
            for path in part
            if path
        ]
        part_dir = F.substring_index(F.substring_index("path", "/", -3), "/", 2)
        return (
            list_files(self.spark, [self.root])
            .select("path")
            .where(~part_dir.isin(live_paths))
        )

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending changes, storing ``notes`` as metadata for the next run."""
        with self._lock:
            manifest = {"tables": self._tables, "notes": self.notes | notes}
            self._manifest(self.version + 1).write_new_text(json.dumps(manifest))
            self.version += 1
            self.notes = manifest["notes"]

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_manifests/{version:010d}.json")

    def _refuse_existing(self, name: str) -> None:
        if name in self._tables:
            raise ValueError(f"table {name} already exists in {self.root}")

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self._tables:
            raise LookupError(f"there is no table {name} in {self.root}")
        return self._tables[name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def _record(self, tables: Mapping[str, tuple[StructType, list[Part]]]) -> None:
        with self._lock:
            for name, (schema, parts) in tables.items():
                self._tables[name] = {"schema": schema.jsonValue(), "parts": parts}

    def _add(self, name: str, part: Part, key: Sequence[str] = ()) -> None:
        with self._lock:
            if key and self._entry(name).setdefault("key", list(key)) != list(key):
                raise ValueError(
                    f"the rows of {name} are superseded by {self._entry(name)['key']}, not by {key}"
                )
            self._entry(name)["parts"].append(part)

    def _read_parts(
        self,
        name: str,
        parts: Sequence[Part],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        key = self._entry(name).get("key")
        runs = [[]]
        delete_dfs = []
        for data_path, delete_path in parts:
            if delete_path:
                delete_dfs.append(
                    self._read_paths(name, [delete_path]).select(
                        F.lit(len(runs)), F.struct(*key)
                    )
                )
                runs.append([])
            runs[-1] += [data_path] if data_path else []
        if not delete_dfs:
            return prefilter(self._read_paths(name, runs[0]))
        data_df = union_all(
            self._read_paths(name, run).withColumn("_run", F.lit(n))
            for n, run in enumerate(runs)
        )
        is_stale = [
            F.col("_run") < F.col("_since"),
            *[F.col(c).eqNullSafe(F.col("_key")[c]) for c in key],
        ]
        return (
            prefilter(data_df)
            .join(union_all(delete_dfs).toDF("_since", "_key"), is_stale, "anti")
            .drop("_run")
        )

    def _read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_rows(self.spark, [], self._schema(name))
        return self.spark.read.schema(self._schema(name)).parquet(
            *[f"{self.root}/{path}" for path in paths]
        )

    def _write_files(self, name: str, df: DataFrame) -> str:
        staged_df, path = self._staged.get(name, (None, None))
        if df is not staged_df:
            path = f"{name}/{uuid4().hex}"
            df.write.parquet(f"{self.root}/{path}")
        return path

    def _fitted(
        self, name: str, df: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        schema = StructType(
            [
                field
                for field in self._schema(name)
                if field.name in columns or not columns
            ]
        )
        projected_df = df.select(*schema.names)
        if projected_df.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{name} holds {schema.simpleString()}, not {projected_df.schema.simpleString()}"
            )
        return projected_df


def store(dfs: Mapping[str, DataFrame], output: str | None = None) -> Warehouse:
    """Write DataFrames as the tables of a new warehouse and commit it as complete."""
    warehouse = Warehouse.create(next(iter(dfs.values())).sparkSession, output)
    warehouse.write(dfs)
    warehouse.commit(complete=True)
    return warehouse


def store_table(name: str, df: DataFrame, output: str | None = None) -> DataFrame:
    """Write ``df`` as the only table of a new warehouse and read it back."""
    return store({name: df}, output).read(name)
