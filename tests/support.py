"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Simulate cluster-scale plans by disabling automatic broadcast joins and shuffle partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def by_first(result):
    """Collect a DataFrame into a dict mapping the first column, which must be unique, to the remaining values."""
    rows = result.collect()
    mapping = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(mapping) == len(rows)
    return mapping


def snapshot(warehouse, tables=None):
    """Return the rows of the given warehouse tables (all by default), keyed by table name."""
    return {
        name: to_multiset(warehouse.read(name)) for name in tables or warehouse.tables
    }


def get_physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def get_largest_task_share(result):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task
        for row in result.select("*", F.spark_partition_id().alias("task")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def records_shuffled(spark, in_bytes=False):
    """Yield a list that is filled on exit with the shuffle write records (or bytes) of each stage in the block."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark quickly evicts skipped stages from its status store, so ignore stages that have no info.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        counts.append(
            attempt.shuffleWriteBytes() if in_bytes else attempt.shuffleWriteRecords()
        )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(result, data_dir, sql):
    """Assert that `result` has the query's columns in order and its rows in any order, with doubles within 1e-9."""
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    if all(dtype != "double" for _, dtype in result.dtypes):
        actual = to_multiset(result)
        expected_counts = to_multiset(expected)
        assert (actual - expected_counts, expected_counts - actual) == (
            Counter(),
            Counter(),
        )
        return

    def get_sort_key(row):
        return repr(
            [
                value
                for value, (_, dtype) in zip(row, result.dtypes)
                if dtype != "double"
            ]
        )

    def to_approx_row(row):
        return tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )

    actual = sorted(map(tuple, result.collect()), key=get_sort_key)
    assert actual == [to_approx_row(row) for row in sorted(expected, key=get_sort_key)]
