"""Tests that approximate jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from keyloom.operators import sketches
from keyloom.plans import auditing_sql, profiling, profiling_sql
from keyloom.plans.inputs import read_sales
from keyloom.sales import growth
from tests.support import to_multiset, by_first, create_df, run_sql


@pytest.fixture(params=["larger_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_counts(spark, data_dir):
    _, profile = run_sql(data_dir, profiling_sql.PROFILE_COLUMNS)
    _, table_sizes = run_sql(data_dir, auditing_sql.CHECK_KEY_UNIQUE)
    n_rows = {table: n for table, _, n, *_ in table_sizes}
    expected = {
        (t, c): (n_rows[t] - n_null, close(n) if n else 0)
        for t, c, n_null, n, *_ in profile
    }
    assert {
        row[:2]: row[2:]
        for row in profiling.approx_distinct_profile(spark, data_dir).collect()
    } == expected


def test_frequent_keys(spark, data_dir):
    reported = {
        row[:2]: row.approx_rows
        for row in profiling.approx_frequent_keys(spark, data_dir).collect()
    }
    for column in ("customer_id", "product_id"):
        _, counts = run_sql(
            data_dir, f"SELECT {column}, count(*) FROM transaction_orig GROUP BY ALL"
        )
        n_rows = sum(n for _, n in counts)
        for value, n in counts:
            estimate = reported.pop((column, value), None)
            if estimate is None:
                assert value is None or n < 0.01 * n_rows
            else:
                assert (
                    value is not None
                    and n >= 0.005 * n_rows
                    and abs(estimate - n) <= 0.005 * n_rows
                )
    assert not reported


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(500_000, numPartitions=6).select(
        F.when(F.col("id") % 10 != 5, key).alias("key")
    )
    (heavy_hitter,) = sketches.frequent_values(df, ["key"], 0.01).collect()
    assert (heavy_hitter.key_value, heavy_hitter.approx_rows) == (
        -1,
        pytest.approx(5000, abs=625),
    )


def test_quantiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT product_line, measure, list(amount ORDER BY amount)
           FROM transaction_orig UNPIVOT (amount FOR measure IN (list_price, standard_cost)) GROUP BY ALL""",
    )
    reported = {
        row[:2]: row
        for row in profiling.approx_price_quantiles(spark, data_dir).collect()
    }
    assert len(reported) == len(groups)
    for product_line, measure, values in groups:
        row, n = reported[product_line, measure], len(values)
        assert row.n_values == n and row.p01 <= row.p50 <= row.p99
        for value, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    amount = (F.col("id") * 7919 % 1_000_000 / 100).cast("decimal(16,2)")
    df = spark.range(1_000_000, numPartitions=6).select(
        amount.alias("price"), F.lit("all").alias("line")
    )
    (quantiles,) = sketches.amount_quantiles(
        df, ["line"], ["price"], {"low": 0.01, "middle": 0.5}
    ).collect()
    assert [float(quantiles.low), float(quantiles.middle)] == pytest.approx(
        [100, 5000], abs=20
    )


def test_orphan_key_detection(spark, data_dir):
    _, orphans = run_sql(data_dir, auditing_sql.CHECK_FOREIGN_KEY)
    reported = to_multiset(profiling.approx_orphan_screen(spark, data_dir))
    assert reported <= to_multiset(orphans)
    assert len(orphans) - len(reported) <= math.ceil(0.05 * len(orphans))


def test_key_filter_is_compact_with_low_false_positive_rate(spark):
    key_filter = sketches.build_key_filter(spark.range(0, 200_000, 2), "id")
    unmatched_df = sketches.absent_from_filter(spark.range(200_000), "id", key_filter)
    assert key_filter.count() <= 25_001
    assert by_first(unmatched_df.groupBy(F.col("id") % 2).count()) == {
        1: pytest.approx(100_000, rel=0.01)
    }


def test_key_growth(spark, data_dir):
    _, monthly_counts = run_sql(
        data_dir,
        """WITH sales AS (SELECT *, date_trunc('month', transaction_date)::DATE AS sold FROM transaction_orig)
           SELECT month, count(*) FILTER (sold = month), count(DISTINCT customer_id) FILTER (sold = month),
                  count(DISTINCT customer_id),
                  count(DISTINCT (product_id, brand, product_line, product_class, product_size))
           FROM (SELECT DISTINCT sold AS month FROM sales) JOIN sales ON sold <= month GROUP BY month""",
    )
    expected = {
        month: (n_sales, *map(close, counts))
        for month, n_sales, *counts in monthly_counts
    }
    assert by_first(profiling.approx_key_growth(spark, data_dir)) == expected


def test_incremental_summaries_match_full_recompute(spark, sample_dir):
    sales_df = read_sales(spark, sample_dir)
    before_cutoff = F.col("transaction_date") < "2023-06-15"
    incremental_df = growth.monthly_summaries(sales_df.where(before_cutoff)).union(
        growth.monthly_summaries(sales_df.where(~before_cutoff))
    )
    expected = by_first(growth.estimate_key_growth(growth.monthly_summaries(sales_df)))
    assert by_first(growth.estimate_key_growth(incremental_df)) == {
        m: (n, *map(close, counts)) for m, (n, *counts) in expected.items()
    }


def test_tuple_hash_distinguishes_null_positions(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), (None, None)]
    )
    assert df.select(sketches.tuple_hash(["a", "b"])).distinct().count() == 4
