"""Tests that medians are exact under any partitioning and that large groups are split across tasks."""

from collections import defaultdict
from statistics import median

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.operators import ordering
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    by_first,
    create_df,
    get_largest_task_share,
    settings,
)

ROWS = st.tuples(
    st.sampled_from(["a", "", None]),
    st.none() | st.integers(-9, 9).map(float),
    st.integers(1, 4),
)


@given(st.lists(ROWS, max_size=60), st.sampled_from(["1", "4", "17"]))
@example(
    [
        ("a", 1.0, 2),
        ("a", 4.0, 2),
        (None, 1.0, 1),
        (None, 2.0, 1),
        (None, 9.0, 3),
        ("", None, 1),
    ],
    "17",
)
def test_weighted_medians_equal_medians_of_expanded_values(spark, rows, partitions):
    expanded_values = defaultdict(list)
    for key, value, weight in rows:
        if value is not None:
            expanded_values[key] += [value] * weight
    with settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        actual = by_first(
            ordering.weighted_medians(
                create_df(spark, "k string, v double, n bigint", rows), ["k"], "v", "n"
            )
        )
    assert actual == {
        key: (median(values), len(values)) for key, values in expanded_values.items()
    }


@pytest.mark.parametrize("n_rows", [40_000, 40_001])
def test_large_group_is_distributed_across_tasks(
    spark, like_a_cluster, monkeypatch, n_rows
):
    task_shares = []
    repartition = ordering.one_task_per_slice

    def spy_on_repartition(sliced_df):
        task_shares.append(get_largest_task_share(repartition(sliced_df)))
        return repartition(sliced_df)

    monkeypatch.setattr(ordering, "one_task_per_slice", spy_on_repartition)
    df = spark.range(n_rows).withColumn("n", F.lit(1))
    assert to_multiset(ordering.weighted_medians(df, [], "id", "n")) == to_multiset(
        [((n_rows - 1) / 2, n_rows)]
    )
    assert max(task_shares) < 1 / 4
