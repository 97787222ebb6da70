"""Tests for data model corrections, deletions, audits, merges and copies, using hand-computed cases."""

import pytest
from keyloom.sources.warehouse import Warehouse
from tests.datasets import card, make_feed_message, sale, write_tables
from tests.support import by_first, records_shuffled, settings


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write input tables covering four customer deletion scenarios.

    Customer 1 is deleted but their sale remains, 2 is deleted along with their sale,
    3 shares an address with 2, and 4 is deleted and later reinserted.
    """
    return write_tables(
        tmp_path_factory.mktemp("leavers"),
        transaction_orig=[sale(1), sale(2, customer_id=2), sale(3, customer_id=4)],
        customer_orig=[card(1, address="9 Quay"), card(2), card(3), card(4)],
        transaction_feed=[
            make_feed_message(1, sale(2, customer_id=2), 5),
            make_feed_message(2, sale(3, customer_id=4, brand=None), 6),
        ],
        customer_feed=[make_feed_message(1, card(4), changed=6)],
        transaction_deletions=[
            make_feed_message(n, {"transaction_id": key}, 5)
            for n, key in enumerate([2, 2, 3, 77, None])
        ],
        customer_deletions=[
            make_feed_message(n, {"customer_id": n}, 5) for n in (1, 2, 4)
        ],
    )


def test_read_since_skips_rows_shared_between_snapshots(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.write({"t": spark.range(50).selectExpr("id", "'old' AS v")})
    warehouse.commit()
    baseline = Warehouse(spark, output)
    assert [df.count() for df in warehouse.read_since(baseline, "t")] == [0, 0]
    warehouse.append("t", spark.range(50, 52).selectExpr("id", "'added' AS v"))
    warehouse.upsert("t", spark.range(2).selectExpr("id", "'new' AS v"), ["id"])
    warehouse.remove_rows("t", spark.range(1, 52, 25))
    before, after = map(by_first, warehouse.read_since(baseline, "t"))
    assert (before, after) == ({0: "old", 1: "old", 26: "old"}, {0: "new", 50: "added"})
    warehouse.replace("t", warehouse.read("t"))
    assert [df.count() for df in warehouse.read_since(baseline, "t")] == [50, 49]


def test_read_matching_avoids_full_shuffle_after_large_upsert(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.write({"t": spark.range(20_000).selectExpr("id", "id % 1000 AS buyer")})
    warehouse.upsert("t", spark.range(2000).selectExpr("id", "-id AS buyer"), ["id"])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    ), records_shuffled(spark) as shuffle_counts:
        actual = by_first(
            warehouse.read_matching("t", spark.range(7, 8).toDF("buyer"), ["buyer"])
        )
    assert (
        actual == dict.fromkeys(range(2007, 20_000, 1000), 7)
        and sum(shuffle_counts) < 10_000
    )
