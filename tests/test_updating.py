"""Tests that incremental loads tolerate reruns, late-arriving data and partial runs."""

from datetime import date

import pytest
from keyloom.plans import updating
from keyloom.sales import flat_updates, split
from keyloom.sales.model import ADDRESS_KEY, CUSTOMERS_FEED, SALES_FEED
from keyloom.sources.warehouse import Warehouse
from tests.datasets import card, make_feed_message, sale, write_tables
from tests.support import to_multiset, by_first


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("deliveries"),
        transaction_orig=[sale(1), sale(2, customer_id=7)],
        customer_orig=[card(1)],
        transaction_feed=[
            make_feed_message(1, sale(1, brand="Alpha"), changed=5),
            make_feed_message(2, sale(1, brand="Stale"), changed=4),
            make_feed_message(3, sale(3, customer_id=8)),
            make_feed_message(4, sale(4, customer_id=9)),
            make_feed_message(5, sale(2, list_price=None), changed=9),
        ],
        customer_feed=[
            make_feed_message(
                1,
                card(7, first_name="Boris", **dict.fromkeys(ADDRESS_KEY, "UNKNOWN")),
                changed=5,
            ),
            make_feed_message(2, card(9)),
            make_feed_message(3, card(1, gender=None)),
        ],
    )


@pytest.mark.parametrize(
    "job", [updating.extend_product_ids, updating.extend_address_ids]
)
def test_rerun_preserves_is_new_flags(spark, data_dir, output, job):
    first_run_rows = job(spark, data_dir, output).collect()
    assert any(row.is_new for row in first_run_rows) and to_multiset(
        job(spark, data_dir, output)
    ) == to_multiset(first_run_rows)


def test_late_corrected_sale_uses_address_as_of_transaction_date(spark, data_dir_of):
    transaction_dates = {
        1: date(2022, 12, 8),
        2: date(2025, 1, 2),
        3: date(2025, 1, 3),
        4: None,
    }
    data_dir = data_dir_of(
        customer_orig=[card(1, address="Old Street")],
        customer_feed=[make_feed_message(1, card(1, address="New Street"), changed=48)],
        transaction_feed=[
            make_feed_message(n, sale(n, transaction_date=day), changed=900)
            for n, day in transaction_dates.items()
        ],
    )
    address_by_feed_id = by_first(
        updating.address_at_time_of_sale(spark, data_dir).select("feed_id", "address")
    )
    assert address_by_feed_id == {
        1: "Old Street",
        2: "Old Street",
        3: "New Street",
        4: None,
    }


def test_append_stores_inserted_and_rejected_rows_separately(spark, data_dir, output):
    updating.append_new_transactions(spark, data_dir, output)
    read_table = Warehouse(spark, output).read
    expected = [sale(1), sale(2, customer_id=7), sale(4, customer_id=9)]
    assert to_multiset(read_table(updating.FLAT_SALES)) == to_multiset(
        row.values() for row in expected
    )
    assert by_first(
        read_table(flat_updates.REJECTED_DELIVERIES).select("feed_id", "outcome")
    ) == {
        1: "duplicate_key",
        2: "duplicate_key",
        3: "unknown_customer",
        5: "invalid",
    }


def test_subsequent_upsert_replaces_only_older_versions(
    spark, data_dir, data_dir_of, output
):
    updating.upsert_transactions(spark, data_dir, output)
    next_batch = [
        make_feed_message(8, sale(1, brand="Late"), changed=3),
        make_feed_message(9, sale(3, brand="Newer"), changed=3),
    ]
    result = updating.upsert_transactions(
        spark, data_dir_of(transaction_feed=next_batch), output
    )
    assert by_first(result.select("transaction_id", "brand", "origin")) == {
        1: ("Alpha", "replaced"),
        2: ("Velo", "replaced"),
        3: ("Newer", "inserted"),
        4: ("Velo", "inserted"),
    }
