"""Streams give the same result whatever the order of arrival, and survive a crash at the worst moments."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from keyloom.sales.model import ADDRESS_KEY, PRODUCT_ATTRIBUTES, SALES_FEED
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming import ingest, monitors, replay, replay_sql, runner
from tests.datasets import card, make_feed_message, sale
from tests.support import assert_matches_sql, to_multiset, by_first, create_df

# Per job: its statement, the function that starts its stream, and any surrogate id with the tuple it stands for.
STREAMS = {
    replay.stream_load_transactions: (
        replay_sql.STREAM_LOAD_TRANSACTIONS,
        ingest.start_import,
        (),
    ),
    replay.stream_dedup_transactions: (
        replay_sql.STREAM_DEDUP_TRANSACTIONS,
        ingest.start_deduplication,
        (),
    ),
    replay.stream_missing_audit: (
        replay_sql.STREAM_MISSING_AUDIT,
        monitors.start_missing_audit,
        (),
    ),
    replay.stream_orphan_sales: (
        replay_sql.STREAM_ORPHAN_SALES,
        monitors.start_orphan_watch,
        (),
    ),
    replay.stream_dependency_breaks: (
        replay_sql.STREAM_DEPENDENCY_BREAKS,
        monitors.start_dependency_watch,
        (),
    ),
    replay.stream_normalize_sales: (
        replay_sql.LATEST_VALID_SALES,
        ingest.start_sales_merge,
        ("product_id", "product_id_old", *PRODUCT_ATTRIBUTES),
    ),
    replay.stream_upsert_customers: (
        replay_sql.LATEST_VALID_CUSTOMERS,
        ingest.start_card_merge,
        ("address_id", *ADDRESS_KEY),
    ),
}


def assert_stream_output_correct(job, spark, data_dir):
    sql, _, id_and_tuple = STREAMS[job]
    result = job(spark, data_dir)
    assert_matches_sql(result.drop(*id_and_tuple[:1]), data_dir, sql)
    if id_and_tuple:
        links = set(to_multiset(result.select(*id_and_tuple)))
        assert (
            len(links)
            == len({link[0] for link in links})
            == len({link[1:] for link in links})
        )
        assert all(link[0] > 0 for link in links)


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job", [replay.stream_normalize_sales, replay.stream_upsert_customers]
)
def test_merging_streams(spark, request, job, folder):
    assert_stream_output_correct(job, spark, request.getfixturevalue(folder))


@pytest.mark.parametrize("job", STREAMS)
def test_scrambled_deliveries_with_crashes_before_and_after_a_commit(
    spark, messy_dir, monkeypatch, job
):
    crashes = {0: "before", 1: "after"}
    commit, start = Warehouse.commit, STREAMS[job][1]

    def crashing_commit(warehouse, **notes):
        moment = crashes.pop(notes.get("last_batch"), None)
        if moment != "before":
            commit(warehouse, **notes)
        if moment:
            raise InterruptedError

    def start_again_after_a_crash(*arguments, **options):
        with suppress(StreamingQueryException):
            start(*arguments, **options).awaitTermination()
        return start(*arguments, **options)

    monkeypatch.setattr(Warehouse, "commit", crashing_commit)
    monkeypatch.setattr(
        f"{start.__module__}.{start.__name__}", start_again_after_a_crash
    )
    monkeypatch.setattr(
        replay,
        "_arrival_periods",
        lambda _: [F.pmod("feed_id", 3) == n for n in range(3)],
    )
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    assert_stream_output_correct(job, spark, messy_dir)
    assert not crashes


@pytest.fixture
def inbox(spark, tmp_path):
    """A stream of sales messages, and a function that delivers some."""
    folder = tmp_path / "inbox"
    folder.mkdir()
    stream = spark.readStream.schema(SALES_FEED.schema).parquet(str(folder))
    return stream, lambda *rows: create_df(
        spark, SALES_FEED.schema, rows
    ).write.parquet(str(folder), "append")


def test_deduplication_survives_a_batch_that_was_never_acknowledged(
    spark, inbox, output
):
    stream, deliver = inbox
    deliver(make_feed_message(1, sale(1)), make_feed_message(2, sale(None)))
    ingest.start_deduplication(stream, output).awaitTermination()
    for acknowledgement in Path(output, "_progress", "commits").iterdir():
        acknowledgement.unlink()
    deliver(
        make_feed_message(3, sale(1), received=9999),
        make_feed_message(4, sale(None)),
        make_feed_message(5, sale(1, brand="")),
    )
    ingest.start_deduplication(stream, output).awaitTermination()
    messages = (
        Warehouse(spark, output).read("messages").select("transaction_id", "brand")
    )
    assert to_multiset(messages) == to_multiset([(1, "Velo"), (None, "Velo"), (1, "")])


def test_only_news_about_a_variant_rewrite_what_the_watch_has_stored(
    spark, inbox, output
):
    stream, deliver = inbox

    def catch_up(*rows):
        deliver(*rows)
        monitors.start_dependency_watch(stream, output).awaitTermination()
        ever_written = spark.read.parquet(f"{output}/{monitors.BROKEN_IDS}/*").count()
        return (
            Warehouse(spark, output)
            .read(monitors.BROKEN_IDS)
            .select("*", F.lit(ever_written))
            .first()
        )

    first = catch_up(
        make_feed_message(5, sale(1)), make_feed_message(6, sale(2, brand=None))
    )
    assert (
        catch_up(
            make_feed_message(7, sale(3)), make_feed_message(8, sale(4, brand=None))
        )
        == first
    )
    late = make_feed_message(9, sale(5, brand=None), received=2)
    assert catch_up(late)[:4] == (67, 2, late["received_at"], first.first_seen_at)


def test_a_card_covers_a_sale_up_to_exactly_one_day_later(spark, data_dir_of):
    sales = [
        make_feed_message(n, sale(n, customer_id=n), received=100) for n in range(1, 6)
    ]
    cards = [
        make_feed_message(1, card(1), received=0),
        make_feed_message(2, card(2), received=124),
        make_feed_message(3, card(3), received=124.001),
    ]
    data_dir = data_dir_of(
        transaction_feed=sales, customer_feed=cards, customer_orig=[card(4)]
    )
    assert set(by_first(replay.stream_orphan_sales(spark, data_dir))) == {3, 5}
