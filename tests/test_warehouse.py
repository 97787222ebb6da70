"""Tests that changes to a warehouse directory are committed atomically."""

from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from keyloom.sources.warehouse import Warehouse, store
from tests.support import to_multiset, by_first, create_df

ITEMS_SCHEMA = "id int, name string"


@pytest.fixture
def warehouse(spark, output):
    return store(
        {
            "items": create_df(
                spark, ITEMS_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]
            ).coalesce(1)
        },
        output,
    )


def test_readers_see_changes_only_after_commit(spark, warehouse):
    snapshot_df = warehouse.read("items")
    warehouse.replace("items", create_df(spark, ITEMS_SCHEMA, [(9, "z")]))
    warehouse.write({"more": spark.range(2)})
    reader = Warehouse(spark, warehouse.root)
    assert (reader.tables, reader.read("items").count()) == (["items"], 3)
    warehouse.commit(step=2)
    reader = Warehouse(spark, warehouse.root)
    assert (reader.tables, reader.notes) == (
        ["items", "more"],
        {"complete": True, "step": 2},
    )
    assert (by_first(reader.read("items")), snapshot_df.count()) == ({9: "z"}, 3)


def test_failed_write_creates_no_tables(spark, warehouse):
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("int").alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.write({"fine": spark.range(1), "failing": failing_df})
    assert warehouse.tables == ["items"]


def test_updates_do_not_rewrite_existing_files_until_compaction(spark, warehouse):
    warehouse.append(
        "items", create_df(spark, ITEMS_SCHEMA, [(3, "c"), (4, "d")]).coalesce(1)
    )
    existing_files = set(warehouse.read("items").inputFiles())
    warehouse.upsert(
        "items", create_df(spark, ITEMS_SCHEMA, [(1, "A"), (3, None), (5, "e")]), ["id"]
    )
    assert by_first(warehouse.read("items")) == {
        1: "A",
        2: "b",
        None: "c",
        3: None,
        4: "d",
        5: "e",
    }
    assert (
        spark.read.parquet(
            *set(warehouse.read("items").inputFiles()) ^ existing_files
        ).count()
        == 3
    )
    warehouse.remove_rows("items", create_df(spark, "id int", [(None,), (4,), (77,)]))
    warehouse.compact("items")
    assert by_first(warehouse.read("items")) == {1: "A", 2: "b", 3: None, 5: "e"}
    assert len(warehouse.read("items").inputFiles()) == 1


def test_compaction_skips_large_base_files_and_preserves_deletes(spark, output):
    warehouse = store(
        {"items": spark.range(50_000).selectExpr("int(id)", "'old' AS name")}, output
    )
    base_files = set(warehouse.read("items").inputFiles())
    warehouse.upsert(
        "items", create_df(spark, ITEMS_SCHEMA, [(1, "first"), (2, "first")]), ["id"]
    )
    warehouse.remove_rows(
        "items",
        create_df(spark, "id int", [(0,), (2,), (3,)]),
        create_df(spark, ITEMS_SCHEMA, [(3, "back")]),
    )
    warehouse.append("items", create_df(spark, ITEMS_SCHEMA, [(0, "again")]))
    for _ in range(2):
        assert by_first(warehouse.read("items").where("id < 5")) == {
            0: "again",
            1: "first",
            3: "back",
            4: "old",
        }
        warehouse.compact("items")
    assert len(set(warehouse.read("items").inputFiles()) ^ base_files) == 2


def test_time_travel_reads_earlier_version(spark, warehouse):
    warehouse.upsert("items", create_df(spark, ITEMS_SCHEMA, [(1, "z")]), ["id"])
    warehouse.commit()
    assert [
        by_first(Warehouse(spark, warehouse.root, version).read("items"))[1]
        for version in (1, 2)
    ] == ["a", "z"]


def test_upsert_updates_routed_rows(spark, warehouse):
    warehouse.create_table("notes", create_df(spark, "note string", []).schema)
    input_df = create_df(
        spark,
        f"{ITEMS_SCHEMA}, note string",
        [(7, "g", None), (8, "h", None), (9, "i", "odd")],
    )
    warehouse.append_routed(
        input_df, F.when(F.isnull("note"), "items").otherwise("notes")
    )
    warehouse.upsert("items", create_df(spark, ITEMS_SCHEMA, [(7, "G")]), ["id"])
    assert by_first(warehouse.read("items")) == {
        1: "a",
        2: "b",
        None: "c",
        7: "G",
        8: "h",
    }
    assert to_multiset(warehouse.read("notes")) == to_multiset([("odd",)])


def test_only_superseded_files_are_unused(spark, warehouse):
    warehouse.write({"more": spark.range(2)})
    warehouse.append("items", create_df(spark, ITEMS_SCHEMA, [(3, "c")]))
    warehouse.upsert("items", create_df(spark, ITEMS_SCHEMA, [(1, "z")]), ["id"])
    assert warehouse.unused_files().isEmpty()
    superseded_paths = {
        urlparse(file).path for file in warehouse.read("items").inputFiles()
    }
    warehouse.replace("items", warehouse.read("items"))
    assert {
        urlparse(file.path).path for file in warehouse.unused_files().collect()
    } == superseded_paths


def test_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.create_views()
    assert spark.sql("SELECT count(*) FROM items").first()[0] == 3


def test_rejects_conflicting_concurrent_commit(spark, warehouse):
    Warehouse(spark, warehouse.root).commit()
    with pytest.raises(FileExistsError):
        warehouse.commit()


def test_rejects_invalid_operations(spark, warehouse):
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root)
    with pytest.raises(ValueError, match="already exists"):
        warehouse.write({"items": spark.range(1)})
    with pytest.raises(ValueError, match="items holds"):
        warehouse.append("items", create_df(spark, "id bigint, name string", []))
    warehouse.upsert("items", create_df(spark, ITEMS_SCHEMA, []), ["id"])
    with pytest.raises(ValueError, match="superseded by"):
        warehouse.upsert("items", create_df(spark, ITEMS_SCHEMA, []), ["name"])
    with pytest.raises(LookupError):
        warehouse.read("nope")
