"""Tests for typed files, export parsing, catalog tables and scratch directories. Malformed lines are synthetic."""

import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

from keyloom import Field, TableSpec
from keyloom.operators.declarations import suggest_types
from keyloom.plans import loading
from keyloom.session import run_concurrently
from keyloom.sources import catalog
from keyloom.sources.exports import Export, parse_lines
from keyloom.sources.scratch import materialize, scratch_scope, shared_folder
from keyloom.sources.tables import load_typed, save_typed
from keyloom.sources.warehouse import Warehouse
from tests.datasets import card, format_export_line, sale
from tests.support import to_multiset, by_first, create_df, snapshot

CODES_SPEC = TableSpec(
    "codes", (Field("id", IntegerType(), required=True), Field("code", StringType(), 6))
)
CODE_EXPORT = Export("codes", CODES_SPEC, "staged", "bad")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_typed_files_round_trip_strings(spark, output, file_format):
    rows = list(
        enumerate(
            ["0042", "", None, " a ", 'a,"b"', "a\\", "n/a", "🚲", "#1", r"\N", '""']
        )
    )
    save_typed(create_df(spark, CODES_SPEC.schema, rows), output, file_format)
    assert to_multiset(
        load_typed(spark, output, CODES_SPEC, file_format)
    ) == to_multiset(rows)


def test_load_typed_supports_custom_null_value(spark, tmp_path):
    (tmp_path / "codes.csv").write_text('id,code\n1,0042\n2,""\n3,\\N\n4,\n')
    loaded_df = load_typed(spark, str(tmp_path), CODES_SPEC, "csv", nullValue=r"\N")
    assert by_first(loaded_df) == {1: "0042", 2: "", 3: None, 4: None}


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("id,code\nx,a\n", "MALFORMED"),
        ("id,code\n1,toolong\n", "does not fit"),
        ("code,id\n1,2\n", "header"),
    ],
)
def test_load_typed_fails_fast_on_invalid_input(spark, tmp_path, content, complaint):
    (tmp_path / "codes.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        load_typed(spark, str(tmp_path), CODES_SPEC, "csv").collect()


@pytest.mark.parametrize(
    "data_type, good, bad",
    [
        (
            IntegerType(),
            {
                "007": 7,
                "-0": 0,
                '"12"': 12,
                '""': None,
                "": None,
                "-2147483648": -(2**31),
            },
            ["+7", " 7", "7\r", "7.0", "1e3", "٧", "-", "2147483648"],
        ),
        (
            DecimalType(4, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "99.994": Decimal("99.99"),
                "3": Decimal(3),
            },
            ["99.995", "1.", ".5", "$5", '"1,5"', "NaN"],
        ),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date(1, 1, 1),
                "1582-10-10": date(1582, 10, 10),
            },
            ["2023-02-29", "0000-01-01", "2024-1-5", "2024", "2024-01-05T00:00"],
        ),
        (
            BooleanType(),
            {"TRUE": True, "fAlSe": False},
            ["t", "1", "yes", "true ", "falſe"],
        ),
    ],
)
def test_parse_lines_enforces_strict_type_formats(spark, data_type, good, bad):
    lines_df = create_df(
        spark, "file_name string, line string", [("f", line) for line in [*good, *bad]]
    )
    parsed_df = parse_lines(
        lines_df, TableSpec("one", (Field("value", data_type),))
    ).select("line", "value", "reason")
    expected_valid = {line: (value, None) for line, value in good.items()}
    assert by_first(parsed_df) == expected_valid | dict.fromkeys(bad, (None, "type"))


def test_parse_lines_handles_quotes_skips_headers_and_reports_first_error(spark):
    valid = {
        '1,"a,""b"': 'a,"b',
        '1,""': "",
        "1,": None,
        "1, a ": " a ",
        "1,🚲🚲🚲🚲🚲🚲": "🚲🚲🚲🚲🚲🚲",
    }
    malformed = ["", "1", "1,a,", '1,a"b', '1,"a"b', '1,"a', '1, "a"', "1;a"]
    field_errors = {
        "x,toolong": ("type", "id"),
        "1,abcdef ": ("length", "code"),
        "id,code ": ("type", "id"),
    }
    lines = [
        ("f", line)
        for line in [*valid, *malformed, *field_errors, "id,code", "ID,Code"]
    ]
    parsed_df = parse_lines(
        create_df(spark, "file_name string, line string", lines), CODES_SPEC
    )
    assert by_first(parsed_df.where("reason IS NULL").select("line", "code")) == valid
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        "line", "reason", "column_name"
    )
    assert (
        by_first(rejected_df)
        == dict.fromkeys(malformed, ("shape", None)) | field_errors
    )


def test_incremental_import_loads_only_new_files(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse = Warehouse(spark, output)
    CODE_EXPORT.create_tables(warehouse)
    (landing_dir / "first.csv").write_text("id,code\n1,a\n1,a\nbroken\n")
    CODE_EXPORT.import_folder(warehouse, str(landing_dir))
    (landing_dir / "a b+c [100%].csv").write_text("2,b")
    (landing_dir / "packed.csv.gz").write_bytes(gzip.compress(b"ID,CODE\n3,c\n"))
    for _ in range(2):
        CODE_EXPORT.import_folder(warehouse, str(landing_dir))
    assert to_multiset(CODE_EXPORT.staged_rows(warehouse)) == to_multiset(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    )
    assert to_multiset(warehouse.read("bad")) == to_multiset(
        [("first.csv", "broken", "shape", None)]
    )
    assert by_first(CODE_EXPORT.reconcile(warehouse)) == {
        "first.csv": (4, 1, 1, 2, False),
        "a b+c [100%].csv": (1, 0, 0, 1, True),
        "packed.csv.gz": (2, 1, 0, 1, True),
    }


def test_import_supports_crlf_line_endings(spark, tmp_path, output):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "codes.csv").write_bytes(b"id,code\r\n1,a\r\n")
    export = Export("codes", CODES_SPEC, "staged", "bad", line_end="\r\n")
    warehouse = Warehouse(spark, output)
    export.create_tables(warehouse)
    export.import_folder(warehouse, str(tmp_path / "landing"))
    assert to_multiset(export.staged_rows(warehouse)) == to_multiset([(1, "a")])


def test_load_staging_is_idempotent(spark, messy_dir, output):
    loading.load_staging(spark, messy_dir, output)
    first_snapshot = snapshot(Warehouse(spark, output))
    loading.load_staging(spark, messy_dir, output)
    assert snapshot(Warehouse(spark, output)) == first_snapshot
    rejected_lines = (
        first_snapshot["bad_transaction_lines"] + first_snapshot["bad_customer_lines"]
    )
    assert rejected_lines == to_multiset(
        loading.list_rejected_lines(spark, messy_dir).drop("source_table")
    )


def test_loading_handles_long_file_names_and_rejects_bom_prefixed_lines(
    spark, data_dir_of, output
):
    long_name = "выгрузка продаж>" * 9
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}" + format_export_line(sale(2))
    lines = [
        (f"{long_name}1", format_export_line(sale(1, brand="a>b"))),
        (f"{long_name}2", bom_line),
        ("short", bom_line),
    ]
    data_dir = data_dir_of(
        transaction_file=[{"file_name": name, "line": line} for name, line in lines]
    )
    assert to_multiset(loading.load_transactions(spark, data_dir)) == to_multiset(
        [sale(1, brand="a>b").values()]
    )
    assert to_multiset(
        loading.list_rejected_lines(spark, data_dir).select("file_name", "line")
    ) == to_multiset(lines[1:])
    for _ in range(2):
        report_df = loading.load_staging(spark, data_dir, output).select(
            "file_name", "n_loaded", "n_rejected"
        )
        assert by_first(report_df) == {
            f"{long_name}1": (1, 0),
            f"{long_name}2": (0, 1),
            "short": (0, 1),
        }


def test_suggest_types_avoids_lossy_conversions(spark):
    columns = {
        "postcode": ["2000"] * 999 + ["0800"],
        "count": ["2000"] * 998 + ["0", "n/a"],
        "share": ["0.12345"] * 9 + ["-3"],
        "huge": ["1" * 20 + ".5"],
        "endless": ["0." + "3" * 40],
    }
    values_df = create_df(
        spark,
        "column_name string, value string",
        [(c, v) for c, values in columns.items() for v in values],
    )
    assert by_first(
        suggest_types(values_df, 99).select(
            "column_name", "suggested_type", "n_misfits"
        )
    ) == {
        "postcode": ("varchar(4)", 0),
        "count": ("int", 1),
        "share": ("decimal(19,5)", 0),
        "huge": ("decimal(21,1)", 0),
        "endless": ("varchar(64)", 0),
    }


def test_load_customers_fails_if_staging_table_exists(spark, empty_dir, output):
    loading.load_customers(spark, empty_dir, output)
    with pytest.raises(ValueError, match="staged_customers already exists"):
        loading.load_customers(spark, empty_dir, output)


def test_catalog_tables_enforce_schema(spark):
    table_name = f"codes_{uuid4().hex}"
    catalog.create_table(spark, table_name, CODES_SPEC)
    catalog.insert_select(
        table_name,
        ["code", "id"],
        create_df(spark, "id string, code bigint", [("a", 1)]),
    )
    catalog.insert_select(
        table_name, ["ID"], create_df(spark, "n decimal(16,2)", [(Decimal("2.00"),)])
    )
    invalid_inserts = [
        (["id"], "a int, b int", [(3, 4)], "1 columns are listed"),
        (["id", "ID"], "a int, b int", [(3, 4)], "not distinct columns"),
        (["nope"], "a int", [(3,)], "not distinct columns"),
        (["id"], "a bigint", [(3,), (2**31,)], "does not fit"),
        (["id"], "a decimal(16,2)", [(Decimal("12.75"),)], "does not fit"),
        (["id"], "a double", [(-0.5,)], "does not fit"),
        (["id", "code"], "a int, b string", [(3, "toolong")], "does not fit"),
        (["code"], "b string", [("c",)], "is required"),
    ]
    for columns, schema, rows, expected_error in invalid_inserts:
        with pytest.raises(Exception, match=expected_error):
            catalog.insert_select(table_name, columns, create_df(spark, schema, rows))
    with pytest.raises(ValueError, match="already exists"):
        catalog.create_table(spark, table_name, CODES_SPEC)
    assert to_multiset(catalog.scan_table(spark, table_name)) == to_multiset(
        [(1, "a"), (2, None)]
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    outer_file = write_scratch_file()
    with scratch_scope():
        scoped_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(file.exists() for file in scoped_files)
    assert not any(file.parent.exists() for file in scoped_files)
    assert outer_file.exists() and outer_file.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_csv_export_limits_rows_per_file(spark, data_dir_of, output):
    data_dir = data_dir_of(
        customer_orig=[card(n, address="1 Long\nRoad") for n in range(7)]
    )
    loaded_df = loading.export_customers_as_csv(spark, data_dir, output, file_rows=3)
    assert by_first(loaded_df.select("customer_id", "address")) == dict.fromkeys(
        range(7), "1 Long\nRoad"
    )
    assert len(loaded_df.inputFiles()) >= 3
