"""Tests for data quality audits beyond declared constraints: types, gaps, conflicts, spellings and outliers."""

import random
from itertools import pairwise

from keyloom.operators.constraints import explain_conflicts
from keyloom.operators.declarations import suggest_types
from keyloom.operators.gaps import find_gaps
from keyloom.operators.oddities import find_outlier_amounts, find_inconsistent_spellings
from keyloom.plans import auditing, loading
from keyloom.sales.model import EXPORTS, TEXT
from tests.datasets import format_export_line, make_feed_message, sale
from tests.support import to_multiset, by_first, create_df


def test_suggests_narrowest_type_despite_malformed_value(spark):
    columns = {
        "flag": ["TRUE", "false"] * 5,
        "day": ["2024-02-29"] * 9 + ["2023-02-29"],
        "count": ["0", "-7", "2147483647", None, ""],
        "id": ["1", "2147483648"],
        "price": ["5", "0.25"] * 9 + ["$5"],
        "postcode": ["0042", "2785", "3000"],
        "note": ["x" * 5000],
        "unused": [None],
    }
    df = create_df(
        spark,
        "column_name string, value string",
        [(c, v) for c, values in columns.items() for v in values],
    )
    assert by_first(suggest_types(df, min_percent=90)) == {
        "flag": (10, 0, 5, "boolean", 0),
        "day": (10, 0, 10, "date", 1),
        "count": (3, 2, 10, "int", 0),
        "id": (2, 0, 10, "bigint", 0),
        "price": (19, 0, 4, "decimal(16,2)", 1),
        "postcode": (3, 0, 4, "varchar(4)", 0),
        "note": (1, 0, 5000, "string", 0),
        "unused": (0, 1, None, "string", 0),
    }


def test_suggests_varchar_for_exactly_the_declared_text_columns(
    spark, larger_sample_dir
):
    suggestions = loading.suggest_column_types(spark, larger_sample_dir).collect()
    varchar_columns = {
        (row.source_table, row.column_name)
        for row in suggestions
        if row.suggested_type.startswith("varchar")
    }
    assert varchar_columns == {
        (export.name, f.name)
        for export in EXPORTS
        for f in export.spec.fields
        if f.type == TEXT
    }


def test_lists_rejected_lines_from_plain_csv_files(spark, tmp_path):
    # The truncated lines are synthetic.
    for export, lines in {
        "transaction_file": [format_export_line(sale()), "1,2"],
        "customer_file": ["3"],
    }.items():
        (tmp_path / export).mkdir()
        (tmp_path / export / "day.csv").write_text("\n".join(lines))
    assert to_multiset(
        loading.list_rejected_lines(spark, str(tmp_path))
    ) == to_multiset(
        [
            ("transaction_file", "day.csv", "1,2", "shape", None),
            ("customer_file", "day.csv", "3", "shape", None),
        ]
    )


def test_gaps_match_brute_force(spark, like_a_cluster):
    rng = random.Random(8)
    ids = [
        *rng.choices(range(-700, 700), k=900),
        *range(1024, 1280),
        1281,
        1343,
        1344,
        -(2**63),
        2**63 - 1,
    ]
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(sorted(ids))
        if high > low + 1
    ]
    assert to_multiset(
        find_gaps(create_df(spark, "id bigint", [(n,) for n in [*ids, None]]), "id")
    ) == to_multiset(expected)


def test_reports_gap_whose_size_overflows_bigint(spark):
    bounds_df = create_df(spark, "id bigint", [(-(2**63),), (2**63 - 1,)])
    assert to_multiset(find_gaps(bounds_df, "id")) == to_multiset(
        [(1 - 2**63, 2**63 - 2, None)]
    )


def test_null_conflicts_with_non_null_value(spark):
    rows = [
        (1, "a", 1),
        (1, "a", 1),
        (2, "a", 1),
        (2, None, 1),
        (3, "", None),
        (3, "b", 2),
        (None, "a", 1),
    ]
    conflicts_df = explain_conflicts(
        create_df(spark, "id int, name string, n int", [*rows, (None, "b", 1)]), ["id"]
    )
    assert by_first(conflicts_df) == {2: (2, "name"), 3: (2, "name,n")}


def test_detects_inconsistent_spellings_per_column(spark):
    rows = [
        ("Mill Lane", "x"),
        ("Mill Lane", "X"),
        (" MILL  LANE", "mill lane"),
        ("MillLane", None),
    ]
    variants_df = find_inconsistent_spellings(
        create_df(spark, "a string, b string", rows), ["a", "b"]
    )
    assert to_multiset(variants_df) == to_multiset(
        [("a", " MILL  LANE", 1, "Mill Lane"), ("b", "x", 1, "X")]
    )


def test_detects_outlier_amounts_relative_to_mode(spark):
    rows = [
        (None, amount) for amount in (100, 100, 999, 1000, 11, 10, 0, 0, 0, None)
    ] + [("b", 5000), ("c", -1)]
    outliers_df = find_outlier_amounts(
        create_df(spark, "item string, price int", rows), ["item"], "price", factor=10
    )
    assert to_multiset(outliers_df) == to_multiset(
        [
            (None, 1000, 100, "too_high"),
            (None, 10, 100, "too_low"),
            ("c", -1, None, "not_positive"),
        ]
        + [(None, 0, 100, "not_positive")] * 3
    )


def test_only_valid_version_corrects_quarantined_row(spark, data_dir_of):
    staged = [sale(1, list_price=None), sale(2, list_price=None), sale(3)]
    feed = [
        make_feed_message(7, sale(1)),
        make_feed_message(8, sale(1, customer_id=None), changed=9),
        make_feed_message(9, sale(2, list_price=None)),
    ]
    corrections_df = auditing.find_quarantine_corrections(
        spark, data_dir_of(transaction_orig=staged, transaction_feed=feed)
    )
    assert by_first(corrections_df.select("record_id", "corrected_by")) == {
        1: 7,
        2: None,
    }
