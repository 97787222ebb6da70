"""Tests for the output and failure handling of the normalization jobs."""

from datetime import date
from pathlib import Path

import pytest

from keyloom.operators.validation import ConstraintViolationError
from keyloom.plans import auditing, normalizing
from keyloom.sales import split
from keyloom.sales.model import ADDRESS_KEY, MODEL
from keyloom.sources.warehouse import Warehouse
from tests.datasets import card, sale, write_tables
from tests.support import to_multiset, by_first, snapshot

VALID_TRANSACTIONS = [
    sale(1),
    sale(2, brand=None, customer_id=5034),
    sale(3, brand="", customer_id=3),
]
VALID_CUSTOMERS = [
    card(1),
    card(2, deceased_indicator="Y", owns_car="yes"),
    card(3, **dict.fromkeys(ADDRESS_KEY, "UNKNOWN")),
]


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    sales = [
        *VALID_TRANSACTIONS,
        sale(1),
        sale(8),
        sale(8, brand="Other"),
        sale(9, customer_id=99, list_price=None),
    ]
    customers = [*VALID_CUSTOMERS, card(5034, address="9 Quay", owns_car="Maybe")]
    return write_tables(
        tmp_path_factory.mktemp("dirty"),
        transaction_orig=sales,
        customer_orig=customers,
    )


@pytest.fixture(scope="module")
def published(spark, dirty_dir, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("published") / "model")
    normalizing.normalize_sales(spark, dirty_dir, output)
    return Warehouse(spark, output)


def test_published_tables_match_declared_schemas(published):
    assert published.complete
    assert [published.read(spec.name).schema for spec in MODEL] == [
        spec.schema for spec in MODEL
    ]


def test_published_tables_contain_expected_rows(published):
    assert by_first(published.read("products").select("product_id", "brand")) == {
        1: "",
        2: "Velo",
        3: None,
    }
    assert by_first(published.read("products_id_corr")) == {1: 67, 2: 67, 3: 67}
    assert by_first(
        published.read("transactions").select("transaction_id", "product_id")
    ) == {1: 2, 2: 3, 3: 1}
    assert by_first(published.read("addresses")) == {
        1: ("1 Mill Lane", "0042", "North", "Arden"),
        2: ("UNKNOWN",) * 4,
        -1: ("UNKNOWN",) * 4,
    }
    customers = by_first(published.read("customers"))
    assert customers.pop(5034) == (
        "UNKNOWN",
        "",
        "UNKNOWN",
        date(1, 1, 1),
        "",
        "",
        "UNKNOWN",
        False,
        False,
        -1,
        -1,
    )
    assert {key: values[7:10] for key, values in customers.items()} == {
        1: (False, True, 1),
        2: (True, False, 1),
        3: (False, True, 2),
    }


def test_rejected_rows_are_quarantined_with_all_columns(
    spark, published, dirty_dir, output
):
    assert to_multiset(published.read("rejected_transactions")) == to_multiset(
        [
            (*sale(8).values(), 1, "conflict"),
            (*sale(8, brand="Other").values(), 1, "conflict"),
            (*sale(9, customer_id=99, list_price=None).values(), 1, "null:list_price"),
        ]
    )
    auditing.quarantine_rows(spark, dirty_dir, output)
    assert snapshot(Warehouse(spark, output)) == snapshot(
        published, ["rejected_transactions", "rejected_customers"]
    )


def test_existing_output_directory_raises_and_is_not_modified(
    spark, dirty_dir, tmp_path
):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        normalizing.normalize_sales(spark, dirty_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_foreign_key_violation_fails_before_writing(
    spark, dirty_dir, output, monkeypatch
):
    monkeypatch.setattr(
        split,
        "customers_table",
        lambda customers_df, ids, _: split.build_customer_rows(customers_df, ids),
    )
    with pytest.raises(
        ConstraintViolationError,
        match=r"foreign_key of transactions\(customer_id\): 1 rows",
    ):
        normalizing.normalize_sales(spark, dirty_dir, output)
    assert not Path(output).exists()


def test_row_count_mismatch_leaves_output_incomplete(
    spark, dirty_dir, output, monkeypatch
):
    build_transactions = split.transactions_table
    monkeypatch.setattr(
        split,
        "transactions_table",
        lambda *args: build_transactions(*args).where("transaction_id > 1"),
    )
    with pytest.raises(ConstraintViolationError, match="input implies"):
        normalizing.normalize_sales(spark, dirty_dir, output)
    assert not Warehouse(spark, output).complete


def test_strict_mode_writes_nothing_if_any_row_is_invalid(spark, dirty_dir, output):
    report_df = normalizing.normalize_strict(spark, dirty_dir, output)
    assert by_first(report_df)["transactions"] == (7, 5, False)
    assert not Path(output).exists()


def test_strict_mode_publishes_same_tables_for_valid_rows(
    spark, data_dir_of, published, output
):
    clean_dir = data_dir_of(
        transaction_orig=VALID_TRANSACTIONS, customer_orig=VALID_CUSTOMERS
    )
    assert all(
        row.published
        for row in normalizing.normalize_strict(spark, clean_dir, output).collect()
    )
    assert Warehouse(spark, output).complete
    assert snapshot(Warehouse(spark, output)) == snapshot(
        published, [spec.name for spec in MODEL]
    )
