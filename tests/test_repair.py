"""Tests that repairs restore functional dependencies with few changes and preserve the original values."""

from collections import defaultdict
from itertools import pairwise

import pytest

from keyloom.operators.repair import repair_chain
from keyloom.plans import cleansing
from keyloom.sales import duplicates
from keyloom.sales.model import ADDRESS_KEY, STREET_ADDRESS
from keyloom.sources.warehouse import Warehouse
from tests.datasets import card, sale
from tests.support import to_multiset, by_first, create_df, run_sql

ADDRESS_SCHEMA = "id int, street string, code string, state string"


def get_repaired_rows(spark, rows):
    repaired_df = repair_chain(
        create_df(spark, ADDRESS_SCHEMA, rows), ["street", "code", "state"]
    )
    return by_first(repaired_df.where("former IS NOT NULL").drop("former"))


def test_repairs_postcode_without_changing_state(spark):
    rows = [
        (1, "a", "1", "N"),
        (2, "a", "1", "N"),
        (3, "a", "2", "N"),
        (4, "b", "2", "S"),
        (5, "c", "2", "S"),
    ]
    assert get_repaired_rows(spark, rows) == {3: ("a", "1", "N")}


def test_tie_break_prefers_postcode_without_cascading_changes(spark):
    rows = [
        (1, "a", "1", "S"),
        (2, "a", "2", "S"),
        (3, "b", "1", "N"),
        (4, "c", "1", "N"),
    ]
    assert get_repaired_rows(spark, rows) == {1: ("a", "2", "S")}


def test_missing_values_are_filled_but_not_used_as_determinants(spark):
    rows = [
        (1, "a", "1", "N"),
        (2, "a", None, ""),
        (3, "", "2", "S"),
        (4, "", "3", "S"),
        (5, None, None, "W"),
    ]
    assert get_repaired_rows(spark, rows) == {2: ("a", "1", "N")}


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_all_address_dependencies_hold_after_repair(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers = cleansing.repair_address_dependencies(spark, data_dir).collect()
    for *determinant, dependent in [
        (*STREET_ADDRESS, "postcode"),
        *pairwise(ADDRESS_KEY[1:]),
    ]:
        values_by_key = defaultdict(set)
        for row in customers:
            values_by_key[tuple(row[column] for column in determinant)].add(
                row[dependent]
            )
        assert all(
            len(values) == 1 for key, values in values_by_key.items() if all(key)
        )
    staged = [
        (c.customer_id, c.address, c.staged_postcode, c.staged_state, c.staged_country)
        for c in customers
    ]
    _, expected = run_sql(
        data_dir,
        "SELECT customer_id, address, postcode, state, country FROM customer_orig",
    )
    assert to_multiset(staged) == to_multiset(expected)


def test_same_street_address_is_allowed_in_multiple_states(spark, data_dir_of):
    north = {"postcode": "1", "state": "North"}
    south = {"postcode": "2", "state": "South"}
    locations = [
        north,
        north,
        south,
        south,
        north | {"postcode": "2"},
        {"postcode": "3", "state": "Nth"},
    ]
    customers = [card(n, **location) for n, location in enumerate(locations)]
    customers += [card(n, address="9 Quay", postcode="3") for n in (8, 9)]
    repaired_df = cleansing.repair_address_dependencies(
        spark, data_dir_of(customer_orig=customers)
    ).where("n_changed > 0")
    changed = by_first(
        repaired_df.select("customer_id", "postcode", "state", "n_changed")
    )
    assert changed == {4: ("1", "North", 1), 5: ("1", "North", 2)}


def test_repair_changes_no_more_values_than_majority_vote(spark, larger_sample_dir):
    _, rows = run_sql(
        larger_sample_dir, "SELECT address, postcode, state, country FROM customer_orig"
    )
    baseline = [list(row) for row in rows]
    for col_index in range(3):
        votes = defaultdict(list)
        for row in baseline:
            if row[col_index] and row[col_index + 1]:
                votes[row[col_index]].append(row[col_index + 1])
        modes = {
            key: max(sorted(set(values)), key=values.count)
            for key, values in votes.items()
        }
        for row in baseline:
            row[col_index + 1] = modes.get(row[col_index], row[col_index + 1])
    baseline_changes = sum(
        old != new
        for before, after in zip(rows, baseline)
        for old, new in zip(before, after)
    )
    actual_changes = sum(
        row.n_changed
        for row in cleansing.repair_address_dependencies(
            spark, larger_sample_dir
        ).collect()
    )
    assert 0 < actual_changes <= baseline_changes


def test_corrected_sales_preserve_original_attributes(spark, data_dir_of, output):
    sales = [
        sale(1),
        sale(2),
        sale(3, brand="Other"),
        sale(4, brand=None),
        sale(5, product_id=1, brand=""),
    ]
    cleansing.repair_product_attributes(
        spark, data_dir_of(transaction_orig=sales), output
    )
    corrected_df = Warehouse(spark, output).read("corrected_sales")
    assert by_first(
        corrected_df.selectExpr(
            "transaction_id", "brand", "former IS NOT NULL", "former.brand"
        )
    ) == {
        1: ("Velo", False, None),
        2: ("Velo", False, None),
        3: ("Velo", True, "Other"),
        4: ("Velo", True, None),
        5: ("", False, None),
    }


def test_merging_duplicates_writes_crosswalk_and_surviving_customers(
    spark, data_dir_of, output
):
    moved = card(2, address="9 Quay")
    renamed = card(7, address="9 Quay", last_name="Lind")
    customers = [
        card(5),
        moved,
        renamed,
        card(8, first_name="Boris", dob=None),
        card(None),
    ]
    cleansing.merge_duplicate_customers(
        spark, data_dir_of(customer_orig=customers), output
    )
    warehouse = Warehouse(spark, output)
    assert by_first(warehouse.read(duplicates.RETIRED_IDS)) == {5: 2, 7: 2}
    assert set(by_first(warehouse.read(duplicates.SURVIVING_CUSTOMERS))) == {2, 8, None}


def test_golden_record_uses_majority_values_and_keeps_address_fields_together(
    spark, data_dir_of
):
    customers = [
        card(
            4,
            job_title="Cook",
            job_industry_category="n/a",
            address="1 Quay",
            postcode="7",
            gender=None,
        ),
        card(
            5,
            job_title="Cook",
            job_industry_category=" N/A",
            address="2 Quay",
            postcode="7",
            gender="",
        ),
        *[
            card(
                6,
                job_title="Baker",
                job_industry_category="Food",
                address="0 Quay",
                postcode="9",
                gender=" ",
            )
        ]
        * 3,
        card(7, first_name="Boris", last_name="Lind"),
    ]
    merged_df = cleansing.consolidate_duplicate_customers(
        spark, data_dir_of(customer_orig=customers)
    )
    result_df = merged_df.select(
        "person_id",
        "n_cards",
        "job_title",
        "job_industry_category",
        "address",
        "postcode",
        "gender",
    )
    assert by_first(result_df) == {4: (3, "Cook", "Food", "0 Quay", "9", None)}
