"""Tests for key discovery, dependency discovery and schema normalization proposals."""

import random
from functools import reduce

import pytest

from keyloom.operators import discovery
from keyloom.operators.joins import lookup_join
from keyloom.plans import designing, designing_sql
from tests.support import assert_matches_sql, to_multiset, create_df, run_sql


@pytest.fixture(scope="module")
def orders(spark):
    """Build orders with dependencies town -> region -> zone and (item, size) -> weight, plus a few invalid rows."""
    rng = random.Random(7)
    rows = []
    for order_id in range(900):
        town = rng.randrange(36)
        item = rng.randrange(8)
        size = rng.choice(["S", "L", None])
        region = town // 3 if order_id % 150 else 99
        weight = item * 3 + ["S", "L", None].index(size)
        rows.append(
            (
                order_id,
                town,
                region,
                town // 12,
                item,
                size,
                weight,
                order_id % 200 == 1,
                rng.random(),
            )
        )
    rows += [rows[1], (2, *rows[3][1:]), (None, *rows[4][1:])]
    schema = "id int, town int, region int, zone int, item int, size string, weight int, rare boolean, price double"
    return create_df(spark, schema, rows)


def test_sample_normalizes_into_product_postcode_and_state_tables(spark, sample_dir):
    tables = {
        row.proposed_table: row
        for row in designing.propose_third_normal_form(spark, sample_dir).collect()
    }
    assert "product_line" in tables["by_product_id_brand"].other_columns
    assert (tables["by_postcode"].other_columns, tables["by_postcode"].links_to) == (
        "state",
        "by_state",
    )
    assert tables["by_state"].other_columns == "country"
    for name, key in {
        "transaction_orig": "transaction_id",
        "customer_orig": "customer_id",
    }.items():
        _, distinct_rows = run_sql(sample_dir, f"SELECT DISTINCT * FROM {name}")
        assert tables[name].key_columns == key
        assert tables[name].n_rows + tables[f"{name}_exceptions"].n_rows == len(
            distinct_rows
        )


@pytest.mark.parametrize("estimate", [0, 10**9])
def test_bad_cardinality_estimates_do_not_change_minimal_keys(
    spark, sample_dir, monkeypatch, estimate
):
    monkeypatch.setattr(
        discovery,
        "estimate_distinct_tuples",
        lambda _, column_sets: [estimate] * len(column_sets),
    )
    keys_df = designing.discover_minimal_keys(spark, sample_dir)
    assert_matches_sql(keys_df, sample_dir, designing_sql.DISCOVER_MINIMAL_KEYS)


def test_discovers_inclusions_when_column_count_exceeds_bitmask_width(spark):
    wide_df = create_df(
        spark, ", ".join(f"c{n} bigint" for n in range(70)), [tuple(range(70))]
    )
    narrow_df = create_df(
        spark, "id bigint, text string", [(69, "69"), (100, ""), (101, None)]
    )
    inclusions_df = discovery.discover_inclusions(
        {"wide": wide_df, "narrow": narrow_df}, 0.5
    )
    assert to_multiset(inclusions_df) == to_multiset(
        [("wide", "c69", "narrow", "id", 1, 3, 1)]
    )
