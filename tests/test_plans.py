"""Tests for physical plans: scan counts, column pruning, predicate pushdown and disallowed operators."""

import re

import pytest

from keyloom.jobs import JOBS
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    ["audit_missing", "audit_missing_kinds", "check_not_null", "check_type_bounds"],
)
def test_audit_scans_each_table_once_without_hash_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 2 and "hashpartitioning" not in plan


def test_star_schema_validation_scans_each_table_once_without_joins(plan_of):
    plan = plan_of("validate_star_schema")
    assert plan.count("FileScan") == 7 and "Join" not in plan


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("inspect_product_sales", "EqualTo(product_id,67)"),
        ("list_null_rows", "IsNull(standard_cost)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize("name", ["check_foreign_key", "orphan_customer_ids"])
def test_orphan_check_reads_only_join_key_and_shuffles_once(plan_of, name):
    plan = plan_of(name)
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<customer_id:bigint>"] * 2
    assert plan.count("Exchange") == 1


def test_filtering_rejected_lines_does_not_repeat_parsing(plan_of):
    assert plan_of("list_rejected_lines").count("regexp_extract_all") == 2


@pytest.mark.parametrize(
    "name",
    [
        "assign_product_ids",
        "assign_address_ids",
        "postcode_conflict_pairs",
        "link_address_directory",
        "suggest_directory_streets",
        "attribute_independence",
    ],
)
def test_large_inputs_are_never_broadcast_windowed_or_sent_to_python(
    plan_of, like_a_cluster, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Window|Python|Pandas", plan_of(name)
    )
