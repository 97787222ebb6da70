"""Tests for constraint checks, record validation and profiling on hand-written rows."""

import pytest
from pyspark.sql.types import IntegerType, StringType

from keyloom import Field, ForeignKey, TableSpec
from keyloom.operators import constraints, profiling
from keyloom.operators.screening import validate_records
from keyloom.operators.validation import (
    ConstraintViolationError,
    require_valid,
    require_valid_change,
    validate_model,
)
from tests.support import to_multiset, by_first, create_df, records_shuffled

PEOPLE_SPEC = TableSpec(
    "people",
    (
        Field("id", IntegerType(), required=True),
        Field("name", StringType(), 3, required=True),
    ),
    ("id",),
)


@pytest.fixture
def people(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "long"),
        (3, ""),
        (4, None),
        (None, "c"),
        (None, "d"),
    ]
    return create_df(spark, PEOPLE_SPEC.schema, rows)


def test_primary_key_distinguishes_exact_duplicates_from_conflicts(people):
    assert by_first(constraints.check_primary_key(people, ["id"])) == {
        1: (2, 1),
        2: (2, 2),
        None: (2, 2),
    }


def test_single_null_key_is_reported(spark):
    df = create_df(spark, "id int", [(1,), (None,)])
    assert by_first(constraints.check_primary_key(df, ["id"])) == {None: (1, 1)}
    assert tuple(constraints.check_key_unique(df, "id").first()) == (2, 1, False)


def test_foreign_key_ignores_null_child_keys_and_duplicate_parent_keys(spark, people):
    child_df = create_df(spark, "buyer int", [(1,), (9,), (9,), (None,)])
    assert by_first(constraints.check_foreign_key(child_df, "buyer", people, "id")) == {
        9: 2
    }


def test_column_checks(people):
    assert by_first(constraints.check_not_null(people, PEOPLE_SPEC.required)) == {
        "id": 2,
        "name": 1,
    }
    assert by_first(constraints.check_type_bounds(people, PEOPLE_SPEC)) == {"name": 1}
    assert tuple(constraints.count_invalid_rows(people, PEOPLE_SPEC).first()) == (8, 7)


def test_record_validation_reports_all_rejection_reasons(people):
    assert to_multiset(validate_records(people, PEOPLE_SPEC)) == to_multiset(
        [
            (1, "a", 2, ""),
            (2, "b", 1, "conflict"),
            (2, "long", 1, "conflict,length:name"),
            (3, "", 1, ""),
            (4, None, 1, "null:name"),
            (None, "c", 1, "null:id"),
            (None, "d", 1, "null:id"),
        ]
    )


def test_model_validation_with_composite_text_and_self_referencing_keys(spark):
    specs = [
        TableSpec("towns", (Field("name", StringType(), 4),), ("name", "zone")),
        TableSpec(
            "staff",
            (Field("boss", IntegerType(), required=True),),
            ("id",),
            (ForeignKey(("town", "zone"), "towns"), ForeignKey(("boss",), "staff")),
        ),
    ]
    towns = [("Ash", 1), ("Ash", 2), ("Birch", 1), ("Birch", 1), ("", None)]
    staff = [
        (1, None, "Ash", 2),
        (2, 1, "Ash", 3),
        (3, 9, "ash", 1),
        (4, 9, "Elm", None),
    ]
    tables = {
        "towns": create_df(spark, "name string, zone int", towns),
        "staff": create_df(spark, "id int, boss int, town string, zone bigint", staff),
    }
    assert to_multiset(validate_model(tables, specs)) == to_multiset(
        [
            ("primary_key", "towns", "name,zone", 5, 3, False),
            ("length", "towns", "name", 5, 2, False),
            ("primary_key", "staff", "id", 4, 0, True),
            ("foreign_key", "staff", "town,zone", 4, 2, False),
            ("foreign_key", "staff", "boss", 4, 2, False),
            ("not_null", "staff", "boss", 4, 1, False),
        ]
    )
    with pytest.raises(
        ConstraintViolationError, match=r"not_null of staff\(boss\): 1 rows"
    ):
        require_valid(tables, specs)
    with pytest.raises(ValueError, match="not part of the model"):
        validate_model(tables, specs[1:])


def test_missing_value_audit_flags_nulls_empty_strings_and_custom_tokens(spark):
    tables = {
        "t": create_df(
            spark,
            "a string, b string, c string, d string, e int",
            [(None, "", " ", " N/A", 0)],
        )
    }
    assert to_multiset(profiling.audit_missing(tables)) == to_multiset(
        [("t", "a"), ("t", "b")]
    )
    assert to_multiset(profiling.audit_missing(tables, ["n/a"])) == to_multiset(
        [("t", "a"), ("t", "b"), ("t", "d")]
    )


def test_profile_orders_values_by_native_type(spark):
    df = create_df(
        spark,
        "n int, nothing string",
        [(9, None), (10, None), (10, None), (9, None), (None, None)],
    )
    assert by_first(profiling.profile_columns(df)) == {
        "n": (1, 2, "9", "10", "9", 2),
        "nothing": (5, 0, None, None, None, 0),
    }


def test_reconciliation_reports_row_count_mismatch(people):
    report = profiling.reconcile_counts(
        {"right": people, "wrong": people}, {"right": 8, "wrong": 7}
    )
    assert by_first(report) == {"right": (8, 8, True), "wrong": (8, 7, False)}


def test_large_change_validation_shuffles_only_keys_and_detects_invalid_values(
    spark, like_a_cluster
):
    spec = TableSpec(
        "notes",
        (Field("id", IntegerType()), Field("text", StringType(), 1024)),
        ("id",),
    )
    text_expr = "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)), '') AS text"
    notes_df = spark.range(2000).selectExpr("int(id) AS id", text_expr)
    with records_shuffled(spark, in_bytes=True) as shuffle_bytes:
        require_valid_change(
            {"notes": notes_df}, [spec], {"notes": notes_df.where("id < 500")}
        )
    assert sum(shuffle_bytes) < 2000 * 200

    invalid_df = create_df(spark, spec.schema, [(-1, "x" * 1025)])
    require_valid_change(
        {"notes": notes_df.union(invalid_df)}, [spec], {"notes": notes_df}
    )
    with pytest.raises(
        ConstraintViolationError, match=r"length of notes\(text\): 1 rows"
    ):
        require_valid_change(
            {"notes": notes_df.union(invalid_df)}, [spec], {"notes": invalid_df}
        )
