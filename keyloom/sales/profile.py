"""Profile the staged sales and customer tables to determine how they should be normalized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import is_missing
from keyloom.operators.dependencies import check_dependency
from keyloom.operators.keys import find_orphan_keys
from keyloom.operators.relational import (
    count_by,
    distinct_rows,
    alias_columns,
    stack_labelled,
    total,
    union_all,
)
from keyloom.sales.model import (
    PRODUCT_KEY,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    STREET_ADDRESS,
)


def build_staging_profile(sales: DataFrame, cards: DataFrame) -> DataFrame:
    """Count rows, distinct ids, missing values, functional dependency violations and orphan keys.

    Returns one row per check, including zero counts: ``table_name``, ``check_name``, ``subject`` and the count ``n``.
    """
    variants_by_id = count_by(
        distinct_rows(sales, PRODUCT_KEY), ["product_id"], "n_variants"
    )
    sales_findings = [
        *_basic_findings(sales, "transaction_id"),
        _findings(
            variants_by_id,
            ("variants", "product_id", total("n_variants")),
            ("broken_dependency", "product_id", F.count_if(F.col("n_variants") > 1)),
        ),
        _findings(
            find_orphan_keys(sales, "customer_id", cards, "customer_id"),
            ("orphans", "customer_id", F.count("*")),
        ),
    ]
    postcode_violations = check_dependency(cards, STREET_ADDRESS, ["postcode"])
    customer_findings = [
        *_basic_findings(cards, "customer_id"),
        _findings(postcode_violations, ("broken_dependency", "postcode", F.count("*"))),
    ]
    return stack_labelled(
        {
            STAGED_SALES.name: union_all(sales_findings),
            STAGED_CUSTOMERS.name: union_all(customer_findings),
        }
    )


def _basic_findings(df: DataFrame, id_column: str) -> list[DataFrame]:
    missing_counts = [
        ("missing", field.name, F.count_if(is_missing(field))) for field in df.schema
    ]
    # Aggregate the distinct count separately; otherwise every other counter would be shuffled with each id.
    return [
        _findings(df, ("rows", "*", F.count("*")), *missing_counts),
        _findings(df, ("distinct_ids", id_column, F.count_distinct(id_column))),
    ]


def _findings(df: DataFrame, *counts: tuple[str, str, Column]) -> DataFrame:
    entries = [
        F.struct(*alias_columns({"check_name": check, "subject": subject, "n": n}))
        for check, subject, n in counts
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
