"""Schema design jobs: analyze candidate keys, functional dependencies and table decompositions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import dependencies, discovery
from keyloom.operators.decomposition import describe_design, design_split
from keyloom.operators.keys import row_number_keys
from keyloom.operators.pairs import join_conflict_pairs
from keyloom.operators.relational import (
    distinct_rows,
    filter_equals,
    sort_rows,
    stack_labelled,
)
from keyloom.plans.inputs import check_staged_tables, read_customers, read_sales
from keyloom.sales.model import (
    ADDRESS_KEY,
    DIRECTORY,
    PRODUCT_ATTRIBUTES,
    PRODUCT_KEY,
    STAGED,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    STREET_ADDRESS,
)
from keyloom.sources.tables import read_table
from keyloom.spec import TableSpec

_PERSON = ("first_name", "last_name", "dob")
_CANDIDATE_KEYS = {
    STAGED_SALES.name: [("customer_id", "transaction_date")],
    STAGED_CUSTOMERS.name: [_PERSON, _PERSON + ADDRESS_KEY, ADDRESS_KEY],
}


def inspect_product_sales(
    spark: SparkSession, data_dir: str, product_id: int = 67
) -> DataFrame:
    """Return all sales for one legacy product ID, to inspect its conflicting attributes."""
    return filter_equals(read_sales(spark, data_dir), "product_id", product_id)


def list_product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct product variants in sorted order, showing where a legacy ID maps to multiple products."""
    return sort_rows(
        row_number_keys(read_sales(spark, data_dir), PRODUCT_KEY, "sort_position"),
        ["sort_position"],
    )


def check_product_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy product IDs that do not functionally determine brand, line, class and size."""
    return dependencies.check_dependency(
        read_sales(spark, data_dir), ["product_id"], PRODUCT_ATTRIBUTES
    )


def check_postcode_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses where street address, state and country do not functionally determine the postcode."""
    return dependencies.check_dependency(
        read_customers(spark, data_dir), STREET_ADDRESS, ["postcode"]
    )


def postcode_conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer records with the same address but different postcodes."""
    return join_conflict_pairs(
        read_customers(spark, data_dir), STREET_ADDRESS, "postcode"
    )


def check_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the candidate natural keys could replace the ID columns."""

    def check_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
        results = {
            ",".join(key): dependencies.check_candidate_key(df, key)
            for key in _CANDIDATE_KEYS[spec.name]
        }
        return stack_labelled(results, "candidate")

    return check_staged_tables(spark, data_dir, check_keys)


def check_price_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether price and cost are constant per variant, to classify them as product or sale attributes."""
    measures = {"price": "list_price", "cost": "standard_cost"}
    spread_df = dependencies.value_spread(
        read_sales(spark, data_dir), PRODUCT_KEY, measures
    )
    return spread_df.withColumnRenamed("n_rows", "n_sales")


def attribute_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise association between product attributes, counting each variant once."""
    variants_df = distinct_rows(read_sales(spark, data_dir), PRODUCT_KEY)
    return dependencies.measure_association(variants_df, PRODUCT_ATTRIBUTES)


def score_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ordered pair of non-key customer columns as an approximate functional dependency."""
    return dependencies.score_column_pairs(
        read_customers(spark, data_dir).distinct().drop(*STAGED_CUSTOMERS.primary_key)
    )


def verify_lossless_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether proposed decompositions are lossless by counting the spurious rows a rejoin would produce."""
    product_join_keys = {
        "old_product_id": ["product_id"],
        "product_and_brand": ["product_id", "brand"],
        "product_variant": PRODUCT_KEY,
    }
    product_splits_df = dependencies.measure_splits(
        read_sales(spark, data_dir), PRODUCT_KEY, product_join_keys
    )
    address_join_keys = {"street_address": STREET_ADDRESS}
    return product_splits_df.union(
        dependencies.measure_splits(
            read_customers(spark, data_dir), ADDRESS_KEY, address_join_keys
        )
    )


def estimate_normalization_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the storage saved by normalizing products and addresses into separate tables."""
    savings = {
        "product": dependencies.measure_savings(
            read_sales(spark, data_dir), PRODUCT_KEY
        ),
        "address": dependencies.measure_savings(
            read_customers(spark, data_dir), ADDRESS_KEY
        ),
    }
    return stack_labelled(savings, "entity")


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Find candidate foreign keys: columns whose values mostly occur in a column of another table."""
    tables = {
        spec.name: read_table(spark, data_dir, spec) for spec in (*STAGED, DIRECTORY)
    }
    return discovery.discover_inclusions(tables, min_share)


def discover_minimal_keys(
    spark: SparkSession, data_dir: str, min_percent: int = 95
) -> DataFrame:
    """Find minimal approximate keys among the customer name, birth date and address columns."""
    return discovery.discover_minimal_keys(
        read_customers(spark, data_dir).distinct(), _PERSON + ADDRESS_KEY, min_percent
    )


def discover_minimal_dependencies(
    spark: SparkSession, data_dir: str, max_percent: int = 2
) -> DataFrame:
    """Find all minimal approximate functional dependencies among the product, price and cost columns."""
    columns = [*PRODUCT_KEY, "list_price", "standard_cost"]
    return discovery.discover_minimal_dependencies(
        read_sales(spark, data_dir), columns, max_percent
    )


def propose_third_normal_form(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Infer a lossless third normal form decomposition of both denormalized tables from the data alone.

    Returns one row per proposed table with its key, non-key columns, referenced tables and row count. Rows that
    violate the proposed schema would be routed unchanged to the ``_exceptions`` table.
    A valid but unused dependency is reported as a row with no table, with the reason in ``set_aside_because``.
    """

    def propose_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
        return describe_design(df, design_split(df, tolerance), spec.name)

    return check_staged_tables(spark, data_dir, propose_schema).withColumnRenamed(
        "table_name", "source_table"
    )
