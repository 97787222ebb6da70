"""Jobs that clean addresses, deduplicate customers and repair functional dependency violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.addresses import parse_address
from keyloom.operators import repair
from keyloom.operators.hierarchy import Hierarchy
from keyloom.operators.relational import count_by, distinct_rows, without_nulls
from keyloom.operators.validation import require_valid
from keyloom.plans.inputs import read_customers, read_sales
from keyloom.sales import directory, duplicates
from keyloom.sales.model import ADDRESS_KEY, DIRECTORY, PRODUCT_ATTRIBUTES
from keyloom.sources.scratch import scratch_scope
from keyloom.sources.tables import read_table
from keyloom.sources.warehouse import Warehouse, store, store_table

ADDRESS_LEVELS = Hierarchy(
    {
        "addresses": "address",
        "postcodes": "postcode",
        "states": "state",
        "countries": "country",
    }
)


def split_address_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct address string into atomic fields, as required by first normal form."""
    addresses = distinct_rows(
        without_nulls(read_customers(spark, data_dir), ["address"]), ["address"]
    )
    return addresses.withColumns(parse_address("address"))


def split_address_hierarchy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write normalized country, state, postcode and address tables, and return the rejoined addresses."""
    warehouse = Warehouse.create(spark, output)
    with scratch_scope():
        warehouse.write(
            ADDRESS_LEVELS.split(
                count_by(read_customers(spark, data_dir), ADDRESS_KEY, "n_cards")
            )
        )
    tables = {name: warehouse.read(name) for name in ADDRESS_LEVELS.levels}
    require_valid(tables, ADDRESS_LEVELS.specs)
    warehouse.commit(complete=True)
    return ADDRESS_LEVELS.flatten(tables).select(
        *ADDRESS_KEY, "n_cards", *[f"{level}_id" for level in ADDRESS_KEY]
    )


def link_address_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each address to its entry in the official directory, keeping unmatched addresses as free text."""
    return directory.link_addresses(
        read_customers(spark, data_dir), read_table(spark, data_dir, DIRECTORY)
    )


def suggest_directory_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for street names within edit distance 2 of a directory street in the same postcode."""
    return directory.suggest_streets(
        read_customers(spark, data_dir), read_table(spark, data_dir, DIRECTORY)
    )


def find_similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicate customers with the same postcode and names within edit distance 2."""
    return duplicates.find_similar_pairs(read_customers(spark, data_dir))


def cluster_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records by person, matching transitively across address changes, name changes and typos."""
    return duplicates.cluster_customers(read_customers(spark, data_dir))


def consolidate_duplicate_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a golden record for each person with multiple customer ids, choosing values by majority vote."""
    with scratch_scope():
        return store_table(
            "consolidated_cards",
            duplicates.consolidated_cards(read_customers(spark, data_dir)),
            output,
        )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap the sales of duplicate customers to the surviving customer id, keeping a crosswalk of retired ids."""
    with scratch_scope():
        warehouse = store(
            duplicates.merge_duplicates(
                read_customers(spark, data_dir), read_sales(spark, data_dir)
            ),
            output,
        )
    sales = warehouse.read(duplicates.REMAPPED_SALES)
    return sales.select(
        "transaction_id", "customer_id_old", "customer_id", "list_price"
    )


def repair_product_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each legacy product id to its most frequent attribute set, as an alternative to assigning new ids.

    Writes all sales with the canonical attributes. Changed rows keep their original values in ``former``.
    """
    sales = read_sales(spark, data_dir)
    warehouse = Warehouse.create(spark, output)
    canonical_attributes = repair.most_frequent_tuples(
        sales, ["product_id"], PRODUCT_ATTRIBUTES
    )
    warehouse.write(
        {
            "product_attributes": canonical_attributes.withColumnRenamed(
                "n_rows", "n_sales"
            )
        }
    )
    canonical_attributes = warehouse.read("product_attributes")
    warehouse.write(
        {
            "corrected_sales": repair.apply_corrections(
                sales, canonical_attributes, ["product_id"], PRODUCT_ATTRIBUTES
            )
        }
    )
    warehouse.commit(complete=True)
    return canonical_attributes


def repair_address_dependencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the functional dependencies between address columns while changing few values.

    The dependencies are (address, state, country) -> postcode, postcode -> (state, country) and state -> country.
    Writes all customer records, and returns each with its repaired address, the staged values, and ``n_changed``.
    """
    with scratch_scope():
        repaired = repair.repair_cycle(
            read_customers(spark, data_dir), ADDRESS_KEY[0], ADDRESS_KEY[1:]
        )
        customers = store_table("repaired_cards", repaired, output)
    staged_address = F.coalesce("former", F.struct(*ADDRESS_KEY))
    repairable_columns = ADDRESS_KEY[1:]
    return customers.select(
        "customer_id",
        *ADDRESS_KEY,
        *[
            staged_address[column].alias(f"staged_{column}")
            for column in repairable_columns
        ],
        sum(
            (~staged_address[column].eqNullSafe(F.col(column))).cast("int")
            for column in repairable_columns
        ).alias("n_changed"),
    )
