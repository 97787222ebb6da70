"""Table specs for a retail chain: flat staging tables, feeds, and the five tables of the normalized model."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from keyloom.sources.exports import Export
from keyloom.spec import Field, ForeignKey, TableSpec

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(26, 2)

PRODUCT_ATTRIBUTES = ("brand", "product_line", "product_class", "product_size")
# One source id can refer to several products, and two source ids with equal attributes are still distinct products.
PRODUCT_KEY = ("product_id", *PRODUCT_ATTRIBUTES)
ADDRESS_KEY = ("address", "postcode", "state", "country")
# Columns that should functionally determine the postcode.
STREET_ADDRESS = ("address", "state", "country")
# The most recent change takes precedence; ties go to the higher feed id.
VERSION_ORDER = ("changed_at", "feed_id")

# The only value of each text flag that maps to true.
TRUE_FLAGS = {"deceased_indicator": "Y", "owns_car": "Yes"}
# Manually entered tokens that indicate a missing value.
MISSING_TOKENS = ("n/a",)

# Placeholder address and customer values, used when a sale has no matching customer record.
UNKNOWN_ADDRESS = {
    "address_id": -1,
    "address": "UNKNOWN",
    "postcode": "UNKNOWN",
    "state": "UNKNOWN",
    "country": "UNKNOWN",
}
PLACEHOLDER_CUSTOMER = {
    "first_name": "UNKNOWN",
    "last_name": "",
    "gender": "UNKNOWN",
    "dob": "0001-01-01",
    "job_title": "",
    "job_industry_category": "",
    "wealth_segment": "UNKNOWN",
    "deceased_indicator": False,
    "owns_car": False,
    "address_id": -1,
    "property_valuation": -1,
}

# Flat staging tables. A row must satisfy their key, length and not-null constraints to be loaded into the model.
STAGED_SALES = TableSpec(
    "transaction_orig",
    (
        Field("transaction_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("customer_id", ID, required=True),
        Field("transaction_date", DateType(), required=True),
        Field("online_order", BooleanType(), required=True),
        Field("order_status", TEXT, 16, required=True),
        Field("brand", TEXT, 128),
        Field("product_line", TEXT, 16),
        Field("product_class", TEXT, 16),
        Field("product_size", TEXT, 16),
        Field("list_price", MONEY, required=True),
        Field("standard_cost", MONEY),
    ),
    primary_key=("transaction_id",),
)
STAGED_CUSTOMERS = TableSpec(
    "customer_orig",
    (
        Field("customer_id", ID, required=True),
        Field("first_name", TEXT, 64, required=True),
        Field("last_name", TEXT, 64),
        Field("gender", TEXT, 64, required=True),
        Field("dob", DateType()),
        Field("job_title", TEXT, 128),
        Field("job_industry_category", TEXT, 128),
        Field("wealth_segment", TEXT, 64, required=True),
        Field("deceased_indicator", TEXT, 4, required=True),
        Field("owns_car", TEXT, 4, required=True),
        Field("address", TEXT, 512, required=True),
        Field("postcode", TEXT, 32, required=True),
        Field("state", TEXT, 64, required=True),
        Field("country", TEXT, 128, required=True),
        Field("property_valuation", IntegerType(), required=True),
    ),
    primary_key=("customer_id",),
)
STAGED = (STAGED_SALES, STAGED_CUSTOMERS)

SALES_EXPORT = Export(
    "transaction_file", STAGED_SALES, "staged_transactions", "bad_transaction_lines"
)
CUSTOMERS_EXPORT = Export(
    "customer_file", STAGED_CUSTOMERS, "staged_customers", "bad_customer_lines"
)
EXPORTS = (SALES_EXPORT, CUSTOMERS_EXPORT)

_FEED_METADATA_FIELDS = (
    Field("feed_id", ID),
    Field("received_at", TimestampNTZType()),
    Field("changed_at", TimestampNTZType()),
)
SALES_FEED = TableSpec("transaction_feed", _FEED_METADATA_FIELDS + STAGED_SALES.fields)
CUSTOMERS_FEED = TableSpec(
    "customer_feed", _FEED_METADATA_FIELDS + STAGED_CUSTOMERS.fields
)
FEED_BY_TABLE = {STAGED_SALES: SALES_FEED, STAGED_CUSTOMERS: CUSTOMERS_FEED}
SALE_DELETIONS = TableSpec(
    "transaction_deletions", _FEED_METADATA_FIELDS + STAGED_SALES.pick("transaction_id")
)
CUSTOMER_DELETIONS = TableSpec(
    "customer_deletions", _FEED_METADATA_FIELDS + STAGED_CUSTOMERS.pick("customer_id")
)


def _build_corrections_spec(name: str, staged_spec: TableSpec) -> TableSpec:
    """Build a corrections spec that identifies a staged row by all its ``old_`` values, as ids may be null or duplicated."""
    old_fields = tuple(
        Field(f"old_{field.name}", field.type) for field in staged_spec.fields
    )
    metadata_fields = (
        Field("correction_id", ID),
        Field("corrected_at", TimestampNTZType()),
    )
    return TableSpec(name, metadata_fields + old_fields + staged_spec.fields)


SALE_CORRECTIONS = _build_corrections_spec("transaction_corrections", STAGED_SALES)
CUSTOMER_CORRECTIONS = _build_corrections_spec("customer_corrections", STAGED_CUSTOMERS)

DIRECTORY = TableSpec(
    "address_directory",
    (
        Field("entry_id", ID),
        Field("street", TEXT),
        Field("house_from", IntegerType()),
        Field("house_to", IntegerType()),
        Field("postcode", TEXT),
        Field("state", TEXT),
        Field("country", TEXT),
    ),
)
PAIR_LABELS = TableSpec(
    "customer_pair_reviews",
    (
        Field("pair_id", ID),
        Field("customer_id_a", ID),
        Field("customer_id_b", ID),
        Field("same_person", BooleanType()),
    ),
)

# The normalized model. In these tables product_id is always the new surrogate key.
CROSSWALK = TableSpec(
    "products_id_corr",
    (
        Field("product_id", ID, required=True),
        Field("product_id_old", ID, required=True),
    ),
    primary_key=("product_id",),
)
PRODUCTS = TableSpec(
    "products",
    STAGED_SALES.pick(*PRODUCT_KEY),
    primary_key=("product_id",),
    foreign_keys=(ForeignKey(("product_id",), CROSSWALK.name),),
)
ADDRESSES = TableSpec(
    "addresses",
    (Field("address_id", ID, required=True), *STAGED_CUSTOMERS.pick(*ADDRESS_KEY)),
    primary_key=("address_id",),
)
CUSTOMERS = TableSpec(
    "customers",
    (
        *STAGED_CUSTOMERS.pick(
            "customer_id", "first_name", "last_name", "gender", "dob"
        ),
        *STAGED_CUSTOMERS.pick("job_title", "job_industry_category", "wealth_segment"),
        Field("deceased_indicator", BooleanType(), required=True),
        Field("owns_car", BooleanType(), required=True),
        Field("address_id", ID, required=True),
        *STAGED_CUSTOMERS.pick("property_valuation"),
    ),
    primary_key=("customer_id",),
    foreign_keys=(ForeignKey(("address_id",), ADDRESSES.name),),
)
TRANSACTIONS = TableSpec(
    "transactions",
    tuple(
        field for field in STAGED_SALES.fields if field.name not in PRODUCT_ATTRIBUTES
    ),
    primary_key=("transaction_id",),
    foreign_keys=(
        ForeignKey(("product_id",), PRODUCTS.name),
        ForeignKey(("customer_id",), CUSTOMERS.name),
    ),
)
# In dependency order: parent tables come before the tables that reference them.
MODEL = (CROSSWALK, PRODUCTS, ADDRESSES, CUSTOMERS, TRANSACTIONS)

REJECTED_SALES = "rejected_transactions"
REJECTED_CARDS = "rejected_customers"
