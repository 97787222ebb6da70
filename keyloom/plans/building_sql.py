"""DuckDB reference queries for the individual normalization steps. Ids are ranks in sort order."""

from keyloom.plans.inputs_sql import ADDRESS, ATTRIBUTES, VARIANT, names, rank

ASSIGN_PRODUCT_IDS = (
    f"SELECT *, {rank(VARIANT)} AS product_id_new FROM transaction_orig"
)

ASSIGN_ADDRESS_IDS = f"SELECT *, {rank(ADDRESS)} AS address_id FROM customer_orig"

ASSIGN_ORDERED_ADDRESS_IDS = (
    f"SELECT DISTINCT {ADDRESS}, {rank(ADDRESS)} AS address_no FROM customer_orig"
)

BUILD_PRODUCTS_AND_CROSSWALK = f"""
SELECT DISTINCT product_id_new AS product_id, s.product_id AS product_id_old, {ATTRIBUTES}
FROM ({ASSIGN_PRODUCT_IDS}) s"""

BUILD_ADDRESSES = f"""
SELECT DISTINCT {rank(ADDRESS)} AS address_id, {ADDRESS} FROM customer_orig
UNION ALL SELECT -1, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'"""

BUILD_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, gender, dob::VARCHAR AS dob, job_title, job_industry_category,
       wealth_segment, deceased_indicator = 'Y' AS deceased_indicator, owns_car = 'Yes' AS owns_car,
       {rank(ADDRESS)} AS address_id, property_valuation
FROM customer_orig
UNION ALL
SELECT DISTINCT customer_id, 'UNKNOWN', '', 'UNKNOWN', '0001-01-01', '', '', 'UNKNOWN', false, false, -1, -1
FROM transaction_orig ANTI JOIN customer_orig USING (customer_id) WHERE customer_id IS NOT NULL"""

BUILD_TRANSACTIONS = f"""
SELECT * EXCLUDE ({ATTRIBUTES}, product_id_new) REPLACE (product_id_new AS product_id) FROM ({ASSIGN_PRODUCT_IDS})"""

_VARIANT_NOT_NULL = " AND ".join(f"{column} IS NOT NULL" for column in names(VARIANT))
UPDATE_FROM_JOIN = f"""
SELECT *, if({_VARIANT_NOT_NULL}, {rank(VARIANT)}, 0) AS product_id_new, {_VARIANT_NOT_NULL} AS matched FROM transaction_orig"""

SALES_BY_OLD_PRODUCT_ID = f"""
SELECT product_id AS product_id_old, count(DISTINCT ({ATTRIBUTES})) AS n_new_ids, count(*) AS n_sales,
       count(DISTINCT customer_id) AS n_customers, coalesce(sum(list_price), 0)::DECIMAL(26, 2) AS total_price
FROM transaction_orig GROUP BY product_id"""
