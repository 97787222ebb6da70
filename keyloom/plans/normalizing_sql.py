"""DuckDB SQL equivalents of the normalization jobs, computed from the flat rows without surrogate keys."""

from keyloom.plans.inputs_sql import (
    ACCEPTED,
    ADDRESS,
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    SALE_COLUMNS,
    VARIANT,
    has_violation,
    flag_rejected_rows,
)
from keyloom.plans.loading_sql import parse_export

_MODEL_COUNTS = f"""
SELECT 'transactions' AS table_name, count(*) AS n_rows FROM s WHERE NOT refused
UNION ALL SELECT unnest(['products', 'products_id_corr']), count(DISTINCT ({VARIANT})) FROM s WHERE NOT refused
UNION ALL SELECT 'addresses', count(DISTINCT ({ADDRESS})) + 1 FROM c WHERE NOT refused
UNION ALL SELECT 'customers', count(*)
          FROM (SELECT customer_id FROM s WHERE NOT refused UNION SELECT customer_id FROM c WHERE NOT refused)
UNION ALL SELECT 'rejected_transactions', count(*) FROM s WHERE refused
UNION ALL SELECT 'rejected_customers', count(*) FROM c WHERE refused"""

NORMALIZE_SALES = f"""
WITH s AS {flag_rejected_rows("transaction_orig", SALE_COLUMNS)}, c AS {flag_rejected_rows("customer_orig", CUSTOMER_COLUMNS)}
SELECT *, n_rows AS n_expected, true AS ok FROM ({_MODEL_COUNTS})"""

NORMALIZE_FROM_FILES = f"""
WITH sale_lines AS {parse_export("transaction_file")}, card_lines AS {parse_export("customer_file")},
     s AS {flag_rejected_rows("(FROM sale_lines WHERE good)", SALE_COLUMNS)}, c AS {flag_rejected_rows("(FROM card_lines WHERE good)", CUSTOMER_COLUMNS)}
{_MODEL_COUNTS}
UNION ALL SELECT 'staged_transactions', count(*) FROM sale_lines WHERE good
UNION ALL SELECT 'staged_customers', count(*) FROM card_lines WHERE good
UNION ALL SELECT 'bad_transaction_lines', count(reason) FROM sale_lines
UNION ALL SELECT 'bad_customer_lines', count(reason) FROM card_lines"""

_RETAINED_SALE_COLUMNS = "transaction_id, customer_id, transaction_date, online_order, order_status, list_price"
_RETAINED_CUSTOMER_COLUMNS = "customer_id, first_name, last_name, gender, job_title, job_industry_category, wealth_segment, property_valuation"
NORMALIZE_STRICT = f"""
WITH variants AS (SELECT {VARIANT} FROM transaction_orig GROUP BY ALL),
candidates AS (
    SELECT 'transactions' AS table_name,
           {has_violation(_RETAINED_SALE_COLUMNS)} OR count(*) OVER (PARTITION BY transaction_id) > 1 AS bad
    FROM transaction_orig
    UNION ALL SELECT 'customers', {has_violation(_RETAINED_CUSTOMER_COLUMNS)} OR deceased_indicator IS NULL OR owns_car IS NULL
                                  OR count(*) OVER (PARTITION BY customer_id) > 1
              FROM customer_orig
    UNION ALL SELECT 'customers', false FROM transaction_orig ANTI JOIN customer_orig USING (customer_id)
              WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL SELECT 'products', {has_violation(ATTRIBUTES)} FROM variants
    UNION ALL SELECT 'products_id_corr', product_id IS NULL FROM variants
    UNION ALL SELECT 'addresses', {has_violation(ADDRESS)} FROM customer_orig GROUP BY {ADDRESS}
    UNION ALL SELECT 'addresses', false
    UNION ALL SELECT unnest(['transactions', 'customers', 'products', 'products_id_corr']), NULL)
SELECT table_name, count(bad) AS n_rows, count(*) FILTER (bad) AS n_bad, max(n_bad) OVER () = 0 AS published
FROM candidates GROUP BY table_name"""

REBUILD_FLAT_SALES = f"""
WITH {ACCEPTED}
SELECT s.*, first_name, last_name, gender, dob::VARCHAR AS dob, job_title, job_industry_category, wealth_segment,
       deceased_indicator = 'Y' AS deceased_indicator, owns_car = 'Yes' AS owns_car, {ADDRESS}, property_valuation
FROM sales s JOIN cards USING (customer_id)
UNION ALL BY NAME
SELECT *, 'UNKNOWN' AS first_name, '' AS last_name, 'UNKNOWN' AS gender, '0001-01-01' AS dob, '' AS job_title,
       '' AS job_industry_category, 'UNKNOWN' AS wealth_segment, false AS deceased_indicator, false AS owns_car,
       'UNKNOWN' AS address, 'UNKNOWN' AS postcode, 'UNKNOWN' AS state, 'UNKNOWN' AS country, -1 AS property_valuation
FROM sales ANTI JOIN cards USING (customer_id)"""

NORMALIZE_RESUME = f"""
SELECT transaction_id, customer_id, product_id AS product_id_old, brand, address, postcode
FROM ({REBUILD_FLAT_SALES})"""

RECONCILE_TOTALS = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY {SALE_COLUMNS}) AS copy_no FROM transaction_orig),
judged AS (
    SELECT *, CASE WHEN copy_no > 1 THEN 'copy'
                   WHEN {has_violation(SALE_COLUMNS)} OR count(*) FILTER (copy_no = 1) OVER (PARTITION BY transaction_id) > 1
                   THEN 'rejected' ELSE 'published' END AS fate
    FROM numbered)
SELECT date_trunc('month', transaction_date)::DATE AS sale_month, fate, count(*) AS n_rows,
       coalesce(sum(list_price), 0)::DECIMAL(26, 2) AS total_price,
       coalesce(sum(standard_cost), 0)::DECIMAL(26, 2) AS total_cost
FROM judged GROUP BY ALL"""
