"""DuckDB queries that compute the final state of each stream from the entire feed.

The two merge streams assign surrogate keys that depend on batch boundaries, so their queries omit that column.
"""

from keyloom.plans.inputs_sql import (
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    SALE_COLUMNS,
    has_violation,
    missing,
    names,
    union,
    latest_records,
)
from keyloom.plans.loading_sql import LOAD_TRANSACTIONS

STREAM_LOAD_TRANSACTIONS = f"""
SELECT transaction_date, count(*) AS n_rows, coalesce(sum(list_price), 0)::DECIMAL(26, 2) AS total_price
FROM ({LOAD_TRANSACTIONS}) GROUP BY transaction_date"""

STREAM_DEDUP_TRANSACTIONS = (
    f"SELECT DISTINCT changed_at, {SALE_COLUMNS} FROM transaction_feed"
)

STREAM_MISSING_AUDIT = union(
    f"""SELECT changed_at::DATE AS change_day, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER {missing(column)} AS n_missing
        FROM transaction_feed GROUP BY change_day"""
    for column in names(SALE_COLUMNS)
)

STREAM_ORPHAN_SALES = """
SELECT feed_id, transaction_id, customer_id, received_at FROM transaction_feed s
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (FROM customer_orig c WHERE c.customer_id = s.customer_id)
  AND NOT EXISTS (
      FROM customer_feed c WHERE c.customer_id = s.customer_id AND c.received_at <= s.received_at + INTERVAL 24 HOUR)"""

STREAM_DEPENDENCY_BREAKS = f"""
SELECT product_id, count(*) AS n_variants, min(seen) AS first_seen_at, list(seen ORDER BY seen)[2] AS broken_at
FROM (SELECT product_id, min(received_at) AS seen FROM transaction_feed GROUP BY product_id, {ATTRIBUTES})
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1"""

LATEST_VALID_SALES = f"""
SELECT * EXCLUDE (feed_id, received_at, changed_at, product_id), product_id AS product_id_old,
       NOT EXISTS (FROM customer_orig c WHERE c.customer_id = s.customer_id) AS placeholder_buyer
FROM {latest_records("transaction_feed", "transaction_id", f"NOT {has_violation(SALE_COLUMNS)}")} s"""

LATEST_VALID_CUSTOMERS = f"""
SELECT * REPLACE (deceased_indicator = 'Y' AS deceased_indicator, owns_car = 'Yes' AS owns_car)
FROM (SELECT {CUSTOMER_COLUMNS}, changed_at FROM {latest_records("customer_feed", "customer_id", f"NOT {has_violation(CUSTOMER_COLUMNS)}")})"""
