"""DuckDB SQL equivalents of the first run of each incremental update job."""

from keyloom.plans.inputs_sql import (
    ACCEPTED,
    ADDRESS,
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    FEEDS,
    SALE_COLUMNS,
    STAGED,
    VARIANT,
    has_violation,
    names,
    per_column,
    rank,
    same,
    latest_records,
)


def _extended_ids(staged: str, feed: str, columns: str) -> str:
    return f"""(
        SELECT *, {rank(f"is_new, {columns}")} AS id FROM (
            SELECT {columns}, bool_and(delivered) AS is_new
            FROM (SELECT {columns}, false AS delivered FROM {staged} UNION ALL SELECT {columns}, true FROM {feed})
            GROUP BY ALL))"""


def _unambiguous_records(table: str, key: str) -> str:
    return f"""(
        FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"""


def _changes(table: str, column: str) -> str:
    key = names(STAGED[table])[0]
    return f"""
    SELECT '{table}' AS table_name, {key} AS record_id, '{column}' AS column_name,
           s.{column}::VARCHAR AS old_value, f.{column}::VARCHAR AS new_value
    FROM {_unambiguous_records(table, key)} s JOIN {latest_records(FEEDS[table], key)} f USING ({key})
    WHERE s.{column} IS DISTINCT FROM f.{column}"""


PREVIEW_FEED_CHANGES = per_column(_changes)

NORMALIZE_INCREMENT = f"""
WITH {ACCEPTED},
new_sales AS {latest_records("transaction_feed", "transaction_id", f"NOT {has_violation(SALE_COLUMNS)}")},
new_cards AS {latest_records("customer_feed", "customer_id", f"NOT {has_violation(CUSTOMER_COLUMNS)}")},
people AS (SELECT customer_id FROM cards UNION SELECT customer_id FROM sales),
sizes AS (
    SELECT 'transactions' AS table_name, (SELECT count(*) FROM sales) AS n_before,
           (SELECT count(*) FROM sales SEMI JOIN new_sales USING (transaction_id)) AS n_replaced, count(*) AS n_after
    FROM (SELECT transaction_id FROM sales UNION SELECT transaction_id FROM new_sales)
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM people),
           (SELECT count(*) FROM people SEMI JOIN new_cards USING (customer_id)), count(*)
    FROM (FROM people UNION SELECT customer_id FROM new_cards UNION SELECT customer_id FROM new_sales)
    UNION ALL
    SELECT unnest(['products', 'products_id_corr']), (SELECT count(DISTINCT ({VARIANT})) FROM sales), 0, count(*)
    FROM (SELECT {VARIANT} FROM sales UNION SELECT {VARIANT} FROM new_sales)
    UNION ALL
    SELECT 'addresses', (SELECT count(DISTINCT ({ADDRESS})) + 1 FROM cards), 0, count(*) + 1
    FROM (SELECT {ADDRESS} FROM cards UNION SELECT {ADDRESS} FROM new_cards))
SELECT table_name, n_before, n_after - n_before AS n_inserted, n_replaced, n_after FROM sizes"""

APPEND_NEW_TRANSACTIONS = f"""
WITH known AS (SELECT customer_id FROM customer_orig UNION SELECT customer_id FROM customer_feed),
checked AS (
    SELECT *, CASE WHEN {has_violation(SALE_COLUMNS)} THEN 'invalid'
                   WHEN NOT EXISTS (FROM known WHERE known.customer_id = f.customer_id) THEN 'unknown_customer'
              END AS fault
    FROM transaction_feed f)
SELECT feed_id, transaction_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN transaction_id IN (SELECT transaction_id FROM transaction_orig)
              OR row_number() OVER (PARTITION BY transaction_id, fault ORDER BY received_at, feed_id) > 1
            THEN 'duplicate_key' ELSE 'inserted' END AS outcome
FROM checked"""

UPSERT_TRANSACTIONS = f"""
WITH stored AS {_unambiguous_records("transaction_orig", "transaction_id")},
     latest AS {latest_records("transaction_feed", "transaction_id")}
SELECT {SALE_COLUMNS}, 'kept' AS origin FROM stored ANTI JOIN latest USING (transaction_id)
UNION ALL SELECT {SALE_COLUMNS}, 'replaced' FROM latest SEMI JOIN stored USING (transaction_id)
UNION ALL SELECT {SALE_COLUMNS}, 'inserted' FROM latest ANTI JOIN stored USING (transaction_id)"""

UPSERT_CUSTOMERS = f"""
WITH cards AS {_unambiguous_records("customer_orig", "customer_id")},
latest AS {latest_records("customer_feed", "customer_id")},
stored AS (
    SELECT customer_id, 'kept' AS origin, first_name, last_name, address, postcode, owns_car = 'Yes' AS owns_car
    FROM cards
    UNION ALL
    SELECT customer_id, 'placeholder', 'UNKNOWN', '', 'UNKNOWN', 'UNKNOWN', false
    FROM (SELECT customer_id FROM customer_orig UNION SELECT customer_id FROM transaction_orig)
    ANTI JOIN cards USING (customer_id) WHERE customer_id IS NOT NULL)
SELECT * FROM stored ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT customer_id, CASE s.origin WHEN 'kept' THEN 'replaced' WHEN 'placeholder' THEN 'resolved' ELSE 'inserted' END,
       f.first_name, f.last_name, f.address, f.postcode, f.owns_car = 'Yes'
FROM latest f LEFT JOIN stored s USING (customer_id)"""

EXTEND_PRODUCT_IDS = f"""
SELECT v.product_id AS product_id_old, {ATTRIBUTES}, is_new, if(is_new, NULL, id) AS id_before, id AS product_id
FROM {_extended_ids("transaction_orig", "transaction_feed", VARIANT)} v"""

EXTEND_ADDRESS_IDS = f"""
SELECT feed_id, a.* EXCLUDE (id), id AS address_id
FROM customer_feed f JOIN {_extended_ids("customer_orig", "customer_feed", ADDRESS)} a ON {same("f", "a", ADDRESS)}"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH versions AS (
    FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY customer_id, changed_at)),
moves AS (
    FROM versions
    QUALIFY [{ADDRESS}] IS DISTINCT FROM lag([{ADDRESS}]) OVER (PARTITION BY customer_id ORDER BY changed_at))
SELECT customer_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to, {ADDRESS}
FROM moves"""

ADDRESS_AT_TIME_OF_SALE = f"""
WITH versions AS (
    SELECT *, 'customer_feed' AS address_source FROM customer_feed
    UNION ALL BY NAME SELECT *, 'customer_orig' AS address_source FROM {_unambiguous_records("customer_orig", "customer_id")})
SELECT s.feed_id, transaction_id, s.customer_id, transaction_date, address_source, {ADDRESS}
FROM transaction_feed s
LEFT JOIN versions v ON v.customer_id = s.customer_id AND coalesce(v.changed_at::DATE, '-infinity') <= transaction_date
QUALIFY row_number() OVER (PARTITION BY s.feed_id ORDER BY v.changed_at DESC NULLS LAST, v.feed_id DESC) = 1"""
