"""DuckDB SQL equivalents of the ad hoc inspection queries."""

from keyloom.plans.inputs_sql import SALE_COLUMNS, VARIANT, per_table

COUNT_STAGED_ROWS = per_table(
    lambda table, _: f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
)

COUNT_DISTINCT_VALUES = (
    "SELECT count(DISTINCT product_id) AS n_distinct FROM transaction_orig"
)

LIST_DISTINCT_VALUES = "SELECT customer_id FROM transaction_orig GROUP BY ALL"

LIST_NULL_ROWS = "SELECT * FROM transaction_orig WHERE standard_cost IS NULL"

LIST_BLANK_ROWS = "SELECT * FROM customer_orig WHERE coalesce(last_name, '') = ''"

PROBE_MISSING = """
SELECT 'transaction_orig' AS table_name, 'brand' AS column_name
WHERE EXISTS (SELECT 1 FROM transaction_orig WHERE coalesce(brand, '') = '')"""

SORT_SALES_BY_PRODUCT = f"SELECT * FROM transaction_orig ORDER BY {VARIANT}"

LIST_ALL_SALES = f"""
SELECT 'transaction_orig' AS table_name, {SALE_COLUMNS} FROM transaction_orig
UNION ALL SELECT 'transaction_feed', {SALE_COLUMNS} FROM transaction_feed"""

RECODE_CUSTOMER_FLAGS = """
SELECT * REPLACE (deceased_indicator = 'Y' AS deceased_indicator, owns_car = 'Yes' AS owns_car) FROM customer_orig"""
