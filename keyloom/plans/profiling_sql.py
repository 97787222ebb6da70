"""DuckDB SQL equivalents of the exact profiling jobs."""

from keyloom.plans.inputs_sql import (
    ATTRIBUTES,
    VARIANT,
    missing,
    names,
    per_column,
    per_table,
    union,
)

_ROW_COUNTS = per_table(
    lambda table, _: f"SELECT '{table}' AS table_name, 'rows' AS check_name, '*' AS subject, count(*) AS n FROM {table}"
)
_DISTINCT_ID_COUNTS = per_table(
    lambda table, key: f"SELECT '{table}', 'distinct_ids', '{key}', count(DISTINCT {key}) FROM {table}"
)
_MISSING_COUNTS = per_column(
    lambda table, c: f"SELECT '{table}', 'missing', '{c}', count(*) FROM {table} WHERE {missing(c)}"
)

PROFILE_STAGING = f"""
{_ROW_COUNTS} UNION ALL {_DISTINCT_ID_COUNTS} UNION ALL {_MISSING_COUNTS}
UNION ALL SELECT 'transaction_orig', 'variants', 'product_id', count(DISTINCT ({VARIANT})) FROM transaction_orig
UNION ALL SELECT 'transaction_orig', 'broken_dependency', 'product_id', count(*)
          FROM (SELECT 1 FROM transaction_orig GROUP BY product_id HAVING count(DISTINCT ({VARIANT})) > 1)
UNION ALL SELECT 'transaction_orig', 'orphans', 'customer_id', count(DISTINCT customer_id)
          FROM transaction_orig ANTI JOIN customer_orig USING (customer_id)
UNION ALL SELECT 'customer_orig', 'broken_dependency', 'postcode', count(*)
          FROM (SELECT 1 FROM customer_orig GROUP BY address, state, country HAVING count(DISTINCT [postcode]) > 1)"""

PROFILE_COLUMNS = per_column(lambda table, column: f"""
    WITH top AS (
        SELECT {column} AS v, count(*) AS n FROM {table} WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1)
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS n_null,
           count(DISTINCT {column}) AS n_distinct, min({column})::VARCHAR AS min_value,
           max({column})::VARCHAR AS max_value, (SELECT v::VARCHAR FROM top) AS top_value,
           coalesce((SELECT n FROM top), 0) AS top_count
    FROM {table}""")

PROFILE_POSTCODE_SHAPES = """
SELECT country, regexp_replace(regexp_replace(postcode, '[0-9]', '9', 'g'), '[a-zA-Z]', 'A', 'g') AS shape,
       count(*) AS n_rows, count(DISTINCT postcode) AS n_postcodes,
       count(*) FILTER (postcode LIKE '0%') AS n_leading_zero
FROM customer_orig GROUP BY ALL"""

PROFILE_DRIFT = union(
    f"""
    WITH s AS (SELECT {column} AS v, count(*) / sum(count(*)) OVER () AS share FROM transaction_orig GROUP BY v),
         f AS (SELECT {column} AS v, count(*) / sum(count(*)) OVER () AS share FROM transaction_feed GROUP BY v)
    SELECT '{column}' AS column_name,
           (SELECT avg({missing(column)}::INTEGER) FROM transaction_orig) AS missing_share_staged,
           (SELECT avg({missing(column)}::INTEGER) FROM transaction_feed) AS missing_share_feed,
           count(f.v) FILTER (s.share IS NULL) AS n_new_values,
           CASE WHEN count(s.share) > 0 AND count(f.share) > 0
                THEN sum(abs(coalesce(s.share, 0) - coalesce(f.share, 0))) / 2 END AS distance
    FROM s FULL JOIN f ON s.v IS NOT DISTINCT FROM f.v"""
    for column in names(f"product_id, online_order, order_status, {ATTRIBUTES}")
)
