"""DuckDB reference queries for the audits and constraint checks."""

from keyloom.plans.inputs_sql import (
    FEEDS,
    MAX_LENGTHS,
    OPTIONAL,
    STAGED,
    VARIANT,
    violation_conditions,
    has_violation,
    missing,
    names,
    per_column,
    per_table,
    same,
    flag_rejected_rows,
    union,
    latest_records,
)


def _count_violations(build_condition) -> str:
    return per_column(lambda table, column: f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows
        FROM {table} WHERE {build_condition(column)} HAVING count(*) > 0""")


def _matching_labels(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"[label FOR label IN [{cases}] IF label IS NOT NULL]"


def _out_of_bounds(column: str) -> str:
    if column in MAX_LENGTHS:
        return f"length({column}) > {MAX_LENGTHS[column]}"
    return (
        f"{column} NOT BETWEEN -2147483648 AND 2147483647"
        if column.endswith("_id")
        else "false"
    )


AUDIT_MISSING = f"SELECT table_name, column_name FROM ({_count_violations(missing)})"

AUDIT_MISSING_KINDS = per_column(lambda table, column: f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
           count(*) FILTER (v = '') AS n_empty, count(*) FILTER (regexp_full_match(v, ' +')) AS n_spaces,
           count(*) FILTER (lower(trim(v, ' ')) = 'n/a') AS n_token
    FROM (SELECT {column}::VARCHAR AS v FROM {table})""")

LIST_INCOMPLETE_ROWS = per_table(lambda table, key: f"""
    SELECT '{table}' AS table_name, record_id, array_to_string(gaps, ',') AS missing_columns,
           len(gaps)::INTEGER AS n_missing
    FROM (SELECT {key} AS record_id, {_matching_labels({c: missing(c) for c in names(STAGED[table])})} AS gaps FROM {table})
    WHERE len(gaps) > 0""")

AUDIT_FLAG_RECODING = union(
    f"""SELECT '{flag}' AS column_name, {flag} AS raw_value, {flag} = '{true_value}' AS recoded, count(*) AS n_rows
        FROM customer_orig GROUP BY {flag}"""
    for flag, true_value in {"deceased_indicator": "Y", "owns_car": "Yes"}.items()
)

CHECK_KEY_UNIQUE = per_table(lambda table, key: f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_distinct,
           n_rows = n_distinct AS is_unique
    FROM {table}""")

CHECK_NOT_NULL = _count_violations(
    lambda column: "false" if column in OPTIONAL else f"{column} IS NULL"
)

CHECK_TYPE_BOUNDS = _count_violations(_out_of_bounds)

CHECK_PRIMARY_KEY = per_table(lambda table, key: f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_rows,
           count(DISTINCT ({STAGED[table]})) AS n_versions
    FROM {table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL""")

EXPLAIN_ID_CONFLICTS = per_table(
    lambda table, key: f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_versions,
           array_to_string({_matching_labels({c: f"count(DISTINCT [{c}]) > 1" for c in names(STAGED[table])})}, ',')
           AS differing_columns
    FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
)

FIND_ID_GAPS = """
SELECT (id + 1)::BIGINT AS first_missing, (next_id - 1)::BIGINT AS last_missing,
       try_cast(next_id - id - 1 AS BIGINT) AS n_missing
FROM (SELECT transaction_id::HUGEINT AS id, lead(id) OVER (ORDER BY id) AS next_id FROM transaction_orig)
WHERE next_id > id + 1"""

CHECK_FOREIGN_KEY = """
SELECT customer_id, count(*) AS n_rows FROM transaction_orig ANTI JOIN customer_orig USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ORPHAN_CUSTOMER_IDS = """
SELECT s.customer_id FROM transaction_orig s
ANTI JOIN customer_orig c ON s.customer_id IS NOT DISTINCT FROM c.customer_id GROUP BY ALL"""

FIND_DUPLICATE_ROWS = "SELECT *, count(*) AS n_copies FROM transaction_orig GROUP BY ALL HAVING count(*) > 1"

FIND_SPELLING_VARIANTS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, spelling, n_rows,
               first(spelling) OVER (PARTITION BY lower(trim(regexp_replace(spelling, ' +', ' ', 'g'), ' '))
                                     ORDER BY n_rows DESC, spelling) AS usual_spelling
        FROM (SELECT {column} AS spelling, count(*) AS n_rows FROM {table} GROUP BY ALL)
        QUALIFY spelling <> usual_spelling"""
    for table, columns in STAGED.items()
    for column in names(columns)
    if column in MAX_LENGTHS
)

FIND_IMPLAUSIBLE_PRICES = f"""
WITH usual AS (
    SELECT {VARIANT}, list_price AS usual_price FROM transaction_orig WHERE list_price > 0
    GROUP BY {VARIANT}, list_price
    QUALIFY row_number() OVER (PARTITION BY {VARIANT} ORDER BY count(*) DESC, list_price) = 1)
SELECT s.*, usual_price,
       CASE WHEN list_price <= 0 THEN 'not_positive' WHEN list_price >= usual_price * 10 THEN 'too_high'
            WHEN list_price * 10 <= usual_price THEN 'too_low' END AS finding
FROM (SELECT transaction_id, {VARIANT}, list_price FROM transaction_orig) s
LEFT JOIN usual u ON {same("s", "u", VARIANT)}
WHERE finding IS NOT NULL"""

QUARANTINE_ROWS = per_table(lambda table, key: f"""
    SELECT '{table}' AS table_name, {key} AS record_id, n_copies,
           array_to_string(list_sort({_matching_labels({"conflict": "conflict", **violation_conditions(STAGED[table])})}), ',') AS reasons
    FROM {flag_rejected_rows(table, STAGED[table])} WHERE refused""")

FIND_QUARANTINE_CORRECTIONS = per_table(lambda table, key: f"""
    SELECT table_name, record_id, reasons, changed_at AS corrected_at, feed_id AS corrected_by
    FROM ({QUARANTINE_ROWS})
    LEFT JOIN {latest_records(FEEDS[table], key, f"NOT {has_violation(STAGED[table])}")} ON {key} = record_id
    WHERE table_name = '{table}'""")

_PRIMARY_KEYS = {
    "region": "r_regionkey",
    "nation": "n_nationkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "part": "p_partkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey,l_linenumber",
}
_FOREIGN_KEYS = [
    ("nation", "n_regionkey", "region"),
    ("customer", "c_nationkey", "nation"),
    ("supplier", "s_nationkey", "nation"),
    ("orders", "o_custkey", "customer"),
    ("lineitem", "l_orderkey", "orders"),
    ("lineitem", "l_partkey", "part"),
    ("lineitem", "l_suppkey", "supplier"),
]
_KEY_CHECKS = (
    [
        f"""SELECT 'primary_key' AS kind, '{table}' AS table_name, '{key}' AS column_names, count(*) AS n_rows,
               count(*) FILTER (sharing > 1 OR ({key.replace(",", " + ")}) IS NULL) AS n_violations
        FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS sharing FROM {table})"""
        for table, key in _PRIMARY_KEYS.items()
    ]
    + [
        f"""SELECT 'foreign_key', '{child}', '{column}', (SELECT count(*) FROM {child}), count({column})
        FROM {child} ANTI JOIN {parent} ON {column} = {_PRIMARY_KEYS[parent]}"""
        for child, column, parent in _FOREIGN_KEYS
    ]
)
VALIDATE_STAR_SCHEMA = f"SELECT *, n_violations = 0 AS ok FROM ({union(_KEY_CHECKS)})"
