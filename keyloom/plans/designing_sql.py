"""DuckDB SQL equivalents of the schema design jobs. Discovery queries use exhaustive search."""

from itertools import combinations, permutations

from keyloom.plans.inputs_sql import (
    ADDRESS,
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    MAX_LENGTHS,
    STAGED,
    VARIANT,
    names,
    rank,
    same,
    union,
)


def _subsets(columns: str) -> list[tuple[str, ...]]:
    column_names = names(columns)
    return [
        subset
        for size in range(1, len(column_names) + 1)
        for subset in combinations(column_names, size)
    ]


def _all_not_null(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in names(columns))


def _determinant_groups(table: str, determinant: str, dependent: str) -> str:
    return f"""(
        SELECT count(*) AS n_values, sum(n) - max(n) AS excess
        FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {determinant})"""


INSPECT_PRODUCT_SALES = "FROM transaction_orig WHERE product_id = 67"

LIST_PRODUCT_VARIANTS = (
    f"SELECT DISTINCT {VARIANT}, {rank(VARIANT)} AS sort_position FROM transaction_orig"
)

CHECK_PRODUCT_DEPENDENCY = f"""
SELECT product_id, count(DISTINCT ({ATTRIBUTES})) AS n_variants, count(*) AS n_rows
FROM transaction_orig GROUP BY ALL HAVING n_variants > 1"""

CHECK_POSTCODE_DEPENDENCY = """
SELECT address, state, country, count(DISTINCT [postcode]) AS n_variants, count(*) AS n_rows
FROM customer_orig GROUP BY ALL HAVING n_variants > 1"""

POSTCODE_CONFLICT_PAIRS = f"""
SELECT {", ".join(f"{side}.{column} AS {side}_{column}" for side in "lr" for column in names(CUSTOMER_COLUMNS))}
FROM customer_orig l JOIN customer_orig r USING (address, state, country) WHERE l.postcode <> r.postcode"""

CHECK_CANDIDATE_KEYS = union(
    f"""
    WITH tuples AS (SELECT count(*) AS n FROM {table} WHERE {_all_not_null(key)} GROUP BY {key})
    SELECT *, n_distinct = n_rows AS is_key FROM (
        SELECT '{table}' AS table_name, '{key.replace(" ", "")}' AS candidate, count(*) AS n_rows,
               count(*) FILTER (NOT ({_all_not_null(key)})) AS n_with_null, (SELECT count(*) FROM tuples) AS n_distinct,
               (SELECT coalesce(max(n), 0) FROM tuples) AS largest_group
        FROM {table})"""
    for table, key in [
        ("customer_orig", "first_name, last_name, dob"),
        ("customer_orig", f"first_name, last_name, dob, {ADDRESS}"),
        ("customer_orig", ADDRESS),
        ("transaction_orig", "customer_id, transaction_date"),
    ]
)

CHECK_PRICE_DEPENDENCY = f"""
SELECT {VARIANT}, count(*) AS n_sales, count(DISTINCT list_price) AS n_prices,
       count(DISTINCT standard_cost) AS n_costs, min(list_price) AS min_price, max(list_price) AS max_price,
       min(standard_cost) AS min_cost, max(standard_cost) AS max_cost
FROM transaction_orig GROUP BY ALL"""

ATTRIBUTE_INDEPENDENCE = union(f"""
    WITH seen AS (
        SELECT {a} AS a, {b} AS b FROM transaction_orig WHERE {a} <> '' AND {b} <> '' GROUP BY {VARIANT}),
    grid AS (
        SELECT coalesce(observed, 0) AS observed, n_a * n_b / (SELECT count(*) FROM seen) AS expected
        FROM (SELECT a, count(*) AS n_a FROM seen GROUP BY a)
        JOIN (SELECT b, count(*) AS n_b FROM seen GROUP BY b) ON true
        LEFT JOIN (SELECT a, b, count(*) AS observed FROM seen GROUP BY ALL) USING (a, b)),
    sizes AS (
        SELECT count(*) AS n, count(DISTINCT a) AS n_values_a, count(DISTINCT b) AS n_values_b,
               (SELECT sum((observed - expected) ** 2 / expected) FROM grid) AS statistic
        FROM seen)
    SELECT '{a}' AS column_a, '{b}' AS column_b, n, n_values_a, n_values_b,
           CASE WHEN least(n_values_a, n_values_b) > 1 THEN statistic END AS chi_square,
           sqrt(chi_square / (n * (least(n_values_a, n_values_b) - 1))) AS cramers_v
    FROM sizes""" for a, b in combinations(names(ATTRIBUTES), 2))

SCORE_COLUMN_DEPENDENCIES = "WITH cards AS MATERIALIZED (SELECT DISTINCT * FROM customer_orig) " + union(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, count(*) AS n_groups,
               count(*) FILTER (n_values > 1) AS n_broken_groups, coalesce(sum(excess), 0)::BIGINT AS n_excess_rows
        FROM {_determinant_groups("cards", determinant, dependent)}"""
    for determinant, dependent in permutations(names(CUSTOMER_COLUMNS)[1:], 2)
)

VERIFY_LOSSLESS_SPLIT = union(
    f"""
    WITH parent AS (SELECT {columns} FROM {table} GROUP BY ALL)
    SELECT *, n_rejoined - n_rows AS n_spurious, n_rejoined = n_rows AS lossless FROM (
        SELECT '{split_name}' AS split_name, (SELECT count(*) FROM {table}) AS n_rows,
               (SELECT count(*) FROM parent) AS n_parent_rows, count(*) AS n_rejoined
        FROM {table} child JOIN parent ON {same("child", "parent", join_key)})"""
    for split_name, table, columns, join_key in [
        ("old_product_id", "transaction_orig", VARIANT, "product_id"),
        ("product_and_brand", "transaction_orig", VARIANT, "product_id, brand"),
        ("product_variant", "transaction_orig", VARIANT, VARIANT),
        ("street_address", "customer_orig", ADDRESS, "address, state, country"),
    ]
)

ESTIMATE_NORMALIZATION_SAVINGS = union(
    f"""
    SELECT '{entity}' AS entity, count(*) AS n_rows, count(*) FILTER (is_first) AS n_tuples,
           coalesce(sum(size), 0)::BIGINT AS flat_bytes,
           (coalesce(sum(size) FILTER (is_first), 0) + 8 * n_tuples + 8 * n_rows)::BIGINT AS split_bytes,
           flat_bytes - split_bytes AS saved_bytes
    FROM (SELECT {size_expr} AS size, row_number() OVER (PARTITION BY {columns}) = 1 AS is_first FROM {table})"""
    for entity, table, columns, size_expr in [
        ("product", "transaction_orig", VARIANT, f"8 + strlen(concat({ATTRIBUTES}))"),
        ("address", "customer_orig", ADDRESS, f"strlen(concat({ADDRESS}))"),
    ]
)

_ID_AND_TEXT_VALUES = union(
    f"""SELECT DISTINCT '{table}' AS t, '{column}' AS c, typeof({column}) AS kind, {column}::VARCHAR AS v
        FROM {table} WHERE v <> ''"""
    for table, columns in {
        **STAGED,
        "address_directory": "entry_id, street, postcode, state, country",
    }.items()
    for column in names(columns)
    if column in MAX_LENGTHS or column == "street" or column.endswith("_id")
)
DISCOVER_FOREIGN_KEYS = f"""
WITH cells AS (SELECT *, count(*) OVER (PARTITION BY t, c) AS n FROM ({_ID_AND_TEXT_VALUES}))
SELECT child.t AS child_table, child.c AS child_column, parent.t AS parent_table, parent.c AS parent_column,
       child.n AS n_child, parent.n AS n_parent, count(*) AS n_shared
FROM cells child JOIN cells parent USING (kind, v) WHERE child.t <> parent.t
GROUP BY ALL HAVING 2 * n_shared >= n_child"""

_TUPLE_COUNTS = union(
    f"SELECT {list(key)} AS key, count(DISTINCT row({', '.join(key)})) AS n_distinct, count(*) AS n FROM cards"
    for key in _subsets(f"first_name, last_name, dob, {ADDRESS}")
)
DISCOVER_MINIMAL_KEYS = f"""
WITH cards AS MATERIALIZED (SELECT DISTINCT * FROM customer_orig),
     near AS MATERIALIZED (FROM ({_TUPLE_COUNTS}) WHERE n > 0 AND n_distinct * 100 >= 95 * n)
SELECT array_to_string(key, ',') AS key_columns, len(key)::INTEGER AS n_columns, n_distinct
FROM near ANTI JOIN near smaller ON len(smaller.key) < len(near.key) AND list_has_all(near.key, smaller.key)"""

_PRICED_VARIANT = f"{VARIANT}, list_price, standard_cost"
_EXCESS_ROW_COUNTS = union(
    union(
        f"""SELECT {list(determinant)} AS x, '{dependent}' AS dependent, sum(excess)::BIGINT AS n_excess_rows
            FROM {_determinant_groups("sales", ", ".join(determinant), dependent)}"""
        for determinant in _subsets(_PRICED_VARIANT)
        if dependent not in determinant
    )
    for dependent in names(_PRICED_VARIANT)
)
DISCOVER_MINIMAL_DEPENDENCIES = f"""
WITH sales AS MATERIALIZED (SELECT {_PRICED_VARIANT} FROM transaction_orig),
     near AS MATERIALIZED (FROM ({_EXCESS_ROW_COUNTS}) WHERE n_excess_rows * 50 <= (SELECT count(*) FROM sales))
SELECT array_to_string(x, ',') AS determinant, dependent, n_excess_rows
FROM near ANTI JOIN near smaller
ON smaller.dependent = near.dependent AND len(smaller.x) < len(near.x) AND list_has_all(near.x, smaller.x)"""
