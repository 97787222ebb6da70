"""DuckDB SQL fragments for the input tables, shared by the other ``*_sql`` modules.

Columns and limits are deliberately duplicated so that errors in the table specs do not propagate here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

ATTRIBUTES = "brand, product_line, product_class, product_size"
VARIANT = f"product_id, {ATTRIBUTES}"
ADDRESS = "address, postcode, state, country"
SALE_COLUMNS = (
    "transaction_id, product_id, customer_id, transaction_date, online_order, order_status, "
    f"{ATTRIBUTES}, list_price, standard_cost"
)
CUSTOMER_COLUMNS = (
    "customer_id, first_name, last_name, gender, dob, job_title, job_industry_category, wealth_segment, "
    f"deceased_indicator, owns_car, {ADDRESS}, property_valuation"
)
STAGED = {"transaction_orig": SALE_COLUMNS, "customer_orig": CUSTOMER_COLUMNS}
FEEDS = {"transaction_orig": "transaction_feed", "customer_orig": "customer_feed"}

OPTIONAL = f"{ATTRIBUTES}, standard_cost, last_name, dob, job_title, job_industry_category".split(
    ", "
)
# Declared maximum length of each string column.
MAX_LENGTHS = {
    **dict.fromkeys(["deceased_indicator", "owns_car"], 4),
    **dict.fromkeys(
        ["order_status", "product_line", "product_class", "product_size"], 16
    ),
    "postcode": 32,
    **dict.fromkeys(
        ["first_name", "last_name", "gender", "wealth_segment", "state"], 64
    ),
    **dict.fromkeys(["brand", "job_title", "job_industry_category", "country"], 128),
    "address": 512,
}


def names(columns: str) -> list[str]:
    return columns.split(", ")


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def per_table(build_query: Callable[[str, str], str]) -> str:
    """Union ``build_query(table, id_column)`` over both staged tables."""
    return union(
        build_query(table, names(columns)[0]) for table, columns in STAGED.items()
    )


def per_column(build_query: Callable[[str, str], str]) -> str:
    """Union ``build_query(table, column)`` over all staged columns."""
    return union(
        build_query(table, column)
        for table, columns in STAGED.items()
        for column in names(columns)
    )


def missing(column: str) -> str:
    return f"(coalesce({column}::VARCHAR, '') = '')"


def same(left: str, right: str, columns: str) -> str:
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in names(columns)
    )


def violation_conditions(columns: str) -> dict[str, str]:
    length_checks = {
        f"length:{c}": f"coalesce(length({c}), 0) > {MAX_LENGTHS[c]}"
        for c in names(columns)
        if c in MAX_LENGTHS
    }
    return length_checks | {
        f"null:{c}": f"{c} IS NULL" for c in names(columns) if c not in OPTIONAL
    }


def has_violation(columns: str) -> str:
    return f"({' OR '.join(violation_conditions(columns).values())})"


def rank(columns: str) -> str:
    return f"dense_rank() OVER (ORDER BY {', '.join(f'{column} NULLS LAST' for column in names(columns))})"


def flag_rejected_rows(table: str, columns: str) -> str:
    """Build a subquery that deduplicates a table and adds ``n_copies``, ``conflict`` and ``refused``."""
    key = names(columns)[0]
    return f"""(
        SELECT *, {key} IS NOT NULL AND count(*) OVER (PARTITION BY {key}) > 1 AS conflict,
               conflict OR {has_violation(columns)} AS refused
        FROM (SELECT {columns}, count(*) AS n_copies FROM {table} GROUP BY ALL))"""


def latest_records(feed: str, key: str, condition: str = "true") -> str:
    """Build a subquery for the latest feed record per non-null key among those matching ``condition``."""
    return f"""(
        SELECT * FROM {feed} WHERE {key} IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, feed_id DESC) = 1)"""


ACCEPTED = f"""
    sales AS (SELECT {SALE_COLUMNS} FROM {flag_rejected_rows("transaction_orig", SALE_COLUMNS)} WHERE NOT refused),
    cards AS (SELECT {CUSTOMER_COLUMNS} FROM {flag_rejected_rows("customer_orig", CUSTOMER_COLUMNS)} WHERE NOT refused)"""
