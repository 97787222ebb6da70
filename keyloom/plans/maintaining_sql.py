"""DuckDB SQL equivalents of each maintenance job's first run, computed from denormalized rows."""

from keyloom.plans.inputs_sql import (
    ACCEPTED,
    ADDRESS,
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    SALE_COLUMNS,
    VARIANT,
    has_violation,
    names,
    rank,
    same,
    flag_rejected_rows,
    union,
    latest_records,
)
from keyloom.plans.loading_sql import parse_export
from keyloom.plans.updating_sql import NORMALIZE_INCREMENT


def _customers_with_placeholders(cards: str, buyers: str) -> str:
    """Build a subquery of customers with boolean flags, plus a placeholder (``stand_in``) for each unmatched buyer."""
    return f"""(
        SELECT * REPLACE (deceased_indicator = 'Y' AS deceased_indicator, owns_car = 'Yes' AS owns_car),
               false AS stand_in
        FROM {cards}
        UNION ALL
        SELECT DISTINCT customer_id, 'UNKNOWN', '', 'UNKNOWN', DATE '0001-01-01', '', '', 'UNKNOWN', false, false,
               'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', -1, true
        FROM {buyers} ANTI JOIN {cards} USING (customer_id))"""


def _upsert(target: str, source: str, columns: str) -> str:
    return f"(SELECT {columns} FROM {source} UNION ALL FROM {target} ANTI JOIN {source} USING ({names(columns)[0]}))"


def _assign_ids(main_table: str, branch_table: str, columns: str) -> str:
    """Build a subquery that assigns IDs to distinct tuples in sort order: main table first, then branch-only tuples."""
    return f"""(
        SELECT *, {rank(f"holders = 'branch', {columns}")} AS id FROM (
            SELECT {columns}, if(min(side) = max(side), min(side), 'both') AS holders
            FROM (SELECT {columns}, 'main' AS side FROM {main_table} UNION ALL SELECT {columns}, 'branch' FROM {branch_table})
            GROUP BY ALL))"""


def _deleted_keys(deletions: str, versions: str, key: str) -> str:
    has_newer_version = f"v.{key} = d.{key} AND v.changed_at > d.changed_at"
    return f"(SELECT {key} FROM {deletions} d ANTI JOIN {versions} v ON {has_newer_version})"


_AFTER_FEEDS = f"""{ACCEPTED},
new_sales AS {latest_records("transaction_feed", "transaction_id", f"NOT {has_violation(SALE_COLUMNS)}")},
new_cards AS {latest_records("customer_feed", "customer_id", f"NOT {has_violation(CUSTOMER_COLUMNS)}")},
fed_sales AS {_upsert("sales", "new_sales", SALE_COLUMNS)},
fed_cards AS {_upsert("cards", "new_cards", CUSTOMER_COLUMNS)},
fed_people AS {_customers_with_placeholders("fed_cards", "(FROM sales UNION ALL FROM fed_sales)")}"""

_AFTER_DELETIONS = f"""{_AFTER_FEEDS},
left_sales AS (
    FROM fed_sales ANTI JOIN {_deleted_keys("transaction_deletions", "new_sales", "transaction_id")} USING (transaction_id)),
leavers AS {_deleted_keys("customer_deletions", "new_cards", "customer_id")},
left_cards AS (FROM fed_cards ANTI JOIN leavers USING (customer_id)),
left_ids AS (
    SELECT customer_id FROM fed_people ANTI JOIN leavers USING (customer_id) UNION SELECT customer_id FROM left_sales),
left_people AS {_customers_with_placeholders("left_cards", "left_ids")},
vacated AS (SELECT {ADDRESS} FROM fed_cards EXCEPT SELECT {ADDRESS} FROM left_cards),
places AS {_assign_ids("cards", "new_cards", ADDRESS)},
left_places AS (FROM places p ANTI JOIN vacated v ON {same("p", "v", ADDRESS)})"""

APPLY_DELETIONS = f"""
WITH {_AFTER_DELETIONS}
SELECT 'transactions' AS table_name, transaction_id, list_price, customer_id, first_name, {ADDRESS}
FROM left_sales JOIN left_people USING (customer_id)
UNION ALL SELECT 'customers', NULL, NULL, customer_id, first_name, {ADDRESS} FROM left_people
UNION ALL SELECT 'addresses', NULL, NULL, NULL, NULL, {ADDRESS} FROM left_places
UNION ALL SELECT 'addresses', NULL, NULL, NULL, NULL, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'"""


def _differences(
    table: str, old: str, new: str, key: str, column_map: dict[str, str]
) -> str:
    """Build a query for the rows added, removed or changed between two versions of a table.

    ``column_map`` maps each stored column to its denormalized source columns. ``product_id`` and ``stand_in``
    are compared but omitted from the reported values.
    """
    reported_columns = [
        name
        for source_cols in column_map.values()
        for name in names(source_cols)
        if name not in ("product_id", "stand_in")
    ]

    def format_values(alias: str) -> str:
        values = ", ".join(
            f"coalesce({alias}.{name}::VARCHAR, 'NULL')" for name in reported_columns
        )
        return f"CASE WHEN {alias}.{key} IS NOT NULL THEN concat_ws('|', {values}) END"

    change_exprs = ", ".join(
        f"CASE WHEN NOT ({same('o', 'n', source_cols)}) THEN '{name}' END"
        for name, source_cols in column_map.items()
    )
    id_exprs = [f"coalesce(o.{key}, n.{key})", "NULL::BIGINT"][
        :: -1 if key == "id" else 1
    ]
    return f"""
    SELECT '{table}' AS table_name, {id_exprs[0]} AS record_id, {id_exprs[1]} AS generated_id,
           CASE WHEN o.{key} IS NULL THEN 'added' WHEN n.{key} IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',', {change_exprs}) END AS changed_columns,
           {format_values("o")} AS old_values, {format_values("n")} AS new_values
    FROM {old} o FULL JOIN {new} n ON o.{key} = n.{key} WHERE changed_columns IS DISTINCT FROM ''"""


def _identity_mapping(columns: str) -> dict[str, str]:
    return {name: name for name in names(columns)}


_SALE_COLUMN_MAP = {
    "product_id": VARIANT,
    **_identity_mapping(
        "customer_id, transaction_date, online_order, order_status, list_price, standard_cost"
    ),
}
_CUSTOMER_COLUMN_MAP = {
    **_identity_mapping(
        "first_name, last_name, gender, dob, job_title, job_industry_category, wealth_segment"
    ),
    **_identity_mapping("deceased_indicator, owns_car"),
    "address_id": f"stand_in, {ADDRESS}",
    **_identity_mapping("property_valuation"),
}
_COMPARED_TABLES = [
    ("transactions", "sales", "left_sales", "transaction_id", _SALE_COLUMN_MAP),
    (
        "customers",
        _customers_with_placeholders("cards", "sales"),
        "left_people",
        "customer_id",
        _CUSTOMER_COLUMN_MAP,
    ),
    (
        "addresses",
        "(FROM places WHERE holders <> 'branch')",
        "left_places",
        "id",
        _identity_mapping(ADDRESS),
    ),
    (
        "products",
        "(FROM variants WHERE holders <> 'branch')",
        "variants",
        "id",
        _identity_mapping(ATTRIBUTES),
    ),
    (
        "products_id_corr",
        "(FROM variants WHERE holders <> 'branch')",
        "variants",
        "id",
        _identity_mapping("product_id_old"),
    ),
]
COMPARE_MODEL_VERSIONS = f"""
WITH {_AFTER_DELETIONS},
variants AS (SELECT *, product_id AS product_id_old FROM {_assign_ids("sales", "new_sales", VARIANT)})
{union(_differences(*comparison) for comparison in _COMPARED_TABLES)}"""

PUBLISH_PLAIN_TABLES = f"""
WITH {_AFTER_FEEDS}
SELECT transaction_id, transaction_date, online_order, order_status, list_price, standard_cost,
       product_id AS product_id_old, {ATTRIBUTES}, p.* EXCLUDE (stand_in) REPLACE (dob::VARCHAR AS dob)
FROM fed_people p LEFT JOIN fed_sales USING (customer_id)"""

COMPACT_MODEL_TABLES = (
    f"SELECT table_name, n_after AS n_rows FROM ({NORMALIZE_INCREMENT})"
)

MERGE_BRANCH_MODELS = f"""
WITH {ACCEPTED},
sale_lines AS {parse_export("transaction_file")}, card_lines AS {parse_export("customer_file")},
branch_sales AS (SELECT {SALE_COLUMNS} FROM {flag_rejected_rows("(FROM sale_lines WHERE good)", SALE_COLUMNS)} WHERE NOT refused),
branch_cards AS (SELECT {CUSTOMER_COLUMNS} FROM {flag_rejected_rows("(FROM card_lines WHERE good)", CUSTOMER_COLUMNS)} WHERE NOT refused),
homes AS (
    SELECT customer_id, id, p.address, holders FROM {_upsert("branch_cards", "cards", CUSTOMER_COLUMNS)} c
    JOIN {_assign_ids("cards", "branch_cards", ADDRESS)} p ON {same("c", "p", ADDRESS)})
SELECT transaction_id, if(transaction_id IN (SELECT transaction_id FROM sales), 'main', 'branch') AS origin,
       customer_id, list_price, v.id AS product_id, s.product_id AS product_id_old, s.brand, v.holders AS product_in,
       coalesce(h.id, -1) AS address_id, coalesce(address, 'UNKNOWN') AS address,
       coalesce(h.holders, 'both') AS address_in
FROM {_upsert("branch_sales", "sales", SALE_COLUMNS)} s
JOIN {_assign_ids("sales", "branch_sales", VARIANT)} v ON {same("s", "v", VARIANT)}
LEFT JOIN homes h USING (customer_id)"""


def _correction_cases(
    staged: str, corrections: str, columns: str, accepted: str
) -> str:
    key = names(columns)[0]
    join_condition = " AND ".join(
        f"c.old_{name} IS NOT DISTINCT FROM q.{name}" for name in names(columns)
    )
    corrected_columns = ", ".join(
        f"if(correction_id IS NULL, q.{name}, c.{name}) AS {name}"
        for name in names(columns)
    )
    return f"""(
        WITH corrected AS (
            SELECT correction_id, {corrected_columns} FROM {flag_rejected_rows(staged, columns)} q LEFT JOIN {corrections} c ON {join_condition}
            WHERE refused QUALIFY row_number() OVER (PARTITION BY q ORDER BY corrected_at DESC, correction_id DESC) = 1)
        SELECT *, CASE WHEN {has_violation(columns)} THEN 'invalid'
                       WHEN {key} IN (SELECT {key} FROM {accepted}) THEN 'id_taken'
                       WHEN count(DISTINCT ({columns})) OVER (PARTITION BY {key}) > 1 THEN 'conflict'
                       ELSE 'readmitted' END AS outcome
        FROM corrected)"""


READMIT_CORRECTED_ROWS = f"""
WITH {ACCEPTED},
sale_cases AS {_correction_cases("transaction_orig", "transaction_corrections", SALE_COLUMNS, "sales")},
card_cases AS {_correction_cases("customer_orig", "customer_corrections", CUSTOMER_COLUMNS, "cards")},
homes AS (
    SELECT customer_id, address FROM cards
    UNION SELECT customer_id, address FROM card_cases WHERE outcome = 'readmitted')
SELECT 'transaction_orig' AS table_name, correction_id, transaction_id AS record_id, outcome,
       if(outcome = 'readmitted', brand, NULL) AS brand, if(outcome = 'readmitted', list_price, NULL) AS list_price,
       if(outcome = 'readmitted', coalesce(address, 'UNKNOWN'), NULL) AS address
FROM sale_cases LEFT JOIN homes USING (customer_id)
UNION ALL
SELECT 'customer_orig', correction_id, customer_id, outcome, NULL, NULL, if(outcome = 'readmitted', address, NULL)
FROM card_cases"""
