"""DuckDB SQL equivalents of the ingestion jobs."""

from keyloom.plans.inputs_sql import (
    CUSTOMER_COLUMNS,
    MAX_LENGTHS,
    SALE_COLUMNS,
    names,
    union,
)

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_INTEGER = "-?[0-9]+"
_MONEY = r"-?[0-9]+(\.[0-9]+)?"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# SQL type and validation regex for each non-string column.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["transaction_id", "product_id", "customer_id"], ("BIGINT", _INTEGER)
    ),
    **dict.fromkeys(["list_price", "standard_cost"], ("DECIMAL(16, 2)", _MONEY)),
    **dict.fromkeys(["transaction_date", "dob"], ("DATE", _DAY)),
    "online_order": ("BOOLEAN", "(?i)true|false"),
    "property_valuation": ("INTEGER", _INTEGER),
}
_EXPORTS = {"transaction_file": SALE_COLUMNS, "customer_file": CUSTOMER_COLUMNS}


def parse_export(export: str) -> str:
    """Build a subquery that parses export lines into typed columns plus ``header``, ``reason`` and ``column_name``."""
    columns = names(_EXPORTS[export])
    select_exprs, error_cases = [], []
    for position, column in enumerate(columns, start=1):
        raw_value = f"texts[{position}]"
        if column in MAX_LENGTHS:
            select_exprs.append(f"{raw_value} AS {column}")
            error_cases.append(
                f"WHEN length({raw_value}) > {MAX_LENGTHS[column]} THEN ['length', '{column}']"
            )
        else:
            data_type, pattern = _COLUMN_TYPES[column]
            min_year_check = (
                f" AND {raw_value} >= '0001'" if data_type == "DATE" else ""
            )
            well_formed = f"regexp_full_match({raw_value}, '{pattern}'){min_year_check}"
            select_exprs.append(
                f"CASE WHEN {well_formed} THEN try_cast({raw_value} AS {data_type}) END AS {column}"
            )
            error_cases.append(
                f"WHEN {raw_value} <> '' AND {column} IS NULL THEN ['type', '{column}']"
            )
    return f"""(
        WITH split AS (
            SELECT file_name, line, lower(line) = '{",".join(columns)}' AS header,
                   regexp_full_match(line || ',', '(?:(?:{_FIELD}),){{{len(columns)}}}') AS shapely,
                   [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
                    FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] AS texts
            FROM {export}),
        typed AS (SELECT *, {", ".join(select_exprs)} FROM split),
        judged AS (
            SELECT *, CASE WHEN header THEN NULL WHEN NOT shapely THEN ['shape', NULL] {" ".join(error_cases)} END AS v
            FROM typed)
        SELECT *, v[1] AS reason, v[2] AS column_name, v IS NULL AND NOT header AS good FROM judged)"""


LOAD_TRANSACTIONS = (
    f"SELECT {SALE_COLUMNS} FROM {parse_export('transaction_file')} WHERE good"
)

LOAD_CUSTOMERS = (
    f"SELECT {CUSTOMER_COLUMNS} FROM {parse_export('customer_file')} WHERE good"
)

LOAD_STAGING = union(
    f"""SELECT '{export}' AS source_table, file_name, count(*) AS n_lines, count(*) FILTER (header) AS n_headers,
               count(reason) AS n_rejected, count(*) FILTER (good) AS n_loaded, n_rejected = 0 AS complete
        FROM {parse_export(export)} GROUP BY file_name"""
    for export in _EXPORTS
)

LIST_REJECTED_LINES = union(
    f"""SELECT '{export}' AS source_table, file_name, line, reason, column_name
        FROM {parse_export(export)} WHERE reason IS NOT NULL""" for export in _EXPORTS
)

_IS_INTEGER, _IS_NUMERAL = (
    f"regexp_full_match(v, '{pattern}')" for pattern in (_INTEGER, _MONEY)
)
_DIGITS = "length(ltrim(split_part(v, '.', 1), '-'))"
_SCALE = f"max(length(split_part(v, '.', 2))) FILTER ({_IS_NUMERAL})"
_NO_LEADING_ZEROS = f"NOT bool_or({_IS_NUMERAL} AND regexp_matches(v, '^-?0[0-9]'))"


def _type_candidate(
    name_expr: str, match_condition: str, precondition: str = "true"
) -> str:
    return f"{{'name': {name_expr}, 'n': if({precondition}, count(*) FILTER ({match_condition}), 0)}}"


def _decimal_candidate(integer_digits: str, match_condition: str) -> str:
    name_expr = f"printf('decimal(%d,%d)', {integer_digits} + {_SCALE}, {_SCALE})"
    return _type_candidate(
        name_expr,
        match_condition,
        f"{_NO_LEADING_ZEROS} AND {integer_digits} + {_SCALE} <= 38",
    )


_TYPE_CANDIDATES = ", ".join(
    [
        _type_candidate(
            "'boolean'", "regexp_full_match(v, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]')"
        ),
        _type_candidate(
            "'date'",
            f"regexp_full_match(v, '{_DAY}') AND v >= '0001' AND try_cast(v AS DATE) IS NOT NULL",
        ),
        _type_candidate(
            "'int'",
            f"{_IS_INTEGER} AND try_cast(v AS INTEGER) IS NOT NULL",
            _NO_LEADING_ZEROS,
        ),
        _type_candidate(
            "'bigint'",
            f"{_IS_INTEGER} AND try_cast(v AS BIGINT) IS NOT NULL",
            _NO_LEADING_ZEROS,
        ),
        _decimal_candidate("14", f"{_IS_NUMERAL} AND {_DIGITS} <= 14"),
        _decimal_candidate(f"max({_DIGITS}) FILTER ({_IS_NUMERAL})", _IS_NUMERAL),
        *[
            _type_candidate(f"'varchar({4 << power})'", f"length(v) <= {4 << power}")
            for power in range(11)
        ],
    ]
)
SUGGEST_COLUMN_TYPES = union(
    f"""WITH cells AS (
            SELECT unnest({names(columns)}) AS column_name, unnest([nullif(text, '') FOR text IN texts]) AS v
            FROM {parse_export(export)} WHERE shapely AND NOT header),
        counted AS (
            SELECT column_name, count(v) AS n_values, count(*) - count(v) AS n_missing,
                   max(length(v))::INTEGER AS longest, [{_TYPE_CANDIDATES}] AS options
            FROM cells GROUP BY column_name)
        SELECT '{export}' AS source_table, column_name, n_values, n_missing, longest,
               coalesce(best.name, 'string') AS suggested_type, coalesce(n_values - best.n, 0) AS n_misfits
        FROM (SELECT *, [o FOR o IN options IF o.n > 0 AND o.n * 100 >= n_values * 99][1] AS best FROM counted)"""
    for export, columns in _EXPORTS.items()
)

EXPORT_CUSTOMERS_AS_CSV = f"SELECT {CUSTOMER_COLUMNS} FROM customer_orig"

CREATE_INSERT_SCAN = """
SELECT transaction_id AS sale_id, customer_id AS buyer_id, transaction_date AS sold_on, list_price AS amount,
       NULL::VARCHAR AS note
FROM transaction_orig
UNION ALL SELECT transaction_id, customer_id, NULL, list_price, order_status FROM transaction_feed"""
