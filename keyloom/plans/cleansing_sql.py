"""Brute-force DuckDB reference queries for the cleansing jobs."""

from itertools import combinations

from keyloom.plans.inputs_sql import (
    ADDRESS,
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    names,
    rank,
    union,
)

_ASCII = "array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '')"


def _edit_distance(a: str, b: str) -> str:
    """Build a SQL expression for the character-level Levenshtein distance between two strings.

    DuckDB counts edits in bytes, so the characters of both strings are first mapped to single bytes.
    """
    alphabet = f"array_to_string(list_sort(list_distinct(regexp_extract_all({a} || {b}, '(?s).'))), '')"
    single_byte_args = ", ".join(
        f"translate({expr}, {alphabet}, {_ASCII})" for expr in (a, b)
    )
    return f"if(strlen({a} || {b}) = length({a} || {b}), levenshtein({a}, {b}), levenshtein({single_byte_args}))::INTEGER"


def _majority_vote_join(columns: str) -> str:
    all_populated = " AND ".join(
        f"lower(trim({column}::VARCHAR, ' ')) NOT IN ('', 'n/a')"
        for column in names(columns)
    )
    return f"""
    LEFT JOIN (SELECT person_id, {columns} FROM voters WHERE {all_populated} GROUP BY person_id, {columns}
               QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, {columns}) = 1)
    USING (person_id)"""


SPLIT_ADDRESS_FIELD = """
WITH pieces AS (
    SELECT address, string_split(regexp_replace(address, ' +', ' ', 'g'), ',') AS piece, trim(piece[1], ' ') AS head,
           regexp_extract(head, '(?s)^([0-9]{1,6})([a-zA-Z]?) (.*)', ['digits', 'letter', 'rest']) AS house
    FROM customer_orig WHERE address IS NOT NULL GROUP BY address)
SELECT address, nullif(house.digits, '')::INTEGER AS house_number, nullif(house.letter, '') AS house_letter,
       if(house.digits <> '', house.rest, nullif(head, '')) AS street,
       nullif(trim(array_to_string(piece[2:], ','), ' '), '') AS extra
FROM pieces"""

SPLIT_ADDRESS_HIERARCHY = f"""
SELECT {ADDRESS}, count(*) AS n_cards, {rank(ADDRESS)} AS address_id,
       {rank("postcode, state, country")} AS postcode_id, {rank("state, country")} AS state_id,
       {rank("country")} AS country_id
FROM customer_orig GROUP BY {ADDRESS}"""

LINK_ADDRESS_DIRECTORY = f"""
SELECT a.*, d.entry_id, d.postcode AS directory_postcode,
       CASE WHEN d.postcode = a.postcode THEN 'confirmed' WHEN d.entry_id IS NULL THEN 'not_found'
            ELSE 'other_postcode' END AS status
FROM (SELECT {ADDRESS} FROM customer_orig GROUP BY ALL) a
LEFT JOIN ({SPLIT_ADDRESS_FIELD}) p ON p.address = a.address
LEFT JOIN address_directory d
       ON d.state = a.state AND d.country = a.country AND lower(trim(d.street, ' ')) = lower(p.street)
      AND p.house_number BETWEEN coalesce(d.house_from, 0) AND coalesce(d.house_to, 999999)
QUALIFY row_number() OVER (PARTITION BY a.address, a.postcode, a.state, a.country ORDER BY status, d.entry_id) = 1"""

SUGGEST_DIRECTORY_STREETS = f"""
WITH typed AS (
    SELECT DISTINCT lower(street) AS street, postcode FROM customer_orig JOIN ({SPLIT_ADDRESS_FIELD}) USING (address)),
listed AS (SELECT DISTINCT lower(trim(street, ' ')) AS suggested_street, postcode FROM address_directory),
compared AS (
    SELECT street, postcode, suggested_street, {_edit_distance("street", "suggested_street")} AS distance
    FROM typed JOIN listed USING (postcode) WHERE abs(length(street) - length(suggested_street)) <= 2)
FROM compared WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY street, postcode ORDER BY distance, suggested_street) = 1 AND distance > 0"""

FIND_SIMILAR_CUSTOMER_PAIRS = f"""
WITH people AS (
    SELECT customer_id, postcode, country, lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name
    FROM customer_orig
    WHERE {" AND ".join(f"trim({column}, ' ') <> ''" for column in names("first_name, last_name, postcode, country"))})
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, min({_edit_distance("a.name", "b.name")}) AS distance
FROM people a JOIN people b USING (postcode, country) WHERE a.customer_id < b.customer_id
GROUP BY ALL HAVING distance <= 2"""

_MATCHING_PAIRS = union(
    f"SELECT a.id AS here, b.id AS there FROM traits a JOIN traits b USING ({', '.join(join_keys)})"
    for join_keys in combinations(["first_name", "last_name", "dob", "address"], 3)
)
CLUSTER_DUPLICATE_CUSTOMERS = f"""
WITH RECURSIVE traits AS (
    SELECT customer_id AS id, dob, nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name, nullif(lower(trim(address, ' ')), '') AS address
    FROM customer_orig WHERE customer_id IS NOT NULL),
links AS ({_MATCHING_PAIRS}),
reach AS (SELECT id, id AS reached FROM traits UNION SELECT id, there FROM reach JOIN links ON here = reached)
SELECT *, count(*) OVER (PARTITION BY person_id) AS n_ids
FROM (SELECT id AS customer_id, min(reached) AS person_id FROM reach GROUP BY id)"""

CONSOLIDATE_DUPLICATE_CUSTOMERS = f"""
WITH voters AS MATERIALIZED (
    SELECT DISTINCT * FROM customer_orig JOIN ({CLUSTER_DUPLICATE_CUSTOMERS}) USING (customer_id) WHERE n_ids > 1)
SELECT person_id, n_cards, {", ".join(names(CUSTOMER_COLUMNS)[1:])}
FROM (SELECT person_id, count(*) AS n_cards FROM voters GROUP BY person_id)
{"".join(_majority_vote_join(column) for column in names(CUSTOMER_COLUMNS)[1:] if column not in names(ADDRESS))} {_majority_vote_join(ADDRESS)}"""

MERGE_DUPLICATE_CUSTOMERS = f"""
SELECT transaction_id, s.customer_id AS customer_id_old, coalesce(person_id, s.customer_id) AS customer_id, list_price
FROM transaction_orig s LEFT JOIN ({CLUSTER_DUPLICATE_CUSTOMERS}) USING (customer_id)"""

REPAIR_PRODUCT_ATTRIBUTES = f"""
SELECT product_id, {ATTRIBUTES}, n_sales, n_sales - n AS n_corrected
FROM (SELECT product_id, {ATTRIBUTES}, count(*) AS n FROM transaction_orig GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS n_sales FROM transaction_orig GROUP BY ALL) USING (product_id)
WHERE {" AND ".join(f"{column} <> ''" for column in names(ATTRIBUTES))}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, {ATTRIBUTES}) = 1"""
