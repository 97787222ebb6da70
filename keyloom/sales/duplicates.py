"""Entity resolution: find and merge customer records that belong to the same person."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.faults import is_only_spaces, is_missing_token
from keyloom.functions.text import empty_to_null, normalize_text
from keyloom.operators.graph import connected_components
from keyloom.operators.joins import lookup_join
from keyloom.operators.pairs import tiled_join
from keyloom.operators.relational import count_by, alias_columns, without_nulls
from keyloom.operators.repair import build_consensus_records
from keyloom.operators.similarity import find_fuzzy_duplicates
from keyloom.sales.model import ADDRESS_KEY, MISSING_TOKENS
from keyloom.sources.scratch import materialize

RETIRED_IDS = "customers_id_corr"
SURVIVING_CUSTOMERS = "surviving_cards"
REMAPPED_SALES = "repointed_sales"

_BLOCKING_KEY = ("postcode", "country")


def find_similar_pairs(cards: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return customer id pairs that share a postcode and country and have names within ``max_edits`` edits.

    Each pair has ``customer_id_a`` < ``customer_id_b`` and its minimum edit ``distance``. Distinct names are
    matched before the ids are joined back, so a common name is compared only once.
    """
    eligible_customers = without_nulls(cards, ["customer_id"])
    for column in ("first_name", "last_name", *_BLOCKING_KEY):
        eligible_customers = eligible_customers.where(F.trim(column) != "")
    full_name = F.lower(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
    customer_names = materialize(
        eligible_customers.select(
            *_BLOCKING_KEY, full_name.alias("name"), "customer_id"
        ).distinct()
    )

    duplicate_names = count_by(customer_names, [*_BLOCKING_KEY, "name"]).where(
        F.col("n_rows") > 1
    )
    exact_matches = duplicate_names.select(
        *_BLOCKING_KEY, "name", F.col("name").alias("match"), F.lit(0).alias("distance")
    )
    name_pairs = materialize(
        find_fuzzy_duplicates(
            customer_names, _BLOCKING_KEY, "name", max_edits
        ).unionByName(exact_matches)
    )
    pairs_with_left_id = materialize(
        tiled_join(name_pairs, customer_names, [*_BLOCKING_KEY, "name"])
    )
    id_pairs = tiled_join(
        pairs_with_left_id,
        customer_names.toDF(*_BLOCKING_KEY, "match", "other_id"),
        [*_BLOCKING_KEY, "match"],
    )
    return (
        id_pairs.where(F.col("customer_id") != F.col("other_id"))
        .groupBy(
            F.least("customer_id", "other_id").alias("customer_id_a"),
            F.greatest("customer_id", "other_id").alias("customer_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def find_linked_ids(cards: DataFrame, min_agreements: int = 3) -> DataFrame:
    """Return each linked ``customer_id`` with its cluster's minimum id (``person_id``) and size (``n_ids``).

    Records are linked if they match on at least ``min_agreements`` of first name, last name, birth date and
    address, ignoring case and surrounding spaces; blanks never match. Links are transitive. Records that share
    a match key are linked to their minimum id rather than pairwise, so the edge count stays linear in group size.
    """
    match_columns = {
        column: empty_to_null(normalize_text(column))
        for column in ("first_name", "last_name", "address")
    }
    match_columns["dob"] = F.col("dob").cast("string")
    match_keys = [
        F.struct(
            F.lit(index).alias("combination"),
            *alias_columns({f"trait{n}": F.col(c) for n, c in enumerate(subset)}),
        )
        for index, subset in enumerate(combinations(match_columns, min_agreements))
    ]
    normalized = without_nulls(cards, ["customer_id"]).select(
        "customer_id", *alias_columns(match_columns)
    )
    customer_keys = normalized.select("customer_id", F.inline(F.array(*match_keys)))
    key_columns = customer_keys.columns[1:]
    customer_keys = without_nulls(customer_keys, key_columns)

    groups = customer_keys.groupBy(*key_columns).agg(
        F.min("customer_id").alias("least"), F.max("customer_id").alias("most")
    )
    shared_keys = materialize(groups.where(F.col("least") < F.col("most")).drop("most"))
    edges = lookup_join(
        customer_keys, shared_keys, key_columns, "inner", exploded=True
    ).select("customer_id", "least")
    return connected_components(edges).toDF("customer_id", "person_id", "n_ids")


def cluster_customers(cards: DataFrame) -> DataFrame:
    """Cluster every non-null id using ``find_linked_ids``. Unlinked ids form singleton clusters."""
    ids = without_nulls(cards, ["customer_id"]).select("customer_id").distinct()
    return ids.join(find_linked_ids(cards), "customer_id", "left").withColumns(
        {
            "person_id": F.coalesce("person_id", "customer_id"),
            "n_ids": F.coalesce("n_ids", F.lit(1)),
        }
    )


def consolidated_cards(cards: DataFrame) -> DataFrame:
    """Build a golden record for each ``person_id`` with multiple ids from its ``n_cards`` distinct records.

    Each column takes its most frequent value, ignoring blanks and ``n/a``. The four address columns are
    chosen as a unit, so a street is never combined with the postcode of another address.
    """
    fields = [field for field in cards.schema if field.name != "customer_id"]
    cleaned_columns = {
        f.name: F.when(
            ~is_only_spaces(f) & ~is_missing_token(f, MISSING_TOKENS), F.col(f.name)
        )
        for f in fields
    }
    person_ids = materialize(find_linked_ids(cards).select("customer_id", "person_id"))
    linked_records = (
        lookup_join(cards, person_ids, ["customer_id"], "inner")
        .distinct()
        .withColumns(cleaned_columns)
    )
    column_groups = [
        *[[column] for column in cleaned_columns if column not in ADDRESS_KEY],
        ADDRESS_KEY,
    ]
    return build_consensus_records(linked_records, ["person_id"], column_groups).select(
        "person_id", F.col("n_rows").alias("n_cards"), *cleaned_columns
    )


def merge_duplicates(cards: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """Deduplicate customers, keeping the minimum id of each person.

    Returns the crosswalk of retired ids, the surviving customer records and all sales. Every sale references
    a surviving id and keeps its original customer id in ``customer_id_old``.
    """
    retired_ids = find_linked_ids(cards).where(
        F.col("customer_id") != F.col("person_id")
    )
    retired_ids = materialize(retired_ids.select("customer_id", "person_id"))
    remapped_columns = {
        "customer_id_old": F.col("customer_id"),
        "customer_id": F.coalesce("person_id", "customer_id"),
    }
    return {
        RETIRED_IDS: retired_ids.toDF("customer_id_old", "customer_id"),
        SURVIVING_CUSTOMERS: lookup_join(cards, retired_ids, ["customer_id"], "anti"),
        REMAPPED_SALES: lookup_join(sales, retired_ids, ["customer_id"])
        .withColumns(remapped_columns)
        .drop("person_id"),
    }
