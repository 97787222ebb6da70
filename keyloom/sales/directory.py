"""Validate free-text addresses against an official directory of street segments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.addresses import MAX_HOUSE_NUMBER, parse_address
from keyloom.functions.text import normalize_text
from keyloom.operators.intervals import least_covering
from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import distinct_rows, except_distinct
from keyloom.operators.similarity import find_fuzzy_matches
from keyloom.sales.model import ADDRESS_KEY
from keyloom.session import run_concurrently
from keyloom.sources.scratch import materialize


def link_addresses(cards: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each distinct address with its ``entry_id``, ``directory_postcode`` and match ``status``.

    A segment matches if it has the same state, country and street and its range contains the house number. The
    status is ``confirmed`` if a match also has the same postcode, and ``other_postcode`` otherwise. Ties resolve to
    the lowest ``entry_id``. Unmatched addresses are ``not_found`` and remain free text.
    """
    parts = parse_address("address")
    lookup_columns = {
        "street": F.lower(parts["street"]),
        "point": parts["house_number"],
    }
    addresses = materialize(
        distinct_rows(cards, ADDRESS_KEY).withColumns(lookup_columns)
    )
    segments = directory.withColumns(
        {
            "street": normalize_text("street"),
            "low": F.col("house_from"),
            "high": F.col("house_to"),
            "value": F.struct("entry_id", "postcode"),
        }
    )
    street_keys = ["street", "state", "country"]
    keys_by_status = {
        "confirmed": [*street_keys, "postcode"],
        "other_postcode": street_keys,
    }
    lookups = [
        partial(least_covering, addresses, segments, keys, MAX_HOUSE_NUMBER)
        for keys in keys_by_status.values()
    ]
    linked = addresses
    for (status, keys), matches in zip(
        keys_by_status.items(), run_concurrently(cards.sparkSession, *lookups)
    ):
        linked = lookup_join(
            linked,
            matches.withColumnRenamed("value", status),
            [*keys, "point"],
            keys_from=addresses,
        )
    entry = F.coalesce(*keys_by_status)
    return linked.select(
        *ADDRESS_KEY,
        entry["entry_id"].alias("entry_id"),
        entry["postcode"].alias("directory_postcode"),
        F.coalesce(
            *[F.when(F.isnotnull(status), status) for status in keys_by_status],
            F.lit("not_found"),
        ).alias("status"),
    )


def suggest_streets(
    cards: DataFrame, directory: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each street not listed under its postcode, suggest the closest one in that postcode within ``max_edits``.

    Streets are compared and returned in lowercase. Ties in edit distance are broken lexicographically.
    """
    customer_streets = distinct_rows(cards, ["address", "postcode"])
    customer_streets = customer_streets.select(
        F.lower(parse_address("address")["street"]).alias("street"), "postcode"
    )
    known_streets = directory.select(
        normalize_text("street").alias("street"), "postcode"
    )
    matches = find_fuzzy_matches(
        except_distinct(customer_streets, known_streets),
        known_streets,
        ["postcode"],
        "street",
        max_edits,
    )
    nearest = F.min(
        F.struct("distance", F.col("match").alias("suggested_street"))
    ).alias("nearest")
    suggestions = matches.groupBy("street", "postcode").agg(nearest)
    return suggestions.select(
        "street", "postcode", "nearest.suggested_street", "nearest.distance"
    )
