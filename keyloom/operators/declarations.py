"""Schema inference from raw string values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType

from keyloom.functions.fields import parse_typed_value
from keyloom.functions.text import empty_to_null
from keyloom.operators.relational import alias_columns

_TEXT_LENGTHS = [2**power for power in range(2, 13)]
# Default number of integer digits in a decimal (widened if needed), and the maximum decimal precision.
_USUAL_DIGITS, _MAX_PRECISION = 14, 38


def suggest_types(values_df: DataFrame, min_percent: int) -> DataFrame:
    """For each ``column_name``, infer the narrowest type that fits at least ``min_percent`` of its ``value`` strings.

    Returns ``n_values``, ``n_missing``, ``longest`` (the maximum length), ``suggested_type``, and ``n_misfits``, the
    number of values that type would reject. Unlike Spark's inference, a few malformed values do not force a column to
    string. However, types that would silently alter a value are never suggested: one number with a leading zero, such
    as the postcode ``0800``, rules out all numeric types, and decimals use the maximum scale in the column.
    """
    text = empty_to_null(F.col("value"))
    numeral = F.when(
        text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), F.ltrim(text, F.lit("-"))
    )
    parsed_df = values_df.select(
        "column_name", text.alias("text"), numeral.alias("numeral")
    ).withColumns(
        {
            "length": F.length("text"),
            "integer": parse_typed_value(F.col("text"), LongType()),
            "digits": F.length(F.split_part("numeral", F.lit("."), F.lit(1))),
            "places": F.length(F.split_part("numeral", F.lit("."), F.lit(2))),
        }
    )
    no_leading_zeros = ~F.bool_or(
        (F.col("digits") > 1) & F.col("numeral").startswith("0")
    )
    scale = F.max("places")

    def build_decimal_candidate(
        integer_digits: Column, n_valid: Column
    ) -> tuple[Column, Column]:
        type_name = F.format_string("decimal(%d,%d)", integer_digits + scale, scale)
        return type_name, F.when(
            no_leading_zeros & (integer_digits + scale <= _MAX_PRECISION), n_valid
        )

    # Number of values that fit each candidate type, narrowest type first.
    type_counts = [
        ("boolean", F.count(parse_typed_value(F.col("text"), BooleanType()))),
        ("date", F.count(parse_typed_value(F.col("text"), DateType()))),
        (
            "int",
            F.when(
                no_leading_zeros,
                F.count_if(F.col("integer").between(-(2**31), 2**31 - 1)),
            ),
        ),
        ("bigint", F.when(no_leading_zeros, F.count("integer"))),
        build_decimal_candidate(
            F.lit(_USUAL_DIGITS), F.count_if(F.col("digits") <= _USUAL_DIGITS)
        ),
        build_decimal_candidate(F.max("digits"), F.count("numeral")),
        *[
            (f"varchar({length})", F.count_if(F.col("length") <= length))
            for length in _TEXT_LENGTHS
        ],
    ]
    candidates = F.array(
        *[F.struct(*alias_columns({"name": name, "n": n})) for name, n in type_counts]
    )
    counts_df = parsed_df.groupBy("column_name").agg(
        F.count("text").alias("n_values"),
        F.count_if(F.isnull("text")).alias("n_missing"),
        F.max("length").alias("longest"),
        candidates.alias("options"),
    )
    n_values = F.col("n_values")
    best_type = F.get(
        F.filter(
            "options",
            lambda candidate: (n_values > 0)
            & (candidate["n"] * 100 >= n_values * min_percent),
        ),
        0,
    )
    result_columns = {
        "suggested_type": F.coalesce(best_type["name"], F.lit("string")),
        "n_misfits": n_values - F.coalesce(best_type["n"], n_values),
    }
    return counts_df.withColumns(result_columns).drop("options")
