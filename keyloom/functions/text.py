"""Text helpers. Only U+0020 counts as a space, and no Unicode normalization is applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, giving the canonical form used to compare manually entered names."""
    return F.lower(F.trim(text))


def collapse_spaces(text: Column | str) -> Column:
    """Replace consecutive spaces with a single space."""
    return F.regexp_replace(text, " {2,}", " ")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, or an empty array for null input."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def character_shape(text: Column | str) -> Column:
    """Replace each ASCII letter with ``A`` and each digit with ``9``, so ``ck 0622`` becomes ``AA 9999``."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]", "A"), "[0-9]", "9")
