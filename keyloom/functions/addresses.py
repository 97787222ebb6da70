"""Parse free-text street addresses into their components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.text import empty_to_null, collapse_spaces

MAX_HOUSE_NUMBER = 999_999

# One to six digits, an optional letter, and the space before the street.
_HOUSE_NUMBER_PATTERN = "^([0-9]{1,6})([A-Za-z]?) "


def parse_address(address: Column | str) -> dict[str, Column]:
    """Split ``12b Mill Lane, Flat 3`` into ``house_number``, ``house_letter``, ``street`` and ``extra``.

    Repeated spaces are collapsed, ``extra`` is everything after the first comma, and missing components are null.
    """
    normalized = collapse_spaces(address)
    street_line = F.trim(F.substring_index(normalized, ",", 1))
    return {
        "house_number": F.regexp_extract(
            street_line, _HOUSE_NUMBER_PATTERN, 1
        ).try_cast("int"),
        "house_letter": empty_to_null(
            F.regexp_extract(street_line, _HOUSE_NUMBER_PATTERN, 2)
        ),
        "street": empty_to_null(
            F.regexp_replace(street_line, _HOUSE_NUMBER_PATTERN, "")
        ),
        "extra": empty_to_null(F.trim(F.regexp_extract(normalized, "(?s),(.*)", 1))),
    }
