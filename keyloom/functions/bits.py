"""Bitset operations on bigint columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` (modulo 64) set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        position.bitwiseAND(WORD_BITS - 1).cast("int"),
    )


def set_bit_positions(bits: Column) -> Column:
    """Return the positions of the set bits in ascending order."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)),
        lambda position: F.getbit(bits, position) == 1,
    )


def character_bitmask(text: Column | str) -> Column:
    """Return a bitmask of the characters in ``text``. A single edit sets at most one bit and clears at most one."""
    empty_mask = F.lit(0).cast("bigint")
    return F.aggregate(
        F.split(text, ""),
        empty_mask,
        lambda acc, char: acc.bitwiseOR(bit_mask(F.ascii(char))),
    )


def count_bits_not_in(bits: Column, other: Column) -> Column:
    """Count the bits that are set in ``bits`` but not in ``other``."""
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(other)))
