"""A Bloom filter of bounded size, to keep the rows that a join will not need out of its shuffle.

It lets every wanted key through. The more keys it has to hold beyond its bound, the more others pass as well, so it
only ever changes the cost of the join that follows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.bits import bit_mask

# A key sets three bits of one 64-bit word. With four keys to a word, under 1% of other keys pass.
_SHIFTS = (0, 6, 12)
_KEYS_PER_WORD = 4
MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """The words of the filter. Keys are 64-bit hashes."""

    words: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[(keys >> 18) % len(self.words)]
        return np.all([words >> (keys >> shift & 63) & 1 for shift in _SHIFTS], axis=0)

    def condition(self, key: Column) -> Column:
        """``passes`` as a filter. Only the keys leave the JVM."""
        return F.arrow_udf(
            lambda keys: pa.array(self.passes(keys.to_numpy())), "boolean"
        )(key)


def build_bloom_filter(wanted: DataFrame, key: Column) -> BloomFilter:
    """A sieve that the ``key`` of each of some stored rows passes."""
    n_words = min(wanted.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    first, second, third = (bit_mask(F.shiftright(key, shift)) for shift in _SHIFTS)
    by_word = wanted.groupBy(F.pmod(F.shiftright(key, 18), F.lit(n_words)))
    filled = by_word.agg(F.bit_or(first.bitwiseOR(second).bitwiseOR(third))).toArrow()
    words = np.zeros(n_words, np.int64)
    words[filled[0].to_numpy()] = filled[1].to_numpy()
    return BloomFilter(words)
