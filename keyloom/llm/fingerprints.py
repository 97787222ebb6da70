"""Compact fingerprints for estimating text similarity with one-permutation MinHash.

Each shingle is hashed once: the high bits select a bin, and each bin keeps its minimum hash. An empty bin copies
the first non-empty bin in its own random probe sequence (optimal densification; Shrivastava, ICML 2017). Only the
lowest bits of each bin are stored, and estimates are corrected for random collisions (Li and König, WWW 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import select_id_and_text, make_text_udf
from keyloom.llm.ragged import (
    GOLDEN_GAMMA,
    code_points,
    matrix_to_list_array,
    mix64,
    hash_seeds,
    hash_shingles,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints of ``n_bins * bits`` bits over shingles of ``shingle_chars`` code points.

    Texts are not normalized, and identical texts have identical fingerprints. A text shorter than ``shingle_chars``
    is treated as one shingle. Null and empty texts share a fingerprint that is dissimilar to that of any other text.
    """

    n_bins: int = 256
    bits: int = 4
    shingle_chars: int = 9

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.n_bins.bit_count() != 1
            or self.n_bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 16 bits each and at least 64 in all"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of ``text`` as an array of 64-bit words."""
        return make_text_udf(self.pack, "array<bigint>")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = int((1 << np.arange(0, 64, self.bits, dtype=np.int64)).sum())

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, n: acc + n
        )
        return F.greatest(
            1 - n_mismatches / (self.n_bins * (1 - 0.5**self.bits)), F.lit(0.0)
        )

    def minima(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum hash per bin for each text, after densification."""
        hashes = hash_shingles(code_points(texts), self.shingle_chars)
        bin_shift = 65 - self.n_bins.bit_length()
        bins = np.full(len(texts) * self.n_bins, _EMPTY_BIN, np.uint64)
        row_offsets = np.repeat(np.arange(len(texts)) * self.n_bins, hashes.lengths)
        np.minimum.at(
            bins,
            row_offsets + (hashes.values >> bin_shift).view(np.int64),
            hashes.values,
        )

        is_filled = bins != _EMPTY_BIN
        empty_bins = np.flatnonzero(
            ~is_filled & np.repeat(hashes.lengths > 0, self.n_bins)
        )
        attempts = np.arange(_PROBE_BATCH_SIZE, dtype=np.uint64)
        while len(empty_bins):
            bin_ids = empty_bins % self.n_bins
            probes = (
                mix64(hash_seeds(self.n_bins)[bin_ids, None] + attempts * GOLDEN_GAMMA)
                >> bin_shift
            ).view(np.int64)
            probes += (empty_bins - bin_ids)[:, None]
            source_bins = probes[
                np.arange(len(empty_bins)), is_filled[probes].argmax(axis=1)
            ]
            has_source = is_filled[source_bins]
            bins[empty_bins[has_source]] = bins[source_bins[has_source]]
            empty_bins = empty_bins[~has_source]
            attempts = attempts + _PROBE_BATCH_SIZE
        return bins.reshape(len(texts), self.n_bins)

    def pack(self, texts: pa.Array) -> pa.Array:
        low_bits = (self.minima(texts) & (1 << self.bits) - 1).reshape(
            len(texts), -1, 64 // self.bits
        )
        return matrix_to_list_array(
            (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        )


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return the ``doc_id`` and text ``fingerprint`` of each document."""
    return select_id_and_text(docs).select(
        "doc_id", fingerprinter.fingerprint("text").alias("fingerprint")
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
