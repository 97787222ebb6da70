"""Ragged arrays that store a batch of texts in one flat NumPy array for vectorized processing."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: the standard odd increment for hashing and seed generation.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
# Maps letters, marks and digits to lowercase and everything else to 0. Higher planes hold ideographs and are unchanged.
_NORMALIZED_CODE_POINTS = np.array(
    [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in map(chr, range(0x20000))
    ],
    np.uint32,
)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: list[np.ndarray]) -> Ragged:
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with new values and the same row offsets."""
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> Ragged:
        return Ragged(
            self.values[mask],
            self.bounds - np.searchsorted(np.flatnonzero(~mask), self.bounds),
        )

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty], dtype=dtype)
        result = np.zeros((len(self), *self.values.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing unsigned integers as signed since Spark has no unsigned types."""
        values = (
            self.values.view(f"i{self.values.itemsize}")
            if self.values.dtype.kind == "u"
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


@dataclass(frozen=True)
class Words:
    """The 64-bit hash of each word, with its start and end offsets in the flat source array of symbols."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a Spark-compatible Arrow list array with one list per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_seeds(count: int) -> np.ndarray:
    """Return the first ``count`` seeds from a fixed sequence of odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def utf8_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> Ragged:
    """Return the UTF-8 bytes of each text, with ``before`` prepended and ``after`` appended."""
    wrapped = pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    lengths = pc.binary_length(wrapped).to_numpy()
    return Ragged.of_lengths(
        np.frombuffer(wrapped.buffers()[2], np.uint8, lengths.sum()), lengths
    )


def code_points(texts: pa.Array, after: str = "") -> Ragged:
    """Return the code points of each text, with ``after`` appended."""
    strings = [text + after for text in texts.to_pylist()]
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(points, [len(string) for string in strings])


def normalize_code_points(texts: pa.Array) -> Ragged:
    """Lowercase letters, marks and digits, map other code points to 0, and append a 0 terminator to each row."""
    points = code_points(texts, after=" ")
    symbols = _NORMALIZED_CODE_POINTS.take(points.values, mode="clip")
    out_of_range = np.flatnonzero(points.values >= len(_NORMALIZED_CODE_POINTS))
    symbols[out_of_range] = points.values[out_of_range]
    return points.holding(symbols)


def collapse_separators(symbols: Ragged) -> Ragged:
    """Keep a single 0 after each word in the output of ``normalize_code_points`` and drop all other zeros."""
    in_word = symbols.values != 0
    return symbols.where(in_word | np.roll(in_word, 1))


def split_words(symbols: Ragged) -> Words:
    """Split rows into words (runs of nonzero symbols) and hash them. Every row must end in 0."""
    edges = np.flatnonzero(np.diff(symbols.values != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    # Each segment is a word plus trailing zeros, which don't affect its hash. The first segment precedes all words.
    segments = Ragged(
        symbols.values, np.concatenate([[0], starts, [len(symbols.values)]])
    )
    terms = hash_seeds(segments.lengths.max())[segments.places]
    terms *= symbols.values
    hashes = mix64(np.add.reduceat(terms, starts))
    return Words(Ragged(hashes, np.searchsorted(starts, symbols.bounds)), starts, ends)


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Split on ASCII whitespace and hash each token. Only A to Z are lowercased."""
    text_bytes = utf8_bytes(pc.ascii_lower(texts), after=b" ")
    in_word = (text_bytes.values != 0x20) & (
        (text_bytes.values < 0x09) | (text_bytes.values > 0x0D)
    )
    return split_words(text_bytes.holding((text_bytes.values + 1) * in_word)).hashes


def windows(symbols: Ragged, width: int, base: int) -> Ragged:
    """Compute the polynomial hash, modulo 2^64, of each sliding window of ``width`` symbols within a row."""
    n_starts = max(len(symbols.values) - width + 1, 0)
    digits = symbols.values.astype(np.uint64, copy=False)
    hashes = digits[:n_starts].copy()
    for offset in range(1, width):
        hashes *= base
        hashes += digits[offset : offset + n_starts]
    counts = np.maximum(symbols.lengths - width + 1, 0)
    run_lengths = np.column_stack([counts, symbols.lengths - counts]).ravel()
    within_row = np.repeat(np.tile([True, False], len(symbols)), run_lengths)
    return Ragged.of_lengths(hashes[within_row[:n_starts]], counts)


def hash_shingles(symbols: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` symbols. Shorter rows are padded to one shingle, and empty rows have none."""
    lengths = symbols.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if pad_lengths.any():
        pad_value = np.iinfo(symbols.values.dtype).max
        padded = np.insert(
            symbols.values, np.repeat(symbols.bounds[1:], pad_lengths), pad_value
        )
        symbols = Ragged.of_lengths(padded, lengths + pad_lengths)
    hashes = windows(symbols, width, GOLDEN_GAMMA)
    return hashes.holding(mix64(hashes.values + width))
