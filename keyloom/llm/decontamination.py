"""Detect benchmark contamination in training documents with the CGK embedding and edit distance verification.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a window of words. Each step
emits the current word, and a random bit derived from that word and step decides whether to advance. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming distance. A few
sampled steps of the walk form a locality-sensitive hash (LSH) key (Zhang and Zhang, KDD 2017).

A window starts at every word of every document. The benchmark index is sent to the executors, so the corpus is
scanned without a shuffle. Words are case-insensitive runs of letters and digits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import prepare_for_udfs, plain, stored, make_text_udf
from keyloom.llm.edits import find_approximate_matches, find_ngram_overlaps
from keyloom.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    normalize_code_points,
    mix64,
    split_words,
    collapse_separators,
    windows,
)
from keyloom.operators.joins import lookup_join
from keyloom.operators.relational import union_all

# Each item is indexed at every word offset, using the largest window size that fits in it.
WINDOW_WORDS = (1, 2, 4, 8, 16, 32)
_SAMPLED_STEPS = 6
# Keys that cover fewer words of a long window are not indexed, as they would cause too many false positives.
_MIN_KEY_WORDS = 4
# Minimum number of randomly edited copies used to estimate recall for each window size.
_TRIALS = 1000
_MAX_REPETITIONS = 400
# Advancing one walk on the sparse path costs about as much as advancing this many on the dense path.
_DENSE_SHARE = 8
_FILTER_BITS_PER_KEY = 32
_CHUNK_BYTES = 1 << 19
# Scripts written without spaces between words: Thai to Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("edits", pa.int32()),
        ]
    )
)


@dataclass(frozen=True)
class Search:
    """Match thresholds and index settings for leak detection.

    A leak is a document span whose word-level edit distance to an item is at most ``edit_share`` of the item's
    length. LSH tables are added until they reach ``recall`` on copies with that many random edits; exact copies
    are always found. The benchmark is indexed in blocks of about ``block_chars`` characters to bound the data
    sent to each task. Each block requires one scan of the corpus.

    Items shorter than ``min_words`` words require an exact match. Those also shorter than ``min_chars`` characters
    (with one space between words) are ignored as common phrases. In scripts written without spaces, an exact
    match may start and end within a run of letters.

    If ``passage_words`` is set, any exact n-gram overlap of that many words is also a leak and is always found.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    block_chars: int = 1_000_000
    passage_words: int | None = None
    min_chars: int = 8

    def allowed_edits(self, n_words: int) -> int:
        return int(n_words * self.edit_share + 1e-9)


@dataclass(frozen=True)
class RandomWalk:
    """One CGK walk: the sorted ``steps`` sampled for the key, and hash parameters (``coins``) for each transition.

    The walk advances when the top bit of ``multiplier * byte + offset`` is set for one byte of the word's hash.
    Hashes are passed as ``_byte_planes`` so that this bit can be computed for many words at once with SIMD.
    """

    steps: tuple[int, ...]
    coins: list[list[int]]

    @classmethod
    def draw(cls, window_size: int, rng: np.random.Generator) -> RandomWalk:
        # A walk advances every other step on average. Windows start at every word, so sampling can start at step 0.
        later_steps = sorted(
            rng.permutation(np.arange(1, 2 * window_size))[
                : _SAMPLED_STEPS - 1
            ].tolist()
        )
        return cls(
            (0, *later_steps),
            (
                rng.integers([8, 256, 256], size=(later_steps[-1], 3)) | [0, 1, 0]
            ).tolist(),
        )

    def advance(
        self, positions: np.ndarray, planes: np.ndarray, from_step: int, to_step: int
    ) -> np.ndarray:
        """Advance the walks at ``positions`` from ``from_step`` to ``to_step`` and return their new positions."""
        if len(positions) * _DENSE_SHARE < planes.shape[1]:
            for plane, multiplier, offset in self.coins[from_step:to_step]:
                positions = positions + (
                    planes[plane].take(positions, mode="clip") * multiplier + offset
                    > 127
                )
            return positions
        # Dense path: with this many walks, it is faster to compute the jump from every word, last step first.
        jumps = np.zeros(planes.shape[1] + 1, np.uint8)
        for plane, multiplier, offset in reversed(self.coins[from_step:to_step]):
            jumps[:-1] += (planes[plane] * multiplier + offset > 127).view(np.uint8) * (
                jumps[1:] - jumps[:-1] + 1
            )
        return positions + jumps.take(positions, mode="clip")

    def trace(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and prefix key at each sampled step, for the window starting at each word."""
        planes = _byte_planes(words)
        positions = [np.arange(len(words))]
        keys = [words]
        for from_step, to_step in pairwise(self.steps):
            positions.append(self.advance(positions[-1], planes, from_step, to_step))
            keys.append(
                keys[-1] * GOLDEN_GAMMA + words.take(positions[-1], mode="clip")
            )
        return np.array(positions), np.array(keys)


@dataclass(frozen=True)
class LshTable:
    """LSH table for one walk, holding the sorted ``keys`` of item windows and their start offsets in words."""

    walk: RandomWalk
    keys: np.ndarray
    starts: np.ndarray
    # Bit filter over prefix keys, used to prune a window as soon as it cannot match any item.
    beginnings: np.ndarray

    @classmethod
    def build(
        cls, walk: RandomWalk, items: Ragged, item_mask: np.ndarray, window_size: int
    ) -> LshTable:
        (positions, keys), item_indices = walk.trace(items.values), items.owners
        in_bounds = positions[-1] < np.minimum(
            items.bounds[item_indices + 1], positions[0] + window_size
        )
        is_selective = 1 + (np.diff(positions, axis=0) > 0).sum(axis=0) >= min(
            _MIN_KEY_WORDS, window_size // 2 + 1
        )
        starts = np.flatnonzero(item_mask[item_indices] & in_bounds & is_selective)
        starts = starts[np.argsort(keys[-1, starts])]
        return cls(
            walk,
            keys[-1, starts],
            starts.astype(np.int32),
            _build_bit_filter(keys[1:, starts].ravel()),
        )

    def matches(
        self, words: np.ndarray, planes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the windows at ``starts`` and return the query and item start offsets of each key match."""
        positions, keys = starts, words[starts]
        for from_step, to_step in pairwise(self.walk.steps):
            positions = self.walk.advance(positions, planes, from_step, to_step)
            keys = keys * GOLDEN_GAMMA + words.take(positions, mode="clip")
            candidates = np.flatnonzero(_might_contain(self.beginnings, keys))
            starts, positions, keys = (
                starts[candidates],
                positions[candidates],
                keys[candidates],
            )
        low, high = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        hits = Ragged.of_lengths(np.repeat(low, high - low), high - low)
        return starts[hits.owners], self.starts[hits.values + hits.places]


@dataclass(frozen=True)
class PhraseIndex:
    """Index for exact character-level matching, keyed by a hash of each item's first ``width`` code points."""

    width: int
    items: dict[int, list[tuple[int, np.ndarray]]]
    beginnings: np.ndarray

    @classmethod
    def build(
        cls, code_points: Ragged, n_words: np.ndarray, config: Search
    ) -> PhraseIndex:
        normalized = collapse_separators(code_points)
        width = max(config.min_chars, 1)
        items = {}
        keys = windows(normalized, width, GOLDEN_GAMMA)
        eligible_items = np.flatnonzero(normalized.lengths > width)
        for item, key in zip(
            eligible_items.tolist(),
            mix64(keys.values[keys.bounds[eligible_items]]).tolist(),
        ):
            phrase = normalized[item][:-1]
            if n_words[item] < config.min_words or _may_have_word_boundary(
                phrase[0], phrase[-1]
            ):
                items.setdefault(key, []).append((item, phrase))
        return cls(width, items, _build_bit_filter(np.array(list(items), np.uint64)))

    def copies(self, code_points: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, start, end)`` for each exact match in the output of ``normalize_code_points``."""
        if not self.items:
            return
        normalized = collapse_separators(code_points)
        in_word = code_points.values != 0
        offsets = code_points.places[in_word | np.roll(in_word, 1)]
        keys = windows(normalized, self.width, GOLDEN_GAMMA)
        hashes = mix64(keys.values)
        text = normalized.values
        hits = np.flatnonzero(_might_contain(self.beginnings, hashes))
        rows = np.searchsorted(keys.bounds, hits, "right") - 1
        starts = hits - keys.bounds[rows] + normalized.bounds[rows]
        for row, start, key in zip(
            rows.tolist(), starts.tolist(), hashes[hits].tolist()
        ):
            for item, phrase in self.items.get(key, ()):
                end = start + len(phrase)
                is_match = (
                    end < normalized.bounds[row + 1]
                    and (text[start:end] == phrase).all()
                )
                if (
                    is_match
                    and _may_have_word_boundary(text[start - 1], text[start])
                    and _may_have_word_boundary(text[end - 1], text[end])
                ):
                    yield row, item, offsets[start], offsets[end - 1] + 1


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for one block of benchmark items, with their word hashes and one LSH table per walk."""

    item_ids: list[int | None]
    items: Ragged
    vocabulary: np.ndarray
    tables: list[LshTable]
    phrases: PhraseIndex
    search: Search

    @classmethod
    def build(
        cls, item_ids: list[int | None], texts: pa.Array, config: Search
    ) -> BenchmarkIndex:
        code_points = normalize_code_points(texts)
        items = split_words(code_points).hashes
        size_buckets = np.searchsorted(WINDOW_WORDS, items.lengths, "right") - 1
        tables = []
        for bucket, window_size in enumerate(WINDOW_WORDS):
            item_mask = (size_buckets == bucket) & (items.lengths >= config.min_words)
            if item_mask.any():
                tables += _build_tables_until_recall(
                    items, item_mask, window_size, config
                )
        if config.passage_words:
            tables += _build_tables_until_covered(
                items, max(config.passage_words, config.min_words)
            )
        phrases = PhraseIndex.build(code_points, items.lengths, config)
        return cls(
            item_ids, items, _build_bit_filter(items.values), tables, phrases, config
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        code_points = normalize_code_points(texts)
        words = split_words(code_points)
        leaks_by_row = [[] for _ in range(len(texts))]
        for row, item, low, high in self._suspect_stretches(words.hashes):
            pattern, offset = self.items[item].tolist(), code_points.bounds[row]
            candidate = words.hashes.values[low:high].tolist()
            matches = list(
                find_approximate_matches(
                    pattern, candidate, self.search.allowed_edits(len(pattern))
                )
            )
            if self.search.passage_words and not matches:
                matches = [
                    (*overlap, 0)
                    for overlap in find_ngram_overlaps(
                        pattern, candidate, self.search.passage_words
                    )
                ]
            for start, end, edits in matches:
                span = (
                    words.starts[low + start] - offset,
                    words.ends[low + end - 1] - offset,
                )
                leaks_by_row[row].append((self.item_ids[item], *span, edits))
        lsh_leaks = [leaks.copy() for leaks in leaks_by_row]
        for row, item, start, end in self.phrases.copies(code_points):
            item_id = self.item_ids[item]
            if not any(
                seen_id == item_id and low < end and start < high
                for seen_id, low, high, _ in lsh_leaks[row]
            ):
                leaks_by_row[row].append((item_id, start, end, 0))
        return pa.array(leaks_by_row, _LEAKS_TYPE)

    def _suspect_stretches(self, words: Ragged) -> list[list[int]]:
        """Return candidate word spans as ``[row, item, low, high]``, each covering the whole item plus padding."""
        if not self.tables:
            return []
        starts = np.flatnonzero(_might_contain(self.vocabulary, words.values))
        planes = _byte_planes(words.values)
        doc_starts, item_starts = map(
            np.concatenate,
            zip(
                *[table.matches(words.values, planes, starts) for table in self.tables]
            ),
        )
        rows = np.searchsorted(words.bounds, doc_starts, "right") - 1
        items = np.searchsorted(self.items.bounds, item_starts, "right") - 1
        aligned_starts = doc_starts - (item_starts - self.items.bounds[items])
        spans = []
        for row, item, start in sorted(
            set(zip(rows.tolist(), items.tolist(), aligned_starts.tolist()))
        ):
            length = len(self.items[item])
            padding = 2 * self.search.allowed_edits(length)
            low = max(start - padding, words.bounds[row])
            high = min(start + length + padding, words.bounds[row + 1])
            if spans and spans[-1][:2] == [row, item] and low < spans[-1][3]:
                spans[-1][3] = high
            else:
                spans.append([row, item, low, high])
        return spans


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted ``leaks`` for each document.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Each leak contains the ``item_id``, the
    ``start`` and ``end`` offsets in code points, and the exact number of word ``edits``. Null and empty texts are
    never contaminated; null items, empty items and an empty benchmark match nothing. Different items with the same
    text are reported separately, and duplicate benchmark rows are reported once.
    """
    scanned = _with_leaks(docs.select("doc_id", "text"), benchmark, config).withColumn(
        "leaks", F.sort_array("leaks")
    )
    return scanned.select(
        "row.doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Search = Search()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, config).where(F.size("leaks") == 0).select("row.*")
    )


def _with_leaks(docs: DataFrame, benchmark: DataFrame, config: Search) -> DataFrame:
    """Return each ``row`` with its ``leaks``. For blocks after the first, only hits are materialized and joined."""
    docs, leak_cols, digest = (
        prepare_for_udfs(docs),
        _scan_benchmark_blocks(benchmark, config),
        F.sha2("text", 256).alias("digest"),
    )
    scanned = docs.select(
        F.struct("*").alias("row"), next(leak_cols).alias("leaks"), digest
    )
    hits = [
        stored(docs.select(digest, F.explode(leak_col).alias("leak")).distinct())
        for leak_col in leak_cols
    ]
    if not hits:
        return scanned
    extra_leaks = stored(
        union_all(hits).groupBy("digest").agg(F.collect_list("leak").alias("more"))
    )
    joined = lookup_join(
        scanned, extra_leaks, ["digest"], keys_from=docs.select(digest)
    )
    return joined.withColumn("leaks", F.coalesce(F.concat("leaks", "more"), "leaks"))


def _scan_benchmark_blocks(benchmark: DataFrame, config: Search) -> Iterator[Column]:
    """Yield a column of the leaks in ``text`` for each benchmark block. Always yields at least one."""
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    n_chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_chars / config.block_chars)
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = BenchmarkIndex.build(
            block["item_id"].to_pylist(), plain(block["text"]), config
        )
        return_type = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
        yield make_text_udf(index.leaks, return_type, _CHUNK_BYTES)("text")


def _random_tables(
    items: Ragged, item_mask: np.ndarray, window_size: int, rng: np.random.Generator
) -> Iterator[LshTable]:
    for _ in range(_MAX_REPETITIONS):
        table = LshTable.build(
            RandomWalk.draw(window_size, rng), items, item_mask, window_size
        )
        if len(table.keys):
            yield table


def _build_tables_until_covered(items: Ragged, n_words: int) -> list[LshTable]:
    """Add LSH tables until every n-gram of ``n_words`` words in an item fully contains an indexed window."""
    window_size = max(size for size in WINDOW_WORDS if size <= max(2 * n_words / 3, 1))
    uncovered = np.flatnonzero(items.places + n_words <= items.lengths[items.owners])
    table_iter = _random_tables(
        items, items.lengths >= n_words, window_size, np.random.default_rng(0)
    )
    tables = []
    while len(uncovered):
        tables.append(next(table_iter))
        indexed = np.sort(tables[-1].starts)
        uncovered = uncovered[
            np.searchsorted(indexed, uncovered)
            == np.searchsorted(indexed, uncovered + n_words - window_size, "right")
        ]
    return tables


def _build_tables_until_recall(
    items: Ragged, item_mask: np.ndarray, window_size: int, config: Search
) -> list[LshTable]:
    """Add LSH tables until every selected item is indexed and recall on randomly edited copies meets the target."""
    rng = np.random.default_rng(window_size)
    source_items = np.resize(np.flatnonzero(item_mask), max(_TRIALS, item_mask.sum()))
    copies = Ragged.of_rows(
        [_apply_random_edits(items[item], config, rng) for item in source_items]
    )
    word_to_copy = copies.owners
    word_to_item = items.owners
    planes = _byte_planes(copies.values)
    unmatched = np.ones(len(copies), bool)
    unindexed = item_mask.copy()
    tables = []
    for table in _random_tables(items, item_mask, window_size, rng):
        tables.append(table)
        unindexed[word_to_item[table.starts]] = False
        copy_starts, item_starts = table.matches(
            copies.values, planes, np.flatnonzero(unmatched[word_to_copy])
        )
        unmatched[
            word_to_copy[copy_starts][
                source_items[word_to_copy[copy_starts]] == word_to_item[item_starts]
            ]
        ] = False
        if not unindexed.any() and 1 - unmatched.mean() >= config.recall:
            return tables
    raise ValueError(
        f"a recall of {config.recall} is out of reach with an edit share of {config.edit_share}"
    )


def _apply_random_edits(
    words: np.ndarray, config: Search, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with the maximum allowed edits applied at random positions and a sentinel word appended."""
    edited = [*words.tolist(), 0]
    positions = np.sort(
        rng.permutation(len(words))[: config.allowed_edits(len(words))]
    )[::-1]
    for position, random_word in zip(
        positions.tolist(), rng.integers(1 << 63, size=len(positions)).tolist()
    ):
        edited[position : position + 1] = (
            [],
            [random_word],
            [random_word, edited[position]],
        )[random_word % 3]
    return np.array(edited, np.uint64)


def _may_have_word_boundary(*code_points: int) -> bool:
    """Return whether any normalized code point is a separator or belongs to a script written without spaces."""
    return any(
        not code_point or _UNSPACED_SCRIPT_PATTERN.match(chr(code_point))
        for code_point in code_points
    )


def _byte_planes(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint8).reshape(-1, 8).T.copy()


def _build_bit_filter(keys: np.ndarray) -> np.ndarray:
    """Build a single-hash Bloom filter, indexed by the high bits of each key."""
    width = max(int(len(keys) * _FILTER_BITS_PER_KEY).bit_length(), 3)
    bits = np.zeros(1 << width, bool)
    bits[keys >> 64 - width] = True
    return np.packbits(bits, bitorder="little")


def _might_contain(bit_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit_indices = (keys >> 62 - len(bit_filter).bit_length()).view(np.int64)
    return (
        bit_filter[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
    ).view(bool)
