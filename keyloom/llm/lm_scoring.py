"""Score text likelihood with byte-level prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

A byte is coded in the longest context in which it was seen in training. Each longer context costs an escape, whose
count is the number of distinct bytes seen there (PPM method C), and those bytes are excluded from the shorter
contexts. The model is pretrained and does not adapt. A smoothed word unigram model serves as a baseline.

The context trie and the vocabulary grow with the corpus, so they share one distributed table that is never
collected. For scoring, documents are partitioned into blocks, and each block looks up only the keys it needs. Keys
are deduplicated per block, so even very frequent byte sequences and words do not become hot keys.

A trie node is keyed by its path, one byte per symbol, with the most recent symbol in the lowest byte. A symbol is
its byte value plus one; 255 marks a text boundary, and a final symbol of 0 an escape. Word keys are negative hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    repartition_into_blocks,
    prepare_for_udfs,
    map_batches,
    plain,
    chunk_slices,
    stored,
)
from keyloom.llm.ragged import Ragged, hash_whitespace_tokens, utf8_bytes, windows
from keyloom.operators.relational import total

MAX_ORDER = 6
WORD_SMOOTHING = 0.1
# Symbols range from 1 to 255. The boundary byte never occurs in UTF-8.
_N_SYMBOLS = 255
_BORDER = b"\xfe"
_END_OF_TEXT = -1
_PORTION_BYTES = 1 << 20
# Above this many buffered counts, a task merges them and flushes if the buffer is still over half full.
_HELD_COUNTS = 3_000_000


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models. ``entries`` maps each ``key`` to a ``value``: a trie log10 probability or a word count."""

    entries: DataFrame
    order: int
    n_tokens: int
    n_distinct_tokens: int


def fit_language_models(docs: DataFrame, order: int = 4) -> LanguageModels:
    """Fit a PPM model with contexts of up to ``order`` bytes and a word unigram model on all texts.

    Words are split on ASCII whitespace, with A to Z lowercased. Every text, including null and empty ones, adds an
    end-of-text symbol and token. Duplicate rows are counted each time they occur.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _count_keys(
            (plain(batch["text"]) for batch in batches), order
        ):
            yield from pa.table({"key": keys, "n": counts}).to_batches(100_000)

    partial_counts = map_batches(
        prepare_for_udfs(docs.select("text")), count_partition, "key bigint, n bigint"
    )
    counts = stored(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
    word_counts = counts.where("key < 0")
    n_tokens, n_distinct_tokens = word_counts.agg(total("n"), F.count("*")).first()
    trie = stored(_compute_log_probabilities(counts.where("key > 0"), order))
    return LanguageModels(trie.union(word_counts), order, n_tokens, n_distinct_tokens)


def score_texts(
    docs: DataFrame, models: LanguageModels, block_bytes: int = 32 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, byte model ``score`` and ``bits_per_byte``, and word model metrics.

    ``score`` is the log10 probability of the text, including the end-of-text symbol. ``n_tokens`` counts the words
    plus the end-of-text token, ``n_known`` counts tokens seen in training, and ``word_score`` sums the smoothed
    log10 probabilities of all tokens. Null text is scored as empty. A model fitted on no data gives a uniform byte
    distribution. Each task holds about ``block_bytes`` of text plus the model entries needed to score it.
    """
    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    order = models.order
    denominator = models.n_tokens + WORD_SMOOTHING * (models.n_distinct_tokens + 1)
    n_bytes = input_df.agg(
        total(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), min(parallelism, n_bytes // _PORTION_BYTES), 1
    )
    blocks = repartition_into_blocks(input_df, n_blocks, ["doc_id"], "text")

    def get_lookup_keys(texts: pa.Table) -> pa.Table:
        keys = _needed_keys(map(plain, texts["text"].chunks), order)
        return pa.table(
            {
                "asker": np.full(len(keys), texts["block"][0].as_py(), np.int32),
                "key": keys,
            }
        )

    def score_block(texts: pa.Table, entries: pa.Table) -> pa.Table:
        lookup = _LookupTable(
            pd.Index(entries["key"].to_numpy()),
            np.append(entries["value"].to_numpy(), 0.0),
        )
        batches = (
            chunk[rows]
            for chunk in map(plain, texts["text"].chunks)
            for rows in chunk_slices(chunk)
        )
        scores = pa.concat_tables(
            _score_batch(batch, lookup, order, denominator) for batch in batches
        )
        return scores.add_column(0, "doc_id", texts["doc_id"])

    lookup_keys = blocks.groupBy("block").applyInArrow(
        get_lookup_keys, "asker int, key bigint"
    )
    block_entries = lookup_keys.join(
        models.entries.hint("merge"), "key"
    ).repartitionById(n_blocks, "asker")
    schema = "doc_id bigint, score double, bits_per_byte double, n_tokens bigint, n_known bigint, word_score double"
    return (
        blocks.groupBy("block")
        .cogroup(block_entries.groupBy("asker"))
        .applyInArrow(score_block, schema)
    )


def _compute_log_probabilities(leaf_counts: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability of each trie node and context escape from the highest-order counts.

    A byte seen after a context was also seen after its suffix, so an escape only needs to exclude the bytes of its
    own context. An escape entry includes the renormalization factor for that exclusion. Every window and join here
    groups the children of a single node, of which there are at most 255.
    """

    def suffix_key(n_symbols: Column) -> Column:
        return F.col("key").bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), 8 * n_symbols) - 1
        )

    depth = F.col("depth")
    context_window = Window.partitionBy("context")
    nodes = stored(
        leaf_counts.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy(suffix_key(depth + 1).alias("key"), "depth")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("key", 8))
        .withColumn("mass", F.sum(F.col("n") + 1).over(context_window))
    )
    lower_order = nodes.select("key", "n", "mass").toDF(
        "suffix", "n_below", "mass_below"
    )
    # The empty context backs off to the order -1 context, where every symbol has a count of 1.
    lower_mass = F.coalesce(F.max("mass_below"), F.lit(_N_SYMBOLS))
    excluded = F.sum(F.coalesce("n_below", F.lit(1)))
    escapes = (
        nodes.join(lower_order, suffix_key(depth) == F.col("suffix"), "left")
        .groupBy(F.shiftleft("context", 8).alias("key"))
        .agg(
            F.log10(
                F.count("*")
                / F.max("mass")
                * lower_mass
                / F.greatest(lower_mass - excluded, F.lit(1))
            )
        )
    )
    return nodes.select(
        "key", F.log10(F.col("n") / F.col("mass")).alias("value")
    ).union(escapes)


@dataclass(frozen=True)
class _LookupTable:
    """Model entries fetched for one block. ``values`` ends with a 0, the default for missing keys."""

    keys: pd.Index
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self.keys.get_indexer(keys)
        return self.values[indices], indices >= 0


def _context_keys(texts: pa.Array, order: int) -> Ragged:
    """Return the trie key of each symbol in its longest context."""
    padded = utf8_bytes(texts, _BORDER * order, _BORDER)
    paths = windows(padded.holding(np.maximum(padded.values + 1, 1)), order + 1, 256)
    return paths.holding(paths.values.view(np.int64))


def _token_keys(texts: pa.Array) -> Ragged:
    words = hash_whitespace_tokens(texts)
    keys = (words.values | 1 << 63).view(np.int64)
    return Ragged.of_lengths(
        np.insert(keys, words.bounds[1:], _END_OF_TEXT), words.lengths + 1
    )


def _count_keys(
    batches: Iterable[pa.Array], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct trie leaf and token keys with their partial counts, in as few chunks as memory allows."""
    buffer = []

    def merge_counts() -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        codes, unique_keys = pd.factorize(keys, size_hint=1 << 16)
        return unique_keys, np.bincount(codes, counts).astype(np.int64)

    for texts in batches:
        for rows in chunk_slices(texts, _PORTION_BYTES):
            for keys in (_context_keys(texts[rows], order), _token_keys(texts[rows])):
                buffer.append(np.unique(keys.values, return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > _HELD_COUNTS:
                buffer = [merge_counts()]
                if len(buffer[0][0]) > _HELD_COUNTS // 2:
                    yield buffer.pop()
    if buffer:
        yield merge_counts()


def _needed_keys(batches: Iterable[pa.Array], order: int) -> np.ndarray:
    """Return the keys of all words, trie nodes and escapes that may be needed to score a block."""
    keys = pd.unique(np.concatenate([keys for keys, _ in _count_keys(batches, order)]))
    needed, paths = [keys[keys < 0]], keys[keys > 0]
    for depth in range(order, -1, -1):
        paths = pd.unique(paths & (1 << 8 * (depth + 1)) - 1)
        needed += [paths, pd.unique(paths & ~0xFF)]
    return np.concatenate(needed)


def _score_batch(
    texts: pa.Array, lookup: _LookupTable, order: int, denominator: float
) -> pa.Table:
    paths = _context_keys(texts, order)
    tokens = _token_keys(texts)
    log_probs, found = lookup.find(paths.values)
    pending = np.flatnonzero(~found)
    keys = paths.values[pending]
    for depth in range(order, -1, -1):
        log_probs[pending] += lookup.find(keys & ~0xFF)[0]
        if depth:
            keys = keys & (1 << 8 * depth) - 1
            backoff_log_probs, found = lookup.find(keys)
            log_probs[pending] += backoff_log_probs
            pending, keys = pending[~found], keys[~found]
    log_probs[pending] -= math.log10(_N_SYMBOLS)
    score = paths.holding(log_probs).reduce()
    counts, in_vocabulary = lookup.find(tokens.values)
    return pa.table(
        {
            "score": score,
            "bits_per_byte": -score * math.log2(10) / paths.lengths,
            "n_tokens": tokens.lengths,
            "n_known": tokens.holding(in_vocabulary).reduce(dtype=np.int64),
            "word_score": tokens.holding(
                np.log10((counts + WORD_SMOOTHING) / denominator)
            ).reduce(),
        }
    )
