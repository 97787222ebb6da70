"""Near-duplicate detection using SuperMinHash (Ertl, 2017), LSH banding, verification and union-find.

Each document is represented as a set of 64-bit word shingle hashes. Documents with identical sets are deduplicated
into one node before bucketing, so each duplicate costs only one row, however many there are.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    select_id_and_text,
    stored,
    materialize_result,
    make_text_udf,
)
from keyloom.llm.linking import LinkRule, group_similar
from keyloom.llm.ragged import (
    Ragged,
    matrix_to_list_array,
    mix64,
    hash_seeds,
    hash_shingles,
    hash_whitespace_tokens,
)
from keyloom.llm.sieve import build_bloom_filter
from keyloom.operators.joins import lookup_join

# At most 256, so that a permutation of the slots takes one byte per slot.
SIGNATURE_SLOTS = 256
# Maximum false negative rate: the probability that a pair exactly at the threshold shares no band.
MISS_RATE = 1e-6
# Batch sizes: shingles with a permutation in memory, and bytes of text to amortize each pass over the ranks.
_ELEMENTS_AT_ONCE = 1 << 17
_PORTION_BYTES = 1 << 19
_UNSET = np.iinfo(np.uint64).max


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum ID) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Two documents are linked if the Jaccard similarity of their full shingle sets is at
    least ``threshold``. There are no false positives, and a link is missed with probability below ``MISS_RATE``.

    Null texts and texts without words are never linked. Rows with a null ID are never linked and always kept. Rows
    that share an ID are each assigned a component based on their own text.
    """
    return materialize_result(_find_components, docs, shingle_words, threshold).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated by ID and text."""
    join_keys = ["doc_id", "text_hash"]
    counts = (
        materialize_result(_find_components, docs, shingle_words, threshold)
        .groupBy(*join_keys, "kept")
        .count()
    )
    affected = stored(counts.where("NOT kept OR count > 1"))
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    retained = lookup_join(rows, affected, join_keys, "anti", null_safe=True)
    duplicate_keys = affected.where("kept")
    if not duplicate_keys.isEmpty():
        retained = retained.union(
            lookup_join(
                rows, duplicate_keys, join_keys, "semi", null_safe=True
            ).dropDuplicates(join_keys)
        )
    return retained.select("row.*")


def rows_per_band(threshold: float) -> int:
    """Return the largest band size that satisfies ``MISS_RATE``, minimizing false positive candidates."""
    band_sizes = range(1, SIGNATURE_SLOTS + 1)
    valid_sizes = [
        rows
        for rows in band_sizes
        if (1 - threshold**rows) ** (SIGNATURE_SLOTS // rows) <= MISS_RATE
    ]
    if not 0 < threshold <= 1 or not valid_sizes:
        raise ValueError(f"no banding can serve the threshold {threshold}")
    return max(valid_sizes)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = hash_shingles(hash_whitespace_tokens(texts), shingle_words)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.bounds[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first)


def super_min_hash(sets: Ragged, n_slots: int = SIGNATURE_SLOTS) -> np.ndarray:
    """Compute a signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element permutes the slots and proposes rank ``j`` plus a random fraction for the ``j``-th one. A single
    element is therefore unlikely to be the minimum in many slots, which lowers the variance. A set terminates early
    once all its slots hold a rank below the next one, so a large set costs a single step per element.
    """
    signatures = np.full((len(sets), n_slots), _UNSET, np.uint64)
    all_set_ids = sets.owners
    for start in range(0, len(sets.values), _ELEMENTS_AT_ONCE):
        elements, set_ids = (
            array[start : start + _ELEMENTS_AT_ONCE]
            for array in (sets.values, all_set_ids)
        )
        active_sets, counts = np.unique(set_ids, return_counts=True)
        permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(elements))
        perm_offsets = np.arange(len(elements)) * n_slots
        set_offsets = set_ids * n_slots
        for rank, seed in enumerate(hash_seeds(n_slots)):
            draws = mix64(elements + seed)
            # One Fisher-Yates step. The entry at this rank is never read again, so only half the swap is needed.
            swap_indices = (
                perm_offsets
                + rank
                + ((draws >> 32) * (n_slots - rank) >> 32).view(np.int64)
            )
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[perm_offsets + rank]
            np.minimum.at(
                signatures.reshape(-1),
                set_offsets + slots,
                (draws & 0xFFFFFFFF) | (rank << 32),
            )
            is_active = signatures[active_sets].max(axis=1) >> 32 > rank
            if not is_active.any():
                break
            if not is_active.all():
                mask = np.repeat(is_active, counts)
                elements = elements[mask]
                perm_offsets = perm_offsets[mask]
                set_offsets = set_offsets[mask]
                active_sets = active_sets[is_active]
                counts = counts[is_active]
    return signatures


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    band_rows = rows_per_band(threshold)
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    sketch_udf = make_text_udf(
        partial(_compute_sketches, shingle_words=shingle_words, band_rows=band_rows),
        "n_shingles bigint, digest binary, buckets array<bigint>, parities array<bigint>",
        _PORTION_BYTES,
    )
    text_hash = F.xxhash64("text").alias("text_hash")
    doc_sketches = stored(
        select_id_and_text(docs)
        .select("doc_id", text_hash, sketch_udf("text").alias("set"))
        .select("doc_id", "text_hash", "set.*")
    )
    sketch = F.struct(F.col("n_shingles").alias("size"), "parities").alias("sketch")
    nodes = stored(
        doc_sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "text_hash", "buckets", sketch)).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "n_copies",
            "first.*",
        )
    )

    def fetch_texts(subset: DataFrame) -> DataFrame:
        join_keys = ["doc_id", "text_hash"]
        prefiltered = docs.where(
            build_bloom_filter(subset, F.xxhash64("doc_id")).condition(
                F.xxhash64("doc_id")
            )
        )
        matched = prefiltered.select("doc_id", text_hash, "text").join(
            subset.select("node", *join_keys), join_keys
        )
        return matched.dropDuplicates(join_keys).select("node", "text")

    verify_udf = make_text_udf(
        partial(
            _meets_jaccard_threshold, shingle_words=shingle_words, share=min_jaccard
        ),
        "boolean",
    )
    sketch_filter = partial(_may_be_similar, share=min_jaccard)
    find_prunable = partial(
        _find_prunable_nodes, shingle_words=shingle_words, share=min_jaccard
    )
    rule = LinkRule(
        SIGNATURE_SLOTS // band_rows,
        F.col("buckets"),
        sketch_filter,
        verify_udf,
        find_prunable,
    )
    linked = group_similar(nodes, fetch_texts, rule)

    duplicates = linked.unionByName(
        nodes.where("n_copies > 1"), allowMissingColumns=True
    )
    labeled = stored(
        duplicates.groupBy("digest", "doc_id").agg(
            F.min(F.coalesce("group", "node")).alias("group")
        )
    )
    canonical_ids = labeled.groupBy("group").agg(F.min("doc_id").alias("leader"))
    with_canonical = lookup_join(
        doc_sketches.drop("buckets", "parities"),
        lookup_join(labeled, canonical_ids, ["group"]).select("digest", "leader"),
        ["digest"],
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("leader", "doc_id"))
    is_canonical = F.col("doc_id").eqNullSafe(component)
    return with_canonical.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _compute_sketches(
    texts: pa.Array, shingle_words: int, band_rows: int
) -> dict[str, pa.Array | np.ndarray]:
    sets = shingle_sets(texts, shingle_words)
    n_used_slots = SIGNATURE_SLOTS - SIGNATURE_SLOTS % band_rows
    bands = mix64(
        super_min_hash(sets)[:, :n_used_slots] + hash_seeds(n_used_slots)
    ).reshape(len(sets), -1, band_rows)
    return {
        "n_shingles": sets.lengths,
        "digest": pa.array(
            [xxhash.xxh3_128_digest(sets[row].tobytes()) for row in range(len(sets))],
            pa.binary(),
        ),
        "buckets": matrix_to_list_array(bands.sum(axis=2)),
        "parities": _parity_sketches(sets).to_lists(),
    }


def _parity_sketches(sets: Ragged) -> Ragged:
    """Build a parity bitmap per set, in which each element flips the bit it hashes to.

    The bitmap size is a power of two, with two to four bits per element.
    """
    n_words = 2 ** np.ceil(np.log2(np.maximum(sets.lengths / 32, 1))).astype(np.int64)
    bitmaps = Ragged.of_lengths(np.zeros(n_words.sum(), np.uint64), n_words)
    set_ids = sets.owners
    word_indices = (sets.values >> 6).view(np.int64) & (n_words - 1)[set_ids]
    np.bitwise_xor.at(
        bitmaps.values,
        bitmaps.bounds[set_ids] + word_indices,
        np.uint64(1) << (sets.values & 63),
    )
    return bitmaps


def _may_be_similar(a: Column, b: Column, share: Fraction) -> Column:
    """Return false only if the sets cannot reach the Jaccard threshold ``share``.

    The Hamming distance between parity sketches is a lower bound on the size of the sets' symmetric difference.
    """

    def hamming_distance(short: Column, long: Column) -> Column:
        def folded_word_distance(word: Column, i: Column) -> Column:
            upper = F.coalesce(F.get(long, i + F.size(short)), F.lit(0))
            return F.bit_count(word.bitwiseXOR(long[i]).bitwiseXOR(upper))

        count = F.aggregate(
            F.transform(short, folded_word_distance),
            F.lit(0),
            lambda acc, bits: acc + bits,
        )
        return (
            F.when(F.size(long) <= 2 * F.size(short), count).otherwise(0).cast("bigint")
        )

    num, denom = share.numerator, share.denominator
    smaller = F.least(a.size, b.size)
    larger = F.greatest(a.size, b.size)
    distance = F.when(
        a.size <= b.size, hamming_distance(a.parities, b.parities)
    ).otherwise(hamming_distance(b.parities, a.parities))
    return (smaller * denom >= larger * num) & (
        distance * (denom + num) <= (smaller + larger) * (denom - num)
    )


def _find_prunable_nodes(
    crowd: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    """Find nodes whose group-exclusive shingles exceed their part of the symmetric difference allowed for a match.

    A node is flagged ``hopeless`` if these shingles alone rule out a cross-group match. The cost is linear in the
    total text size of ``crowd``.
    """
    shingle_udf = make_text_udf(
        lambda texts: shingle_sets(texts, shingle_words).to_lists(), "array<bigint>"
    )
    sets = stored(crowd.select("node", "group", shingle_udf("text").alias("set")))
    shingles = sets.select(
        "node",
        "group",
        F.size("set").cast("bigint").alias("size"),
        F.explode("set").alias("shingle"),
    )
    exclusive = (
        shingles.groupBy("shingle")
        .agg((F.min("group") == F.max("group")).alias("private"))
        .where("private")
    )
    counts = (
        lookup_join(shingles, exclusive, ["shingle"], "semi", exploded=True)
        .groupBy("node", "size")
        .count()
    )
    (num, denom), n_exclusive, size = (
        share.as_integer_ratio(),
        F.col("count"),
        F.col("size"),
    )
    is_unmatchable = (n_exclusive * denom > size * (denom - num)).alias("hopeless")
    return counts.where(n_exclusive * (denom + num) > size * (denom - num)).select(
        "node", is_unmatchable
    )


def _meets_jaccard_threshold(
    left: pa.Array, right: pa.Array, shingle_words: int, share: Fraction
) -> pa.Array:
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    sets = shingle_sets(texts.dictionary, shingle_words)
    a, b = texts.indices.to_numpy().reshape(2, -1)
    n_common = np.array(
        [
            len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            for i, j in zip(a, b)
        ]
    )
    return pa.array(
        n_common * share.denominator
        >= (sets.lengths[a] + sets.lengths[b] - n_common) * share.numerator
    )
