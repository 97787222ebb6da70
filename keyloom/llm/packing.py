"""Pack documents into fixed-length training sequences, splitting only those longer than one sequence."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    repartition_into_blocks,
    select_id_and_text,
    map_batches,
    plain,
    stored,
)
from keyloom.llm.bin_completion import pack_sizes
from keyloom.llm.ragged import Ragged
from keyloom.llm.tokenizing import Encoder, read_vocabulary

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PACKING_ORDER = ("length", "doc_id", "piece", "ids_crc32")


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    vocabulary_file: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only documents exceeding ``capacity`` are split, and only the first piece may be short. Each piece has a
    ``doc_id``, a zero-based ``piece`` index, its ``start`` token offset in the document, its ``length``, the
    ``ids_crc32`` checksum of its token IDs as little-endian 32-bit words and, if ``with_ids`` is set, the ``ids``.
    Null or empty text yields only ``end_id``. Rows with null or duplicate IDs are processed like any other.
    ``vocabulary_file`` need not exist on the executors.
    """
    split_batches = partial(
        _tokenize_and_split,
        vocabulary=read_vocabulary(vocabulary_file),
        capacity=capacity,
        end_id=end_id,
        ids=with_ids,
    )
    input_df = select_id_and_text(docs).withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    return map_batches(
        input_df,
        split_batches,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 50_000, effort: float = 2.0
) -> DataFrame:
    """Assign each row of ``split_into_pieces`` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Pieces are hash-partitioned into groups of about ``group_pieces``, so each group reflects the length distribution
    of the corpus. Each group is packed by bin completion, which evaluates ``effort`` completions per piece and keeps
    the best packing found. Pieces of equal length are placed in document order, so the result is deterministic
    unless so many pieces are identical that they must be partitioned by row position. A piece longer than
    ``capacity`` fails the job.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id(), F.struct("*")
    )
    indexed = stored(indexed.toDF("serial", "row"))
    n_groups = max(math.ceil(indexed.count() / group_pieces), 1)
    # Token IDs stay in the JVM, so memory use per group is independent of the capacity.
    sizes = indexed.select("serial", *[f"row.{name}" for name in _PACKING_ORDER])

    def pack(table: pa.Table) -> pa.Table:
        return _pack_group(table, capacity, effort)

    groups = repartition_into_blocks(
        sizes, n_groups, ["doc_id", "piece", "ids_crc32"]
    ).groupBy("block")
    assignments = groups.applyInArrow(
        pack, "serial bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(assignments.hint("shuffle_hash"), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output by ``sequence_id`` into ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    vocabulary: str,
    capacity: int,
    end_id: int,
    ids: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for docs in batches:
        encoder = encoder or Encoder(vocabulary)
        row_offset = 0
        for encoded in encoder.encode(plain(docs["text"])):
            tokens = np.insert(encoded.values, encoded.bounds[1:], end_id)
            doc_lengths = encoded.lengths + 1
            n_pieces = -(-doc_lengths // capacity)
            first_lengths = Ragged.of_lengths(
                np.repeat(doc_lengths - (n_pieces - 1) * capacity, n_pieces), n_pieces
            )
            piece_index = first_lengths.places
            pieces = Ragged.of_lengths(
                tokens.astype("<i4", copy=False),
                np.where(piece_index, capacity, first_lengths.values),
            )
            columns = {
                "doc_id": docs["doc_id"].take(row_offset + first_lengths.owners),
                "piece": piece_index.astype(np.int32),
                "start": np.where(
                    piece_index, first_lengths.values + (piece_index - 1) * capacity, 0
                ),
                "length": pieces.lengths,
                "ids_crc32": np.array(
                    [zlib.crc32(pieces[i]) for i in range(len(pieces))], np.int64
                ),
            }
            yield pa.record_batch(columns | ({"ids": pieces.to_lists()} if ids else {}))
            row_offset += len(encoded)


def _pack_group(table: pa.Table, capacity: int, effort: float) -> pa.Table:
    sorted_pieces = table.sort_by([(name, "ascending") for name in _PACKING_ORDER])
    sizes = sorted_pieces["length"].to_pylist()
    if not 0 < sizes[0] <= sizes[-1] <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    bins = pack_sizes(sizes, capacity, budget=round(effort * max(len(sizes), 10_000)))
    slots = Ragged.of_lengths(
        np.array([size for contents in bins for size in contents]), list(map(len, bins))
    )
    global_offsets = np.cumsum(slots.values) - slots.values
    size_order = np.argsort(slots.values, kind="stable")
    return pa.table(
        {
            "serial": sorted_pieces["serial"],
            "sequence_id": (table["block"][0].as_py() << 32) + slots.owners[size_order],
            "offset": (global_offsets - global_offsets[slots.bounds[slots.owners]])[
                size_order
            ],
        }
    )
