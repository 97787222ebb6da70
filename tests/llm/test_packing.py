"""Test that packing preserves all tokens, respects capacity and matches the brute-force optimum on small inputs."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyloom.llm import jobs, tokenizing
from keyloom.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from keyloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from keyloom.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, run_sql


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder(read_vocabulary())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(vocabulary), make_reference_encoder(vocabulary)


def compute_min_bins(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + sizes[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        compute_min_bins(sizes[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


FRAGMENTS = [
    *"aZ1é中😀.,'!_ \t\n\r\xa0 \x00\x1c\x85́",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_distinct_words_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    assert [
        batch[i].tolist()
        for batch in encoder.encode(pa.array(texts))
        for i in range(len(batch))
    ] == [*map(reference_encode, texts)]


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    encoder, reference_encode = encoders
    for text in (generate_text(n, 40) for n in range(6)):
        assert next(
            encoder.encode(pa.array([text]))
        ).values.tolist() == reference_encode(text)


def test_small_cases_are_packed_optimally():
    rng, n_improved = random.Random(0), 0
    for _ in range(700):
        capacity = rng.choice([1, 12, 25, 40])
        low, high = rng.choice([(1, capacity), (capacity // 5 + 1, capacity // 2 + 1)])
        sizes = sorted(
            (rng.randint(low, high) for _ in range(rng.randint(0, 9))), reverse=True
        )
        bins = pack_sizes(sizes, capacity, budget=10**6)
        assert Counter(size for contents in bins for size in contents) == Counter(sizes)
        assert max(map(sum, bins), default=0) <= capacity
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == compute_min_bins(sizes, capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved


def test_search_improves_on_best_fit_and_falls_back_with_zero_budget():
    sizes = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert (
        len(pack_sizes(sizes, 100, budget=0))
        == len(best_fit_decreasing(sizes, 100))
        == 1100
    )
    assert len(pack_sizes(sizes, 100, budget=10_000)) == 900


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [generate_text(n, n % 50) for n in range(200)] + [
        None,
        "",
        " a" * 31,
        " a" * 32,
        " a" * 63,
        *["same"] * 40,
    ]
    packed = pack_pieces(
        split_into_pieces(documents(spark, texts), 32, end_id=2), 32, group_pieces=150
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for piece in packed.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.length == 32 or piece.piece == 0
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert restored == {n: [*ids_of(text), 2] for n, text in enumerate(texts)}
    assert (
        max(map(len, sequences.values())) == 32
        and len({sequence_id >> 32 for sequence_id in sequences}) > 2
    )
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_packing_is_independent_of_partitioning(spark):
    pieces = split_into_pieces(
        documents(spark, [generate_text(n % 9, n % 7) for n in range(60)]),
        32,
        2,
        with_ids=False,
    )
    assert to_multiset(pack_pieces(pieces.repartition(5), 32)) == to_multiset(
        pack_pieces(pieces.coalesce(1), 32)
    )
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_pieces(pieces, 8).collect()


def test_job_packs_contiguously_and_near_lower_bound(spark, larger_sample_dir, ids_of):
    texts = dict(run_sql(larger_sample_dir, "SELECT doc_id, text FROM documents")[1])
    token_ids = {doc_id: [*ids_of(text), 2] for doc_id, text in texts.items()}
    pieces = jobs.plan_sequences(spark, larger_sample_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_token_ids)
        )
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 1024 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, token_ids.values()))
    assert len(sequence_lengths) <= 1.003 * lower_bound(
        [piece.length for piece in pieces], 1024
    )


def test_duplicate_pieces_with_null_ids_do_not_skew_groups(spark):
    pieces = spark.range(12_000).selectExpr(
        "if(id < 6000, NULL, id) doc_id", "0 piece", "8L length", "7L ids_crc32"
    )
    packed = pack_pieces(pieces, 32, group_pieces=1000).collect()
    assert (
        len({(piece.sequence_id, piece.offset) for piece in packed})
        == len(packed)
        == 12_000
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in packed).values()) < 1300
