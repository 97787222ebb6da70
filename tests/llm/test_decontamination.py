"""Test that benchmark leak detection meets its recall target with no false positives."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import jobs
from keyloom.llm.decontamination import (
    BenchmarkIndex,
    Search,
    RandomWalk,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    documents,
    compute_edit_distances,
    generate_text,
    apply_word_edits,
)
from tests.support import by_first, create_df, get_physical_plan, run_sql

BENCHMARK_SCHEMA = "item_id bigint, text string"


def build_index(items, **options):
    return BenchmarkIndex.build(
        list(range(len(items))), pa.array(items), Search(**options)
    )


def test_vectorized_walks_match_sequential_walks():
    word_hashes = np.random.default_rng(0).integers(1 << 63, size=400).astype(np.uint64)
    walk = RandomWalk.draw(32, np.random.default_rng(1))
    byte_planes = word_hashes.view(np.uint8).reshape(-1, 8).T
    positions, _ = walk.trace(word_hashes)
    for start in range(300):
        path = [start]
        for plane, factor, offset in walk.coins:
            path.append(
                path[-1]
                + (int(byte_planes[plane, path[-1]]) * factor + offset) % 256 // 128
            )
        assert positions[:, start].tolist() == [path[step] for step in walk.steps]
        assert (
            walk.advance(np.array([start]), byte_planes, 0, walk.steps[-1]) == path[-1]
        )


@pytest.mark.parametrize("edit_share", [0.15, 0.25])
def test_recall_and_edit_distances_against_brute_force(edit_share):
    rng = random.Random(0)
    items = [generate_text(n, rng.randint(8, 70)) for n in range(150)]
    max_edits = [Search(edit_share).allowed_edits(len(item.split())) for item in items]
    variants = [
        apply_word_edits(rng, items[n % 150], max_edits[n % 150]) for n in range(600)
    ]
    texts = [
        f"{generate_text(-n - 1, rng.randrange(20))} {variant} {generate_text(n + 999, 9)}"
        for n, variant in enumerate(variants)
    ]
    actual = (
        build_index(items, edit_share=edit_share).leaks(pa.array(texts)).to_pylist()
    )
    hits = 0
    for n, (text, leaks) in enumerate(zip(texts, actual)):
        for leak in leaks:
            distance = compute_edit_distances(
                items[leak["item_id"]].split(),
                text[leak["start"] : leak["end"]].split(),
            )[-1]
            assert distance == leak["edits"] <= max_edits[leak["item_id"]]
        if source_item_edits := [
            leak["edits"] for leak in leaks if leak["item_id"] == n % 150
        ]:
            hits += 1
            assert min(source_item_edits) == min(
                compute_edit_distances(
                    items[n % 150].split(), text.split(), anchored=False
                )
            )
    assert hits / len(texts) >= 0.97


def test_finds_exact_matches_of_any_length():
    items = [
        " ".join(f"w{size}x{n}" for n in range(size)) for size in (*range(1, 70), 500)
    ]
    actual = build_index(items, min_words=1).leaks(pa.array(items)).to_pylist()
    assert actual == [
        [{"item_id": n, "start": 0, "end": len(item), "edits": 0}]
        for n, item in enumerate(items)
    ]


def test_ignores_heavily_edited_partial_and_unrelated_texts():
    words = generate_text(0, 40).split()
    heavily_edited = " ".join(
        "other" if n % 4 == 2 and n < 36 else word for n, word in enumerate(words)
    )
    texts = [
        heavily_edited,
        " ".join(words[:20]),
        " ".join(words[20:]),
        generate_text(1, 5000),
        "",
    ]
    assert build_index([" ".join(words)]).leaks(pa.array(texts)).to_pylist() == [[]] * 5


def test_passage_search_finds_all_passages_meeting_min_length():
    words = generate_text(0, 90).split()
    index = build_index([" ".join(words)], passage_words=13)
    for length in (12, 13, 30):
        passages = [
            " ".join(words[start : start + length]) for start in range(91 - length)
        ]
        actual = index.leaks(
            pa.array([f"So: {passage} etc." for passage in passages])
        ).to_pylist()
        spans = [[(leak["start"], leak["end"]) for leak in leaks] for leaks in actual]
        assert spans == [
            [(4, 4 + len(passage))] * (length >= 13) for passage in passages
        ]


def test_finds_exact_matches_of_short_and_unsegmented_items():
    # The benchmark questions are synthetic.
    index = build_index(
        [
            "Who wrote Hamlet?",
            "中国最长的河流是哪一条？",
            "of the",
            "一二，三四，五六，七八，九十",
        ]
    )
    texts = [
        "So: WHO  wrote, Hamlet!",
        "他问中国最长的河流是哪一条呢",
        "数一二，三四，五六，七八，九十吧",
    ]
    actual = index.leaks(
        pa.array([*texts, "who wrote hamlets", "who wrote", "hamlet of the", ""])
    ).to_pylist()
    leaks = [[tuple(leak.values()) for leak in row] for row in actual]
    assert leaks == [[(0, 4, 22, 0)], [(1, 2, 13, 0)], [(3, 1, 15, 0)], [], [], [], []]
    assert index.leaks(pa.array([""])).to_pylist() == [[]]


@pytest.mark.parametrize("block_chars", [60, 1_000_000])
def test_offsets_and_edge_case_items_across_block_sizes(spark, block_chars):
    item = "Quel été fut le plus chaud?"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "le plus"),
        (None, generate_text(0, 9)),
    ]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    docs = documents(
        spark,
        [
            f"😀 QUEL ÉTÉ, fut le\nplus chaud! {item}",
            "le plus",
            None,
            generate_text(0, 9),
        ],
    )
    config = Search(block_chars=block_chars)
    assert by_first(find_leaks(docs, benchmark, config)) == {
        0: (True, [(1, 2, 29, 0), (1, 31, 57, 0), (2, 2, 29, 0), (2, 31, 57, 0)]),
        1: (False, []),
        2: (False, []),
        3: (True, [(None, 0, len(generate_text(0, 9)), 0)]),
    }
    assert by_first(drop_contaminated(docs, benchmark, config)) == {
        1: "le plus",
        2: None,
    }


def test_empty_benchmark_matches_nothing(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e f"]), create_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )


def test_job_flags_documents_containing_benchmark_items(spark, larger_sample_dir):
    result = jobs.find_benchmark_leaks(spark, larger_sample_dir)
    assert "Join" not in get_physical_plan(result)
    normalize_sql = r"regexp_replace(lower({}.text), '[^\pL\pN]+', ' ', 'g')".format
    query = f"SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains({normalize_sql('d')}, trim({normalize_sql('b')}))"
    expected = {doc_id for (doc_id,) in run_sql(larger_sample_dir, query)[1]}
    assert expected and set(by_first(result.where("contaminated"))) == expected


def test_job_flags_document_containing_partial_item(spark, tmp_path):
    item = generate_text(0, 59)
    documents(spark, [" ".join(item.split()[:45]), generate_text(1, 45)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, BENCHMARK_SCHEMA, [(0, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert by_first(jobs.find_benchmark_leaks(spark, str(tmp_path)).drop("leaks")) == {
        0: True,
        1: False,
    }
