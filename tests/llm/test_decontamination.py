import random
import time

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from focuslake.llm.decontamination import find_contamination
from focuslake.llm.tiling import greedy_tiles
from tests.llm.corpus import ODD_TEXTS, index_by_id, make_documents, generate_words
from tests.support import values

WORDS = st.lists(st.integers(1, 3), max_size=40)
RUNS = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 40)), max_size=4)


def brute_force_tiles(item, doc, min_match) -> list[tuple]:
    item = [*item, "end of item"]
    doc = [*doc, "end of document"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                length = 0
                while item[i + length] == doc[j + length]:
                    length += 1
                best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return sorted(tiles)
        item[i : i + length], doc[j : j + length] = ["item tile"] * length, [
            "doc tile"
        ] * length
        tiles.append(best)


def make_benchmark(spark, texts, extra_columns=""):
    return make_documents(spark, texts, extra_columns).withColumnRenamed(
        "doc_id", "item_id"
    )


@given(WORDS, WORDS, st.integers(1, 5))
def test_greedy_tiles_matches_brute_force(item, doc, min_match):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert actual == brute_force_tiles(item, doc, min_match)


@given(RUNS, RUNS, st.integers(1, 5))
def test_runs_exceeding_initial_search_length_match_brute_force(item, doc, min_match):
    item, doc = (
        [word for word, count in runs for _ in range(count)] for runs in (item, doc)
    )
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert actual == brute_force_tiles(item, doc, min_match)


def test_long_run_of_one_word_avoids_quadratic_scan():
    item = np.concatenate([np.arange(1, 31), np.zeros(5_000)]).astype(np.uint64)
    start_time = time.process_time()
    assert greedy_tiles(item, np.zeros(100_000, np.uint64), 4) == [(30, 0, 5_000)]
    assert time.process_time() - start_time < 20


def test_rolling_hash_collision_produces_no_tile():
    # A Thue-Morse sequence and its complement collide under any polynomial hash modulo 2**64.
    item = (np.bitwise_count(np.arange(1024)) % 2).astype(np.uint64)
    assert greedy_tiles(item, 1 - item, 1024) == []


def test_find_contamination_matches_all_pairs_brute_force(spark):
    rng = random.Random(0)
    template = "which of the following is true".split()
    items = [template + generate_words(n, 6 + 3 * n) for n in range(8)]
    texts = []
    for index in range(90):
        item = rng.choice(items)
        starts = rng.sample(range(len(item)), 3)
        fragments = [
            item[pos : pos + rng.randint(3, 9)] + generate_words(f"{index}-{pos}", 2)
            for pos in starts
        ]
        texts.append(sum(fragments, template * (index % 2)))

    results = index_by_id(
        find_contamination(make_documents(spark, texts), make_benchmark(spark, items))
    )
    assert 15 < sum(row["contaminated"] for row in results.values()) < 75
    for doc_id, words in enumerate(texts):
        coverages = [
            sum(t[2] for t in brute_force_tiles(item, words, 4)) / len(item)
            for item in items
        ]
        match_coverages = [coverage for coverage in coverages if coverage >= 0.5]
        row = results[doc_id]
        assert (row["n_items"], row["coverage"]) == (
            len(match_coverages),
            max(match_coverages, default=0),
        )
        assert row["item_id"] == (
            coverages.index(max(match_coverages)) if match_coverages else None
        )


def test_detects_reordered_passages_ignoring_case_and_punctuation(spark):
    items = [(7, "Élan vital is a force. Nobody has ever seen it!")]
    docs = make_documents(
        spark, ["«Nobody has ever seen it», but ÉLAN-vital is a force"]
    )
    (row,) = find_contamination(docs, make_benchmark(spark, items)).collect()
    assert tuple(row) == (0, True, 1, 7, 1.0, [(0, 6, 5), (5, 0, 5)])


def test_handles_edge_case_texts_ties_duplicate_ids_and_column_name_collisions(spark):
    item = generate_words("item", 8)
    null_id_item = generate_words("nameless", 9)
    items = [
        *enumerate(ODD_TEXTS),
        (21, item),
        (20, item),
        (None, null_id_item),
        (22, "too short"),
    ]
    rows = [
        *enumerate(ODD_TEXTS),
        (20, generate_words("long", 60_000, "bb") + item),
        (21, item[:4]),  # exactly 50% coverage
        (22, null_id_item),
        (22, null_id_item),
        (23, "too short"),
        (None, item),
    ]
    docs = make_documents(spark, rows, "item_id coverage seeds")
    results = index_by_id(
        find_contamination(docs, make_benchmark(spark, items, "item words"))
    )
    contaminated = {
        doc_id: (row["item_id"], row["n_items"])
        for doc_id, row in results.items()
        if row["n_items"]
    }
    assert contaminated == {20: (20, 1), 21: (20, 1), 22: (None, 1)}
    assert len(results) == len(ODD_TEXTS) + 4


def test_empty_tables(spark):
    texts = ["a b c d e"]
    results = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, [])
    )
    assert values(results, "contaminated") == [False]
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, texts)
        ).collect()
        == []
    )
