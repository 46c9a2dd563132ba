import random
from functools import cache
from itertools import combinations, groupby, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from focuslake.llm import holders, routes, steps
from focuslake.llm.chaining import GAP_COST, Match, align_chain, build_chains, gap_edits
from focuslake.llm.passages import PassageRules, deduplicate_passages
from focuslake.llm.words import hash_words
from tests.llm.corpus import (
    ODD_TEXTS,
    index_by_id,
    make_documents,
    replace_words,
    generate_words,
)

MATCHES = st.builds(
    lambda start, length, source_start: Match(start, start + length, source_start),
    *(st.integers(0, 150), st.integers(1, 12), st.integers(0, 150)),
)


def chain_score(chain) -> float:
    gaps = [
        (b.start - a.end, b.source_start - a.source_end) for a, b in pairwise(chain)
    ]
    if any(min(gap) < 0 for gap in gaps):
        return -inf
    return sum(match.end - match.start for match in chain) - GAP_COST * sum(
        map(sum, gaps)
    )


@given(st.lists(MATCHES, min_size=1, max_size=7, unique_by=lambda match: match.shift))
def test_first_chain_has_highest_score_of_all_subsets(matches):
    chains = list(build_chains(matches))
    subsets = (c for size in range(1, 8) for c in combinations(sorted(matches), size))
    assert chain_score(chains[0]) == pytest.approx(max(map(chain_score, subsets)))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


@given(st.text("abc", max_size=16), st.text("abc", max_size=16))
def test_gap_edits_match_levenshtein_distance(left, right):
    @cache
    def edit_distance(i, j):
        if not (i and j):
            return i + j
        substitution_cost = edit_distance(i - 1, j - 1) + (left[i - 1] != right[j - 1])
        return min(
            substitution_cost, edit_distance(i - 1, j) + 1, edit_distance(i, j - 1) + 1
        )

    expected = edit_distance(len(left), len(right))
    assert gap_edits(left, right) == (expected if expected <= 10 else inf)


def test_gap_above_edit_limit_has_infinite_cost():
    assert [gap_edits("a", "b" * length) for length in (10, 11)] == [10, inf]


@given(st.text("ab", min_size=4, max_size=40), st.text("abc", min_size=4, max_size=40))
def test_finds_all_maximal_exact_matches(left, right):
    expected = []
    for shift in range(-len(left), len(right)):
        overlap = range(max(-shift, 0), min(len(left), len(right) - shift))
        for is_equal, positions in groupby(
            overlap, lambda i: left[i] == right[i + shift]
        ):
            if is_equal and len(run := list(positions)) >= 4:
                expected.append(Match(run[0], run[-1] + 1, run[0] + shift))
    words = hash_words(pa.array([" ".join(left), " ".join(right)]))
    texts = (holders._Text(0, words[i], words.ngrams(4)[i]) for i in range(2))
    assert holders._find_exact_matches(*texts, 4) == expected
    nearby_matches = [
        m for m in expected if abs(m.shift - 1) <= 3 and m.end > 5 and m.start < 9
    ]
    assert holders._DiagonalIndex(expected).beside(1, 3, 5, 9) == [
        (*m[:2], m.shift) for m in nearby_matches
    ]


@given(st.integers(25, 400), st.integers(0, 1000), st.randoms(use_true_random=False))
def test_span_filter_accepts_passage_seeds_at_any_offset(min_words, offset, rng):
    rules, starts = PassageRules(min_words), [offset]
    while starts[-1] + rules.seed_words - offset < min_words:
        starts.append(
            starts[-1] + rng.choice([1, 7, rules.max_step - 1, rules.max_step])
        )
    bitmask = np.bitwise_or.reduce(rules.marks(np.array(starts)), keepdims=True)
    assert rules.may_span(bitmask).all()


@pytest.mark.parametrize("screen_cells", [50, 1 << 18])
def test_prunes_candidates_sharing_only_header_and_footer(monkeypatch, screen_cells):
    monkeypatch.setattr(holders, "SCREEN_CELLS", screen_cells)
    compared_candidates = []
    original_screened = holders._SourceBlock._screened

    def spy_screened(block, text, uncut, candidates):
        compared_candidates.extend(candidates)
        return original_screened(block, text, uncut, candidates)

    monkeypatch.setattr(holders._SourceBlock, "_screened", spy_screened)
    texts = [
        generate_words("head", 13) + [f"own{n}"] * 60 + generate_words("foot", 13)
        for n in range(40)
    ]
    texts.append(replace_words(texts[7], 30))
    segments = pa.table(
        {
            "node": range(len(texts)),
            "offset": [0] * len(texts),
            "words": hash_words(pa.array(map(" ".join, texts))).to_binary(),
            "uncut": [[True] * len(text) for text in texts],
        }
    )
    block = holders._SourceBlock(PassageRules(), segments)
    assert [row[:4] for row in block.passages(segments)] == [(40, 7, 0, 86)]
    assert compared_candidates == [7]
    assert list(block.passages(segments.slice(0, 0))) == []


def test_exact_duplicates_are_not_materialized_per_word(spark, monkeypatch):
    row_counts, original_store = [], steps.store

    def spy_store(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(steps, "store", spy_store)
    passage = generate_words("passage", 2000)
    texts = [["first"] + passage, passage + ["between"] + passage]
    actual = index_by_id(deduplicate_passages(make_documents(spark, texts)))
    assert [actual[n]["removed_words"] for n in range(2)] == [0, 4000]
    assert max(row_counts) < 100


def test_exact_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    parts = [generate_words(n, 8 + 6 * n) for n in range(8)] + [["la", "di"] * 30]
    texts = [
        sum(rng.choices(parts, k=4), generate_words(f"own{n}", n % 7))
        for n in range(50)
    ]
    texts += texts[:3]
    actual = index_by_id(
        deduplicate_passages(make_documents(spark, texts), PassageRules(min_identity=1))
    )
    seen = set()
    for doc_id, words in enumerate(texts):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(50)
        }
        seen.update(windows)
        assert actual[doc_id]["removed_words"] == len(removed_positions)
        assert actual[doc_id]["text"].split() == [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def test_removes_near_duplicate_passage(spark):
    passage = generate_words("passage", 120)
    edited = (
        replace_words(passage, 25, 75)[:50]
        + replace_words(passage, 75)[51:100]
        + ["new"]
        + passage[100:]
    )
    texts = [
        generate_words(0, 30) + passage + generate_words(1, 30),
        "Before,\n" + " ".join(edited).upper() + "\nafter.",
        generate_words(2, 30) + passage[:45] + generate_words(3, 30),
        generate_words(4, 60) * 2,
    ]
    actual = index_by_id(deduplicate_passages(make_documents(spark, texts)))
    expected_span = {
        "start": 1,
        "end": 121,
        "source_id": 0,
        "source_start": 30,
        "source_end": 150,
    }
    assert actual[1]["passages"] == [
        expected_span | {"identity": pytest.approx(1 - 4 / 120)}
    ]
    assert actual[1]["text"] == "Before,\nafter."
    counts = [
        (actual[n]["repeated_words"], actual[n]["removed_words"]) for n in range(4)
    ]
    assert counts == [(120, 0), (120, 120), (0, 0), (0, 0)]


def test_high_recall_with_one_edit_per_twenty_words(spark):
    texts = []
    for n in range(200):
        passage = generate_words(f"passage{n}", 80)
        edited = replace_words(passage, *range(n % 20, 80, 20), mark=f"edit{n}-")
        texts += [
            generate_words(n, n % 13) + passage,
            generate_words(f"other{n}", n % 11) + edited,
        ]
    duplicates_df = deduplicate_passages(make_documents(spark, texts)).filter(
        "removed_words >= 50"
    )
    assert (
        duplicates_df.filter("doc_id % 2 = 1").count() == duplicates_df.count() >= 196
    )


def test_finds_all_passages_at_or_above_min_identity(spark):
    # Synthetic edits: replace one word in every 5 to 12, at every offset.
    edit_intervals = (5, 6, 7, 8, 10, 12)
    cases = [
        (length, interval, i)
        for length in (60, 120)
        for interval in edit_intervals
        for i in range(interval)
    ]
    texts = []
    for n, (length, interval, offset) in enumerate(cases):
        passage = generate_words(f"passage{n}", length)
        edited = replace_words(
            passage, *range(offset, length, interval), mark=f"edit{n}-"
        )
        texts += [
            generate_words(n, n % 13) + passage,
            generate_words(f"other{n}", n % 11) + edited,
        ]
    duplicates_df = deduplicate_passages(make_documents(spark, texts)).filter(
        "removed_words >= 50"
    )
    assert sorted(index_by_id(duplicates_df)) == list(range(1, len(texts), 2))


def test_finds_near_duplicate_whose_halves_first_appear_in_separate_documents(spark):
    head = generate_words("one", 30)
    tail = generate_words("other", 30)
    texts = [head, tail, head + tail, replace_words(head + tail, 29)]
    actual = index_by_id(deduplicate_passages(make_documents(spark, texts)))
    expected_span = {
        "start": 0,
        "end": 60,
        "source_id": 2,
        "source_start": 0,
        "source_end": 60,
    }
    assert actual[3]["passages"] == [
        expected_span | {"identity": pytest.approx(1 - 1 / 60)}
    ]
    assert [actual[n]["removed_words"] for n in range(4)] == [0, 0, 0, 60]


@pytest.mark.parametrize("block_words", [500, 1 << 20])
def test_fuzzy_deduplication_of_common_lines_matches_pairwise_alignment(
    spark, monkeypatch, block_words
):
    monkeypatch.setattr(holders, "BLOCK_WORDS", block_words)
    rng = random.Random(0)
    lines = [generate_words(f"line{n}", 18 + 4 * n) for n in range(7)]
    texts = list(lines)
    # Synthetic edits: random word substitutions, deletions and insertions.
    for n in range(80):
        words = sum(rng.choices(lines, k=3), [])
        for edit in range(n % 9):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [
                f"edit{n}-{edit}"
            ] * rng.randrange(2)
        texts.append(generate_words(f"own{n}", n % 7) + words)

    def find_aligned_positions(source, words):
        seeds = [(i, source[i : i + 4]) for i in range(len(source) - 3)]
        ngrams = [(i, words[i : i + 4]) for i in range(len(words) - 3)]
        matches = [
            Match(a, a + 4, b)
            for a, ngram in ngrams
            for b, seed in seeds
            if ngram == seed
        ]
        spans = [
            p
            for chain in build_chains(matches)
            for p in align_chain(words, source, chain, 50, 0.8)
        ]
        return {i for span in spans for i in range(span.start, span.end)}

    actual = index_by_id(deduplicate_passages(make_documents(spark, texts)))
    for doc_id, words in enumerate(texts):
        removed_positions = {
            i for p in actual[doc_id]["passages"] for i in range(p["start"], p["end"])
        }
        assert removed_positions == {
            i
            for source in texts[:doc_id]
            for i in find_aligned_positions(source, words)
        }


@pytest.mark.parametrize("tile_pairs", [20, 1 << 20])
def test_routes_only_to_blocks_containing_both_passage_ends(
    spark, monkeypatch, tile_pairs
):
    monkeypatch.setattr(holders, "BLOCK_WORDS", 200)
    monkeypatch.setattr(routes, "TILE_PAIRS", tile_pairs)
    routed_nodes = []
    original_routes = holders._routes

    def spy_routes(*args):
        routes_df = original_routes(*args)
        routed_nodes.extend(row.node for row in routes_df.collect())
        return routes_df

    monkeypatch.setattr(holders, "_routes", spy_routes)
    # Every text consists of common phrases, but no two texts share more than one phrase.
    texts = [
        sum(
            (
                generate_words(f"phrase{i}-{(step * i + offset) % 11}", 6)
                for i in range(11)
            ),
            [],
        )
        for step in range(5)
        for offset in range(11)
    ]
    head = generate_words("one", 30)
    tail = generate_words("other", 30)
    texts += [head, tail, head + tail, replace_words(head + tail, 29)]
    duplicates_df = deduplicate_passages(make_documents(spark, texts)).filter(
        "removed_words > 0"
    )
    assert {
        doc_id: row["removed_words"]
        for doc_id, row in index_by_id(duplicates_df).items()
    } == {58: 60}
    assert routed_nodes == [58]


def test_routes_segment_once_per_candidate_block(spark):
    probes = ([5, 6], [1, 2], [0, 1], [1, 1])
    blocks = [0, 1, 63, 64, 127, 200]
    schema = f"node long, offset int, size int, {routes.PROBES_SCHEMA}"
    segments_df = steps.create_local_dataframe(spark, [(150, 3, 60, *probes)], schema)
    source_rows = [(block, block, *probes) for block in blocks]
    sources_df = steps.create_local_dataframe(
        spark, source_rows, f"block long, node long, {routes.PROBES_SCHEMA}"
    )
    actual = routes.find_routes(segments_df, sources_df).collect()
    assert sorted(map(tuple, actual)) == [(150, 3, 60, block) for block in blocks[:-1]]


def test_merges_overlapping_matches_around_deleted_words(spark):
    head = generate_words("head", 70)
    tail = generate_words("tail", 8)
    texts = [head + ["dropped", head[-1]] + tail, head + tail]
    assert (
        index_by_id(deduplicate_passages(make_documents(spark, texts)))[1]["text"] == ""
    )


def test_inserted_words_count_toward_min_passage_length(spark):
    source = generate_words("source", 45)
    edited = [
        word for i in range(0, 45, 5) for word in [f"added{i}", *source[i : i + 5]]
    ][1:]
    actual = index_by_id(
        deduplicate_passages(make_documents(spark, [source[:20], source, edited]))
    )
    assert [actual[n]["removed_words"] for n in range(3)] == [0, 0, 53]


def test_handles_edge_case_and_long_texts_duplicate_ids_and_column_collisions(spark):
    tail = generate_words("tail", 50)
    long_text = generate_words("long", 60_000)
    rows = [
        *enumerate(ODD_TEXTS * 2),
        (50, long_text + tail),
        (51, tail),
        (51, tail),
        (None, tail),
    ]
    actual = index_by_id(
        deduplicate_passages(make_documents(spark, rows, "node start words passages"))
    )
    expected = dict(enumerate(ODD_TEXTS * 2)) | {50: " ".join(long_text + tail), 51: ""}
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert actual[51]["passages"][0]["source_start"] == 60_000


def test_empty_table(spark):
    assert deduplicate_passages(make_documents(spark, [])).collect() == []


def test_rejects_rules_that_could_miss_passages():
    with pytest.raises(ValueError):
        PassageRules(min_words=20)
