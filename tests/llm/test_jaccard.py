import random

import pytest

from focuslake.llm import links
from focuslake.llm.jaccard import find_similar_documents
from tests.llm.corpus import (
    ODD_TEXTS,
    index_by_id,
    brute_force_components,
    make_documents,
    replace_words,
    generate_words,
    words_of,
)


def brute_force_jaccard_clusters(texts: dict, width=5, percent=75) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}

    def is_similar(a, b):
        return shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        )

    components = brute_force_components(shingles, is_similar)
    return {
        doc_id: components[doc_id] | {"n_shingles": len(shingles[doc_id])}
        for doc_id in shingles
    }


@pytest.mark.parametrize(
    "width, percent, counting", [(5, 75, True), (5, 75, False), (1, 50, True)]
)
def test_clusters_match_brute_force(spark, width, percent, counting):
    rng = random.Random(width)
    footer = generate_words("footer", 12)
    near_duplicates = [
        replace_words(generate_words(0, 70), *rng.sample(range(70), n % 3))
        for n in range(60)
    ]
    sliding_windows = [generate_words(1, 100)[i : i + 50] for i in range(0, 50, 4)]
    boilerplate = [generate_words(n, n % 5) + footer for n in range(2, 40)]
    short_texts = [rng.choices("abcdefghAB", k=rng.randint(1, 9)) for _ in range(60)]
    texts = [
        " ".join(words)
        for words in near_duplicates + sliding_windows + boilerplate + short_texts
    ]
    texts += ODD_TEXTS * 2
    rng.shuffle(texts)
    result_df = find_similar_documents(
        make_documents(spark, texts), width, percent, counting, block_docs=5
    )
    expected = brute_force_jaccard_clusters(dict(enumerate(texts)), width, percent)
    columns = ["n_shingles", "component_id"] + ["n_links"] * counting
    assert index_by_id(result_df) == {
        doc_id: {col: row[col] for col in columns} for doc_id, row in expected.items()
    }


@pytest.mark.parametrize("counting", [True, False])
def test_large_near_duplicate_cluster_requires_linear_work(
    spark, monkeypatch, counting
):
    row_counts = []
    original_link_tiles = links.link_tiles

    def spy_link_tiles(df, find_links):
        row_counts.append(df.count())
        return original_link_tiles(df, find_links)

    monkeypatch.setattr(links, "link_tiles", spy_link_tiles)
    near_duplicates = [
        replace_words(generate_words(0, 100), n % 100, mark=f"copy{n}-")
        for n in range(2000)
    ]
    result_df = find_similar_documents(
        make_documents(spark, near_duplicates), count_links=counting, block_docs=50
    )
    summary = {
        (row["component_id"], row.get("n_links"))
        for row in index_by_id(result_df).values()
    }
    assert summary == {(0, 1999 if counting else None)}
    assert sum(row_counts) <= 3 * len(near_duplicates)


def test_handles_threshold_ties_long_texts_duplicate_ids_and_column_collisions(spark):
    long_text = generate_words("long", 60_000)
    rows = [
        (1, "a b c d e f g"),
        (
            2,
            "A b c d e f g h",
        ),  # Shares 3 of 4 shingles with document 1, exactly the threshold
        (3, "a b c d e f x"),
        (4, long_text),
        (5, replace_words(long_text, 59_000)),
        (6, "twice"),
        (6, "twice"),
        (7, "loses"),
        (7, "twice"),
        (None, "twice"),
    ]
    actual = index_by_id(
        find_similar_documents(
            make_documents(spark, rows, "node size n_links component_id")
        )
    )
    summary = {
        doc_id: (row["component_id"], row["n_links"]) for doc_id, row in actual.items()
    }
    assert summary == {
        1: (1, 1),
        2: (1, 1),
        3: (3, 0),
        4: (4, 1),
        5: (4, 1),
        6: (6, 1),
        7: (6, 1),
    }
    assert actual[4]["n_shingles"] == 59_996


def test_empty_table(spark):
    assert find_similar_documents(make_documents(spark, [])).collect() == []
