from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from focuslake.llm import urls
from focuslake.llm.steps import create_local_dataframe
from tests.llm.corpus import make_documents
from tests.support import evaluate, to_records

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def segmenter(spark):
    texts = ["Cheap garden roads, best garden news. Win! com", None, ""]
    return urls.Segmenter.train(
        make_documents(spark, texts), ["pills", "casino", "ads"]
    )


def make_pages(spark, page_urls):
    rows = [(url, "x", "x", "x") for url in page_urls]
    return create_local_dataframe(
        spark, rows, "url string, host string, verdict string, row string"
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 9)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def total_cost(words):
        return sum(costs.get(word, 10 * len(word)) for word in words)

    spans = combinations(range(len(name) + 1), 2)
    edges = [(a, b - a, costs[name[a:b]]) for a, b in spans if name[a:b] in costs]
    positions = range(1, len(name))
    splits = (
        [0, *cuts, len(name)]
        for n in range(len(name))
        for cuts in combinations(positions, n)
    )
    words = urls.viterbi(name, edges, 10)
    assert "".join(words) == name
    assert total_cost(words) == min(
        total_cost(name[a:b] for a, b in pairwise(s)) for s in splits
    )


def test_extracts_host_path_and_longest_matching_rule(spark):
    expected = {
        "HTTP://Www.Example.NET/en/A?q=/x": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://example.net?/en/": ("example.net", "", None),
        "a://É.org/fr/b://c#d": ("É.org", "/fr/b://c", "org/fr/"),
        "http://internet/": ("internet", "/", None),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
    }
    host = urls.extract_host(F.col("url"))
    path = urls.extract_path(F.col("url"))
    parts = F.array(host, path, urls.longest_matching_rule(host, path, RULES))
    actual = evaluate(spark, parts, "url string", list(expected))
    assert dict(zip(expected, map(tuple, actual))) == expected


def test_unseen_urls_are_classified_by_their_words(spark, segmenter):
    blocked = ["http://cheap-pills.com/", "http://casino.com/win", "http://ads.com/"]
    allowed = ["http://garden.com/news", "http://best-roads.com/", "http://news.com/"]
    training_df = urls.with_url_words(make_pages(spark, blocked + allowed), segmenter)
    classifier = urls.UrlClassifier.train(training_df, F.col("row.url").isin(blocked))
    expected = {
        "http://CheapCasino24.com/": ("cheap casino com", "", "block"),
        "http://gardenroads.com/": ("garden roads com", "", "allow"),
        "http://qqqzz/win%77in": ("qqqzz", "win win", "block"),
        "http://cheappills.org/fr/": ("cheap pills org", "fr", "allow"),
        "http://garden.net/": ("garden net", "", "block"),
        "http://" + "pills" * 2000: (" ".join(["pills"] * 2000), "", "block"),
        "": ("", "", "allow"),
        None: ("", "", "allow"),
    }
    segmented_df = urls.with_url_words(make_pages(spark, [*expected] * 2), segmenter)
    predictions = to_records(classifier.judge(segmented_df, RULES))
    assert len(predictions) == 2 * len(expected)
    for row in predictions:
        actual = (
            " ".join(row["host_words"]),
            " ".join(row["path_words"]),
            row["verdict"],
        )
        assert actual == expected[row["row"]["url"]]
    # Both classes have eight training tokens, and "/win" occurs once, in the blocked class.
    # That gives a likelihood ratio of 21:1, which applies twice to this URL.
    score = next(row["block_score"] for row in predictions if row["host"] == "qqqzz")
    assert score == pytest.approx(21**2 / (21**2 + 1))


def test_handles_empty_tables(spark):
    segmented_df = urls.with_url_words(
        make_pages(spark, []), urls.Segmenter.train(make_documents(spark, []))
    )
    assert (
        urls.UrlClassifier.train(segmented_df, F.lit(True))
        .judge(segmented_df, {})
        .collect()
        == []
    )
