"""Test each corpus query on the sample tables against a reference implementation or holdout labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from focuslake.llm import queries
from tests.brute_force import group_by
from tests.llm.corpus import index_by_id, brute_force_components, words_of
from tests.llm.test_jaccard import brute_force_jaccard_clusters
from tests.llm.test_personal_data import find_regex_spans
from tests.support import read_input_rows


@pytest.fixture(scope="module")
def docs(data_dir):
    return index_by_id(read_input_rows(data_dir, "documents"))


def held_out(rows_by_id: dict) -> list[int]:
    expected = [
        doc_id for doc_id in rows_by_id if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert expected == [doc_id for doc_id, row in rows_by_id.items() if row["held_out"]]
    return expected


def test_url_rules_take_precedence_and_spam_hosts_are_blocked(spark, data_dir):
    actual = index_by_id(queries.url_verdicts(spark, data_dir), "page_id")
    assert len(actual) == len(read_input_rows(data_dir, "pages"))
    for row in actual.values():
        is_spam_host = any(
            word in row["host"] for word in ("ad", "bets", "casino", "pills", "spam")
        )
        assert (row["block_score"] > 0.5) == is_spam_host
        is_blocked = (
            row["rule"] in ("net/", "example.com/de/") if row["rule"] else is_spam_host
        )
        assert row["verdict"] == ("block" if is_blocked else "allow")


def test_language_accuracy_on_holdout_documents(spark, data_dir, docs):
    actual = index_by_id(queries.document_languages(spark, data_dir))
    assert actual.keys() == docs.keys()
    assert (
        np.mean(
            [
                actual[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out(actual)
            ]
        )
        > 0.98
    )


def test_quality_recall_per_class_on_holdout_documents(spark, data_dir, docs):
    actual = index_by_id(queries.document_quality(spark, data_dir))
    labels = index_by_id(read_input_rows(data_dir, "labels"))
    assert actual.keys() == docs.keys()
    for quality in (0, 1):
        holdout_ids = [
            doc_id
            for doc_id in held_out(actual)
            if labels.get(doc_id, {}).get("quality") == quality
        ]
        assert (
            np.mean([actual[doc_id]["predicted"] == quality for doc_id in holdout_ids])
            > 0.9
        )


def test_shards_are_balanced_and_contain_all_documents(spark, data_dir, docs):
    actual = index_by_id(queries.document_shards(spark, data_dir))
    texts = {doc_id: row["text"].encode() for doc_id, row in docs.items()}
    digests = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in actual.items()
    } == digests
    sizes = [size for size, _ in digests.values()]
    shards = group_by(actual.values(), "shard")
    for rows in map(shards.get, range(24)):
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
        assert abs(sum(row["size"] for row in rows) - sum(sizes) / 24) <= max(sizes)


def test_embedding_clusters_match_brute_force(spark, data_dir):
    rows = index_by_id(read_input_rows(data_dir, "embeddings"), "vec_id")
    unit_vectors = {
        vec_id: row["embedding"] / np.linalg.norm(row["embedding"])
        for vec_id, row in rows.items()
    }
    expected = brute_force_components(
        rows,
        lambda a, b: rows[a]["label"] == rows[b]["label"]
        and unit_vectors[a] @ unit_vectors[b] >= 0.98,
    )
    assert (
        index_by_id(
            queries.embedding_duplicates(spark, data_dir).drop("kept"), "vec_id"
        )
        == expected
    )


def test_source_mix_meets_targets_within_tolerance(spark, data_dir, docs):
    actual = index_by_id(queries.source_mix(spark, data_dir))
    word_counts = {doc_id: len(words_of(row["text"])) for doc_id, row in docs.items()}
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == word_counts
    source_groups = group_by(actual.values(), "source").values()
    assert sum(rows[0]["target"] for rows in source_groups) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for rows in source_groups:
        abs_error = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert abs_error <= max(row["size"] for row in rows) / 2 + 0.5
        assert all(row["taken"] <= 2 * row["size"] for row in rows)


def test_personal_data_digests(spark, data_dir, docs):
    actual = index_by_id(queries.personal_data_spans(spark, data_dir))
    for doc_id, doc in docs.items():
        spans = find_regex_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            actual[doc_id].pop("base_sha256")
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert actual[doc_id].pop("spans").startswith(serialized_spans)
        assert +Counter(actual[doc_id]) == Counter(f"n_{kind}" for kind, _, _ in spans)


def test_near_duplicate_clusters_match_brute_force(spark, small_data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input_rows(small_data_dir, "documents")
    }
    assert index_by_id(
        queries.near_duplicate_documents(spark, small_data_dir)
    ) == brute_force_jaccard_clusters(texts)


def test_removes_exact_duplicate_passages_and_preserves_unrelated_documents(
    spark, data_dir, docs
):
    actual = index_by_id(queries.repeated_passages(spark, data_dir))
    seen = set()
    for doc_id in sorted(docs):
        words = words_of(docs[doc_id]["text"])
        ngrams = {
            (i, n): tuple(words[i : i + n]) for n in (14, 50) for i in range(len(words))
        }
        duplicates = [
            (i, n)
            for (i, n), ngram in ngrams.items()
            if len(ngram) == n and ngram in seen
        ]
        seen.update(ngrams.values())
        removed_positions = {
            i for p in actual[doc_id]["passages"] for i in range(p["start"], p["end"])
        }
        assert all(
            removed_positions.issuperset(range(i, i + n))
            for i, n in duplicates
            if n == 50
        )
        assert duplicates or actual[doc_id]["text"] == docs[doc_id]["text"]


def test_flags_exactly_the_documents_quoting_benchmark_items(spark, data_dir, docs):
    def split_in_half(text):
        words = words_of(text)
        return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])

    quotes = [
        half
        for item in read_input_rows(data_dir, "benchmark")
        for half in split_in_half(item["text"])
    ]
    actual = index_by_id(queries.benchmark_contamination(spark, data_dir))
    for doc_id, doc in docs.items():
        text = " ".join(words_of(doc["text"]))
        assert actual[doc_id]["contaminated"] == any(quote in text for quote in quotes)
