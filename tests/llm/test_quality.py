import numpy as np
import pytest
from pyspark.sql import functions as F

from focuslake.llm.quality import (
    dual_coordinate_descent,
    log_count_ratios,
    train_quality_classifier,
)
from focuslake.llm.steps import create_local_dataframe
from focuslake.llm.words import Sequences
from tests.llm.corpus import ODD_TEXTS, make_documents, generate_words


def train_classifier(spark, rows, **limits):
    docs_df = make_documents(spark, [text for text, _ in rows], "label draw")
    labels = [(doc_id, quality) for doc_id, (_, quality) in enumerate(rows)]
    labels = create_local_dataframe(
        spark, [*labels, *labels[:5], (None, 1)], "doc_id long, quality int"
    )
    return train_quality_classifier(docs_df, labels, **limits)


def example(number: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair: 1 for prose, 0 for all-caps or repetitive text."""
    words = generate_words(number, 60)
    if number % 4 == 0:
        return " ".join(f"{word.upper()}!!" for word in words), 0
    if number % 4 == 1:
        return " ".join(word for word in words[:6] for _ in range(10)), 0
    return " ".join(word + "." * (i % 7 == 6) for i, word in enumerate(words)), 1


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [example(n) for n in range(300)] + [
        (None, 1),
        ("no label", None),
        ("odd label", 7),
    ]
    return train_classifier(spark, rows, max_labels=250, max_examples=200)


def score_texts(spark, classifier, texts) -> list[float]:
    docs_df = make_documents(spark, texts, "score features")
    return [row[0] for row in docs_df.select(classifier.score(F.col("text"))).collect()]


def test_classifies_holdout_texts(spark, classifier):
    texts, labels = zip(*map(example, range(1000, 1100)))
    assert (
        tuple(int(score >= 0.5) for score in score_texts(spark, classifier, texts))
        == labels
    )


def test_log_count_ratios_use_smoothed_frequencies(spark):
    rows = [(1, [0, 1]), (1, [0]), (0, [1, 2])]
    ratios = log_count_ratios(
        create_local_dataframe(spark, rows, "label int, features array<int>"), 1
    )
    positive_freqs = np.array([3, 2, 1]) / 6
    negative_freqs = np.array([1, 2, 2]) / 5
    assert (
        np.allclose(ratios[:3], np.log(positive_freqs / negative_freqs))
        and not ratios[3:].any()
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 6)) < 0.5
    ratios = rng.normal(size=6)
    labels = np.where(feature_mask[:, 0] ^ (rng.random(40) < 0.2), 1.0, -1.0)
    features = Sequences(
        np.nonzero(feature_mask)[1], np.cumsum([0, *feature_mask.sum(axis=1)])
    )
    weights, bias = dual_coordinate_descent(
        features, ratios, labels, 2, 1e-9, max_passes=5000
    )
    scaled_features = feature_mask * ratios
    scaled_features /= np.maximum(
        np.linalg.norm(scaled_features, axis=1, keepdims=True), 1e-12
    )

    def objective(model):
        losses = np.maximum(0, 1 - labels * (scaled_features @ model[:-1] + model[-1]))
        return model @ model / 2 + 2 * losses.sum()

    fitted_model = np.append(weights, bias)
    assert objective(fitted_model) <= min(
        objective(fitted_model + rng.normal(0, 0.01, 7)) for _ in range(500)
    )


def test_scores_edge_case_duplicate_and_long_texts(spark, classifier):
    padding = "\n" * 2_000_000
    texts = [*ODD_TEXTS, (None, example(4)[0]), (None, padding + example(4)[0])]
    scores = score_texts(spark, classifier, texts)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[-1] == scores[-2] < 0.5
    assert score_texts(spark, classifier, []) == []


@pytest.mark.parametrize(
    "rows, expected", [([], 0), ([("fine", 1)], 1), ([("", 0)], -1)]
)
def test_training_without_both_classes(spark, rows, expected):
    assert (
        np.sign(
            score_texts(spark, train_classifier(spark, rows), ["other words"])[0] - 0.5
        )
        == expected
    )
