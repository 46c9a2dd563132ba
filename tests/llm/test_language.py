import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from focuslake.llm.language import train_language_identifier
from focuslake.llm.recurrent import (
    PAD,
    Network,
    compute_gradients,
    predict_position_probabilities,
    init_network,
)
from focuslake.llm.steps import create_local_dataframe
from tests.llm.corpus import make_documents, generate_words

LANGUAGES = ("aa", "bb", "cc")
SCHEMA = "text string, lang string, label string"


@pytest.fixture(scope="module")
def identifier(spark):
    doc_counts = {"aa": 400, "bb": 20, "cc": 3}
    rows = [
        (" ".join(generate_words(n, 80, lang)), lang, "x")
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [(None, "dd", "x"), ("", "ee", "x"), ("unlabelled", None, "x"), rows[0]]
    return train_language_identifier(
        create_local_dataframe(spark, rows, SCHEMA), max_examples=60, steps=60
    )


def make_tiny_network():
    return Network(
        *(param.astype(float) for param in init_network(3, 2, np.random.default_rng(0)))
    )


def test_gradients_match_finite_differences():
    network = make_tiny_network()
    labels = np.array([0, 1])
    windows = np.array([[1, 2], [2, 3], [1, PAD], [3, PAD]])

    def loss():
        return -np.log(
            predict_position_probabilities(network, windows)[:, labels, [0, 1]][
                windows != PAD
            ]
        ).mean()

    for param, gradient in zip(network, compute_gradients(network, windows, labels)):
        for seed in range(5):
            perturbation = np.random.default_rng(seed).normal(0, 1e-7, param.shape)
            loss_before = loss()
            param += perturbation
            assert loss() - loss_before == pytest.approx(
                (gradient * perturbation).sum(), rel=1e-3
            )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    windows = np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9], [PAD, PAD, PAD]])
    padded, unpadded = (
        predict_position_probabilities(make_tiny_network(), batch)
        for batch in (windows, windows[:3])
    )
    assert np.allclose(padded[:3], unpadded) and not padded[3].any()
    assert len(set(unpadded[1, 0])) == 3


def test_classifies_holdout_texts_including_rare_languages(spark, identifier):
    texts = [
        generate_words(f"new{n}", 3 + n, language)
        for language in LANGUAGES
        for n in range(30)
    ]
    prediction = identifier.identify(F.col("text"))
    actual = (
        make_documents(spark, texts)
        .select(prediction["language"], prediction["score"])
        .collect()
    )
    assert identifier.languages == LANGUAGES
    assert [language for language, _ in actual] == [
        name for name in LANGUAGES for _ in range(30)
    ]
    assert all(0.8 < score <= 1 for _, score in actual)


def test_probabilities_reflect_all_bytes_of_long_text(identifier):
    head = " ".join(generate_words(0, 40_000, "aa"))
    tail = " ".join(generate_words(0, 80_000, "cc"))
    (probabilities,) = identifier.probabilities(pa.array([head + tail]))
    assert probabilities[2] == pytest.approx(
        len(tail.encode()) / len((head + tail).encode()), abs=0.02
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(
    spark, identifier
):
    rows = [None, "", " \n", "123 !? 🙂", (None, "дане"), (None, "дане")]
    prediction = identifier.identify(F.col("text"))
    actual = [
        row[0]
        for row in make_documents(spark, rows, "language score")
        .select(prediction)
        .collect()
    ]
    assert actual[:4] == [("und", 0.0)] * 4
    assert actual[4].language == actual[5].language == "cc"
    assert make_documents(spark, []).select(prediction).collect() == []


def test_empty_training_set_predicts_undetermined_language(spark):
    prediction = train_language_identifier(
        create_local_dataframe(spark, [], SCHEMA)
    ).identify(F.col("text"))
    assert make_documents(spark, ["words"]).select(prediction).first()[0] == (
        "und",
        0.0,
    )
