"""Classify text quality with a support vector machine over naive Bayes features (NBSVM).

A text's features are its distinct n-grams, hashed into ``NUM_FEATURES`` buckets. Each is scaled by
its log-count ratio between high- and low-quality texts, and the vector is L2-normalised. A linear
hinge-loss model then separates the classes (Wang and Manning, 2012), fitted by dual coordinate
descent (Hsieh et al., 2008).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.llm.steps import (
    map_chunks,
    checkpoint_step,
    make_text_udf,
    stratified_sample,
)
from focuslake.llm.words import Sequences, hash_words

NUM_FEATURES = 1 << 18
_PUNCTUATION_BYTES = np.isin(np.arange(256), list(string.punctuation.encode()))


def extract_features(texts: pa.Array) -> Sequences:
    """Return the distinct hashed feature indices of each text.

    Features are verbatim word unigrams and bigrams, plus two kinds that generalise to unseen words:
    bigrams of punctuation runs, and the pattern of adjacent repeats in each five-word window.
    """
    words = hash_words(texts)
    is_repeat = (words.values == np.roll(words.values, 1)) & (words.positions() > 0)
    ngrams = Sequences.joined(
        words,
        words.ngrams(2),
        hash_words(texts, _PUNCTUATION_BYTES).ngrams(2),
        Sequences(is_repeat.astype(np.uint64), words.bounds).ngrams(4),
    )
    return Sequences(
        (ngrams.values % NUM_FEATURES).astype(np.int32), ngrams.bounds
    ).distinct()


def _scale_features(features: Sequences, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features.values]
    row_indices = features.owners()
    norms = np.sqrt(np.bincount(row_indices, values * values, len(features)))
    return values / np.maximum(norms, 1e-12)[row_indices]


@dataclass(frozen=True)
class QualityClassifier:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score the quality of the full text from 0 to 1, with the decision threshold at 0.5.

        Null or empty text has no features and is scored from the bias alone. The score depends
        only on each row's text, so duplicate rows and other columns have no effect.
        """
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> np.ndarray:
        features = extract_features(texts)
        contributions = (
            _scale_features(features, self.ratios) * self.weights[features.values]
        )
        margins = (
            np.bincount(features.owners(), contributions, len(features)) + self.bias
        )
        return 0.5 + 0.5 * np.tanh(margins)


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in batches:
        labels = np.repeat(batch["label"].to_numpy(), batch["features"].value_lengths())
        flat_indices = labels * NUM_FEATURES + batch["features"].flatten().to_numpy()
        np.add.at(counts, flat_indices, 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch([nonzero_indices, counts[nonzero_indices]], ["cell", "texts"])


def log_count_ratios(examples_df: DataFrame, smoothing: float) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or 0 if unseen."""
    partial_counts_df = examples_df.select("label", "features").mapInArrow(
        _count_by_class, "cell long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(NUM_FEATURES)
    ratios[is_seen] = np.log(positive_probs / negative_probs)
    return ratios


def dual_coordinate_descent(
    features: Sequences,
    ratios: np.ndarray,
    signed_labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared norm plus ``cost`` times hinge loss."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(signed_labels))
    norms = [np.linalg.norm(ratios[features[row]]) for row in range(len(signed_labels))]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_delta = 0.0
        for row in rng.permutation(len(signed_labels)):
            feature_indices = features[row].astype(np.intp)
            vector = ratios[feature_indices] / (norms[row] or 1)
            curvature = 1 + bool(norms[row])
            gradient = (
                signed_labels[row] * (weights[feature_indices] @ vector + bias) - 1
            )
            delta = min(max(duals[row] - gradient / curvature, 0), cost) - duals[row]
            if delta:
                duals[row] += delta
                weights[feature_indices] += delta * signed_labels[row] * vector
                bias += delta * signed_labels[row]
                max_delta = max(max_delta, abs(delta) * curvature)
        if max_delta < tolerance:
            break
    return weights, float(bias)


def train_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labels: int = 200_000,
    max_examples: int = 6_000,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityClassifier:
    """Train a model to predict ``quality`` (1 high, 0 low) from ``text``, joining on ``doc_id``.

    Log-count ratios are computed from at most ``max_labels`` labels, which are broadcast to avoid
    shuffling the text. The linear model is fitted on at most ``max_examples`` of these. Both
    samples are hash-based and stratified, taking up to half of the limit from each class.

    Labels are deduplicated, and skipped if they are null, not 0 or 1, or have no matching
    document. Other columns are ignored. With no training examples, every text scores 0.5.
    """
    valid_labels_df = labels_df.filter(F.col("quality").isin(0, 1)).select(
        "doc_id",
        F.col("quality").cast("int").alias("label"),
        F.xxhash64("doc_id").alias("draw"),
    )
    labelled_docs_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(stratified_sample(valid_labels_df, max_labels)), "doc_id")
        .select("label", F.xxhash64("draw"), "text")
    )
    examples_df = checkpoint_step(
        map_chunks(
            labelled_docs_df,
            lambda labels, sample_keys, texts: (
                labels,
                sample_keys,
                extract_features(texts).to_arrow(np.int32),
            ),
            "label int, draw long, features array<int>",
        )
    )
    ratios = log_count_ratios(examples_df, smoothing)
    sample = stratified_sample(examples_df, max_examples).toArrow()
    feature_lists = sample["features"].combine_chunks()
    features = Sequences(
        feature_lists.values.to_numpy(), feature_lists.offsets.to_numpy()
    )
    signed_labels = 2.0 * sample["label"].to_numpy() - 1
    return QualityClassifier(
        ratios, *dual_coordinate_descent(features, ratios, signed_labels, cost)
    )
