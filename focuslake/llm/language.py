"""Language identification with a byte-level bidirectional recurrent network.

Each text is lowercased and split into windows of ``WINDOW_BYTES``. The network predicts language
probabilities for every byte, and these are averaged over the text. Windows are batched across
texts, so the cost per byte is independent of text length. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.llm.recurrent import (
    PAD,
    Network,
    fit,
    predict_position_probabilities,
    init_network,
)
from focuslake.llm.steps import make_text_udf, stratified_sample
from focuslake.llm.words import concat_ranges, utf8_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64
EXCERPT_CHARACTERS = 512
_WINDOWS_PER_BATCH = 1024


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.intp(PAD))


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: Network

    def identify(self, text: Column) -> Column:
        """Return a struct with the most likely ``language`` and its probability ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the first language in code point order. Predictions depend only on
        the row's text, so duplicate rows and other columns have no effect.
        """
        return make_text_udf(self._identify, "struct<language string, score double>")(
            text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        byte_lengths = np.diff(offsets)
        window_counts = -(-byte_lengths // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(window_counts)
        probability_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            window_sums = predict_position_probabilities(self.network, windows).sum(
                axis=0
            )
            np.add.at(
                probability_sums, text_indices[batch], window_sums.T.astype(np.float64)
            )
        return probability_sums / np.maximum(byte_lengths, 1)[:, None]

    def _identify(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages and has_letter.any():
            probabilities[has_letter, 1:] = self.probabilities(texts.filter(has_letter))
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        scores = pa.array(probabilities.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced random windows, truncating about a quarter to simulate short texts."""
    data, offsets = utf8_bytes(pc.utf8_lower(excerpts))
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        excerpt_starts = offsets[indices]
        excerpt_ends = offsets[indices + 1]
        starts = rng.integers(
            excerpt_starts, np.maximum(excerpt_starts, excerpt_ends - WINDOW_BYTES) + 1
        )
        lengths = rng.integers(1, 4 * WINDOW_BYTES, batch_size)
        yield _extract_windows(
            data, starts, np.minimum(starts + lengths, excerpt_ends)
        ), labels[indices]


def train_language_identifier(
    labelled: DataFrame,
    max_examples: int = 8_000,
    hidden_size: int = 16,
    steps: int = 240,
    batch_size: int = 64,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``; other columns are ignored.

    The network is fitted on at most ``max_examples`` excerpts, each taken at a hash-based offset in
    its text, with an equal quota per language. Duplicates count once. Rows with a null language or
    a null or empty text are skipped. Empty input produces an identifier with no languages.
    """
    sampling_hash = F.xxhash64("text", F.lit(seed))
    max_offset = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0))
    start = F.pmod(sampling_hash, max_offset + 1).cast("int") + 1
    examples = labelled.filter(
        F.col("lang").isNotNull() & (F.col("text") != "")
    ).select(
        F.col("lang").alias("label"),
        sampling_hash.alias("draw"),
        F.substring("text", start, EXCERPT_CHARACTERS).alias("excerpt"),
    )
    sample = stratified_sample(examples, max_examples).toArrow()
    languages = tuple(sorted(set(sample["label"].to_pylist())))
    rng = np.random.default_rng(seed)
    network = init_network(hidden_size, len(languages), rng)
    if languages:
        labels = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
        excerpts = sample["excerpt"].combine_chunks()
        fit(
            network,
            _training_batches(excerpts, labels, batch_size, rng),
            steps,
            rate=0.04,
        )
    return LanguageIdentifier(languages, network)
