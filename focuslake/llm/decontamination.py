"""Detect benchmark items in training documents, even when their parts are reordered.

Documents and items are joined on seeds (word n-grams of length ``min_match``). Pairs that share
enough seeds go through greedy string tiling, and a document is contaminated if the tiles cover
enough of the item. Two filters keep the join small without causing false negatives: a bounded-size
Bloom filter drops nearly all non-benchmark seeds during the corpus scan, and each item skips its
most frequent seeds, as long as those alone could not reach the coverage threshold.

The corpus is scanned twice, first for seeds and then for the candidates' texts, so that the texts
of all other documents are neither stored nor shuffled.
"""

import string
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.llm.steps import (
    attach,
    map_chunks,
    map_rows,
    deduplicate_by_id,
    checkpoint_step,
)
from focuslake.llm.tiling import greedy_tiles
from focuslake.llm.words import Sequences, hash_words
from focuslake.operators.relational import might_contain_key

_ASCII_LETTERS_AND_DIGITS = list((string.ascii_letters + string.digits).encode())
_TOKEN_BYTES = np.isin(np.arange(256), _ASCII_LETTERS_AND_DIGITS) | (
    np.arange(256) > 127
)
# The Bloom filter grows with the benchmark up to 32 MiB. Beyond that, only false positives increase.
_MAX_FILTER_WORDS = 1 << 22


def tokenize(texts: pa.Array) -> Sequences:
    """Split texts into hashed, lowercase alphanumeric tokens, ignoring punctuation and whitespace."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return hash_words(pc.utf8_lower(cleaned), _TOKEN_BYTES)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and details of its best match.

    An item contaminates a document if tiles of ``min_match`` or more tokens cover at least the
    ``threshold`` fraction of the item's tokens. ``n_items`` counts such items. ``item_id``,
    ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties broken by
    smallest id; for a clean document they are null, 0 and empty.

    Items are deduplicated by text, and their ids may be null. Texts that are null, empty or shorter
    than ``min_match`` tokens never match; long texts are not truncated. Documents are deduplicated
    by ``doc_id``, keeping the greatest text. Rows with a null ``doc_id`` and extra columns are
    ignored. If the benchmark is empty, every document is clean.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    items = _prepare_benchmark_items(benchmark, min_match)
    doc_seeds = _documents_with_seeds(texts, _build_seed_filter(items), min_match)
    postings = doc_seeds.select("doc_id", F.explode("seeds").alias("seed"))
    candidates = checkpoint_step(
        postings.join(
            _select_probe_seeds(items, postings, min_match, threshold), "seed"
        )
        .groupBy("doc_id", "item", "missing")
        .agg(F.sum("reach").alias("reach"))
        .filter("reach >= missing")
    )
    candidate_texts = texts.filter(might_contain_key(candidates.select("doc_id")))
    pairs = attach(candidate_texts, candidates.join(items, "item"), "doc_id")
    scored_pairs = map_chunks(
        pairs.select("doc_id", "item_id", "words", "text"),
        lambda *columns: _compute_tile_coverage(*columns, min_match),
        "doc_id long, item_id long, coverage double, "
        "tiles array<struct<item_start int, doc_start int, length int>>",
    )
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles"))
    contaminated_docs = checkpoint_step(
        scored_pairs.filter(F.col("coverage") >= threshold)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return texts.join(contaminated_docs, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.tiles", F.array()).alias("tiles"),
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_items(texts: pa.Array, item_ids: pa.Array, keys: pa.Array) -> tuple:
        words = tokenize(texts)
        return keys, item_ids, words.to_arrow(), words.ngrams(min_match).to_arrow()

    distinct_items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long"), F.xxhash64("text")
    )
    schema = "item long, item_id long, words array<long>, seeds array<long>"
    return checkpoint_step(map_chunks(distinct_items, tokenize_items, schema))


def _build_seed_filter(items: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a single-hash Bloom filter over the items' seeds and return its membership test."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    bitset_size = min(16 << seeds.count().bit_length(), _MAX_FILTER_WORDS)
    nonzero_words = (
        seeds.groupBy(
            F.shiftrightunsigned("seed", 6).bitwiseAND(bitset_size - 1).alias("word")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(bitset_size, np.uint64)
    bitset[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return (
        lambda hashes: (bitset[(hashes >> 6) & (bitset_size - 1)] >> (hashes & 63)) & 1
        == 1
    )


def _documents_with_seeds(
    texts: DataFrame, seed_filter: Callable[[np.ndarray], np.ndarray], min_match: int
) -> DataFrame:
    def extract_seeds(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.Array]:
        seeds = tokenize(texts).ngrams(min_match)
        seeds = seeds.select(seed_filter(seeds.values)).distinct()
        return (
            column.filter(seeds.lengths() > 0) for column in (doc_ids, seeds.to_arrow())
        )

    return checkpoint_step(
        map_chunks(texts, extract_seeds, "doc_id long, seeds array<long>")
    )


def _select_probe_seeds(
    items: DataFrame, postings: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Select the seeds to use as join keys for each item.

    An item's most frequent seeds are assumed to match, up to half of the required token coverage.
    The total ``reach`` of its other seeds in a document must then make up the ``missing`` tokens.
    """

    def select_probes(
        item: int, length: int, seeds: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple]:
        min_covered, assumed_covered, reach_by_seed = (
            ceil(threshold * length - 1e-9),
            set(),
            {},
        )
        for seed, start in zip(seeds.tolist(), starts.tolist()):
            new_positions = set(range(start, start + min_match)) - assumed_covered
            if (
                not reach_by_seed
                and 2 * (len(assumed_covered) + len(new_positions)) <= min_covered
            ):
                assumed_covered |= new_positions
            elif new_positions:
                reach_by_seed[seed] = reach_by_seed.get(seed, 0) + len(new_positions)
        return (
            (item, seed, reach, min_covered - len(assumed_covered))
            for seed, reach in reach_by_seed.items()
        )

    doc_frequencies = checkpoint_step(
        postings.groupBy("seed").agg(F.count("*").alias("holders"))
    )
    seeds_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "seed", "start")), asc=False
    )
    ranked_seeds = (
        items.select("item", F.size("words").alias("length"), F.posexplode("seeds"))
        .toDF("item", "length", "start", "seed")
        .join(doc_frequencies, "seed")
        .groupBy("item", "length")
        .agg(seeds_by_frequency.alias("ranked"))
        .select("item", "length", "ranked.seed", "ranked.start")
    )
    return checkpoint_step(
        map_rows(
            ranked_seeds, select_probes, "item long, seed long, reach int, missing int"
        )
    )


def _compute_tile_coverage(
    doc_ids: pa.Array,
    item_ids: pa.Array,
    item_words: pa.Array,
    texts: pa.Array,
    min_match: int,
) -> tuple:
    items = Sequences.from_arrow(item_words)
    docs = tokenize(texts)
    tiles = [greedy_tiles(items[i], docs[i], min_match) for i in range(len(items))]
    covered_counts = [sum(tile.length for tile in pair_tiles) for pair_tiles in tiles]
    return doc_ids, item_ids, covered_counts / items.lengths(), tiles
