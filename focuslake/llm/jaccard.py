"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple orderings.

Under any global ordering of shingles, two similar sets share at least one shingle in their prefixes
(their first few shingles). Candidate pairs are generated with the rarest-first ordering and must
also pass the prefix filter under each of several hash orderings (Rong et al., 2013). Only pairs
that pass every filter are verified on their full sets. The filters produce no false negatives.

The prefix index maps shingles to groups of documents rather than individual documents. Documents
that share prefix shingles are grouped and compared in tiles of bounded size, so frequent shingles
and large near-duplicate clusters never require materializing all pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslake.llm import crowds, links
from focuslake.llm.steps import attach, map_chunks, deduplicate_by_id, checkpoint_step
from focuslake.llm.words import Sequences, hash_words, mix64

# A block holds ``block_docs`` documents of up to this many shingles, or fewer longer ones.
_SHINGLES_PER_LOAD_UNIT = 1024
# Up to this many blocks, comparing all pairs in a group is cheaper than the equivalent
# large-group optimization.
_LARGE_GROUP_BLOCKS = 4
_GROUP_KEY = ["leader", "connected"]


def find_similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = True,
    hash_orders: int = 2,
    block_docs: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingle set contains the 64-bit hashes of its distinct ``width``-word n-grams after
    ASCII lowercasing; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` percent (inclusive). ``n_links`` is the number of documents
    linked to a document, and ``component_id`` is the smallest id in its connected component.

    Cost is linear for exact duplicates and clusters of highly similar documents. Counting links
    requires all-pairs comparison only in large clusters of less similar documents. Disabling
    ``count_links`` avoids that cost and omits ``n_links``; the components are the same.

    Null or blank texts have an empty set and no links. Texts are never truncated. Rows are
    deduplicated by id, keeping the maximum text. Rows with a null id and columns other than
    ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select(F.col("doc_id").alias("node"), "text"))
    all_shingle_sets = _build_shingle_sets(texts, width)
    members = links.group_exact_duplicates(all_shingle_sets.drop("shingles"))
    candidates = checkpoint_step(
        _drop_isolated_documents(
            members.filter("node = representative"), all_shingle_sets, percent
        )
    )
    shingle_sets = checkpoint_step(
        _build_shingle_sets(attach(texts, candidates, "node", "left_semi"), width)
    )

    def compare_blocks(assignments: DataFrame) -> DataFrame:
        projected = assignments.select(
            "node", "copies", "block", "other_block", "prefix"
        )
        find_links = partial(
            _find_similar_pairs, percent=percent, hash_orders=hash_orders
        )
        return links.link_tiles(
            attach(shingle_sets.select("node", "shingles"), projected, "node"),
            find_links,
        )

    grouped = _assign_leaders(_rarest_first_prefixes(shingle_sets, percent)).join(
        candidates, "node"
    )
    blocked_docs = _assign_blocks(grouped, block_docs)
    large_groups = blocked_docs.filter(F.col("parts") > _LARGE_GROUP_BLOCKS)
    if large_groups.isEmpty():
        link_summaries = compare_blocks(_replicate_to_candidate_blocks(blocked_docs))
    else:
        if count_links:
            initial_summaries, known_components = crowds.find_cliques(
                large_groups, shingle_sets, percent
            )
        else:
            initial_summaries, known_components = crowds.find_large_components(
                large_groups, compare_blocks, block_docs
            )
        link_summaries = initial_summaries.union(
            compare_blocks(
                _replicate_to_candidate_blocks(
                    _assign_blocks(
                        _regroup_by_component(blocked_docs, known_components),
                        block_docs,
                    )
                )
            )
        )
    result = links.assign_components(members, link_summaries).select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return result if count_links else result.drop("n_links")


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(nodes: pa.Array, texts: pa.Array) -> tuple:
        shingle_sets = (
            hash_words(pc.ascii_lower(texts)).ngrams(width, keep_short=True).distinct()
        )
        return (
            nodes,
            shingle_sets.lengths(),
            shingle_sets.fingerprints(),
            shingle_sets.to_arrow(),
        )

    return map_chunks(
        texts,
        shingle_batch,
        "node long, size long, fingerprint binary, shingles array<long>",
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a document must share with any similar document."""
    return F.ceil(F.col("size") * percent / 100)


def _drop_isolated_documents(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop documents whose rarest-first prefix provably contains no shared shingles.

    This applies to most documents. The check only counts shingles in a fraction of the hash range
    equal to 1.5 times the prefix fraction; documents are kept when it is inconclusive.
    """
    unique_counts = (
        shingle_sets.select("node", F.explode("shingles").alias("shingle"))
        .filter(F.pmod("shingle", F.lit(200)) < 3 * (100 - percent))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    return (
        members.join(unique_counts, "node", "left")
        .filter(max_overlap >= _min_overlap(percent))
        .select("node", "copies")
    )


def _rarest_first_prefixes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per document and prefix shingle, excluding shingles unique to one document."""
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    return checkpoint_step(
        postings.join(checkpoint_step(shared_shingles), "shingle")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") >= _min_overlap(percent))
        .select("node", "size", "shingle")
    )


def _assign_leaders(prefixes: DataFrame) -> DataFrame:
    """Return each document's ``prefix`` and group key.

    ``leader`` is the minimum id hash among the documents that share a prefix shingle with it.
    Nearly all documents containing a shingle get the same leader, so even a frequent shingle spans
    few groups. Grouping affects only the cost of the join, not its result.
    """
    leaders = (
        prefixes.groupBy("shingle")
        .agg(F.min(F.xxhash64("node")).alias("leader"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        prefixes.join(checkpoint_step(leaders), "shingle")
        .groupBy("node", "size")
        .agg(F.min("leader").alias("leader"), F.collect_list("shingle").alias("prefix"))
        .withColumn("connected", F.lit(False))
    )


def _assign_blocks(grouped: DataFrame, block_docs: int) -> DataFrame:
    load_units = F.greatest(F.lit(1), F.col("size") / _SHINGLES_PER_LOAD_UNIT)
    return links.split_into_blocks(
        checkpoint_step(grouped), _GROUP_KEY, load_units / block_docs
    )


def _replicate_to_candidate_blocks(blocked_docs: DataFrame) -> DataFrame:
    """Replicate each document to the blocks of every group that shares a prefix shingle with it."""
    group_key = F.struct(*_GROUP_KEY)
    postings = blocked_docs.withColumn("shingle", F.explode("prefix"))
    prefix_index = postings.select(
        "shingle", group_key.alias("other"), F.col("parts").alias("other_parts")
    )
    return (
        postings.join(checkpoint_step(prefix_index.distinct()), "shingle")
        .filter(~F.col("connected") | (group_key != F.col("other")))
        .select("node", "other", "other_parts")
        .distinct()
        .join(blocked_docs, "node")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
        .withColumn("other_block", links.block_id(F.col("other"), F.col("part")))
    )


def _regroup_by_component(
    blocked_docs: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Make each known component a ``connected`` group so that pairs within it are skipped."""
    return blocked_docs.join(known_components, "node", "left").select(
        "node",
        "size",
        "copies",
        "prefix",
        F.coalesce("component", "leader").alias("leader"),
        F.isnotnull("component").alias("connected"),
    )


def _intersection_sizes(
    sets: Sequences, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of sets using bitsets of the shared values."""
    _, value_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[value_ids]
    word_index, bit_index = np.divmod(
        np.cumsum(frequencies > 1)[value_ids[is_shared]], 64
    )
    bitsets = np.zeros((len(sets), word_index.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitsets,
        (sets.owners()[is_shared], word_index),
        np.uint64(1) << bit_index.astype(np.uint64),
    )
    overlaps = np.empty(len(left), np.int64)
    batch_size = (1 << 18) // bitsets.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlaps


def _find_similar_pairs(
    tile: links.ComparisonTile, percent: int, hash_orders: int
) -> links.Pairs:
    shingle_sets = Sequences.from_arrow(tile.rows["shingles"])
    sizes = shingle_sets.lengths()
    in_prefix = shingle_sets.positions() <= np.repeat(
        sizes * (100 - percent) // 100, sizes
    )

    def get_prefixes(order: int) -> Sequences:
        if order == 0:
            return Sequences.from_arrow(tile.rows["prefix"])
        return (
            Sequences(mix64(shingle_sets.values, order), shingle_sets.bounds)
            .distinct()
            .select(in_prefix)
        )

    left_sizes = sizes[tile.first, None]
    right_sizes = sizes[tile.second]
    passes_size_filter = 100 * np.minimum(
        left_sizes, right_sizes
    ) >= percent * np.maximum(left_sizes, right_sizes)
    rows, columns = np.nonzero(tile.wanted & passes_size_filter)
    left = tile.first[rows]
    right = tile.second[columns]
    for order in range(1 + hash_orders):
        passes_prefix_filter = _intersection_sizes(get_prefixes(order), left, right) > 0
        left = left[passes_prefix_filter]
        right = right[passes_prefix_filter]
    overlaps = _intersection_sizes(shingle_sets, left, right)
    is_similar = 100 * overlaps >= percent * (sizes[left] + sizes[right] - overlaps)
    return left[is_similar], right[is_similar]
