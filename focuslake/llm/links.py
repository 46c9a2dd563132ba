"""Cluster similar nodes into connected components without materializing all pairs.

Exact duplicates are collapsed to one representative. The remaining nodes are partitioned into
blocks of bounded size and compared in tiles (pairs of blocks). Each tile emits one summary row per
linked node, with its link count and the smallest node reachable within the tile. A connected
components pass then merges these summaries.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.llm.steps import checkpoint_step

Pairs = tuple[np.ndarray, np.ndarray]


class ComparisonTile(NamedTuple):
    """A block pair where rows ``first[i]`` and ``second[j]`` are compared if ``wanted[i, j]``."""

    rows: pa.RecordBatch
    first: np.ndarray
    second: np.ndarray
    wanted: np.ndarray


def group_exact_duplicates(nodes: DataFrame) -> DataFrame:
    """Add ``representative`` (smallest node) and ``copies`` (row count) per ``fingerprint``.

    Both are null for a node with a null fingerprint, so that node is never linked.
    """
    nodes = checkpoint_step(nodes)
    groups = nodes.groupBy("fingerprint").agg(
        F.min("node").alias("representative"), F.count("*").alias("copies")
    )
    return checkpoint_step(
        nodes.join(checkpoint_step(groups), "fingerprint", "left").drop("fingerprint")
    )


def split_into_blocks(
    nodes: DataFrame, group_cols: list[str], load: Column
) -> DataFrame:
    """Hash-partition each group into ``parts`` blocks, each with a total load of about one."""
    block_counts = checkpoint_step(
        nodes.groupBy(*group_cols).agg(F.ceil(F.sum(load)).alias("parts"))
    )
    block = block_id(
        F.struct(*group_cols), F.pmod(F.xxhash64(*group_cols, "node"), "parts")
    )
    return checkpoint_step(
        nodes.join(block_counts, group_cols).withColumn("block", block)
    )


def block_id(group_key: Column, block_index: Column) -> Column:
    return F.xxhash64(group_key, block_index)


def min_reachable_nodes(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable via the given edges from each node 0 to ``count - 1``."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def link_tiles(
    visits: DataFrame, find_links: Callable[[ComparisonTile], Pairs]
) -> DataFrame:
    """Compare each node with those in its ``other_block``; return ``node``, ``root``, ``links``.

    Each pair belongs to exactly one tile, determined by its nodes' blocks, so link counts can be
    summed across tiles.
    """

    def summarize_tile(table: pa.Table) -> pa.Table:
        (batch,) = table.sort_by("node").combine_chunks().to_batches()
        nodes, copies, blocks, other_blocks = (
            batch[name].to_numpy()
            for name in ("node", "copies", "block", "other_block")
        )
        first_indices = np.flatnonzero(blocks <= other_blocks)
        second_indices = np.flatnonzero(blocks >= other_blocks)
        pair_mask = (first_indices[:, None] < second_indices) | (
            blocks[0] != other_blocks[0]
        )
        left, right = find_links(
            ComparisonTile(batch, first_indices, second_indices, pair_mask)
        )
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = nodes[min_reachable_nodes(len(nodes), left, right)]
        return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    tiles = visits.groupBy(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    return checkpoint_step(
        tiles.applyInArrow(summarize_tile, "node long, root long, links long")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest reachable node.

    Each edge points from a ``node`` to a smaller ``root``. Large-star and small-star steps (Kiveris
    et al., 2014) alternate until the edges form stars, which converges in a few iterations even for
    long chains.
    """
    while True:
        child_edges = edges.select("node", "root")
        root_self_loops = edges.select(F.col("root").alias("node"), "root")
        nodes = checkpoint_step(
            child_edges.union(root_self_loops)
            .groupBy("node")
            .agg(F.min("root").alias("component"), F.max("root").alias("rival"))
        )
        if nodes.filter("component != rival").isEmpty():
            return nodes.drop("rival")
        large_star_edges = checkpoint_step(
            edges.join(nodes.withColumnRenamed("node", "root"), "root")
            .select("node", F.col("component").alias("root"))
            .distinct()
        )
        min_roots = checkpoint_step(
            large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = checkpoint_step(
            large_star_edges.join(min_roots, "node").select(
                child.alias("node"), F.col("lowest").alias("root")
            )
        )


def assign_components(members: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of ``group_exact_duplicates``."""
    components = connected_components(
        link_summaries.filter("root < node").select("node", "root")
    )
    representative_stats = checkpoint_step(
        link_summaries.unionByName(components, allowMissingColumns=True)
        .groupBy(F.col("node").alias("representative"))
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    )
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return members.join(representative_stats, "representative", "left").withColumns(
        {
            "n_links": n_links,
            "component_id": F.coalesce("component", "representative", "node"),
        }
    )
