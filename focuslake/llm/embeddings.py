"""Find near-duplicate embeddings with an exact, tiled comparison along the principal axes.

Unit vectors are rotated so that their leading coordinates carry the most energy, which preserves
cosine similarity. Each tile accumulates dot products a few coordinates at a time. The remainder of
a dot product is bounded by the product of the two suffix norms (Cauchy-Schwarz), so a vector is
pruned as soon as none of its pairs can reach the threshold. Each label is also bucketed along the
first axis (the ``slab`` column), and only vectors in the same or adjacent buckets are compared.

The work stays balanced regardless of label skew, but is quadratic in the number of vectors per label.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.llm.links import (
    Pairs,
    ComparisonTile,
    assign_components,
    group_exact_duplicates,
    link_tiles,
    split_into_blocks,
)
from focuslake.llm.steps import deduplicate_by_id, checkpoint_step

_AXES_PER_STEP = 16
# Exceeds the rounding error of a rotated dot product, so pairs exactly at the threshold are linked.
_ROUNDING_TOLERANCE = 1e-13


def find_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = 2048
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two vectors are linked if they have the same ``label`` and dimension and their double-precision
    cosine similarity is greater than or equal to the threshold. ``component_id`` is the smallest id
    in the connected component, and that vector is the one kept.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Rows are deduplicated by id, keeping the greatest by label and then
    by vector. Rows with a null id and extra columns are ignored. Empty input gives empty output.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors = deduplicate_by_id(
        embeddings.select(F.col("vec_id").alias("node"), "label", vector)
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
        & F.exists("vector", lambda value: value != 0)
    )
    fingerprint = F.array(
        *(F.xxhash64(F.lit(salt), "label", "vector") for salt in (0, 1))
    )
    members = group_exact_duplicates(
        vectors.select("node", F.when(is_valid, fingerprint).alias("fingerprint"))
    )
    distinct_vectors = checkpoint_step(
        vectors.join(members.filter("node = representative"), "node")
    )

    max_distance = np.sqrt(2 - 2 * threshold + 4 * _ROUNDING_TOLERANCE)
    rotate_udf = F.arrow_udf(
        _make_rotation(principal_axes(distinct_vectors)), "array<double>"
    )
    rotated = distinct_vectors.withColumn("vector", rotate_udf("vector")).withColumns(
        {"length": F.size("vector"), "slab": F.floor(F.col("vector")[0] / max_distance)}
    )
    bucket_keys = ["label", "length", "slab"]
    blocked_vectors = split_into_blocks(
        checkpoint_step(rotated), bucket_keys, F.lit(1 / block_rows)
    )
    neighbour_blocks = checkpoint_step(
        blocked_vectors.select(*bucket_keys, F.col("block").alias("other_block"))
        .distinct()
        .withColumn("slab", F.explode(F.sequence(F.col("slab") - 1, F.col("slab") + 1)))
    )
    tile_rows = blocked_vectors.join(neighbour_blocks, bucket_keys).drop(
        *bucket_keys, "representative", "parts"
    )
    reports = link_tiles(
        tile_rows,
        partial(_find_similar_pairs, threshold=threshold - _ROUNDING_TOLERANCE),
    )
    return assign_components(members, reports).select(
        F.col("node").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("node") == F.col("component_id")).alias("kept"),
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, in descending order of energy.

    The axes are computed from all normalized vectors of the most common dimension.
    """
    dim = vectors.select(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_rows(
                batch["vector"].flatten().to_numpy().reshape(-1, dim)
            )
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            [np.arange(moments.size), moments.ravel()], ["cell", "moment"]
        )

    cells = (
        vectors.select("vector")
        .filter(F.size("vector") == dim)
        .mapInArrow(compute_second_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros((dim, dim))
    moments.flat[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _make_rotation(axes: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Return a function that normalizes vectors and rotates them onto ``axes``.

    Vectors of a different dimension are only normalized, which weakens pruning but stays correct.
    """

    def rotate(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().copy()
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            mask = np.repeat(dims == dim, dims)
            unit_vectors = _normalize_rows(values[mask].reshape(-1, dim))
            values[mask] = (
                unit_vectors @ axes if dim == len(axes) else unit_vectors
            ).ravel()
        return pa.ListArray.from_arrays(np.cumsum([0, *dims], dtype=np.int32), values)

    return rotate


def _find_similar_pairs(tile: ComparisonTile, threshold: float) -> Pairs:
    vectors = tile.rows["vector"].flatten().to_numpy().reshape(len(tile.rows), -1)
    left, right, is_candidate = tile.first, tile.second, tile.wanted
    dot_products = np.zeros(is_candidate.shape)
    for start in range(0, vectors.shape[1], _AXES_PER_STEP):
        end = start + _AXES_PER_STEP
        dot_products += vectors[left, start:end] @ vectors[right, start:end].T
        suffix_norms = (
            np.linalg.norm(vectors[side, end:], axis=1) for side in (left, right)
        )
        upper_bounds = np.outer(*suffix_norms)
        upper_bounds += dot_products
        is_candidate = is_candidate & (upper_bounds >= threshold)
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        left, right, remaining = left[rows], right[columns], np.ix_(rows, columns)
        dot_products = dot_products[remaining]
        is_candidate = is_candidate[remaining]
        if not is_candidate.size:
            break
    rows, columns = np.nonzero(is_candidate)
    return left[rows], right[columns]
