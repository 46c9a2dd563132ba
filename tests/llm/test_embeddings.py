import numpy as np
import pytest
from pyspark.sql import functions as F

from focuslake.llm.embeddings import principal_axes, find_similar_embeddings
from focuslake.llm.steps import create_local_dataframe
from tests.llm.corpus import index_by_id, brute_force_components
from tests.support import values

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("block_rows", [2048, 9])
def test_clusters_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 40)) * np.linspace(3, 0.3, 40)
    vectors = centroids[rng.integers(0, 6, 300)] + rng.normal(size=(300, 40)) * 0.29
    vectors[250:] = vectors[0]
    labels = (rng.random(300) < 0.2).astype(int).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    expected = brute_force_components(
        range(300), lambda a, b: labels[a] == labels[b] and is_similar[a, b]
    )
    assert 12 < len({row["component_id"] for row in expected.values()}) < 200

    embeddings_df = create_local_dataframe(
        spark, zip(range(300), vectors.tolist(), labels), SCHEMA
    )
    actual = index_by_id(
        find_similar_embeddings(embeddings_df, block_rows=block_rows), "vec_id"
    )
    assert actual == {
        vec_id: row | {"kept": vec_id == row["component_id"]}
        for vec_id, row in expected.items()
    }


def test_handles_invalid_vectors_threshold_ties_duplicate_ids_and_column_collisions(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        (1, [7.0, 1.0, 0.0], 1),
        (
            2,
            [7.0, 0.0, 1.0],
            1,
        ),  # Cosine similarity to vector 1 is 49/50, exactly the threshold
        (3, [7.0, 1.0, 0.0], 2),
        (4, [7.0, 1.0, 0.0], None),
        (5, [7.0, 1.0, 0.0], None),
        (6, [7e300, 1e300], 1),
        (7, [7e-300, 1e-300], 1),
        (7, [7e-300, 1e-300], 1),
        (None, [7.0, 1.0], 1),
    ]
    colliding_columns = {
        name: F.lit("x") for name in ("node", "vector", "kept", "block")
    }
    result_df = find_similar_embeddings(
        create_local_dataframe(spark, rows, SCHEMA).withColumns(colliding_columns)
    )
    assert values(result_df, "vec_id", "n_links", "component_id") == [
        *[(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 1, 6)],
        *((vec_id, 0, vec_id) for vec_id in range(100, 112)),
    ]


def test_principal_axes_are_sorted_by_descending_energy(spark):
    rows = (
        [([0.0, 1.0, 0.0],)] * 3
        + [([0.0, 0.0, 5.0],)] * 2
        + [([9.0, 0.0, 0.0],), ([1.0],)]
    )
    axes = principal_axes(create_local_dataframe(spark, rows, "vector array<double>"))
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_empty_table(spark):
    assert (
        find_similar_embeddings(create_local_dataframe(spark, [], SCHEMA)).collect()
        == []
    )
