import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from focuslake.llm.links import connected_components, min_reachable_nodes
from focuslake.llm.steps import create_local_dataframe
from tests.llm.corpus import brute_force_components
from tests.support import values


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))))
def test_min_reachable_nodes_match_brute_force(edges):
    expected = brute_force_components(
        range(12), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    roots = min_reachable_nodes(12, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == [expected[node]["component_id"] for node in range(12)]


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *pairwise(range(-5, 15)),
        *pairwise(shuffled),
        *((299, n) for n in range(200, 299)),
    ]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    components = (range(-5, 15), range(100, 130), range(200, 300))
    expected = [(node, component[0]) for component in components for node in component]
    assert values(connected_components(edges_df), "node", "component") == expected
