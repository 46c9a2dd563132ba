import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from focuslake.llm import mixing
from focuslake.llm.steps import create_local_dataframe
from tests.support import get_executed_plan, to_records, values

SCHEMA = "doc_id long, source string, text string"


def build_mix_plan(docs_df, budgets=(1.5,), weights_df=None):
    sizes_df = mixing.measure_documents(docs_df)
    weights_df = weights_df or mixing.cyclic_weights(sizes_df, (3, 1, 2))
    return sizes_df, mixing.plan_mix(sizes_df, weights_df, budgets, max_repeats=2)


def test_redistributes_excess_budget_from_capped_sources(spark):
    word_counts = {"B": 10, "a": 100, "é": 30, None: 60}
    docs_df = create_local_dataframe(
        spark, [(1, source, "w " * n) for source, n in word_counts.items()], SCHEMA
    )
    # Allocating 300 words at 3:1:2:3 caps B, then é, then the null source; a gets the remaining 100.
    targets = dict(values(build_mix_plan(docs_df)[1], "source", "target"))
    assert targets == pytest.approx({"B": 20, "a": 100, "é": 60, None: 120})


def test_thresholds_match_sort_based_sampling_and_samples_nest_across_budgets(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", None], [6, 2, 1, 1], k=3000)
    rows = [(n, source, "w " * rng.randint(1, 40)) for n, source in enumerate(sources)]
    sizes_df, plan_df = build_mix_plan(
        create_local_dataframe(spark, rows, SCHEMA), budgets=(0.2, 0.7, 1.5, 3)
    )
    groups = defaultdict(list)
    copies_by_doc = defaultdict(dict)
    for row in to_records(mixing.count_copies(sizes_df, plan_df)):
        groups[row["source"], row["budget"]].append(row)
        copies_by_doc[row["doc_id"]][row["budget"]] = row["copies"]

    for group in groups.values():
        ordered_sizes = [
            row["size"] for row in sorted(group, key=lambda row: row["draw"])
        ] * 2
        target = round(group[0]["target"] + 1e-9)
        nearest_total = min(
            accumulate(ordered_sizes, initial=0), key=lambda n: (abs(n - target), -n)
        )
        assert sum(row["copies"] * row["size"] for row in group) == nearest_total
    assert all(
        copies[0.2] <= copies[0.7] <= copies[1.5] <= copies[3] == 2
        for copies in copies_by_doc.values()
    )


def test_handles_edge_case_and_duplicate_rows_and_preserves_colliding_columns(spark):
    rows = [
        (1, "kept", "w\u00a0w\tw\n" * 200_000),
        *[(None, "kept", "twice")] * 2,
        (2, "kept", None),
        (3, "no words", " "),
        (4, "no weight", "a b"),
        (5, "zero weight", "a b"),
    ]
    colliding_columns = {
        name: F.lit(name) for name in ("size", "passes", "threshold", "budget", "plan")
    }
    docs_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(colliding_columns)
    weights = [("kept", 1.0), ("no words", 1.0), ("zero weight", 0.0)]
    sizes_df, plan_df = build_mix_plan(
        docs_df,
        [2],
        create_local_dataframe(spark, weights, "source string, weight double"),
    )
    assert values(sizes_df, "size") == [0, 0, 1, 1, 2, 2, 400_000]
    mixed_df = mixing.sample_mix(docs_df, plan_df, 2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(
        docs_df.filter("source = 'kept'").collect() * 2
    )
    assert "Python" not in get_executed_plan(mixed_df)


def test_empty_table(spark):
    docs_df = create_local_dataframe(spark, [], SCHEMA)
    assert mixing.sample_mix(docs_df, build_mix_plan(docs_df)[1], 1.5).collect() == []
