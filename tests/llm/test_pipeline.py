import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from focuslake.llm.sharding import ShardSet
from focuslake.llm.steps import create_local_dataframe
from tests.llm.corpus import replace_words, generate_words
from tests.support import to_records, values

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_words("item", 20)


def row(doc_id, words, lang="aa", source="web"):
    text = " ".join(words) if isinstance(words, list) else words
    return doc_id, text, lang, source, text and len(text) or None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        *(
            row(n, generate_words(n, 100, lang), lang)
            for n, lang in enumerate(["aa", "bb"] * 24)
        ),
        row(100, generate_words(0, 100)),
        row(101, replace_words(generate_words(2, 100), 50)),
        row(102, generate_words(102, 40) + BENCHMARK_ITEM[10:] + BENCHMARK_ITEM[:10]),
        row(103, "12 34 !!"),
        row(104, None, None, None),
    ]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = create_local_dataframe(
        spark, [(0, " ".join(BENCHMARK_ITEM))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_pipeline_mixes_and_shards_only_clean_documents(spark, folder, tmp_path):
    actual = to_records(corpus_pipeline.run(spark, folder, str(tmp_path)))
    assert sum(file.rows for file in ShardSet.load(spark, str(tmp_path)).files) == len(
        actual
    )
    assert {row["doc_id"] for row in actual} == set(range(48))
    assert len({(row["shard"], row["slot"]) for row in actual}) == len(actual) == 72
    assert {row["shard"] for row in actual} == set(range(24))


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4, 5, None]),
        ("near_duplicates", [1, 2, 3, 5]),
        ("decontamination", [1, 2, 3, 4]),
        ("mixing", [3, 3, 3, 3, 4, 4, 5, None, None]),
        ("sharding", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_table(
    spark, folder, name, kept
):
    rows = [
        row(1, None, None, "void"),
        row(2, "", source="void"),
        *[row(3, generate_words(3, 30))] * 2,
        row(4, generate_words(3, 30)),
        row(5, generate_words(5, 50_000, "bb") + BENCHMARK_ITEM, None, None),
        row(None, generate_words(6, 30)),
    ]
    colliding_columns = {
        column: F.lit("x")
        for column in ("score", "node", "size", "shard", "contaminated")
    }
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        create_local_dataframe(spark, rows, SCHEMA).withColumns(colliding_columns),
        folder,
    )
    assert result_df.columns[:5] == corpus_pipeline.COLUMNS
    assert values(result_df, "doc_id") == kept
    assert (
        stage(spark, create_local_dataframe(spark, [], SCHEMA), folder).collect() == []
    )
