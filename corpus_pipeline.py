"""Pipeline that turns crawled documents into training shards.

Each stage takes a SparkSession, the previous stage's output and the data directory. Stages select
only the five ``documents`` columns, so extra columns are dropped and cannot cause name collisions.
Empty input produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.llm import mixing
from focuslake.llm.decontamination import find_contamination
from focuslake.llm.jaccard import find_similar_documents
from focuslake.llm.language import train_language_identifier
from focuslake.llm.queries import MIX_BUDGET, MIX_MAX_REPEATS, MIX_WEIGHTS, SHARDS
from focuslake.llm.sharding import ShardSet
from focuslake.llm.steps import attach, deduplicate_by_id, checkpoint_step
from focuslake.llm.transfers import equal_capacities
from focuslake.session import create_session
from focuslake.sources.files import unique_name
from focuslake.sources.scratch import create_scratch_dir
from focuslake.sources.tables import ensure_min_parallelism, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Low enough to keep a text that is half in one known language and half in another.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the labelled languages.

    Null texts and texts without letters are dropped. If no document has a ``lang``, the result is
    empty. Other rows pass through unchanged, including duplicates and rows with other null columns.
    """
    docs = docs.select(COLUMNS)
    prediction = train_language_identifier(docs).identify(F.col("text"))
    return ensure_min_parallelism(docs).filter(
        prediction["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster.

    Null and blank texts are never treated as duplicates. Rows are first deduplicated by id, keeping
    the row that sorts last and dropping null ids.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS))
    duplicates = find_similar_documents(docs, count_links=False).filter(
        "doc_id != component_id"
    )
    return attach(docs, duplicates, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    Null and blank texts count as uncontaminated. Rows are first deduplicated by id, keeping the row
    that sorts last and dropping null ids.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS))
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    contaminated_ids = (
        find_contamination(docs, benchmark).filter("contaminated").select("doc_id")
    )
    return attach(docs, contaminated_ids, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so that each source gets its share of the word budget.

    A null source forms its own group. Duplicates and rows with a null id or text are also sampled.
    """
    docs = docs.select(COLUMNS)
    sizes = mixing.measure_documents(docs)
    weights = mixing.cyclic_weights(sizes, MIX_WEIGHTS)
    plan = mixing.plan_mix(sizes, weights, [MIX_BUDGET], MIX_MAX_REPEATS)
    return mixing.sample_mix(docs, plan, MIX_BUDGET)


def balance_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows as partitioned, then reshard them, adding ``size``, ``shard`` and ``slot``.

    Every row gets a unique slot regardless of its content, including duplicates. Without an
    ``output`` directory, the shards exist only for the lifetime of the Spark application.
    """
    output_dir = output or create_scratch_dir(spark, "corpus")
    staging_path = f"{output_dir}/{unique_name()}"
    docs.select(COLUMNS).write.parquet(staging_path, compression="zstd")
    shards = ShardSet.from_files(spark, staging_path)
    balanced = shards.reshard(
        equal_capacities(sum(shards.sizes().values()), SHARDS), output_dir
    )
    return balanced.rows().select("doc.*", "size", "shard", "slot")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing between stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return (
        final_stage(spark, docs, sf_dir, output)
        if output
        else final_stage(spark, docs, sf_dir)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From crawled documents to training shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    arguments = parser.parse_args()
    rows = run(create_session(), arguments.data, arguments.output)
    rows.groupBy("shard").agg(F.count("*"), F.sum("size")).orderBy("shard").show(SHARDS)
