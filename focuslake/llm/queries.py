"""Queries that apply each corpus operator to a full table, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.llm import mixing, urls
from focuslake.llm.decontamination import find_contamination
from focuslake.llm.embeddings import find_similar_embeddings
from focuslake.llm.jaccard import find_similar_documents
from focuslake.llm.language import train_language_identifier
from focuslake.llm.passages import PassageRules, deduplicate_passages
from focuslake.llm.personal_data import find_personal_data
from focuslake.llm.quality import train_quality_classifier
from focuslake.llm.sharding import ShardSet
from focuslake.llm.transfers import equal_capacities
from focuslake.sources.scratch import create_scratch_dir
from focuslake.sources.tables import ensure_min_parallelism, table_path

URL_RULES = {
    "net/": urls.BLOCK,
    "example.net/en/": urls.ALLOW,
    "example.com/de/": urls.BLOCK,
    "org/fr/": urls.ALLOW,
}
SHARDS = 24
# The mix budget is 1.5 times the corpus word count, with at most two copies of any document.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
COUNTED_KINDS = ("email", "ip", "card", "phone")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _is_holdout() -> Column:
    """Flag a deterministic third of the documents as held out from training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its words.

    The segmenter learns its vocabulary from page text and hyphenated words in URLs. Hosts that
    contain a blocked word are labelled as blocked and all others as allowed, so the classifier
    learns which words co-occur with blocked ones.
    """
    pages_df = _read(spark, data_dir, "pages")
    hyphenated_words = F.regexp_extract_all(
        "url", F.lit(r"(?<=-)\p{L}+|(?<!\p{L})\p{L}++(?=-)"), 0
    )
    text = F.concat_ws(" ", F.regexp_replace("html", "<[^<>]*>", " "), hyphenated_words)
    segmenter = urls.Segmenter.train(
        pages_df.select(text.alias("text")), urls.BLOCKED_WORDS
    )
    segmented_df = urls.with_url_words(pages_df.select("page_id", "url"), segmenter)
    has_blocked_word = F.arrays_overlap("host_words", F.lit(urls.BLOCKED_WORDS))
    classified_df = urls.UrlClassifier.train(segmented_df, has_blocked_word).judge(
        segmented_df, URL_RULES
    )
    return classified_df.select(
        "row.page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
        "host_words",
        "path_words",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs_df = _read(spark, data_dir, "documents")
    identifier = train_language_identifier(docs_df.filter(~_is_holdout()))
    prediction = identifier.identify(F.col("text"))
    return ensure_min_parallelism(docs_df.select("doc_id", "text")).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into shards of equal byte size and return each document's assignment."""
    input_shards = ShardSet.from_files(spark, table_path(data_dir, "documents"))
    capacities = equal_capacities(sum(input_shards.sizes().values()), SHARDS)
    output_shards = input_shards.reshard(
        capacities, create_scratch_dir(spark, "shards")
    )
    return output_shards.rows().select(
        "doc.doc_id",
        "size",
        F.crc32(F.col("doc.text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity of 0.98."""
    return find_similar_embeddings(_read(spark, data_dir, "embeddings"), threshold=0.98)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on labelled documents."""
    docs_df = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = _read(spark, data_dir, "labels").filter(~_is_holdout())
    classifier = train_quality_classifier(docs_df, labels_df)
    score = classifier.score(F.col("text"))
    return ensure_min_parallelism(docs_df).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    sizes_df = mixing.measure_documents(_read(spark, data_dir, "documents"))
    weights = mixing.cyclic_weights(sizes_df, MIX_WEIGHTS)
    plan = mixing.plan_mix(sizes_df, weights, [MIX_BUDGET], MIX_MAX_REPEATS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.count_copies(sizes_df, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for ``COUNTED_KINDS``."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs_df = _read(spark, data_dir, "documents")
    return docs_df.select(
        "doc_id", find_personal_data(F.col("text")).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.75 on five-word shingles."""
    return find_similar_documents(
        _read(spark, data_dir, "documents"), width=5, percent=75
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that also appear in an earlier document."""
    return deduplicate_passages(
        _read(spark, data_dir, "documents"), PassageRules(min_words=50)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs_df, benchmark_df = (
        _read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df, threshold=0.5)
