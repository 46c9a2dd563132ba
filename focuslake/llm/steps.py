"""Spark utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from focuslake.sources.scratch import store

# Intermediate arrays are about 20x the size of the input text, so tasks process it in chunks.
MAX_CHUNK_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files.

    Losing an executor then recomputes at most the current step, and an operator only needs enough
    local disk for its largest step rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Drop null ids and keep the maximum row (by struct ordering) per id, the first column.

    The duplicate check reads only the ids, so a table without duplicates avoids a full-row shuffle.
    """
    key, *value_cols = rows.columns
    rows = rows.where(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("long"))
    if rows.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").isEmpty():
        return rows
    return checkpoint_step(
        rows.groupBy(key)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )


def attach(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows (text or large arrays) to a narrow table that grows with the corpus.

    A shuffle hash join avoids both broadcasting the narrow side and sorting the wide side, and
    keeps the query plan the same at any scale.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), key, how)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def _to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.record_batch(columns, schema=schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame with size statistics that Spark can use for join planning."""
    table = pa.table(_to_record_batch(rows, arrow_schema(ddl)))
    return spark.createDataFrame(table if len(table) else [], ddl)


def iter_chunks[T: (pa.Array, pa.RecordBatch)](data: T) -> Iterator[T]:
    """Yield consecutive slices of up to ``MAX_CHUNK_BYTES``. A larger row gets its own slice."""
    if len(data) > 1 and data.nbytes > MAX_CHUNK_BYTES:
        yield from iter_chunks(data.slice(0, len(data) // 2))
        yield from iter_chunks(data.slice(len(data) // 2))
    elif len(data):
        yield data


def map_chunks(rows: DataFrame, func: Callable[..., Sequence], ddl: str) -> DataFrame:
    """Map Arrow input columns to output columns with ``func``, one size-bounded chunk at a time."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield pa.record_batch(list(func(*chunk.columns)), schema=schema)

    return rows.mapInArrow(process_batches, ddl)


def map_rows(
    rows: DataFrame, func: Callable[..., Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values, passing array columns as NumPy arrays."""
    schema = arrow_schema(ddl)

    def process_chunk(*columns: pa.Array) -> list[pa.Array]:
        input_rows = zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        )
        return _to_record_batch(
            (out for row in input_rows for out in func(*row)), schema
        ).columns

    return map_chunks(rows, process_chunk, ddl)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], ddl: str
) -> Callable[[Column], Column]:
    """Wrap a function over Arrow string arrays as a UDF, treating nulls as empty strings."""
    return_type = to_arrow_type(DataType.fromDDL(ddl))

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), return_type)
            for chunk in iter_chunks(texts.fill_null(""))
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return F.arrow_udf(process_texts, ddl)


def stratified_sample(examples: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct examples, with an equal quota for each ``label``.

    Sampling is driven by the long column ``draw``, which must be a hash. Reruns therefore return
    the same rows in the same order regardless of partitioning.
    """
    class_sizes_df = checkpoint_step(
        examples.groupBy("label").agg(F.count("*").alias("class_size"))
    )
    quota = limit / max(class_sizes_df.count(), 1)
    uniform = F.pmod("draw", F.lit(1 << 52)) / (1 << 52)
    sampled_df = examples.join(class_sizes_df, "label").where(
        uniform * F.col("class_size") < quota
    )
    return (
        sampled_df.select(examples.columns)
        .distinct()
        .orderBy("draw", "label")
        .limit(limit)
    )
