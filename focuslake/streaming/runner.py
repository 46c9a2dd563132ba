"""Stream files into a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from focuslake.functions.columns import sum_columns
from focuslake.sources.files import Location
from focuslake.sources.tables import SCHEMAS
from focuslake.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A job that streams one input table's Parquet files and updates the warehouse per batch."""

    name: str
    source_table: str
    update: Callable[[Transaction, DataFrame], None]
    transform: Callable[[DataFrame], DataFrame] = lambda stream: stream
    output_mode: str = "append"


def start(
    job: StreamJob,
    warehouse: Warehouse,
    source_dir: str,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Process the files that appear under ``source_dir``, resuming from the last checkpoint.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops after
    processing the available files. Each batch id is committed atomically with the batch's changes,
    so writes are idempotent when Spark replays a batch after a crash.
    """
    last_batch_key = f"last batch of {job.name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tables:
            if batch_id > tables.marks.get(last_batch_key, -1):
                job.update(tables, batch)
                tables.marks[last_batch_key] = batch_id
            else:
                # Stateful operators only save their state when the batch is computed.
                batch.write.format("noop").mode("append").save()

    reader = warehouse.spark.readStream.schema(SCHEMAS[job.source_table])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        job.transform(reader.parquet(source_dir, recursiveFileLookup=True))
        .writeStream.outputMode(job.output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{job.name}")
        .trigger(**trigger)
        .start()
    )


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    history: DataFrame,
    order_by: Column,
    num_batches: int = 3,
) -> None:
    """Replay ``history`` through a job in roughly equal batches, split on numeric ``order_by``.

    Rows with the same ``order_by`` value go in the same batch. The query is restarted for every
    batch, as it would be under a scheduler.
    """
    probabilities = [(index + 1) / num_batches for index in range(num_batches)]
    upper_bounds = history.select(order_by.alias("clock")).approxQuantile(
        "clock", probabilities, 0.01
    )
    batch_index = sum_columns(
        [F.lit(0), *((order_by > bound).cast("int") for bound in upper_bounds[:-1])]
    )

    replay_dir = Location(warehouse.spark, f"{warehouse.root}/replays/{job.name}")
    staging_dir = replay_dir / "waiting"
    source_dir = replay_dir / "arrived"
    batched_history = history.withColumn("batch", F.format_string("%06d", batch_index))
    batched_history.write.parquet(staging_dir.path, partitionBy="batch")
    # An empty history still gets one batch, so that the job creates its tables.
    if not staging_dir.names():
        history.write.parquet(f"{staging_dir}/empty")
    for name in staging_dir.names():
        (staging_dir / name).move_to(source_dir / name)
        start(job, warehouse, source_dir.path).awaitTermination()
