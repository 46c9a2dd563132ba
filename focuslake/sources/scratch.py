"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from focuslake.sources.files import PARQUET_CODEC, Location


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_root = Location(spark, f"file:{tempfile.gettempdir()}")
        shared_dir = temp_root.make_temporary_folder("focuslake").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    return Location(spark, get_shared_dir(spark)).make_temporary_folder(prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in plans that read it several times.

    Column pruning does not cross a checkpoint, so select the required columns first.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for wide or large results that are read several times.

    This enables column pruning, predicate pushdown and accurate size statistics for join planning.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(f"{scratch_dir}/rows", compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
