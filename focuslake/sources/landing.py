"""Read and write raw event files in the landing area, partitioned as ``arrived_on=YYYY-MM-DD``.

A partition may contain, at any depth:

* JSONL files of any size and name, optionally compressed. ``user_id=N`` and ``file_id=N`` in the
  path within the partition set a file's owner and upload order; otherwise files sort by path.
* Bundles of small uploads (``*.parquet`` with ``file_id``, ``user_id`` and ``content``), which
  avoid creating one small file per user and day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators.loading import split_uploads
from focuslake.sources.files import Location, replacing, unique_name

_PARTITION_PREFIX = "arrived_on="
# Owner of JSONL files with no user_id in their path, e.g. in a single-user warehouse.
DEFAULT_USER_ID = 0


def day_folder_name(day: date) -> str:
    return f"{_PARTITION_PREFIX}{day}"


def land_uploads(uploads: DataFrame, landing_dir: str) -> list[date]:
    """Write uploads to the landing area, fully replacing each affected date partition."""
    spark = uploads.sparkSession
    incoming_dir = Location(spark, landing_dir) / f"_drafts/{unique_name()}"
    uploads.hint("rebalance", "arrived_on").write.parquet(
        incoming_dir.path, partitionBy="arrived_on"
    )
    dates = list_delivery_dates(spark, incoming_dir.path)
    for partition_name in map(day_folder_name, dates):
        with replacing(spark, landing_dir, partition_name) as staging_path:
            (incoming_dir / partition_name).move_to(staging_path)
    return dates


def list_delivery_dates(spark: SparkSession, landing_dir: str) -> list[date]:
    """Return the dates of non-empty partitions in ascending order."""
    root = Location(spark, landing_dir)
    partition_names = (
        name for name in root.names() if name.startswith(_PARTITION_PREFIX)
    )
    return [
        date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
        for name in partition_names
        if (root / name).holds("[^_.]*")
    ]


def read_lines(
    spark: SparkSession, landing_dir: str, dates: Sequence[date]
) -> DataFrame:
    """Read raw lines for the given dates, with the split metadata that ``number_lines`` expects."""
    partition_dirs = [f"{landing_dir}/{day_folder_name(day)}" for day in dates]
    path = F.regexp_extract(
        F.col("_metadata.file_path"), f".*/({_PARTITION_PREFIX}.*)", 1
    )
    arrived_on = (
        F.substring(path, len(_PARTITION_PREFIX) + 1, 10)
        .cast("date")
        .alias("arrived_on")
    )

    def extract_path_id(key: str) -> Column:
        return F.regexp_extract(path, f"{key}=(-?[0-9]+)", 1).try_cast("bigint")

    raw_lines = spark.read.text(partition_dirs, lineSep="\n", recursiveFileLookup=True)
    jsonl_lines = raw_lines.filter(
        ~F.col("_metadata.file_name").endswith(".parquet")
    ).select(
        arrived_on,
        F.coalesce(extract_path_id("user_id"), F.lit(DEFAULT_USER_ID)).alias("user_id"),
        extract_path_id("file_id").alias("file_id"),
        path.alias("source_file"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        # A task reads each split sequentially, so this increments by one per line within a split.
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
    )
    bundles = spark.read.schema(
        "file_id bigint, user_id bigint, content string"
    ).parquet(*partition_dirs, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return jsonl_lines.unionByName(split_uploads(bundles.select("*", arrived_on)))
