"""Read and write uploaded backups: JSON files in ``documents`` and an ``uploads.parquet`` manifest.

The manifest identifies each file by its SHA-256, so files may have any name and share directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.sources.files import Location

_UPLOADS_SCHEMA = (
    "backup_id bigint, device_id bigint, uploaded_at timestamp, sha256 string"
)
# Spark parallelizes file listing with one task per top-level directory.
_NUM_SHARDS = 64


def write_backup_files(uploads: DataFrame, backup_dir: str) -> None:
    """Write one newline-terminated file per upload, along with the manifest."""
    files = uploads.select(F.pmod("backup_id", _NUM_SHARDS).alias("shard"), "content")
    files.write.option("maxRecordsPerFile", 1).partitionBy("shard").text(
        f"{backup_dir}/documents"
    )
    digest = F.sha2(F.concat("content", F.lit("\n")), 256).alias("sha256")
    manifest = uploads.select("backup_id", "device_id", "uploaded_at", digest)
    manifest.write.parquet(f"{backup_dir}/uploads.parquet")


def read_upload_manifest(spark: SparkSession, backup_dir: str) -> DataFrame:
    if not Location(spark, f"{backup_dir}/uploads.parquet").exists():
        raise FileNotFoundError(
            f"{backup_dir} has no uploads.parquet to say whose backups it holds"
        )
    return spark.read.schema(_UPLOADS_SCHEMA).parquet(f"{backup_dir}/uploads.parquet")


def read_backup_files(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Return the ``path``, ``sha256`` and ``content`` of each backup file.

    Each file is read as a single string and parsed against the declared schema in
    ``validate_backups``. Spark's multi-line JSON reader would accept trailing text after the
    document and could not report why a file is rejected.
    """
    files = spark.read.text(
        f"{backup_dir}/documents", wholetext=True, recursiveFileLookup=True
    )
    return files.selectExpr(
        "_metadata.file_path as path", "sha2(value, 256) as sha256", "value as content"
    )
