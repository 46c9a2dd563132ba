"""Read and write bucketed Parquet tables, which need no shuffle when joined on the bucket column.

Spark gets bucketing metadata from the catalog, so directories are registered there only while
writing or planning a read. They are external tables, so dropping them leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"focuslake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")


def write_bucketed_table(
    df: DataFrame, uri: str, bucket_col: str, num_buckets: int
) -> None:
    with _temporary_table(df.sparkSession) as table_name:
        writer = df.repartition(num_buckets, bucket_col).write.bucketBy(
            num_buckets, bucket_col
        )
        writer.saveAsTable(table_name, "parquet", path=uri)


def read_bucketed_table(
    spark: SparkSession,
    uri: str,
    subdirs: Sequence[str],
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read subdirectories of ``uri`` as one table. All must have the same bucket spec."""
    path_glob = f"{uri}/{{{','.join(subdirs)}}}".replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({schema.toDDL()}) using parquet "
            f"clustered by ({bucket_col}) into {num_buckets} buckets location '{path_glob}'"
        )
        return spark.table(table_name).selectExpr(*schema.names)
