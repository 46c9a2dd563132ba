"""Read and write CSV in a format compatible with spreadsheets and dashboard tools.

Files are UTF-8 with a header, doubled quotes, untrimmed whitespace, empty fields for nulls and UTC
timestamps with second precision. An export is a directory of part files named in row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX",
}


def write_csv(rows: DataFrame, folder: str, order: Sequence[str] = ()) -> None:
    """Write a new CSV export, optionally sorted by ``order`` with nulls last.

    Sorting samples ``rows``, so materialize them first to avoid recomputation.
    """
    if order:
        rows = rows.orderBy(*map(F.asc_nulls_last, order))
    rows.write.options(**_CSV_OPTIONS, emptyValue="").csv(folder)


def write_csv_lines(records: DataFrame, header: Sequence[str], folder: str) -> None:
    """Write the preformatted ``line`` column verbatim, with a header in every part file."""
    header_line = F.lit(",".join(header))
    if records.isEmpty():
        records = records.sparkSession.range(1, numPartitions=1).withColumn(
            "line", F.lit(None)
        )
    # The ID's lower 33 bits are the row index within a partition; each partition becomes one file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    records.select(
        F.concat_ws("\n", F.when(is_first_row, header_line), "line")
    ).write.text(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an export with an explicit schema, failing on a header mismatch or malformed value."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(folder)
    )
