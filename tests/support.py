"""Helpers for reading and comparing test results."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from focuslake.queries import definitions
from focuslake.sources.tables import SCHEMAS, table_path


def to_records(rows) -> list[dict]:
    """Convert a DataFrame, Arrow table or dicts to a list of dicts. Spark timestamps are in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if hasattr(rows, "to_pylist") else list(rows)


def values(rows, *columns) -> list:
    """Return the given columns as sorted tuples, or as sorted values for a single column."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in to_records(rows)),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_single_row(rows) -> dict:
    (row,) = to_records(rows)
    return row


def evaluate(spark: SparkSession, expression: Column, schema: str, rows: list) -> list:
    """Evaluate the expression for each row. Rows may be tuples or single values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in tuples], arrow_schema
    )
    return (
        spark.createDataFrame(table).select(expression).toArrow().column(0).to_pylist()
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (key, _normalize_value(item)) for key, item in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return round(value, 9)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, to_records(rows))) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (len(extra), extra[:2]) == (len(missing), missing[:2]) == (0, [])


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql_definition(name: str, data_dir: str, **overrides):
    """Run a SQL definition in DuckDB. Arrow tables can override inputs or upstream results."""
    with duckdb.connect() as conn:
        conn.execute("set timezone = 'UTC'")
        for table_name in SCHEMAS.keys() - overrides.keys():
            conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        for table_name, rows in overrides.items():
            conn.register(table_name, rows)
        return conn.sql(definitions.build_statement(name, overrides)).to_arrow_table()


def get_current_version_dir(folder: Path) -> Path:
    """Resolve the latest published version directory as a reader without this library would."""
    return folder / max(pointer.name for pointer in folder.glob("_published/[0-9]*"))


def read_part_files(folder: Path) -> str:
    """Concatenate the contents of a folder's part files in filename order."""
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


def read_json_lines(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_part_files(folder).split("\n") if line]


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def stop(*_, **__):
    raise Stopped


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and count the rows written by all shuffles in its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_rows = metric.get().value() if metric.isDefined() else 0
        return node_rows + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def count_written_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under the folder, including superseded files."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))
