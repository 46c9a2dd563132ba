"""Publish the answer key as files, so that other warehouses can also be validated against it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslake.operators import answer_key, strict
from focuslake.plans.parallel import run_concurrently
from focuslake.sources.csv_files import read_csv, write_csv
from focuslake.sources.files import published, publishing
from focuslake.sources.scratch import materialize, store

# Schema of each answer key CSV file.
KEY_SCHEMAS = {
    "summary": "user_id bigint, metric string, value double",
    "daily_focus": (
        "user_id bigint, local_date date, quadrant string, focused_secs bigint, sessions bigint"
    ),
    "expected_quarantine": "event_id string, how string",
}


def publish_key_file(df: DataFrame, output: str, name: str) -> DataFrame:
    """Replace one answer key CSV file and return a DataFrame that reads it back."""
    with publishing(df.sparkSession, output, f"answer_key/{name}") as folder:
        write_csv(df, folder.path)
    return read_key_file(df.sparkSession, output, name)


def read_key_file(spark: SparkSession, output: str, name: str) -> DataFrame:
    return read_csv(
        spark, published(spark, output, f"answer_key/{name}").path, KEY_SCHEMAS[name]
    )


def publish_answer_key(
    raw: DataFrame, output: str, last_day: date | None = None
) -> DataFrame:
    """Write the answer key for rows that arrived on or before ``last_day``; return its summary.

    Writes ``summary`` and ``daily_focus`` as CSV under ``<output>/answer_key``, plus ``users`` as
    JSON Lines, which also includes shares, rates, event counts and the number of unstageable rows.
    """
    if last_day is not None:
        raw = raw.filter(F.col("arrived_on") <= last_day)
    schema_checked = store(strict.without_stageable_bodies(strict.check_schema(raw)))
    events = materialize(strict.stage_strict(schema_checked))
    metrics = materialize(answer_key.headline_metrics(events))

    def publish_users() -> None:
        users = answer_key.build_answer_key(
            metrics, events, strict.filter_unstageable(schema_checked)
        )
        with publishing(raw.sparkSession, output, "answer_key/users") as folder:
            users.write.json(folder.path, ignoreNullFields=False)

    summary, *_ = run_concurrently(
        raw.sparkSession,
        lambda: publish_key_file(
            answer_key.unpivot_metrics(metrics), output, "summary"
        ),
        lambda: publish_key_file(
            answer_key.expected_daily_focus(events), output, "daily_focus"
        ),
        publish_users,
    )
    return summary
