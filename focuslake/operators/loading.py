"""Split incoming JSONL files into numbered lines and report the effect of loading them.

Lines are read in *splits*: consecutive lines of one file, either a whole small upload or part of
a large file. ``piece_start`` orders a file's splits, and ``position`` increments by one per line
within a split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.functions.columns import first_matching_label, min_if, sum_if
from focuslake.functions.json_text import is_valid_json
from focuslake.operators.ordered import scan, sum_before
from focuslake.operators.relational import skew_join, union_all
from focuslake.sources.scratch import materialize

_FILE_SPLIT_KEY = ("arrived_on", "source_file", "piece_start")


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Explode each upload's content into one row per line, ignoring the final newline."""
    text = F.regexp_replace("content", r"\n\z", "")
    return uploads.filter("content != ''").select(
        "arrived_on",
        "user_id",
        "file_id",
        F.expr(
            "concat('arrived_on=', arrived_on, '/', file_id, '.jsonl') as source_file"
        ),
        F.lit(0).cast("bigint").alias("piece_start"),
        F.posexplode(F.split(text, "\n")).alias("position", "text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Trim the lines, flag invalid JSON, and assign line numbers across each day's files.

    Only per-split line counts are sorted, which avoids sending a whole day or file to one task.
    Blank lines are kept here with an empty ``body``, as they count towards ``line_no``.
    """
    trimmed = lines.withColumn("body", F.btrim("text", F.lit(" \t\r"))).drop("text")
    flagged = materialize(
        trimmed.withColumn("is_bad", (F.col("body") != "") & ~is_valid_json("body"))
    )
    split_counts = flagged.groupBy(*_FILE_SPLIT_KEY, "file_id").agg(
        F.count("*").alias("lines"), F.min("position").alias("first_position")
    )
    offsets = scan(
        materialize(split_counts),
        ["arrived_on"],
        ["file_id", "source_file", "piece_start"],
        {"lines_before": sum_before("lines")},
    ).selectExpr(*_FILE_SPLIT_KEY, "lines_before + 1 - first_position as offset")
    return skew_join(flagged, offsets, _FILE_SPLIT_KEY).selectExpr(
        "arrived_on",
        "position + offset as line_no",
        "user_id",
        "body",
        "source_file",
        "is_bad",
    )


def select_event_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return the non-blank lines to load into the raw table."""
    return numbered_lines.filter("body != ''").drop("is_bad")


def count_lines_by_day(numbered_lines: DataFrame) -> DataFrame:
    """Count lines per arrival day and locate the first invalid JSON line, if any."""
    file_stats = numbered_lines.groupBy("arrived_on", "source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("body") == "").alias("blank_lines"),
        F.count_if("is_bad").alias("bad_lines"),
        F.min("line_no").alias("first_line"),
        min_if(F.col("is_bad"), "line_no").alias("bad_line"),
    )
    return file_stats.groupBy("arrived_on").agg(
        *(F.sum(name).alias(name) for name in ("lines", "blank_lines", "bad_lines")),
        F.min("bad_line").alias("first_bad_line"),
        F.min_by("source_file", "bad_line").alias("bad_file"),
        F.min_by(F.expr("bad_line - first_line + 1"), "bad_line").alias(
            "bad_line_in_file"
        ),
    )


def build_load_report(uploads: DataFrame, raw: DataFrame) -> DataFrame:
    """Build a dry-run report of what a load would add, remove or reject for each pending day."""
    file_counts = materialize(
        uploads.groupBy("arrived_on").agg(F.count("*").alias("files"))
    )
    # Only one row per day is collected. Literal dates enable partition pruning on the raw table.
    pending_dates = [row.arrived_on for row in file_counts.collect()]
    numbered_lines = materialize(number_lines(split_uploads(uploads)))

    diff_keys = ("arrived_on", "user_id", "body")
    existing = raw.filter(F.col("arrived_on").isin(pending_dates)).selectExpr(
        *diff_keys, "1 as old"
    )
    incoming = select_event_lines(numbered_lines).selectExpr(*diff_keys, "1 as new")
    changes = (
        union_all([existing, incoming])
        .groupBy(*diff_keys)
        .agg(F.count("old").alias("old"), F.count("new").alias("new"))
        .groupBy("arrived_on")
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_delivered"),
            sum_if(F.col("new") == 0, "old").alias("rows_lost"),
            sum_if(F.col("old") == 0, "new").alias("rows_gained"),
        )
    )

    report = file_counts.join(count_lines_by_day(numbered_lines), "arrived_on", "left")
    report = report.join(changes, "arrived_on", "left")
    report = report.fillna(
        0, ["lines", "blank_lines", "bad_lines", *changes.columns[1:]]
    )
    is_rejected = F.col("bad_lines") > 0
    status = first_matching_label(
        {"refused": is_rejected, "added": F.col("rows_before") == 0}
    )
    return report.withColumn("status", status.otherwise("replaced")).selectExpr(
        "arrived_on",
        "status",
        "files",
        "lines",
        "blank_lines",
        "bad_lines",
        "first_bad_line",
        "rows_before",
        "if(status = 'refused', rows_before, rows_delivered) as rows_after",
        "if(status = 'refused', 0, rows_lost) as rows_lost",
        "if(status = 'refused', 0, rows_gained) as rows_gained",
    )
