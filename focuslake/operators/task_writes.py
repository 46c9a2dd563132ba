"""Constraint checks, ownership checks and merge logic for writes to the cloud task table.

Writes take effect in order of ``received_at``, then ``write_id``, but need no sequential
processing: a task's owner is determined by its first valid upsert and its contents by the last,
and both are plain aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.contract import QUADRANTS
from focuslake.functions.columns import first_matching_label, is_true
from focuslake.functions.text import is_one_of
from focuslake.operators.relational import (
    deduplicate_against_history,
    skew_join,
    union_all,
)

# The columns that an upsert sets.
WRITTEN_COLUMNS = (
    "title",
    "quadrant",
    "status",
    "task_date",
    "subtasks",
    "list_pos",
    "created_at",
    "completed_at",
)
OUTCOME_COLUMNS = ("write_id", "id", "user_id", "outcome", "broken_column")
MAX_TITLE_LENGTH = 1000


def is_applied() -> Column:
    """Check whether a validated write takes effect."""
    return F.col("outcome").isin("inserted", "updated", "deleted")


def broken_column() -> Column:
    """Return the name of the first column that violates a table constraint, or null."""
    required = ("task_date", "subtasks", "list_pos", "created_at")
    return first_matching_label(
        {
            "title": ~is_true(F.length("title").between(1, MAX_TITLE_LENGTH)),
            "quadrant": ~is_one_of("quadrant", QUADRANTS),
            "status": ~is_one_of("status", ("open", "done")),
            **{name: F.isnull(name) for name in required},
            "completed_at": F.expr("status = 'open' and completed_at is not null"),
        }
    )


def filter_visible_tasks(cloud: DataFrame, callers: DataFrame) -> DataFrame:
    """Return the tasks each caller may read: their own, excluding soft-deleted rows."""
    return skew_join(cloud.filter("deleted_at is null"), callers, ["user_id"])


def deduplicate_writes(
    writes: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Keep one row per new ``write_id``; clients retry a request until it is acknowledged."""
    return deduplicate_against_history(writes, history, "write_id", ["received_at"])


def validate_writes(cloud: DataFrame, writes: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``broken_column`` to deduplicated writes."""
    is_upsert = F.col("op") == "upsert"
    rejection_conditions = {
        "signed_out": F.isnull("user_id"),
        "bad_request": F.isnull("id") | ~is_one_of("op", ("upsert", "delete")),
        "invalid_row": is_upsert & F.isnotnull("broken_column"),
    }
    checked = writes.withColumn("broken_column", broken_column()).withColumn(
        "refusal", first_matching_label(rejection_conditions)
    )

    # Existing tasks have null sort key fields, so they sort before every write.
    ownership_columns = ("id", "user_id", "received_at", "write_id")
    written_ids = writes.select("id").distinct()
    existing = skew_join(
        cloud.select("id", "user_id"), written_ids, ["id"], "left_semi"
    )
    valid_upserts = checked.filter(is_upsert & F.isnull("refusal")).select(
        *ownership_columns
    )
    sort_key = F.struct("received_at", "write_id")
    owners = (
        union_all([existing, valid_upserts])
        .groupBy("id")
        .agg(F.min(F.struct(sort_key.alias("since"), "user_id")).alias("owner"))
    )

    task_exists = is_true(F.col("owner.since") < sort_key)
    outcome_conditions = {
        "not_owner": task_exists & F.expr("owner.user_id != user_id"),
        "not_found": ~is_upsert & ~task_exists,
        "deleted": ~is_upsert,
        "updated": task_exists,
    }
    return skew_join(checked, owners, ["id"], "left").select(
        *writes.columns,
        F.coalesce(
            "refusal", first_matching_label(outcome_conditions), F.lit("inserted")
        ).alias("outcome"),
        F.expr("if(refusal = 'invalid_row', broken_column, null) as broken_column"),
    )


def merge_writes(cloud: DataFrame, validated_writes: DataFrame) -> DataFrame:
    """Merge validated writes into the table. Deletes are soft, and an upsert restores the row.

    ``validated_writes`` is read twice. The table is read once, and is not shuffled when the
    changes are small enough for Spark to broadcast.
    """
    sort_key = F.struct("received_at", "write_id")
    is_upsert = F.col("op") == "upsert"
    changes = (
        validated_writes.filter(is_applied())
        .groupBy("id")
        .agg(
            F.max(F.expr("if(outcome = 'inserted', user_id, null)")).alias(
                "inserted_by"
            ),
            F.max_by(F.struct(*WRITTEN_COLUMNS), F.when(is_upsert, sort_key)).alias(
                "written"
            ),
            F.max(F.struct("received_at", "write_id", "op")).alias("last"),
        )
        .withColumn(
            "stamps",
            F.struct(
                F.col("last.received_at").alias("updated_at"),
                F.expr("if(last.op = 'delete', last.received_at, null) as deleted_at"),
            ),
        )
    )
    existing = cloud.join(changes, "id", "left").select(
        "id",
        "user_id",
        F.coalesce("written", F.struct(*WRITTEN_COLUMNS)).alias("written"),
        F.coalesce("stamps", F.struct("updated_at", "deleted_at")).alias("stamps"),
    )
    inserted = changes.filter("inserted_by is not null").selectExpr(
        "id", "inserted_by as user_id", "written", "stamps"
    )
    return existing.unionByName(inserted).select(
        "id", "user_id", "written.*", "stamps.*"
    )
