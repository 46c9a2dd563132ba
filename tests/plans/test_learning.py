import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from focuslake.operators import features, segments, sessions, staging
from focuslake.operators.relational import constant_rows
from focuslake.operators.validation import validate
from focuslake.plans import learning
from focuslake.queries import inputs
from focuslake.sources.files import published
from focuslake.sources.scratch import materialize
from tests.builders import at, make_raw_rows, event, table
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    get_single_row,
    values,
)

MIDWAY = datetime(2025, 11, 2, 5, 30, tzinfo=UTC)


@pytest.fixture(scope="module")
def events(spark, messy_dir):
    return materialize(inputs.staged(spark, messy_dir))


@pytest.mark.parametrize(
    "build", [features.downgrade_examples, features.abandonment_examples]
)
def test_future_events_do_not_leak_into_features(events, build):
    up_to_cutoff = F.col("occurred_at") <= MIDWAY
    with_future = build(events).filter(up_to_cutoff)
    past_only = build(events.filter(up_to_cutoff))
    assert_same_rows(
        with_future.drop("label", "settled_at"), past_only.drop("label", "settled_at")
    )


def test_session_features_exclude_own_end_event_even_if_backdated(spark):
    def compute_features(log):
        staged = staging.stage(validate(table(spark, "raw_events", make_raw_rows(log))))
        return get_single_row(
            features.abandonment_examples(materialize(staged)).select("traits", "habit")
        )

    start = event("pomodoro_started", at(9))
    assert compute_features(
        [event("pomodoro_abandoned", at(8)), start]
    ) == compute_features([start])


def test_probability_defaults_to_half_without_training_examples(events, output):
    examples = features.downgrade_examples(events)
    early_cutoff = datetime(2020, 1, 1, tzinfo=UTC)
    scored = learning.train_and_evaluate(examples, str(output), "m", early_cutoff)
    assert set(values(scored, "probability")) == {0.5}


def test_training_is_deterministic_and_reports_metrics(events, output):
    examples = materialize(features.abandonment_examples(events))
    first, second = (
        learning.train_and_evaluate(examples, str(output), "m", MIDWAY)
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert len(set(values(first, "probability"))) > 1
    metrics = json.loads(
        (get_current_version_dir(output / "m") / "quality.json").read_text()
    )
    assert metrics["examples"] == first.count()
    model = learning.Model.load(published(first.sparkSession, str(output), "m"))
    assert_same_rows(
        model.score(first.drop("label", "probability")), first.drop("label")
    )


def test_auc_gives_half_credit_for_ties(spark):
    pairs = [(0.2, False), (0.5, False), (0.5, True), (0.9, True)]
    rows = [
        {"probability": probability, "label": label} for probability, label in pairs
    ]
    scored = constant_rows(spark, rows, "probability double, label boolean")
    assert get_single_row(learning.evaluate_predictions(scored, 0.5)) == {
        "examples": 4,
        "area_under_roc": 0.875,
        "mean_squared_error": pytest.approx(0.1375),
        "baseline_mean_squared_error": 0.25,
    }


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_segment_count_is_limited_by_distinct_points(spark, distinct):
    share_indices = ([0] * 200 + list(range(distinct))) if distinct else []
    rows = [
        {
            "user_id": user_id,
            **dict.fromkeys(segments.SHARE_COLUMNS, 0),
            segments.SHARE_COLUMNS[index]: 1,
        }
        for user_id, index in enumerate(share_indices)
    ]
    schema = ", ".join(
        ["user_id bigint", *(f"{column} double" for column in segments.SHARE_COLUMNS)]
    )
    users, centroids = segments.segment_users(constant_rows(spark, rows, schema))
    assert values(centroids, "segment") == list(range(distinct))
    assert values(users, "distance") == [0] * len(rows)


def test_segment_centroids_are_published(spark, output):
    rows = [
        row
        for user_id, quadrant in enumerate(["do", "do", "schedule"])
        for row in make_raw_rows(
            [event("pomodoro_finished", at(), quadrant=quadrant)], user_id=user_id
        )
    ]
    staged = staging.stage(validate(table(spark, "raw_events", rows)))
    users = learning.publish_segments(sessions.summarize_sessions(staged), str(output))
    centroids = spark.read.parquet(
        str(get_current_version_dir(output / "segments") / "centres")
    )
    mean_columns = ("mean_do_share", "mean_schedule_share")
    assert values(centroids, "users", *mean_columns) == [(1, 0, 1), (2, 1, 0)]
    assert values(users.join(centroids, "segment"), "user_id", "users") == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]
