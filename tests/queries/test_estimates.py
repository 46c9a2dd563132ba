"""Check that estimates stay within their error bounds and models outperform the baseline."""

import os
import re
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from focuslake.contract import QUADRANTS
from focuslake.operators.segments import SHARE_COLUMNS
from focuslake.queries import metrics, predictions, publications
from tests.brute_force import group_by
from tests.support import run_sql_definition, to_records, values

CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)


@pytest.mark.datasets("sample")
def test_approx_active_counts_are_within_five_percent(spark, dataset):
    events_by_date = group_by(
        to_records(run_sql_definition("stage_events", dataset)), "local_date"
    )
    rows = to_records(metrics.approx_active_counts(spark, dataset))
    windows = [
        (day, window_days)
        for day in sorted(events_by_date)
        for window_days in (1, 7, 28)
    ]
    assert values(rows, "activity_date", "window_days") == windows
    for row in rows:
        window_dates = (
            row["activity_date"] - timedelta(offset)
            for offset in range(row["window_days"])
        )
        events = [event for day in window_dates for event in events_by_date[day]]
        assert row["events"] == len(events)
        for estimate_column, id_column in (
            ("active_users", "user_id"),
            ("active_tasks", "task_id"),
        ):
            exact_count = len({event[id_column] for event in events} - {None})
            assert abs(row[estimate_column] - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.datasets("sample")
def test_approx_percentiles_are_within_rank_error_bound(spark, dataset):
    hours_by_group = {}
    for task in to_records(run_sql_definition("urgent_tasks", dataset)):
        week_start = task["created_date"] - timedelta(task["created_date"].weekday())
        for week in (week_start, None) if task["downgraded"] else ():
            group_hours = hours_by_group.setdefault(
                (task["created_quadrant"], week), []
            )
            group_hours.append(task["hours_to_downgrade"])
    rows = to_records(metrics.approx_downgrade_percentiles(spark, dataset))
    assert len(rows) == len(hours_by_group)
    for row in rows:
        hours = sorted(hours_by_group[row["created_quadrant"], row["week_start"]])
        task_count = len(hours)
        assert row["tasks"] == task_count
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, h in enumerate(hours, 1)
                if h == row[f"p{percentile}_hours"]
            ]
            assert any(
                abs(rank - percentile * task_count / 100) <= task_count / 100 + 1
                for rank in ranks
            )


@pytest.mark.datasets("sample")
def test_absorption_probabilities_match_markov_chain_limit(spark, dataset):
    states = [*QUADRANTS, "task_completed", "task_deleted"]
    probabilities_by_user = group_by(
        to_records(metrics.quadrant_fate_probabilities(spark, dataset)), "user_id"
    )
    events_by_user = group_by(
        to_records(run_sql_definition("stage_events", dataset)), "user_id"
    )
    assert probabilities_by_user.keys() == events_by_user.keys()
    for user_id, events in events_by_user.items():
        transition_counts = np.zeros((6, 6))
        for event in events:
            if event["event_type"] == "task_moved":
                transition_counts[
                    states.index(event["from_quadrant"]),
                    states.index(event["quadrant"]),
                ] += 1
            elif event["event_type"] in states:
                transition_counts[
                    states.index(event["quadrant"]), states.index(event["event_type"])
                ] += 1
        outgoing_counts = transition_counts.sum(axis=1)
        transition_matrix = transition_counts / np.maximum(outgoing_counts, 1)[
            :, None
        ] + np.diag(outgoing_counts == 0)
        limit_matrix = np.linalg.matrix_power(transition_matrix, 2**16)
        assert values(probabilities_by_user[user_id], "quadrant") == sorted(QUADRANTS)
        for row in probabilities_by_user[user_id]:
            start_state = states.index(row["quadrant"])
            assert row["steps_out"] == outgoing_counts[start_state]
            assert row["p_done"] == pytest.approx(
                limit_matrix[start_state, 4], rel=1e-9, abs=0
            )
            assert row["p_deleted"] == pytest.approx(
                limit_matrix[start_state, 5], rel=1e-9, abs=0
            )
            assert row["p_done"] + row["p_deleted"] <= 1


@pytest.mark.datasets("sample")
def test_segmentation_assigns_users_to_nearest_centroid(spark, dataset):
    focus_by_user = group_by(
        to_records(run_sql_definition("focus_by_quadrant", dataset)), "user_id"
    )
    secs_by_user = {
        user_id: np.array(
            [secs for _, secs in values(rows, "sort_order", "focused_secs")]
        )
        for user_id, rows in focus_by_user.items()
    }
    rows = to_records(predictions.user_focus_segments(spark, dataset))
    assert values(rows, "user_id") == sorted(
        user_id for user_id in secs_by_user if secs_by_user[user_id].sum() > 0
    )
    if not rows:
        return
    points = np.array([[row[column] for column in SHARE_COLUMNS] for row in rows])
    assert np.allclose(
        points,
        [
            secs_by_user[row["user_id"]] / secs_by_user[row["user_id"]].sum()
            for row in rows
        ],
    )

    segments = np.array([row["segment"] for row in rows])
    expected_segments = range(min(4, len(np.unique(points, axis=0))))
    assert set(segments) == set(expected_segments)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in expected_segments]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert np.allclose([row["distance"] for row in rows], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert (assigned_distances**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.datasets("sample")
def test_downgrade_model_scores_every_recent_urgent_task(spark, dataset):
    rows = to_records(predictions.predict_downgrade(spark, dataset))
    recent_tasks = [
        t
        for t in to_records(run_sql_definition("urgent_tasks", dataset))
        if t["created_at"] >= CUTOFF
    ]
    expected_labels = values(
        recent_tasks, "user_id", "task_id", "downgraded_within_72h"
    )
    assert values(rows, "user_id", "task_id", "label") == expected_labels
    assert all(0 <= row["probability"] <= 1 for row in rows)


@pytest.mark.datasets("sample")
def test_abandonment_model_scores_every_recent_complete_session(spark, dataset):
    rows = to_records(predictions.predict_abandonment(spark, dataset))
    assert values(rows, "user_id", "pomodoro_id", "label") == sorted(
        (session["user_id"], session["pomodoro_id"], session["outcome"] == "abandoned")
        for session in to_records(run_sql_definition("focus_sessions", dataset))
        if session["is_complete"] and session["started_at"] >= CUTOFF
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


@pytest.mark.parametrize(
    ("query", "least_area"),
    [(predictions.predict_downgrade, 0.62), (predictions.predict_abandonment, 0.6)],
)
def test_models_outperform_constant_baseline_on_holdout_set(spark, query, least_area):
    rows = to_records(query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")))
    labels = np.array([row["label"] for row in rows])
    scores = np.array([row["probability"] for row in rows])
    area_under_roc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert area_under_roc >= least_area
    assert np.mean((scores - labels) ** 2) < labels.var()


@pytest.mark.datasets("sample")
def test_commentary_quotes_only_numbers_from_its_weekly_review(spark, dataset):
    reviews_by_user_week = group_by(
        to_records(run_sql_definition("weekly_review", dataset)), "user_id", "week"
    )
    rows = to_records(publications.weekly_review_commentary(spark, dataset))
    assert values(rows, "user_id", "week") == sorted(reviews_by_user_week)
    for row in rows:
        allowed_values = set()
        for review_row in reviews_by_user_week[row["user_id"], row["week"]]:
            shares = [
                review_row["share_of_focus"] or 0,
                review_row["share_of_list"] or 0,
            ]
            allowed_values |= {
                *review_row.values(),
                review_row["sessions_finished"] + review_row["sessions_abandoned"],
            }
            allowed_values |= {round(100 * share * (1 + 1e-9)) for share in shares}
        quoted_numbers = re.findall(r"-?\d+(?:\.\d)?", row["commentary"])
        assert set(map(float, quoted_numbers)) <= allowed_values
