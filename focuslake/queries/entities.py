"""Tasks and focus sessions, rebuilt from the delivered events."""

from pyspark.sql import DataFrame, SparkSession

from focuslake.operators import replay, sessions, tasks
from focuslake.queries import inputs
from focuslake.sources.scratch import materialize


def dim_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per task, including orphans, with creation, latest state and counts."""
    return tasks.rebuild_tasks(inputs.staged(spark, data_dir))


def task_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each day a task was listed, with its end-of-day quadrant."""
    return tasks.task_days(inputs.staged(spark, data_dir))


def focus_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per focus session with its outcome and pauses, flagging incomplete ones."""
    events = materialize(sessions.select_session_events(inputs.staged(spark, data_dir)))
    return sessions.rebuild_sessions(events)


def fct_focus_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each focus session with its task's text and original quadrant."""
    events = inputs.materialize_events(spark, data_dir)
    all_sessions = sessions.rebuild_sessions(events)
    all_tasks = tasks.rebuild_tasks(events)
    return sessions.with_task_details(all_sessions, all_tasks)


def replay_task_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log to rebuild each user's current task list as the app would show it."""
    return replay.get_current_tasks(inputs.staged(spark, data_dir))


def task_list_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an end-of-day snapshot of each user's task list for every day."""
    return replay.build_daily_task_lists(inputs.staged(spark, data_dir))


def task_quadrant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's quadrant intervals, with the focus time spent in each interval."""
    return tasks.build_quadrant_history(inputs.staged(spark, data_dir))
