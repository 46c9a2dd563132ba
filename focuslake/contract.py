"""Data contract for the version 1 event schema, shared by the app and the warehouse."""

SCHEMA_VERSION = 1

# Event fields, in the order of the published schema.
EVENT_KEYS = (
    "event_id",
    "schema_version",
    "event_type",
    "task_id",
    "quadrant",
    "from_quadrant",
    "pomodoro_id",
    "payload",
    "occurred_at",
    "local_date",
    "timezone",
    "source",
)

# Allowed values of event_type.
TASK_EVENTS = (
    "task_created",
    "task_edited",
    "task_moved",
    "task_completed",
    "task_reopened",
    "task_deleted",
    "task_carried_over",
)
SESSION_END_EVENTS = ("pomodoro_finished", "pomodoro_abandoned")
FOCUS_EVENTS = (
    "pomodoro_started",
    "pomodoro_paused",
    "pomodoro_resumed",
    *SESSION_END_EVENTS,
)
EVENT_TYPES = TASK_EVENTS + FOCUS_EVENTS

# Allowed values of quadrant, in display order, with their display labels.
QUADRANT_LABELS = {
    "do": "Do first",
    "schedule": "Schedule",
    "delegate": "Delegate",
    "eliminate": "Eliminate",
}
QUADRANTS = tuple(QUADRANT_LABELS)
URGENT_QUADRANTS = ("do", "delegate")
IMPORTANT_QUADRANTS = ("do", "schedule")

# Allowed values of source.
SOURCES = ("app", "backfill", "demo", "synthetic")

# Regex patterns for ids, dates and times. Each must match the entire value.
UUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
LOCAL_TIMESTAMP_PATTERN = DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Default focus session duration, used when the start event does not specify one.
DEFAULT_PLANNED_SECS = 1500

# Offline devices normally deliver their events within this many days.
LOOKBACK_DAYS = 3

# An urgent task that is downgraded within this many hours was probably never urgent.
QUICK_DOWNGRADE_HOURS = 72

# Sort keys and entity keys used in the warehouse.
DELIVERY_ORDER = ("arrived_on", "line_no")
EVENT_TIME_ORDER = ("occurred_at", *DELIVERY_ORDER)
TASK_KEY = ("user_id", "task_id")
SESSION_KEY = ("user_id", "pomodoro_id")
