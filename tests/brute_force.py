"""Row-by-row Python reference implementations used to verify the set-based operators."""

from collections import defaultdict
from datetime import UTC, timedelta
from operator import itemgetter
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from focuslake.contract import QUADRANTS, SESSION_END_EVENTS
from focuslake.operators.task_writes import WRITTEN_COLUMNS

event_sort_key = itemgetter("occurred_at", "arrived_on", "line_no")


def group_by(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def pick(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def get_local_date(device: dict):
    try:
        zone = ZoneInfo(device["timezone"])
    except (ZoneInfoNotFoundError, ValueError):
        zone = UTC
    return device["captured_at"].astimezone(zone).date()


def replay_task(events) -> dict | None:
    """Apply one task's events in the given order and return its final state."""
    task = None
    for event in events:
        event_type = event["event_type"]
        if event_type == "task_created":
            task = {
                "text": event["task_text"],
                "quadrant": event["quadrant"],
                "done": False,
                "plan_date": event["task_date"],
                "created_at": event["occurred_at"],
                "completed_at": None,
            }
        elif event_type == "task_deleted":
            task = None
        elif task:
            task |= {
                "task_edited": {"text": event["new_text"]},
                "task_moved": {"quadrant": event["quadrant"]},
                "task_carried_over": {"plan_date": event["to_date"]},
                "task_completed": {"done": True, "completed_at": event["occurred_at"]},
                "task_reopened": {"done": False, "completed_at": None},
            }.get(event_type, {})
    return task


def replay_timer(events) -> dict:
    transitions = {
        ("ready", "pomodoro_started"): "running",
        ("running", "pomodoro_paused"): "paused",
        ("paused", "pomodoro_resumed"): "running",
        **{
            (state, end): end[9:]
            for state in ("running", "paused")
            for end in SESSION_END_EVENTS
        },
    }
    state, changed_at, run_time, planned_secs, reported_secs, num_ignored = (
        "ready",
        None,
        timedelta(),
        None,
        None,
        0,
    )
    for event in sorted(events, key=itemgetter("seq")):
        next_state = transitions.get((state, event["event_type"]))
        if next_state is None:
            num_ignored += 1
            continue
        if state == "ready":
            planned_secs = event["payload"]["planned_secs"]
        if state == "running":
            run_time += event["occurred_at"] - changed_at
        if event["event_type"] in SESSION_END_EVENTS:
            reported_secs = event["payload"]["focused_secs"]
        state, changed_at = next_state, event["occurred_at"]
    capped_run_time = min(
        run_time, timedelta(seconds=1500 if planned_secs is None else planned_secs)
    )
    computed_secs = (capped_run_time + timedelta(seconds=0.5)) // timedelta(seconds=1)
    return {
        "state": state,
        "ignored_events": num_ignored,
        "computed_secs": computed_secs,
        "reported_secs": reported_secs,
        "difference": None if reported_secs is None else reported_secs - computed_secs,
    }


class ReferenceAuditor:
    """Replays one user's conforming rows and records the expected findings of each audit."""

    def __init__(self, rows):
        self.found = defaultdict(list)
        self.tasks = {}
        self.sessions = {}
        self.latest = None
        for row in sorted(rows, key=event_sort_key):
            if row["is_focus"]:
                self.focus_event(row)
            else:
                self.note("task_story", row, self.task_codes(row), "task_id")
        for session in self.sessions.values():
            if not session["ended"]:
                self.sequence(
                    {**session["start"], "event_id": None}, "pomodoro_unfinished"
                )

    def note(self, audit, row, codes, *columns, **extra_fields):
        row_fields = pick(row, "arrived_on", "line_no", "user_id", "event_id", *columns)
        self.found[audit] += [
            {**row_fields, "code": code, **extra_fields} for code in codes
        ]

    def sequence(self, row, rule):
        code = rule if rule.startswith(("focus", "pomodoro")) else "pomodoro_sequence"
        self.note("session_sequence", row, [code], "pomodoro_id", rule=rule)

    def task_codes(self, row):
        action = row["event_type"][5:]
        task = self.tasks.get(row["task_id"])
        if action == "created":
            if task:
                yield "duplicate_create"
            new_task = {
                "quadrant": row["quadrant"],
                "day": row["date_text"],
                "status": "reopened",
            }
            self.tasks.setdefault(row["task_id"], new_task)
            return
        if not task or task["status"] == "deleted":
            yield "event_after_delete" if task else "event_before_create"
            return
        if task["status"] == "completed" and action not in ("reopened", "deleted"):
            yield "event_after_complete"
        if action == "moved":
            if not task["quadrant"] == row["from_quadrant"] != row["quadrant"]:
                yield "bad_move"
            task["quadrant"] = row["quadrant"]
        if task["quadrant"] != row["quadrant"]:
            yield "quadrant_mismatch"
        if action == "carried_over":
            from_date = row["from_text"]
            to_date = row["to_text"]
            if None in (from_date, to_date) or not task["day"] == from_date < to_date:
                yield "bad_carry"
            task["day"] = to_date
        if action in ("completed", "reopened", "deleted"):
            task["status"] = action

    def target_codes(self, row):
        task = self.tasks.get(row["task_id"])
        if row["task_id"] and not task:
            yield "event_before_create"
        if task and task["status"] != "reopened":
            yield "focus_on_closed_task"
        if task and task["day"] != row["day_text"]:
            yield "focus_wrong_day"

    def open_session(self, row):
        self.note(
            "focus_targets", row, self.target_codes(row), "pomodoro_id", "task_id"
        )
        if self.latest and not self.sessions[self.latest]["ended"]:
            extra_fields = {"running_pomodoro_id": self.latest}
            self.note(
                "session_overlap",
                row,
                ["pomodoro_overlap"],
                "pomodoro_id",
                **extra_fields,
            )
        self.latest = row["pomodoro_id"]
        self.sessions[self.latest] = {"start": row, "paused": False, "ended": False}

    def focus_event(self, row):
        action = row["event_type"][9:]
        session = self.sessions.get(row["pomodoro_id"])
        if action == "started":
            return (
                self.sequence(row, "started_twice")
                if session
                else self.open_session(row)
            )
        if not session or session["ended"]:
            return self.sequence(row, "after_end" if session else "not_started")
        if row["task_id"] != session["start"]["task_id"]:
            self.sequence(row, "other_task")
        if action == ("paused" if session["paused"] else "resumed"):
            self.sequence(row, "wrong_order")
        session.update(paused=action == "paused", ended=row["is_end"])
        elapsed = (row["occurred_at"] - session["start"]["occurred_at"]).total_seconds()
        if row["is_end"] and row["focused"] > row["planned"]:
            self.sequence(row, "focus_over_planned")
        if row["is_end"] and row["focused"] > elapsed + 1:
            self.sequence(row, "focus_over_wall_clock")


class CloudModel:
    """In-memory model of the cloud task table that applies one write at a time."""

    def __init__(self, rows):
        self.rows = {row["id"]: dict(row) for row in rows}

    def write(self, request) -> tuple[str, str | None]:
        row = self.rows.get(request["id"])
        op = request["op"]
        if request["user_id"] is None:
            return "signed_out", None
        if request["id"] is None or op not in ("upsert", "delete"):
            return "bad_request", None
        if op == "upsert" and (column := self.broken_column(request)):
            return "invalid_row", column
        if row and row["user_id"] != request["user_id"]:
            return "not_owner", None
        now = request["received_at"]
        if op == "delete":
            if row:
                row.update(updated_at=now, deleted_at=now)
            return "deleted" if row else "not_found", None
        new_values = pick(request, "id", "user_id", *WRITTEN_COLUMNS)
        self.rows[request["id"]] = {**new_values, "updated_at": now, "deleted_at": None}
        return "updated" if row else "inserted", None

    @staticmethod
    def broken_column(request) -> str | None:
        checks = {name: request[name] is not None for name in WRITTEN_COLUMNS} | {
            "title": 1 <= len(request["title"] or "") <= 1000,
            "quadrant": request["quadrant"] in QUADRANTS,
            "status": request["status"] in ("open", "done"),
            "completed_at": request["status"] == "done"
            or request["completed_at"] is None,
        }
        return next((name for name, is_valid in checks.items() if not is_valid), None)

    def tasks_of(self, user_id) -> dict[str, dict]:
        return {
            row["id"]: {
                "text": row["title"],
                "plan_date": row["task_date"],
                "done": row["status"] == "done",
                **pick(
                    row,
                    "list_pos",
                    "quadrant",
                    "subtasks",
                    "created_at",
                    "completed_at",
                ),
            }
            for row in self.rows.values()
            if row["user_id"] == user_id and row["deleted_at"] is None
        }


def _to_cloud_row(task: dict) -> dict:
    return {
        "title": task["text"],
        "status": "done" if task["done"] else "open",
        "task_date": task["plan_date"],
        "subtasks": [
            item | {"done": bool(item["done"])} for item in task["subtasks"] or []
        ],
        "completed_at": task["completed_at"] if task["done"] else None,
        **pick(task, "quadrant", "list_pos", "created_at"),
    }


class DeviceModel:
    """In-memory model of the sync client on one signed-in device."""

    def __init__(self, device, tasks, snapshots):
        self.row = device
        self.id = device["device_id"]
        self.user = device["user_id"]
        is_resuming = device["snapshot_user_id"] == self.user
        keep_local_tasks = is_resuming or device["snapshot_user_id"] is None
        self.cutoff = (
            device["sync_since"]
            if is_resuming
            else get_local_date(device) - timedelta(7)
        )
        self.tasks = {task["task_id"]: task for task in tasks if keep_local_tasks}
        self.snapshot = {task["task_id"]: task for task in snapshots if is_resuming}

    def is_edited(self, task_id) -> bool:
        if task_id not in self.tasks or task_id not in self.snapshot:
            return False
        return _to_cloud_row(self.tasks[task_id]) != _to_cloud_row(
            self.snapshot[task_id]
        )

    def pending(self) -> dict[str, str]:
        changes = dict.fromkeys(self.snapshot.keys() - self.tasks.keys(), "delete")
        for task_id, task in self.tasks.items():
            is_recent = self.cutoff is None or task["plan_date"] >= self.cutoff
            if self.is_edited(task_id):
                changes[task_id] = "update"
            elif task_id not in self.snapshot and is_recent:
                changes[task_id] = "insert"
        return changes

    def pull(self, cloud: CloudModel) -> list[dict]:
        remote = cloud.tasks_of(self.user)
        merged = {
            task_id: task | {"origin": "cloud"} for task_id, task in remote.items()
        }
        for task_id, task in self.tasks.items():
            if self.is_edited(task_id):
                merged[task_id] = task | {"origin": "local_edit"}
            elif task_id not in self.snapshot:
                merged.setdefault(task_id, task | {"origin": "local_new"})

        def sort_key(task_id):
            remote_task = remote.get(task_id)
            tiebreaker = (
                (0, remote_task["list_pos"], remote_task["created_at"])
                if remote_task
                else (1,)
            )
            return merged[task_id]["list_pos"], tiebreaker, task_id

        self.snapshot = remote
        self.tasks = {
            task_id: merged[task_id]
            | {"device_id": self.id, "task_id": task_id, "list_pos": index}
            for index, task_id in enumerate(sorted(merged, key=sort_key))
        }
        return list(self.tasks.values())

    def push(self, cloud: CloudModel) -> list[dict]:
        """Send the pending changes and return the cloud's responses."""
        now, responses = self.row["captured_at"], []
        for task_id, change in self.pending().items():
            request = {
                "id": task_id,
                "user_id": self.user,
                "received_at": now,
                "op": "delete",
            }
            if change != "delete":
                request |= {"op": "upsert", **_to_cloud_row(self.tasks[task_id])}
                request["created_at"] = request["created_at"] or now
            response = dict(zip(("outcome", "broken_column"), cloud.write(request)))
            metadata = {"device_id": self.id, "task_id": task_id} | pick(
                request, "user_id", "op"
            )
            responses.append(metadata | response)
        return responses
