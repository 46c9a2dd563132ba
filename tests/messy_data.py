"""Small synthetic input tables for tests, consisting mostly of edge cases.

IDs, timestamps and texts come from small pools, so ties, duplicates and conflicts are common.
The data is skewed: one user, device, task and session each hold a large share of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from focuslake.contract import EVENT_TYPES, QUADRANTS
from tests.builders import uuid

ZONES = ["UTC", "America/New_York", "Asia/Kathmandu", "Pacific/Auckland"]
TEXTS = [
    "plan",
    "Plan",
    " plan ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash\\u001F",
    "日本 🍅",
]
ODD_TEXTS = [*TEXTS, "", None, "bell\x0b\x1f\r", "x" * 1001]
ODD_QUADRANTS = [*QUADRANTS, *QUADRANTS, "Do", "later"]
FIRST_DAY = date(2025, 10, 28)
DEVICES = range(1, 9)


class MessyTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        start = datetime(2025, 10, 28, 5, 30, tzinfo=UTC)
        self.instants = [
            start + timedelta(hours=12 * step, microseconds=micros)
            for step in range(20)
            for micros in (0, 1, 600_500_000, 1_499_000_000)
        ]

    def all(self) -> dict[str, list[dict]]:
        raw_events = self.raw_events()
        device_tasks = self.task_lists()
        return {
            "raw_events": raw_events,
            "inbox_files": self.inbox_files(raw_events),
            "devices": self.devices(),
            "device_events": self.device_events(),
            "device_tasks": device_tasks,
            "sync_snapshots": self.snapshots(device_tasks),
            "cloud_tasks": self.cloud_tasks(),
            "task_writes": self.task_writes(),
            "legacy_tasks": self.legacy_tasks(),
            "legacy_sessions": self.legacy_sessions(),
            "backup_files": self.backup_files(),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value):
        return None if self.chance(0.15) else value

    def skewed(self, max_value: int) -> int:
        return 1 if self.chance(0.33) else self.random.randint(1, max_value)

    def instant(self) -> datetime:
        return self.pick(*self.instants)

    def day(self) -> date:
        return FIRST_DAY + timedelta(self.random.randrange(10))

    def subtasks(self, with_ids: bool = True) -> list[dict] | None:
        items = [
            {
                "text": self.pick("a", "b", None),
                "done": self.pick(True, True, False, None),
            }
            for _ in range(self.pick(0, 1, 2))
        ]
        return self.maybe(
            [{"id": "s", **item} for item in items] if with_ids else items
        )

    def event(self) -> dict:
        """Generate a well-formed event with typed values, independent of all other events."""
        event_type = self.pick(
            *EVENT_TYPES, "task_created", "task_moved", "pomodoro_started"
        )
        ts = self.instant()
        zone = self.pick(*ZONES)
        is_focus = event_type.startswith("pomodoro")
        local_date = (
            self.day() if self.chance(0.1) else ts.astimezone(ZoneInfo(zone)).date()
        )
        quadrant, from_quadrant = self.random.sample(QUADRANTS, 2)
        task_id = uuid(10_000 + self.skewed(60))
        durations = {
            "focused_secs": self.pick(0, 3, 180, 601, 1500, 1501),
            "planned_secs": 1500,
        }
        payloads = {
            "task_created": {
                "text": self.pick(*TEXTS),
                "date": self.pick(local_date, self.day()),
            },
            "task_edited": {
                "old_text": "plan",
                "new_text": self.maybe(self.pick(*TEXTS)),
            },
            "task_carried_over": {"from_date": self.day(), "to_date": self.day()},
            "pomodoro_started": {"planned_secs": self.pick(1500, 500_000)},
            "pomodoro_finished": {**durations, "early": self.pick(True, False, None)},
            "pomodoro_abandoned": {
                **durations,
                "reason": self.pick("restarted", "exited", None),
            },
        }
        return {
            "event_id": uuid(self.random.randint(1, 4000) if self.chance(0.95) else 1),
            "schema_version": 1,
            "event_type": event_type,
            "task_id": self.maybe(task_id) if is_focus else task_id,
            "quadrant": self.maybe(quadrant) if is_focus else quadrant,
            "from_quadrant": from_quadrant if event_type == "task_moved" else None,
            "pomodoro_id": uuid(20_000 + self.skewed(50)) if is_focus else None,
            "payload": payloads.get(event_type, {}),
            "occurred_at": ts,
            "local_date": local_date,
            "timezone": zone,
            "source": self.pick("app", "demo"),
        }

    def sent_event(self) -> dict:
        """Generate an event as a client sends it, corrupting one or two fields 25% of the time."""
        event = self.event()
        local_ts = event["occurred_at"].astimezone(ZoneInfo(event["timezone"]))
        utc_iso = event["occurred_at"].isoformat().replace("+00:00", "Z")
        naive_iso = local_ts.replace(tzinfo=None).isoformat()
        event["occurred_at"] = self.pick(
            *[utc_iso, local_ts.isoformat()] * 5, naive_iso
        )
        payload = event["payload"]
        for _ in range(self.pick(0, 0, 0, 0, 0, 0, 1, 2)):
            target = self.pick(event, payload)
            key = self.pick(
                *(event if target is event else [*payload, "date", "focused_secs"])
            )
            target[key] = self.pick(
                *(
                    None,
                    "",
                    "1",
                    1.0,
                    -5,
                    1500.5,
                    2**31,
                    True,
                    [],
                    {"a": 1},
                    "do",
                    uuid(7) + "\n",
                ),
                *(
                    uuid(20_001),
                    "2025-02-30",
                    "2025-11-31T10:00:00Z",
                    "Atlantis/Harbour",
                ),
            )
            if self.chance(0.15):
                del target[key]
        return event

    def body(self) -> str:
        if self.chance(0.01):
            return self.pick("null", "[]", '"ping"', "7")
        return json.dumps(self.sent_event(), default=str, ensure_ascii=self.chance(0.5))

    def raw_events(self) -> list[dict]:
        return [
            {
                "arrived_on": FIRST_DAY
                + timedelta(self.pick(0, 1, 2, 4, 5, 6, 7, 8, 9, 10)),
                "line_no": 3 * index,
                "user_id": self.skewed(5),
                "body": self.body(),
                "source_file": "events.jsonl",
                "loaded_at": self.instant(),
            }
            for index in range(2000)
        ]

    def inbox_files(self, raw_events: list[dict]) -> list[dict]:
        """Generate inbox files covering several ingestion scenarios.

        Days 1 and 9 are redelivered, day 3 is a backfill, day 8 is redelivered empty,
        day 13 is corrupt, and the remaining days are new.
        """
        files = [(8, 1, ""), (13, 1, f"{self.body()}\n\n"), (13, 2, '{}\n{"cut": \n')]
        for offset in (1, 3, 9, 11, 12, 20) * 3:
            user = self.skewed(5)
            lines = [
                self.pick(self.body(), self.pick(*raw_events)["body"], "")
                for _ in range(9)
            ]
            key = (FIRST_DAY + timedelta(offset), user)
            lines += [
                r["body"] for r in raw_events if (r["arrived_on"], r["user_id"]) == key
            ][:5]
            content = self.pick("\n", "\r\n", " \n\t").join(lines) + self.pick(
                "", "\n", "\n\n"
            )
            files.append((offset, user, content))
        file_ids = self.random.sample(range(200), len(files))
        return [
            {
                "file_id": i,
                "user_id": user,
                "arrived_on": FIRST_DAY + timedelta(n),
                "content": text,
            }
            for i, (n, user, text) in zip(file_ids, files)
        ]

    def devices(self) -> list[dict]:
        """Generate device rows, omitting device 8 and including device 9, which has no data."""
        accounts = {
            1: (1, 1),
            2: (1, 1),
            3: (1, None),
            4: (2, 1),
            5: (None, 2),
            6: (2, 2),
        }
        return [
            {
                "device_id": device,
                "user_id": user,
                "timezone": "Atlantis/Harbour" if device == 2 else self.pick(*ZONES),
                "captured_at": self.pick(*self.instants[-12::4]),
                "snapshot_user_id": snapshot_user,
                "sync_since": self.maybe(self.day()),
            }
            for device, (user, snapshot_user) in (
                accounts | {7: (3, 3), 9: (3, 3)}
            ).items()
        ]

    def device_events(self) -> list[dict]:
        rows = []
        for seq in range(1200):
            event = (
                dict(self.pick(*rows)) if rows and self.chance(0.1) else self.event()
            )
            payload = {
                key: self.maybe(value) for key, value in event["payload"].items()
            }
            if self.chance(0.2):
                payload |= {
                    "quadrant_inferred": self.chance(0.5),
                    "via": self.pick(*ODD_TEXTS),
                }
            if self.chance(0.15):
                corrupt_field = self.pick(
                    "task_id", "quadrant", "from_quadrant", "pomodoro_id"
                )
                event[corrupt_field] = self.pick(None, "a,b")
            rows.append(
                {**event, "device_id": self.skewed(8), "seq": seq, "payload": payload}
            )
        return rows

    def task(self) -> dict:
        return {
            "list_pos": self.random.randrange(6),
            "text": self.pick(*TEXTS, *ODD_TEXTS),
            "quadrant": self.pick(*ODD_QUADRANTS, "schedule"),
            "done": self.chance(0.4),
            "plan_date": self.day(),
            "subtasks": self.subtasks(),
            "created_at": self.maybe(self.pick(*self.instants[:3])),
            "completed_at": self.maybe(self.instant()),
        }

    def task_lists(self) -> list[dict]:
        return [
            {"device_id": device, "task_id": uuid(10_000 + task_number), **self.task()}
            for device in DEVICES
            for task_number in self.random.sample(range(1, 80), 45)
        ]

    def snapshots(self, device_tasks: list[dict]) -> list[dict]:
        rows_by_key = {
            (row["device_id"], row["task_id"]): row for row in self.task_lists()[::4]
        }
        for task in device_tasks[::2]:
            field, value = self.pick(*self.task().items())
            edited_task = task | {field: value}
            rows_by_key[task["device_id"], task["task_id"]] = self.pick(
                task, edited_task
            )
        return list(rows_by_key.values())

    def cloud_fields(self) -> dict:
        task = self.task()
        return {
            "title": self.pick(*TEXTS, "🍅" * 1000),
            "quadrant": self.pick(*QUADRANTS),
            "status": "done" if task["done"] else "open",
            "task_date": task["plan_date"],
            "subtasks": task["subtasks"] or [],
            "list_pos": task["list_pos"],
            "created_at": self.pick(*self.instants[:3]),
            "completed_at": task["completed_at"] if task["done"] else None,
        }

    def cloud_tasks(self) -> list[dict]:
        return [
            {
                "id": uuid(10_000 + task_number),
                "user_id": self.skewed(3),
                **self.cloud_fields(),
                "updated_at": self.instant(),
                "deleted_at": self.instant() if self.chance(0.2) else None,
            }
            for task_number in range(2, 100, 2)
        ]

    def task_writes(self) -> list[dict]:
        writes = []
        for write_id in range(400):
            write = {
                "user_id": self.skewed(3),
                "op": self.pick(
                    "upsert", "upsert", "upsert", "delete", "delete", "Upsert"
                ),
                "id": uuid(10_000 + self.skewed(100)),
                **self.cloud_fields(),
            }
            if self.chance(0.3):
                write[self.pick(*write)] = None
            if self.chance(0.2):
                write |= self.pick(
                    {"title": ""}, {"title": "x" * 1001}, {"status": "open"}
                )
            writes.append(
                {"write_id": write_id, "received_at": self.instant(), **write}
            )
        return writes + self.random.choices(writes, k=60)

    def legacy_tasks(self) -> list[dict]:
        """Generate legacy task rows.

        Devices 6 and 7 contain only sample tasks; of the two, only device 6 has sessions.
        """
        rows = []
        for list_pos in range(300):
            device, task = self.skewed(8), self.task() | {
                "subtasks": self.subtasks(False)
            }
            task = {key: self.maybe(value) for key, value in task.items()}
            text = (
                "Sample task 2"
                if device in (6, 7)
                else self.maybe(self.pick(*TEXTS[:3]))
            )
            rows.append(
                task | {"device_id": device, "list_pos": list_pos, "text": text}
            )
        return rows

    def legacy_sessions(self) -> list[dict]:
        return [
            {
                "session_id": session_id,
                "device_id": self.pick(1, 1, 2, 3, 6, 8, 9),
                "started_at": self.maybe(self.instant()),
                "ended_at": self.maybe(self.instant()),
                "task_text": self.maybe(self.pick(*TEXTS[:4])),
                "quadrant": self.maybe(self.pick(*ODD_QUADRANTS)),
                "duration_mins": self.pick(
                    25.0, 0.125, -0.125, None, float("nan"), float("inf")
                ),
                "completed": self.pick(True, False, None),
            }
            for session_id in range(150)
        ]

    def backup_document(self) -> str:
        tasks = [
            {
                "id": uuid(self.skewed(5)),
                "date": self.pick(self.day(), "soon"),
                **self.task(),
            }
            for _ in range(self.pick(0, 3, 5))
        ]
        events = [json.loads(self.body()) for _ in range(self.pick(0, 12, 20))]
        events.append(self.body())
        document = {
            "app": "task-planner",
            "tasks": [*tasks, *self.pick([], [None, {}])],
        }
        overrides = self.pick(
            {}, {}, {}, {}, {"app": "Task-Planner"}, {"events": {}}, {"tasks": None}
        )
        text = json.dumps(
            document | {"events": events} | overrides, indent=1, default=_to_iso_string
        )
        return self.pick(*[text] * 8, text[:-9], f"{text} {{}}", f"[{text}]", "")

    def backup_files(self) -> list[dict]:
        return [
            {
                "backup_id": backup_id,
                "device_id": self.pick(1, 1, 2, 3, 4, 5, 10),
                "uploaded_at": self.pick(*self.instants[:3]),
                "content": self.backup_document(),
            }
            for backup_id in range(30)
        ]


def _to_iso_string(value: date) -> str:
    return value.isoformat()
