import gzip
from pathlib import Path

import pytest

from focuslake.plans.load import RejectedDay, load_deliveries
from focuslake.sources.files import Location
from focuslake.sources.landing import land_uploads
from tests.builders import day, table
from tests.support import Stopped, stop, values


def test_lines_are_trimmed_and_numbered_across_files_per_day(
    warehouse, landing, deliver
):
    deliver(day(0), "3\n", "user_id=8/file_id=10/upload.jsonl")
    deliver(day(0), ' 1\t\r\n\r\n[\r"2"]', "user_id=7/file_id=9/upload.jsonl")
    deliver(day(1), "4\n4\n")
    result = load_deliveries(warehouse, landing)

    assert result.rows_by_day == {day(0): 3, day(1): 2}
    raw = warehouse.table("raw_events")
    assert values(raw, "arrived_on", "line_no", "user_id", "body") == [
        (day(0), 1, 7, "1"),
        (day(0), 3, 7, '[\r"2"]'),
        (day(0), 4, 8, "3"),
        (day(1), 1, 0, "4"),
        (day(1), 2, 0, "4"),
    ]
    assert values(raw, "source_file")[-1] == f"arrived_on={day(1)}/events.jsonl"
    assert None not in values(raw, "loaded_at")


def test_loads_compressed_files(warehouse, landing, deliver):
    deliver(day(0), "1\n", "a.json")
    Path(f"{landing}/arrived_on={day(0)}/b.jsonl.gz").write_bytes(
        gzip.compress(b"2\n3\n")
    )
    load_deliveries(warehouse, landing)
    lines = values(warehouse.table("raw_events"), "line_no", "body")
    assert lines == [(1, "1"), (2, "2"), (3, "3")]


def test_line_order_is_preserved_across_file_splits(
    warehouse, landing, deliver, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    deliver(day(0), "".join(f"{n}\n" for n in range(1, 2001)), "a.jsonl")
    deliver(day(0), "".join(f"{n}\n" for n in range(2001, 2501)), "b.jsonl")
    load_deliveries(warehouse, landing)
    lines = values(warehouse.table("raw_events"), "line_no", "body")
    assert lines == [(n, str(n)) for n in range(1, 2501)]


def test_daily_partitions_are_overwritten_cleared_or_rejected_atomically(
    warehouse, landing, deliver
):
    for offset in range(3):
        deliver(day(offset), '"old"\n')
    load_deliveries(warehouse, landing)
    deliver(day(0), '"new"\n')
    deliver(day(1), "")
    # Synthetic data: an upload truncated on its third line.
    deliver(day(2), '{}\n\n{"cut": \n', "later.jsonl")

    for _ in range(2):
        result = load_deliveries(warehouse, landing)
        assert result.refused == [
            RejectedDay(day(2), f"arrived_on={day(2)}/later.jsonl", 3)
        ]
        rows = values(warehouse.table("raw_events"), "arrived_on", "body")
        assert rows == [(day(0), '"new"'), (day(2), '"old"')]


def test_single_day_load_requires_an_input_file(warehouse, landing, deliver):
    deliver(day(0), "1\n")
    deliver(day(1), "2\n")
    load_deliveries(warehouse, landing, day(1))
    assert values(warehouse.table("raw_events"), "body") == ["2"]
    with pytest.raises(FileNotFoundError, match=str(day(2))):
        load_deliveries(warehouse, landing, day(2))


def test_load_interrupted_before_commit_leaves_table_unchanged(
    warehouse, landing, deliver
):
    deliver(day(0), "1\n")
    load_deliveries(warehouse, landing)
    deliver(day(0), "2\n")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", stop)
        load_deliveries(warehouse, landing)
    assert values(warehouse.table("raw_events"), "body") == ["1"]


def test_landing_a_day_again_overwrites_its_uploads(spark, warehouse, landing):
    for content in ("1\n", "2\n"):
        upload = {"file_id": 1, "user_id": 1, "arrived_on": day(0), "content": content}
        assert land_uploads(table(spark, "inbox_files", [upload]), landing) == [day(0)]
    load_deliveries(warehouse, landing)
    assert values(warehouse.table("raw_events"), "body") == ["2"]
