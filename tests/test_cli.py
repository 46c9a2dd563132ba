import pytest

from focuslake.cli import main
from focuslake.queries.catalog import all_queries
from tests.builders import at, day, make_raw_rows, event, to_jsonl, write_tables
from tests.support import get_current_version_dir, read_json_lines


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_end_to_end_from_input_files_to_dashboard(run, tmp_path, capsys):
    session = [event("pomodoro_started", at(33)), event("pomodoro_finished", at(34))]
    upload = {
        "file_id": 1,
        "user_id": 1,
        "arrived_on": day(1),
        "content": to_jsonl(session),
    }
    raw_rows = make_raw_rows([event("task_created", at(9))])
    write_tables(tmp_path, {"raw_events": raw_rows, "inbox_files": [upload]})

    assert run("init --warehouse @w --data @") == 0
    assert run("init --warehouse @w --data @") == 2
    assert run("land --data @ --landing @in") == 0
    assert run("rebuild --warehouse @w --landing @in") == 0
    assert run("export-marts --warehouse @w --output @out") == 0
    export_dir = get_current_version_dir(tmp_path / "out/marts")
    (metrics,) = read_json_lines(export_dir / "dashboard")
    assert (metrics["sessions"], metrics["first_day"]) == (1, str(day(1)))
    assert [
        week["do_share"]
        for week in read_json_lines(export_dir / "charts/weekly_shares")
    ] == [1]

    assert run("segment --warehouse @w --output @out") == 0
    assert "mean_do_share" in capsys.readouterr().out
    assert run("audit --warehouse @w") == 0
    assert "focus_wrong_day" in capsys.readouterr().out


def test_exit_code_distinguishes_bad_data_from_job_failure(run, tmp_path, capsys):
    partition_dir = tmp_path / f"in/arrived_on={day(0)}"
    partition_dir.mkdir(parents=True)
    # Simulate a truncated input file.
    (partition_dir / "events.jsonl").write_text('{"event_id": ')
    assert run("load-days --warehouse @w --landing @in") == 1
    assert run("load-days --warehouse @w --landing @in --accept-damaged") == 0
    assert run(f"load-days --warehouse @w --landing @in --day {day(1)}") == 2
    assert f"no file for {day(1)}" in capsys.readouterr().err


def test_every_query_is_listed_with_a_one_line_description(capsys):
    assert main(["list-queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
