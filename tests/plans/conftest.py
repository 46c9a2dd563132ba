import pytest


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a plain-text file to a date partition of the landing area."""

    def write_file(day, content, name="events.jsonl"):
        path = tmp_path / f"landing/arrived_on={day}/{name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())

    return write_file
