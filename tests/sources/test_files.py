import csv
import io
from itertools import product
from types import SimpleNamespace

import pytest

from focuslake.operators.relational import constant_rows
from focuslake.sources.csv_files import read_csv, write_csv
from focuslake.sources.files import Location, published, publishing
from focuslake.sources.scratch import get_shared_dir
from tests.builders import at
from tests.support import (
    Stopped,
    get_current_version_dir,
    stop,
    read_part_files,
    values,
)


def test_publishing_is_atomic(spark, tmp_path, monkeypatch):
    def publish(text, before_commit=lambda: None):
        with publishing(spark, str(tmp_path), "report") as staging_dir:
            (staging_dir / "note.txt").create_text(text)
            before_commit()

    publish("first")
    with pytest.raises(Stopped):
        publish("broken", before_commit=stop)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        publish(
            "never pointed to", lambda: patch.setattr(Location, "create_text", stop)
        )
    first_version_file = published(spark, str(tmp_path), "report") / "note.txt"
    assert first_version_file.read_text() == "first"
    publish("second")
    assert (
        get_current_version_dir(tmp_path / "report") / "note.txt"
    ).read_text() == "second"
    assert first_version_file.read_text() == "first"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = list(
        map(
            "".join,
            product(["a", " ", '"', ",", "\\", "\n", "\r", "#", "🍅"], repeat=3),
        )
    )
    schema = "text string, id int, again string"
    rows = [{"text": text, "id": n, "again": text} for n, text in enumerate(texts)]
    write_csv(constant_rows(spark, rows, schema), str(tmp_path / "out"))

    result = read_csv(spark, str(tmp_path / "out"), schema)
    assert values(result, "id", "text", "again") == values(rows, "id", "text", "again")
    stdlib_reader = csv.DictReader(
        io.StringIO(read_part_files(tmp_path / "out"), newline="")
    )
    assert [(row["text"], row["again"]) for row in stdlib_reader] == list(
        zip(texts, texts)
    )


def test_write_csv_formats_values_and_sorts_rows(spark, tmp_path):
    rows = [
        {"n": None, "text": ""},
        {"n": 1, "at": at(microseconds=999_999), "flag": True},
    ]
    df = constant_rows(spark, rows, "n int, at timestamp, flag boolean, text string")
    write_csv(df, str(tmp_path / "out"), order=["n"])
    assert (
        read_part_files(tmp_path / "out")
        == "n,at,flag,text\n1,2026-01-05T00:00:00Z,true,\n,,,\n"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
