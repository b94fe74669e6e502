"""Loads of changed files only, and of nested documents by path."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.raw_events import load_raw_events
from starloom.sources.changed_files import load_changed_files, read_loaded
from starloom.sources.files import write_many_folders


def changes(frame):
    return {os.path.basename(r.source): r.change for r in frame.collect()}


def test_only_new_and_changed_files_are_read(spark, tmp_path):
    landing, table, asked = tmp_path / "in", str(tmp_path / "table"), []
    landing.mkdir()

    def read(paths):
        asked.append(sorted(map(os.path.basename, paths)))
        return spark.read.schema("n long").json(paths)

    def put(name, *numbers):
        (landing / name).write_text("".join(f'{{"n": {n}}}\n' for n in numbers))

    stored = lambda: sorted((os.path.basename(r.source), r.n) for r in read_loaded(spark, table, "n long").collect())
    assert stored() == []
    put("a", 1, 1), put("b", 2), put("c+é %", 3)
    assert changes(load_changed_files(spark, str(landing), table, read)) == dict.fromkeys(["a", "b", "c+é %"], "new")
    assert stored() == [("a", 1), ("a", 1), ("b", 2), ("c+é %", 3)]
    put("b", 20, 21, 22), put("c+é %"), put("d", 4)
    assert changes(load_changed_files(spark, str(landing), table, read)) == {"a": "unchanged", "b": "changed", "c+é %": "changed", "d": "new"}
    assert stored() == [("a", 1), ("a", 1), ("b", 20), ("b", 21), ("b", 22), ("d", 4)]
    assert changes(load_changed_files(spark, str(landing), table, read)) == dict.fromkeys(["a", "b", "c+é %", "d"], "unchanged")
    assert asked == [["a", "b", "c+é %"], ["b", "c+é %", "d"]]


def test_a_load_that_stops_can_be_repeated(spark, tmp_path, monkeypatch):
    landing, table = tmp_path / "in", str(tmp_path / "table")
    landing.mkdir()
    (landing / "a").write_text('{"n": 1}\n')
    read = lambda paths: spark.read.schema("n long").json(paths)
    with monkeypatch.context() as patch:  # the rows are written, the record is not
        patch.setattr("starloom.sources.changed_files.write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_changed_files(spark, str(landing), table, read)
    assert read_loaded(spark, table, "n long").count() == 0
    assert changes(load_changed_files(spark, str(landing), table, read)) == {"a": "new"}
    assert read_loaded(spark, table, "n long").count() == 1


def test_documents_are_read_by_path(spark, tmp_path):
    # Made-up events: keys in another order, missing, null, misspelt or of the wrong type.
    lines = [
        r'{"track": {"length": 1.5, "artist": "", "song": "a \"b\" \\ \n 日本"}, "ts": 1730419200123, "user": {"names": ["Ann", null, "x"], "id": "7"}, "page": "NextSong"}',
        '{"ts": null, "user": {"names": []}, "Page": "Home", "session": {"id": 5, "item": "many"}}',
        '{"user": "nobody", "track": [1, 2]}', "not json", "{}",
    ]
    (tmp_path / "events.json").write_text("\n".join(lines))
    rows = load_raw_events(spark, str(tmp_path / "events.json"), str(tmp_path / "table")).collect()
    first = next(r for r in rows if r.user_id)
    assert tuple(first) == (dt.datetime(2024, 11, 1, 0, 0, 0, 123000), "7", "Ann", None, None, None, "NextSong", 'a "b" \\ \n 日本', "", 1.5)
    others = [r for r in rows if not r.user_id]
    assert len(others) == 4 and [r.session_id for r in others if any(v is not None for v in r)] == [5]
    own = load_raw_events(spark, str(tmp_path / "events.json"), str(tmp_path / "own"), {"third": ("$.user.names[2]", "string")})
    assert sorted(r.third or "" for r in own.collect()) == ["", "", "", "", "x"]


def test_many_small_folders_are_written_by_several_tasks(spark, tmp_path):
    songs = spark.range(40).select((F.col("id") % 4).alias("year"), F.col("id").alias("artist"), F.lit("x").alias("title"))
    for _ in range(2):  # the second write replaces the first
        write_many_folders(songs, str(tmp_path / "songs"), ["year", "artist"])
    files = list((tmp_path / "songs").glob("year=*/artist=*/part-*.parquet"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 1
    assert spark.read.parquet(str(tmp_path / "songs")).count() == 40
