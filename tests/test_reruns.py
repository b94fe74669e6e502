"""Loads run again with less data keep nothing of the run before, and late plays count."""

import datetime as dt

import pytest

from starloom.operators.quality import CheckFailed
from starloom.plans import trips, weblog
from starloom.sources.files import read_or_empty, write_partitioned
from starloom.streaming import plays as streaming


def test_partitioned_overwrite_replaces_the_whole_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame([(1, 1), (2, 2)], "a int, p int"), path, ["p"])
    write_partitioned(spark.createDataFrame([(3, 2)], "a int, p int"), path, ["p"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2)]


def test_reloading_an_empty_month_of_trips_fails(spark, tmp_path):
    ddl = "trip_id long, start_time timestamp_ntz, bikeid long, tripduration double"
    rows = spark.createDataFrame([(1, dt.datetime(2024, 12, 31, 23), 7, 5.0), (2, dt.datetime(2024, 11, 1), 7, 9.0)], ddl)
    stations = spark.createDataFrame([(1,)], "id int")
    got = trips.run_trips_etl(spark, rows, stations, str(tmp_path), [(2024, 12)]).collect()
    assert [r.max_tripduration for r in got] == [5.0]
    with pytest.raises(CheckFailed):
        trips.run_trips_etl(spark, rows.filter("trip_id = 2"), stations, str(tmp_path), [(2024, 12)])


def test_old_rejected_lines_go_on_a_rerun(spark, tmp_path):
    good = '1.2.3.4 - - [01/Nov/2024:10:00:00 -0300] "GET /a HTTP/1.0" 200 5'
    weblog.split_and_write(spark.createDataFrame([(good,), ("cut sho",)], "value string"), str(tmp_path / "w"))
    weblog.split_and_write(spark.createDataFrame([(good,)], "value string"), str(tmp_path / "w"))
    assert spark.read.parquet(str(tmp_path / "w")).count() == 1


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "bad"), "a int").collect()


def test_plays_that_arrive_days_late_count_once(spark, tmp_path):
    table = str(tmp_path / "counts")
    hour = 1_730_455_200_000
    batch = lambda *times: spark.createDataFrame([("NextSong", str(t)) for t in times] + [("Home", str(hour))], "page string, ts string")
    streaming.write_hourly_counts(batch(hour + 9 * 86_400_000), 0, table)
    for _ in range(2):  # the second run replays the batch
        streaming.write_hourly_counts(batch(hour, hour + 5), 1, table)
    assert sorted(r.plays for r in streaming.read_hourly_counts(spark, table).collect()) == [1, 2]
