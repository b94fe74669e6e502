"""Loads, sources and streams on rows built here: reruns change nothing, restarts
do not double count, and files round-trip.

All event, expense and log rows below are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from starloom.sources.tables import read_table
from tests.compare import data_dir
from starloom.plans import expenses as X
from starloom.plans import play_loads as L
from starloom.plans import weblog as W
from starloom.sources import files as S
from starloom.streaming import plays as ST

LOG_DDL = ("artist string, auth string, firstName string, gender string, itemInSession int, lastName string, length double, "
           "level string, location string, method string, page string, registration double, sessionId bigint, song string, "
           "status int, ts bigint, userAgent string, userId string, file_date date")
SONG_DDL = ("num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
            "artist_name string, song_id string, title string, duration double, year int")


def ms(y, m, d, h=12):
    return int(dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc).timestamp() * 1000)


def event(user, session, item, ts, file_date, page="NextSong", song="Song A", artist="Band", length=200.5, level="free"):
    play = page == "NextSong"
    return (artist if play else None, "Logged In", "Ann", "F", item, "Lee", length if play else None, level, "Town, ST", "PUT",
            page, 1.5e12, session, song if play else None, 200, ts, '"agent"', user, file_date)


def log_rows():
    return [
        event("10", 1, 0, ms(2024, 11, 30), dt.date(2024, 11, 30)),
        event("10", 1, 1, ms(2024, 11, 30, 13), dt.date(2024, 11, 30), song="Song B", artist="Other", length=100.0),
        event("10", 1, 1, ms(2024, 11, 30, 13), dt.date(2024, 11, 30), song="Song B", artist="Other", length=100.0),  # repeat
        event("", 2, 0, ms(2024, 12, 1), dt.date(2024, 12, 1)),                                                      # guest play
        event("11", 3, 0, ms(2024, 11, 30, 23), dt.date(2024, 12, 2), level="paid"),                                  # late row
        event("11", 3, 1, ms(2024, 12, 2), dt.date(2024, 12, 2), page="Home"),
    ]


def catalog(spark):
    return spark.createDataFrame([
        (1, "AR1", None, None, "", "Band", "SO1", "Song A", 200.5, 0),
        (1, "AR2", 1.0, 2.0, "Here", "Band", "SO2", "Song A", 200.5, 1999),   # second song with the same key
        (1, "AR1", None, None, "", "Band", "SO1", "Song A", 200.5, 0),        # repeated song file
    ], SONG_DDL)


def test_hashed_period_load_is_idempotent_and_keeps_other_months(spark, tmp_path):
    log = spark.createDataFrame(log_rows(), LOG_DDL)
    out = str(tmp_path / "hashed")
    nov = L.run_hashed_period_load(spark, log, catalog(spark), out, 2024, 11).collect()
    # Nov file plays: Song A matches three catalog rows (the repeated song file too),
    # the two Song B rows match none and are kept with NULL ids.
    assert len(nov) == 5 and sum(r["song_id"] is None for r in nov) == 2
    L.run_hashed_period_load(spark, log, catalog(spark), out, 2024, 12)
    again = L.run_hashed_period_load(spark, log, catalog(spark), out, 2024, 11)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, nov))
    assert spark.read.parquet(f"{out}/songplays").count() == 5 + 6
    # A reload of a period that now has no plays replaces it, and the empty fact fails the run.
    from starloom.operators.quality import CheckFailed
    with pytest.raises(CheckFailed):
        L.run_hashed_period_load(spark, log.filter("page <> 'NextSong' OR file_date >= '2024-12-01'"), catalog(spark), out, 2024, 11)
    assert spark.read.parquet(f"{out}/songplays").count() == 6
    assert spark.read.parquet(f"{out}/time").groupBy("start_time").count().filter("count > 1").count() == 0


def test_backfill_replaces_only_its_months(spark, tmp_path):
    log = spark.createDataFrame(log_rows(), LOG_DDL)
    out = str(tmp_path / "backfill")
    whole = sorted(map(tuple, L.backfill_months(spark, log, catalog(spark), out).collect()))
    # Each Song A play matches three catalog rows; the Song B plays match none.
    assert len(whole) == 3 + 1 + 1 + 3 + 3
    again = L.backfill_months(spark, log, catalog(spark), out)
    assert sorted(map(tuple, again.collect())) == whole
    # Rebuild November from a log without the repeated row; December stays as it was.
    L.backfill_months(spark, log.filter("NOT (itemInSession = 1 AND sessionId = 1)"), catalog(spark), out, (2024, 11), (2024, 11))
    table = spark.read.parquet(out)
    assert table.filter("month = 11").count() == 3 + 3 and table.filter("month = 12").count() == 3
    # Rebuilding December from a log without December plays empties that month.
    L.backfill_months(spark, log.filter("userId <> ''"), catalog(spark), out, (2024, 12), (2024, 12))
    table = spark.read.parquet(out)
    assert table.filter("month = 12").count() == 0 and table.filter("month = 11").count() == 6


def test_incremental_load_twice_changes_nothing(spark, tmp_path):
    raw = spark.createDataFrame(log_rows(), LOG_DDL).select(*[F.col(c).cast("string") for c in L.EVENT_KEYS])
    star = str(tmp_path / "star")
    first, _ = L.run_incremental_load(spark, raw, catalog(spark), star)
    rows1 = sorted(map(tuple, first.collect()))
    second, counts = L.run_incremental_load(spark, raw, catalog(spark), star)
    assert sorted(map(tuple, second.collect())) == rows1
    assert len(rows1) == 9 and sorted(r[0] for r in rows1) == list(range(9))
    assert {r["table"]: r["row_count"] for r in counts.collect()}["songs"] == 2


def test_user_merge_keeps_latest_level_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "users")
    log = spark.createDataFrame(log_rows(), LOG_DDL)
    first = sorted(map(tuple, L.merge_users(spark, log, path).collect()))
    assert sorted(map(tuple, L.merge_users(spark, log, path).collect())) == first
    upgrade = spark.createDataFrame([event("10", 9, 0, ms(2025, 1, 5), dt.date(2025, 1, 5), level="paid")], LOG_DDL)
    older = spark.createDataFrame([event("11", 0, 0, ms(2024, 1, 1), dt.date(2024, 1, 1), level="free")], LOG_DDL)
    L.merge_users(spark, upgrade, path)
    merged = {r["user_id"]: r["level"] for r in L.merge_users(spark, older, path).collect()}
    assert merged == {10: "paid", 11: "paid"}
    assert S.latest_version(spark, path) == 4


def _land_day(spark, landing, rows):
    day = rows[0][-1]
    df = spark.createDataFrame(rows, LOG_DDL)
    df.select(*[F.col(c).cast("string") for c in L.EVENT_KEYS], "file_date").coalesce(1).write.json(os.path.join(landing, day.isoformat()))


def test_stream_ingest_survives_restart_without_double_counting(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "plays"), str(tmp_path / "ckpt")
    rows = log_rows()
    by_day = {}
    for r in rows:
        by_day.setdefault(r[-1], []).append(r)
    days = sorted(by_day)
    for d in days[:2]:
        _land_day(spark, landing, by_day[d])
    ST.ingest_plays(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    # A later file re-delivers an already ingested play.
    by_day[days[2]].append(rows[0][:-1] + (days[2],))
    _land_day(spark, landing, by_day[days[2]])
    ST.ingest_plays(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    got = ST.read_plays(spark, table).collect()
    assert len(got) == 4  # distinct plays: two for user 10, one guest, one late
    first = [r for r in got if r["user_id"] == 10 and r["item_in_session"] == 0]
    assert len(first) == 1 and first[0]["file_date"] == days[0]

    counts_table, counts_ckpt = str(tmp_path / "hourly"), str(tmp_path / "hourly_ckpt")
    ST.count_plays_per_hour(spark, landing, counts_table, counts_ckpt, files_per_batch=1).awaitTermination()
    hours = {r["window_start"]: r["plays"] for r in ST.read_hourly_counts(spark, counts_table).collect()}
    assert hours[dt.datetime(2024, 11, 30, 12)] == 2 and hours[dt.datetime(2024, 11, 30, 23)] == 1


def test_access_log_parse_sets_aside_bad_lines(spark, tmp_path):
    lines = spark.createDataFrame([
        ('10.0.0.1 - - [01/Jul/1995:00:00:01 -0400] "GET /history/apollo/ HTTP/1.0" 200 6245',),
        ('host.example - - [01/Jul/1995:00:00:06 -0400] "GET /shuttle/countdown/?a=1 HTTP/1.0" 304 -',),
        ('host.example - - [01/Jul/1995:00:00:09 -0400] "GET /x',),          # cut short
        ('',),
    ], "value string")
    good, counts = W.split_and_write(lines, str(tmp_path / "log"))
    rows = {r["host"]: r for r in good.collect()}
    assert counts == {"parsed": 2, "rejected": 2}
    assert rows["10.0.0.1"]["event_time"] == dt.datetime(1995, 7, 1, 4, 0, 1) and rows["10.0.0.1"]["content_size"] == 6245
    assert rows["host.example"]["content_size"] == 0 and rows["host.example"]["endpoint"] == "/shuttle/countdown/?a=1"
    assert W.rejected_lines(spark, str(tmp_path / "log")).count() == 2


def test_sources_stage_json_keep_empty_strings_and_unwrap(spark, tmp_path):
    folder = tmp_path / "json" / "2018" / "11"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(json.dumps({"userId": "26", "ts": 1541105830796, "extra": 1}) + "\n")
    staged = S.stage_json_auto(spark, str(tmp_path / "json"), ["userId", "ts"], {"userId": "int", "ts": "bigint"}).first()
    assert (staged["userId"], staged["ts"]) == (26, 1541105830796)
    by_path = S.stage_json_paths(spark, str(tmp_path / "json"), {"user": "$.userId", "t": "$['ts']"}, {"user": "int"}).first()
    assert (by_path["user"], by_path["t"]) == (26, "1541105830796")

    env = tmp_path / "env.json"
    env.write_text(json.dumps({"data": [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}]}, indent=2))
    from pyspark.sql import types as T
    el = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    assert sorted(r["id"] for r in S.unwrap_json_envelope(spark, str(env), el).collect()) == [1, 2]

    csv = tmp_path / "rows.csv"
    csv.write_text('id;name\n1;""\n2;"x"\n')
    rows = S.stage_delimited(spark, str(csv), "id int, name string", sep=";", skip_header=True).orderBy("id").collect()
    assert [r["name"] for r in rows] == ["", "x"]
    assert S.source_manifest(spark, str(tmp_path), glob="*.csv").count() == 1


def test_enrich_from_api_fetches_each_url_once(spark):
    df = spark.createDataFrame([("u1",), ("u2",), ("u1",)], "uri string")

    def fetch(url):
        return json.dumps({"dados": {"id": url[-1]}})

    got = {r["url"]: json.loads(r["body"])["dados"]["id"] for r in X.enrich_from_api(df, "uri", fetch).collect()}
    assert got == {"u1": "1", "u2": "2"}


EXPENSE_DDL = ("name string, deputyDocumentId string, registerId string, deputyDocumentNu string, legislatureNu int, "
               "stateCode string, party string, legislatureId int, subQuotaNu string, description string, "
               "subQuotaSpecificationNu string, specificationDescription string, provider string, providerDocumentId string, "
               "number string, documentType string, emissionDate timestamp_ntz, documentValue decimal(9,2), glValue decimal(9,2), "
               "liqValue decimal(9,2), month int, year int, parcelNu string, passenger string, flight string, batchNu int, "
               "refundNu string, restitutionNu string, deputyId bigint, documentId bigint, documentUrl string")


def expense(doc, parcel, register="204554", when=dt.datetime(2020, 1, 27), value="10.00", description="COMBUSTÍVEIS  "):
    from decimal import Decimal
    v = Decimal(value)
    return ("Dep", "", register, "", 56, "SP", "PT", 56, "3", description, "", "", "posto ltda", "12.345.678/0001-90", "", "0",
            when, v, v, v, 1, 2020, parcel, "", "", 1, "", "", None if register == "" else int(register), doc, "http://doc")


def test_fact_expenses_skips_loaded_lines_but_adds_new_instalments(spark, tmp_path):
    first = spark.createDataFrame([expense(1, "1"), expense(1, "1"), expense(2, "0", register="", when=None)], EXPENSE_DDL)
    wh = X.Warehouse(spark, str(tmp_path / "wh"))
    X.load_expense_year(wh, first, 2020)
    later = spark.createDataFrame([expense(1, "1"), expense(1, "2"), expense(2, "0", register="", when=None)], EXPENSE_DDL)
    X.load_expense_year(wh, later, 2020)
    fact = wh.read("fact_expenses").collect()
    assert sorted((r["documentId"], r["parcelNu"]) for r in fact) == [(1, 1), (1, 2), (2, 0)]
    assert sorted(r["expenseId"] for r in fact) == [1, 2, 3]
    row = [r for r in fact if r["documentId"] == 2][0]
    assert row["deputyId"] == -1 and row["expenseType"] == "Combustíveis" and row["providerDocumentId"] == "12345678000190"


def test_consolidated_csv_parts_concatenate_to_one_file(spark, tmp_path):
    import csv
    import glob
    import io
    log = spark.createDataFrame(log_rows(), LOG_DDL)
    out = str(tmp_path / "csv")
    rows = L.consolidate_daily_files(log, out, partitions=3).collect()
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(out + "/part-*")))
    records = list(csv.reader(io.StringIO(text)))
    assert records[0] == L.CONSOLIDATED_COLUMNS
    assert len(records) - 1 == len(rows) == 5
    assert [r[9] for r in records[1:]] == [r["song"] for r in rows]
    assert text.splitlines()[1].startswith('"Band","Ann"')


def test_plays_etl_from_json_for_every_variant(spark, tmp_path):
    songs_dir = tmp_path / "song_data" / "A" / "B"
    songs_dir.mkdir(parents=True)
    for i, row in enumerate(catalog(spark).collect()):
        (songs_dir / f"song{i}.json").write_text(json.dumps(row.asDict()))
    log_dir = tmp_path / "log_data" / "2024" / "11"
    log_dir.mkdir(parents=True)
    names = LOG_DDL.replace(",", "").split()[0::2]
    with open(log_dir / "events.json", "w") as f:
        for r in log_rows():
            rec = dict(zip(names, r))
            rec["file_date"] = rec["file_date"].isoformat()
            rec["userId"] = str(rec["userId"])
            f.write(json.dumps(rec) + "\n")
    counts = {}
    for variant in L.VARIANTS:
        out = str(tmp_path / f"star_{variant}")
        fact = L.run_plays_etl(spark, str(tmp_path / "song_data"), str(tmp_path / "log_data"), out, variant, period=(2024, 11))
        counts[variant] = fact.count()
    # lookup: every play once; incremental: each matched play per matching catalog row;
    # lake: distinct matches on title and duration (the repeated song file collapses);
    # hashed: November's file plays, multiplied per match, unmatched kept.
    assert counts == {"lookup": 5, "incremental": 9, "lake": 6, "hashed": 5}


def test_delimited_text_comes_through_unchanged(spark, tmp_path):
    # Made up for the test: everything that could upset a delimited file.
    texts = ['a"b', "a;b", "a\\", '\\"', "x\ny", "x\r\ny", "x\ry", " both ", '"', '""', "\\n", "", "#x", ";", "\n", "\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    whole = {"sep": ";", "header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.coalesce(1).write.options(**whole).csv(str(tmp_path / "text"))
    read = S.stage_delimited(spark, str(tmp_path / "text"), "n int, text string", sep=";", skip_header=True, line_breaks_in_text=True)
    assert [r.text for r in read.orderBy("n").collect()] == texts


def test_daily_files_one_by_one_or_together_give_the_same_users(spark, tmp_path):
    # Made up for the test: a late play (earlier, but in the later file), a changed level, and a user of the second file.
    day = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    plays = [("1", 50, "free", day[0]), ("1", 10, "paid", day[1]), ("2", 60, "paid", day[1]), ("", 70, "free", day[1])]
    log = spark.createDataFrame(
        [(u, ts, level, d, "NextSong", 1, 0, "s", "a", 1.0, "F", "L", None) for u, ts, level, d in plays],
        "userId string, ts long, level string, file_date date, page string, sessionId long, itemInSession int, song string, artist string, "
        "length double, firstName string, lastName string, gender string")
    catalog = spark.createDataFrame([(1, "A1", None, None, "", "a", "S1", "s", 1.0, 0)], L.SONG_FILE_DDL)
    expected = {(1, "free", day[0]), (2, "paid", day[1])}
    for name, batches in (("single", [[day[0]], [day[1]], [day[1]]]), ("together", [day])):
        out = str(tmp_path / name)
        L.load_catalog(catalog, out)
        for days in batches:
            users = L.load_daily_files(spark, log.filter(F.col("file_date").isin(days)), out)
        assert {(r.user_id, r.level, r.loaded_on) for r in users.collect()} == expected and users.count() == 2
        assert spark.read.parquet(f"{out}/songplays").filter("song_id = 'S1'").count() == 4
        assert spark.read.parquet(f"{out}/time").count() == 4


def test_a_daily_file_that_lost_its_plays_is_emptied(spark, tmp_path):
    log = read_table(spark, data_dir("sf0.001"), "play_log")
    day, other = sorted(r.file_date for r in log.filter("page = 'NextSong'").select("file_date").distinct().collect())[:2]
    L.load_catalog(read_table(spark, data_dir("sf0.001"), "song_files"), str(tmp_path))
    L.load_daily_files(spark, log.filter(F.col("file_date").isin(day, other)), str(tmp_path))
    L.load_daily_files(spark, log.filter((F.col("file_date") == day) & (F.col("page") != "NextSong")), str(tmp_path))
    assert [r.file_date for r in spark.read.parquet(f"{tmp_path}/songplays").select("file_date").distinct().collect()] == [other]
