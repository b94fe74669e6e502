"""Relational helpers, table loads, period reads, SQL functions and JSON bad records,
on rows built here (all made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starloom.functions import udf as U
from starloom.functions.text import normalize_code
from starloom.operators import quality as Q
from starloom.operators import relational as R
from starloom.plans.play_loads import split_bad_json
from starloom.sources import loads as LD


@pytest.fixture()
def people(spark):
    return spark.createDataFrame([(1, "ann", 10, "SP"), (2, "", 20, "RJ"), (3, None, 30, "SP"), (4, "bob", None, "MG")],
                                 "id int, name string, age int, state string")


def test_projection_filter_and_case_helpers(spark, people):
    assert R.project(people, {"who": "name", "older": F.col("age") + 1}).columns == ["who", "older"]
    assert [r["id"] for r in R.filter_values(people, equals={"state": "SP"}, not_equals={"id": 3}).collect()] == [1]
    assert sorted(r["id"] for r in R.filter_values(people, any_of={"state": ["RJ", "MG"]}).collect()) == [2, 4]
    assert sorted(r["id"] for r in R.filter_range(people, "age", 10, 30, "left").collect()) == [1, 2]
    assert sorted(r["id"] for r in R.filter_range(people, "age", 10, 30).collect()) == [1, 2, 3]
    assert [r["id"] for r in R.drop_missing_keys(people, ["name", "age"]).collect()] == [1]
    assert R.distinct_rows(people, ["state"]).count() == 3
    cast = R.cast_columns(spark.createDataFrame([("7",), ("x",)], "v string"), {"v": "int"}, strict=False).collect()
    assert [r["v"] for r in cast] == [7, None]
    flagged = R.flag_rows(people, "band", [(F.col("age") < 15, "young"), (F.col("age") < 25, "mid")], "other")
    assert [r["band"] for r in flagged.orderBy("id").collect()] == ["young", "mid", "other", "other"]
    assert [r["id"] for r in R.sort_rows(people, [F.col("age").desc_nulls_last()]).collect()] == [3, 2, 1, 4]
    assert R.preview(people, 2).count() == 2


def test_join_helpers(spark, people):
    states = spark.createDataFrame([("SP", "Sao Paulo"), ("RJ", "Rio")], "state string, state_name string")
    assert R.star_join(people, [(states, "state")]).count() == 3
    assert R.join_chain(people, [(states, "state")], "left").count() == 4
    catalog = spark.createDataFrame([("SP", 2, "b"), ("SP", 1, "a"), ("RJ", 5, "c")], "st string, rank int, tag string")
    looked = R.lookup_first(people, catalog, [("state", "st")], ["rank"], ["tag"]).orderBy("id").collect()
    assert [r["tag"] for r in looked] == ["a", "c", "a", None]
    assert R.match_inner(people, catalog, [("state", "st")]).count() == 5
    assert R.match_left(people, catalog, [("state", "st")]).count() == 6
    langs = spark.createDataFrame([(1, "en"), (2, "pt")], "lang_id int, lang string")
    films = spark.createDataFrame([(1, 1, None), (2, 2, 1)], "film int, language_id int, original_id int")
    both = R.role_join(films, langs, "lang_id", [("language_id", "l_", "inner"), ("original_id", "o_", "left")]).orderBy("film").collect()
    assert [(r["l_lang"], r["o_lang"]) for r in both] == [("en", None), ("pt", "en")]
    existing = spark.createDataFrame([(1,), (None,)], "id int")
    assert sorted(r["id"] for r in R.anti_join_new(people, existing, ["id"]).collect()) == [2, 3, 4]
    assert [r["id"] for r in R.semi_join_loaded(existing, people, ["id"]).collect()] == [1]
    labels = spark.createDataFrame([("SP", 7), ("RJ", 8)], "label string, label_id int")
    resolved = R.resolve_labels(people.withColumn("st", F.lower("state")), labels, "st", lambda c: normalize_code(c, "upper"), "state_id")
    assert sorted(r["state_id"] for r in resolved.collect()) == [7, 7, 8]


def test_table_loads_by_position_replace_and_layouts(spark, tmp_path):
    LD.reset_tables(spark, "surface_db", {"target": "a INT, b STRING, c DOUBLE"}, str(tmp_path / "tables"))
    LD.load_append(spark, spark.createDataFrame([("x", 1)], "p string, q int"), "surface_db.target", ["b", "a"])
    LD.load_append(spark, spark.createDataFrame([(2, "y", 1.5)], "p int, q string, r double"), "surface_db.target")
    assert sorted(tuple(r) for r in spark.table("surface_db.target").collect()) == [(1, "x", None), (2, "y", 1.5)]
    with pytest.raises(ValueError):
        LD.load_append(spark, spark.createDataFrame([(1,)], "p int"), "surface_db.target")
    LD.load_replace(spark, spark.createDataFrame([(9, "z", 0.0)], "p int, q string, r double"), "surface_db.target")
    assert [r["a"] for r in spark.table("surface_db.target").collect()] == [9]
    ctas = LD.create_table_as(spark.range(3).withColumn("k", F.col("id") % 2), "surface_db.ctas", str(tmp_path / "ctas"))
    assert ctas.count() == 3
    a = LD.write_distributed(spark.range(100).withColumn("k", F.col("id") % 10), "surface_db.a", "KEY", "k", buckets=4,
                             path=str(tmp_path / "a"))
    b = LD.write_distributed(spark.range(50).withColumn("k", F.col("id") % 10), "surface_db.b", "KEY", "k", buckets=4,
                             path=str(tmp_path / "b"))
    joined = a.join(b.withColumnRenamed("id", "bid"), "k")
    assert joined.count() == 500
    import contextlib
    import io
    buf = io.StringIO()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(buf):
            joined.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = buf.getvalue()
    assert "SortMergeJoin" in plan and "Exchange" not in plan  # co-located: no shuffle under the join
    even = LD.write_distributed(spark.range(10), "surface_db.even", "EVEN", sort_key=["id"], path=str(tmp_path / "even"))
    assert even.count() == 10


def test_stage_and_check_and_backfill_periods(spark, tmp_path):
    staged = LD.stage_and_check(spark.range(3), str(tmp_path / "stage"))
    assert staged.count() == 3
    with pytest.raises(Q.CheckFailed):
        LD.stage_and_check(spark.range(0), str(tmp_path / "empty"))
    src = spark.createDataFrame([(2020, 1, 5.0), (2020, 2, 7.0), (2021, 1, 1.0)], "y int, m int, v double")
    out = str(tmp_path / "periods")
    LD.backfill_periods(src, out, ["y"], lambda d: d.groupBy("y", "m").agg(F.sum("v").alias("v")))
    LD.backfill_periods(src.withColumn("v", F.col("v") * 10), out, ["y"], lambda d: d.groupBy("y", "m").agg(F.sum("v").alias("v")),
                        where=F.col("y") == 2021)
    got = {(r["y"], r["m"]): r["v"] for r in spark.read.parquet(out).collect()}
    assert got == {(2020, 1): 5.0, (2020, 2): 7.0, (2021, 1): 10.0}


def test_period_and_split_gzip_reads_and_sql_views(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "logs" / "2018" / "11"))
    assert LD.read_period(spark, str(tmp_path / "logs" / "{year}" / "{month}"), dt.date(2018, 11, 1)).count() == 4
    df = spark.createDataFrame([(i, f"r{i}") for i in range(20)], "id int, v string")
    df.repartition(3).write.option("compression", "gzip").csv(str(tmp_path / "gz" / "part"))
    back = LD.read_split_gzip(spark, str(tmp_path / "gz" / "part") + "/part-", "id int, v string", partitions=4)
    assert back.count() == 20 and back.rdd.getNumPartitions() == 4
    res = LD.sql_over_views(spark, "SELECT COUNT(*) AS n FROM t WHERE ID > 9", t=df).first()["n"]
    assert res == 10


def test_sql_functions_event_features_and_regex_map(spark):
    U.register_sql_functions(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = spark.sql("SELECT get_hour(1541105830796L) AS h, is_home('Home') AS a, is_home('NextSong') AS b").first()
    assert (row["h"], row["a"], row["b"]) == (20, 1, 0)
    ev = spark.createDataFrame([(1541105830796, "Submit Downgrade")], "ts long, page string")
    f = U.event_features(ev).first()
    assert (f["hour"], f["downgraded"], f["is_home"]) == (20, 1, 0)
    m = U.regex_to_map(spark.createDataFrame([("a=1;b=2",)], "s string"), "s", r"a=(\d+);b=(\d+)", ["a", "b"]).first()["fields"]
    assert m == {"a": "1", "b": "2"}
    doubled = U.map_column(spark.createDataFrame([(1,), (2,)], "x long"), "x", lambda v: v * 2, "long", "y")
    assert sorted(r["y"] for r in doubled.collect()) == [2, 4]


def test_split_bad_json_sets_aside_corrupt_and_non_digit_rows(spark, tmp_path):
    src = tmp_path / "events"
    src.mkdir()
    (src / "a.json").write_text("\n".join([json.dumps({"ts": 1541105830796, "userId": "26"}),
                                           json.dumps({"ts": 1541105830797, "userId": ""}),
                                           '{"ts": 15411058, "userId": "7"',  # corrupt line made up for the test
                                           json.dumps({"ts": "1.54111E+12", "userId": "8"})]) + "\n")
    counts = {r["check"]: r["rows"] for r in split_bad_json(spark, str(src), "ts string, userId string", ["ts", "userId"],
                                                            str(tmp_path / "out")).collect()}
    assert counts == {"unparsable": 1, "not_digits": 2, "kept": 1}
