"""Operators on small rows built here, checked against brute-force Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starloom.functions import text as T
from starloom.functions import time as TM
from starloom.operators import keys as K
from starloom.operators import quality as Q, profile
from starloom.operators.relational import anti_join_null_safe, not_in
from starloom.operators.windows import avg_events_between, suffix_count


def test_suffix_count_matches_brute_force_with_ties_and_buckets(spark):
    rng = random.Random(7)
    rows = []
    for user in ["", "42", "7"]:
        for _ in range(60):
            rows.append((user, rng.randrange(0, 500_000), rng.choice(["Home", "NextSong", "Submit Downgrade"])))
    rows += [("42", 1000, "Submit Downgrade"), ("42", 1000, "Submit Downgrade"), ("42", 1000, "Home")]  # ties, repeats
    rows += [(None, 5, "Submit Downgrade"), (None, 9, "Home")]  # a NULL user is one group
    df = spark.createDataFrame(rows, "userId string, ts long, page string")
    got = suffix_count(df, "userId", "ts", F.col("page") == "Submit Downgrade", "phase", bucket_ms=50_000).collect()
    def order(r):
        return (r[0] is None, r[0] or "", r[1], r[2], r[3])

    expected = sorted(
        ((u, t, p, sum(1 for (u2, t2, p2) in rows if u2 == u and t2 >= t and p2 == "Submit Downgrade")) for (u, t, p) in rows),
        key=order,
    )
    assert sorted(((r["userId"], r["ts"], r["page"], r["phase"]) for r in got), key=order) == expected


def test_avg_events_between_counts_open_runs_and_skips_empty_runs(spark):
    rows = [("u", 1, "NextSong"), ("u", 2, "Home"), ("u", 3, "Home"), ("u", 4, "NextSong"), ("u", 4, "NextSong"),
            ("u", 5, "Home"), ("v", 1, "NextSong")]
    df = spark.createDataFrame(rows, "userId string, ts long, page string")
    # runs: u before first Home: 1 play; between Home@3 and Home@5: 2 plays; v: 1 play; empty runs vanish.
    assert avg_events_between(df, "userId", "ts", "page", "Home", "NextSong").first()["avg_plays"] == pytest.approx(4 / 3)


def test_not_in_uses_three_valued_logic(spark):
    batch = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    empty = spark.createDataFrame([], "k int")
    plain = spark.createDataFrame([(1,)], "k int")
    assert not_in(batch, "k", with_null, "k").count() == 0
    assert sorted(r["k"] is None for r in not_in(batch, "k", empty, "k").collect()) == [False, False, True]
    assert [r["k"] for r in not_in(batch, "k", plain, "k").collect()] == [2]


def test_anti_join_null_safe_treats_nulls_as_equal(spark):
    batch = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "a int, b string")
    existing = spark.createDataFrame([(1, None), (2, "y")], "a int, b string")
    assert sorted(r["a"] for r in anti_join_null_safe(batch, existing, ["a", "b"]).collect()) == [2, 3]


def test_surrogate_keys_are_dense_ordered_and_offset(spark):
    rows = [(random.Random(i).randrange(1000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "ts long, item int").repartition(7)
    keyed = K.assign_surrogate_keys(df, ["ts", "item"], "id", start=10, num_partitions=5).collect()
    ids = sorted(r["id"] for r in keyed)
    assert ids == list(range(10, 510))
    by_id = [(r["ts"], r["item"]) for r in sorted(keyed, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


def test_pick_per_key_first_last_and_upserts(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "z"), ("a", 2, "y"), ("b", 1, "q")], "k string, t int, v string")
    first = {r["k"]: r["v"] for r in K.pick_per_key(df, ["k"], ["t"], "first").collect()}
    last = {r["k"]: r["v"] for r in K.pick_per_key(df, ["k"], ["t"], "last").collect()}
    assert first == {"a": "x", "b": "q"} and last == {"a": "z", "b": "q"}
    existing = spark.createDataFrame([("a", 0, "old"), ("c", 5, "keep")], "k string, t int, v string")
    assert {r["k"] for r in K.insert_if_absent(existing, df, ["k"], ["t"]).collect()} == {"b"}
    merged = {r["k"]: r["v"] for r in K.upsert_last_wins(existing, df, ["k"], ["t"]).collect()}
    assert merged == {"a": "z", "b": "q", "c": "keep"}


def test_hash_key_is_md5_of_concatenated_text(spark):
    import hashlib
    df = spark.createDataFrame([(7, "2018-11-01 21:01:46")], "s long, t string")
    got = df.select(K.hash_key(["s", "t"]).alias("h")).first()["h"]
    assert got == hashlib.md5(b"72018-11-01 21:01:46").hexdigest()


def test_title_case_breaks_on_any_non_alphanumeric(spark):
    df = spark.createDataFrame([("ana-maria d'ÁVILA",), ("3RD floor",), ("",), (None,), ("  SEM  PARTIDO ",)], "s string")
    got = [r["t"] for r in df.select(T.title_case("s").alias("t")).collect()]
    assert got == ["Ana-Maria D'Ávila", "3rd Floor", "", None, "  Sem  Partido "]


def test_codes_ids_and_arrays(spark):
    df = spark.createDataFrame([("12.345.678/0001-90", "https://x/api/deputados/204554", "", "{a,b}"),
                                ("", "https://x/api/deputados/abc", None, "{}")], "doc string, uri string, reg string, arr string")
    rows = df.select(T.digits_only("doc").alias("d"), T.id_from_uri("uri").alias("i"), T.int_or_unknown("reg").alias("r"),
                     T.text_to_array("arr").alias("a")).collect()
    assert rows[0]["d"] == "12345678000190" and rows[0]["i"] == 204554 and rows[0]["r"] == -1 and rows[0]["a"] == ["a", "b"]
    assert rows[1]["d"] == "" and rows[1]["i"] is None and rows[1]["r"] == -1 and rows[1]["a"] == []


def test_calendar_parts_and_weekday_conventions(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    sunday = dt.datetime(2018, 12, 30, 23, 15)
    df = spark.createDataFrame([(int(sunday.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + 123,)], "ts long")
    ts = TM.from_epoch_ms("ts")
    r = df.select(ts.alias("t"), *TM.date_parts(ts), *[TM.weekday_number(ts, c).alias(c) for c in TM.WEEKDAY_CONVENTIONS],
                  TM.date_key(ts).alias("k"), TM.from_epoch_ms("ts", whole_seconds=True).alias("s")).first()
    assert r["t"] == dt.datetime(2018, 12, 30, 23, 15, 0, 123000) and r["s"] == dt.datetime(2018, 12, 30, 23, 15)
    assert (r["hour"], r["day"], r["week"], r["month"], r["year"]) == (23, 30, 52, 12, 2018)
    assert (r["monday0"], r["sunday0"], r["sunday1"], r["iso"]) == (6, 0, 1, 7)
    assert r["k"] == 20181230
    monday = spark.createDataFrame([(dt.date(2018, 12, 31),)], "d date").select(F.weekofyear("d").alias("w"), F.year("d").alias("y")).first()
    assert (monday["w"], monday["y"]) == (1, 2018)


def test_quality_checks_fail_and_pass(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "id int, v string")
    empty = spark.createDataFrame([], "id int, v string")
    Q.require(Q.check_has_rows({"ok": ok}))
    with pytest.raises(Q.CheckFailed):
        Q.require(Q.check_has_rows({"ok": ok, "empty": empty}))
    assert Q.check_duplicates({"dup": (dup, ["id"])}).first()["groups"] == 2
    with pytest.raises(Q.CheckFailed):
        Q.require(Q.check_row_counts(ok, dup.limit(1)))
    Q.require(Q.check_row_counts(ok, dup))
    with pytest.raises(Q.CheckFailed):
        Q.require(Q.check_row_counts(ok, dup, exact=True))
    parent = spark.createDataFrame([(1,)], "id int")
    orphans = Q.check_foreign_keys({"dup.id": (dup, "id", parent, "id")}).first()
    assert orphans["orphans"] == 0 and orphans["passed"]
    c = {r["check"]: r["violations"] for r in Q.check_constraints(
        dup, not_null={"id_not_null": F.col("id").isNull()}, max_length={"v_len": ("v", 0)}, primary_key=["id"]).collect()}
    assert c == {"id_not_null": 2, "v_len": 4, "primary_key": 2}
    schema = {r["column"]: r["passed"] for r in Q.check_schema(spark, ok, [("id", "int"), ("v", "bigint"), ("w", "string")]).collect()}
    assert schema == {"id": True, "v": False, "w": False}


def _plan_text(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(extended=True)
    return buf.getvalue()


def test_key_skew_exact_and_sampled(spark):
    rows = [("hot",)] * 300 + [(f"k{i}",) for i in range(300)] + [(None,)] * 2
    df = spark.createDataFrame(rows, "key string")
    r = profile.key_skew(df, ["key"]).first()
    assert (r["distinct_values"], r["max_rows"], r["top_value"]) == (302, 300, "hot")
    assert r["mean_rows"] == pytest.approx(602 / 302) and r["skew"] == pytest.approx(300 / (602 / 302))
    s = profile.key_skew_sampled(df, ["key"], 0.5, seed=1).first()
    assert s["top_value"] == "hot" and abs(s["est_share"] - 300 / 602) < 0.1
