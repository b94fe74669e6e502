"""End-to-end play-star loads: raw catalog and event log in, star tables out.

* ``run_lookup_load``      -- every play, one song per play, first row per dimension key
* ``run_incremental_load`` -- typed staging, append only matched unseen plays and unseen keys
* ``run_lake_load``        -- partitioned columnar lake tables, overwritten on each run
* ``run_hashed_period_load`` -- one period's events, fact keyed by content hash, idempotent
* ``backfill_months``      -- rebuild a range of monthly fact partitions in one job
* ``merge_users``          -- user dimension holding each user's latest level, swapped in safely

Only writes and checks start Spark jobs; every step in between is a lazy plan.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from starloom.functions.text import digits_to_long
from starloom.functions.time import date_parts, from_epoch_ms, in_months
from starloom.operators import keys as K
from starloom.operators import quality as Q
from starloom.operators.relational import anti_join_null_safe
from starloom.plans import plays as P
from starloom.sources.files import all_text_schema, read_current, read_json_tree, read_or_empty, write_many_folders, write_partitioned, write_version

SONG_FILE_DDL = ("num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, artist_location STRING, "
                 "artist_name STRING, song_id STRING, title STRING, duration DOUBLE, year INT")
EVENT_KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page",
              "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
EVENT_TYPES = {"itemInSession": "int", "length": "double", "registration": "double", "sessionId": "bigint", "status": "int", "ts": "bigint"}


def read_song_files(spark: SparkSession, path: str) -> DataFrame:
    """The song catalog from a tree of JSON files, with its declared schema."""
    return read_json_tree(spark, path, SONG_FILE_DDL)


def read_event_text(spark: SparkSession, path: str) -> DataFrame:
    """The event log from JSON lines, every key as text under its own name."""
    return read_json_tree(spark, path, all_text_schema(EVENT_KEYS))


def type_events(raw: DataFrame) -> DataFrame:
    """Raw event text to the typed log shape (``userId`` stays text); other columns pass through."""
    typed = [F.col(k).try_cast(EVENT_TYPES[k]).alias(k) if k in EVENT_TYPES else F.col(k) for k in EVENT_KEYS]
    return raw.select(*typed, *[c for c in raw.columns if c not in EVENT_KEYS])


def staged_events(raw: DataFrame) -> DataFrame:
    """Typed staging rows with snake_case names; empty or non-numeric user ids become NULL."""
    ts = F.col("ts").try_cast("bigint")
    reg = F.col("registration").try_cast("double").cast("bigint")
    return raw.select(
        digits_to_long("userId").alias("user_id"),
        from_epoch_ms(ts).alias("start_time"),
        from_epoch_ms(reg).alias("registration_time"),
        F.col("sessionId").try_cast("bigint").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        "page", "level", "song", "artist",
        F.col("length").try_cast("double").alias("length"),
        F.col("status").try_cast("int").alias("status"),
    )


def stage_events(raw: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Replace the staging table with the typed rows, counting bad user ids while writing."""
    obs = Observation("staged_events")
    bad = ~F.coalesce(F.col("userId").rlike("^[0-9]+$"), F.lit(False))
    staged = raw.observe(obs, F.count_if(bad).alias("bad_user_ids"))
    staged_events(staged).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path), int(obs.get["bad_user_ids"])


# --------------------------------------------------------------------------- lookup

def catalog_dimensions(catalog: DataFrame) -> dict[str, DataFrame]:
    """Songs and artists, keeping the first row per id."""
    songs = K.pick_per_key(P.dim_songs(catalog), ["song_id"], ["title", "artist_id", "year", "duration"], "first")
    return {
        "songs": songs.select("song_id", "title", "artist_id", "year", "duration"),
        "artists": P.dim_artists_first(catalog).select("artist_id", "name", "location", "latitude", "longitude"),
    }


def lookup_dimensions(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Dimensions keeping the first row per key: users by earliest play, songs by
    song_id, artists by artist_id, time by start_time (weekday Monday = 0)."""
    return {"users": P.dim_users_first(log), **catalog_dimensions(catalog), "time": P.dim_time_plays(log, weekday="monday0")}


def run_lookup_load(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write the four dimensions and the fact, require rows in every table, return the fact."""
    dims = lookup_dimensions(log, catalog)
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    P.fact_plays_lookup(log, catalog).write.mode("overwrite").parquet(f"{out}/songplays")
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in [*dims, "songplays"]}
    Q.require(Q.check_has_rows(tables))
    return tables["songplays"]


# --------------------------------------------------------------------------- daily files

DAILY_USERS_DDL = "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING, loaded_on DATE"


def load_catalog(catalog: DataFrame, out: str) -> None:
    """Store songs and artists, one row per id, and the songs that plays are looked up in."""
    tables = {**catalog_dimensions(catalog), "song_lookup": P.one_song_per_key(catalog)}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")


def first_users(plays: DataFrame) -> DataFrame:
    """One row per user, as of the first play in the earliest daily file that has one."""
    order = ["file_date", "ts", "sessionId", "itemInSession", "level", "firstName", "lastName", "gender"]
    first = plays.filter(P.known_user()).groupBy(P.user_id().alias("user_id")).agg(F.min(F.struct(*order)).alias("_f"))
    return first.select("user_id", *[F.col(f"_f.{source}").alias(name) for name, source in P.USER_ATTRS.items()], F.col("_f.file_date").alias("loaded_on"))


def load_daily_files(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Add the daily files in ``log`` to the star: all their plays, and the users and times not stored yet.

    Files that wait together are loaded in one pass, which gives what loading
    them one by one in date order would. Stored users and times stay as they
    are, whatever a later file says. A file that is loaded again replaces its
    own plays and adds no user or time. Returns the users.
    """
    plays = log.filter(P.is_play())
    fact = P.play_fact_lookup(plays, spark.read.parquet(f"{out}/song_lookup"), keep=["file_date"])
    fact.hint("rebalance", "file_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(f"{out}/songplays")
    # Spark overwrites only partitions that get rows; a file that has lost all its plays is emptied here.
    emptied = log.select("file_date").distinct().join(plays.select("file_date").distinct(), "file_date", "left_anti")
    for row in emptied.where(F.col("file_date").isNotNull()).collect():
        fact.drop("file_date").limit(0).write.mode("overwrite").parquet(f"{out}/songplays/file_date={row.file_date}")
    users = read_or_empty(spark, f"{out}/users", DAILY_USERS_DDL)
    first_users(plays).join(users, "user_id", "left_anti").write.mode("append").parquet(f"{out}/users")
    times = read_or_empty(spark, f"{out}/time", DIM_DDL["time"])
    P.dim_time_plays(plays, weekday="monday0").join(times, "start_time", "left_anti").write.mode("append").parquet(f"{out}/time")
    return read_or_empty(spark, f"{out}/users", DAILY_USERS_DDL)


# --------------------------------------------------------------------------- incremental

FACT_DDL = ("songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id BIGINT, level STRING, song_id STRING, artist_id STRING, "
            "session_id BIGINT, location STRING, user_agent STRING")
DIM_DDL = {
    "users": "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING",
    "songs": "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE",
    "artists": "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
    "time": "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT",
}
DIM_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def run_incremental_load(spark: SparkSession, raw_events: DataFrame, catalog: DataFrame, star: str) -> tuple[DataFrame, DataFrame]:
    """Stage events and songs, append matched plays the fact lacks (ids after the
    current maximum, else from 0) and dimension rows with unseen non-NULL keys.

    Returns (fact after the load, row counts of every table). Running twice on
    the same input appends nothing the second time.
    """
    type_events(raw_events).write.mode("overwrite").parquet(f"{star}/staging_events")
    catalog.write.mode("overwrite").parquet(f"{star}/staging_songs")
    log = spark.read.parquet(f"{star}/staging_events")
    songs = spark.read.parquet(f"{star}/staging_songs")

    existing = read_or_empty(spark, f"{star}/songplays", FACT_DDL)
    start = K.next_key_after(existing, "songplay_id", 0)
    seen = existing.select("start_time", "user_id", "session_id")
    rows = P.matched_plays(log, songs)
    rows = rows.select("ts", "itemInSession", F.col("song_id"), F.col("artist_id"),
                       from_epoch_ms("ts").alias("start_time"), P.user_id().alias("user_id"), "level",
                       F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    fresh = anti_join_null_safe(rows, seen, ["start_time", "user_id", "session_id"])
    keyed = K.assign_surrogate_keys(fresh, ["ts", "session_id", "itemInSession", *P.TIE_BREAK], "songplay_id", start=start)
    keyed.select(*[c.split(" ")[0] for c in FACT_DDL.split(", ")]).write.mode("append").parquet(f"{star}/songplays")
    fact = spark.read.parquet(f"{star}/songplays")

    candidates = {
        "users": P.dim_users_by_level(log),
        "songs": P.dim_songs(songs),
        "artists": P.dim_artists(songs),
        "time": P.dim_time(fact, "start_time", "sunday0"),
    }
    for name, batch in candidates.items():
        key = DIM_KEYS[name]
        current = read_or_empty(spark, f"{star}/{name}", DIM_DDL[name])
        new = batch.filter(F.col(key).isNotNull()).join(current.select(key), key, "left_anti").distinct()
        new.write.mode("append").parquet(f"{star}/{name}")
    names = ["staging_events", "staging_songs", "songplays", *candidates]
    counts = Q.table_counts({n: spark.read.parquet(f"{star}/{n}") for n in names})
    return fact, counts


# --------------------------------------------------------------------------- lake

def run_lake_load(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write songs (by year, artist), artists, users, time and plays (by year, month)
    as Parquet, overwriting earlier output; return the fact as written."""
    songs = P.dim_songs(catalog)
    write_many_folders(songs, f"{out}/songs", ["year", "artist_id"])
    P.dim_artists(catalog).write.mode("overwrite").parquet(f"{out}/artists")
    P.dim_users_by_level(log).write.mode("overwrite").parquet(f"{out}/users")
    time = P.dim_time_plays(log, weekday="sunday1")
    write_partitioned(time, f"{out}/time", ["year", "month"])
    fact = P.lake_facts(log, catalog)
    write_partitioned(fact, f"{out}/songplays", ["year", "month"])
    written = spark.read.parquet(f"{out}/songplays")
    return written.select("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
                          F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


# --------------------------------------------------------------------------- hashed, per period

HASHED_DIM_DDL = {
    "users": "userid BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING",
    "songs": "songid STRING, title STRING, artistid STRING, year INT, duration DOUBLE",
    "artists": "artistid STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
    "time": "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT",
}


def run_hashed_period_load(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str, year: int, month: int) -> DataFrame:
    """Load one month of daily files: replace that month's fact partition (so a
    rerun changes nothing), append distinct unseen dimension rows, fail when any
    table is empty. Returns the month's fact rows."""
    period = log.filter(in_months("file_date", (year, month), (year, month), "date"))
    period.write.mode("overwrite").parquet(f"{out}/staging_events/period={year:04d}-{month:02d}")
    staged = spark.read.parquet(f"{out}/staging_events/period={year:04d}-{month:02d}")

    # The period's partition folder is overwritten as a whole, so a reload replaces
    # it even when the period now has fewer (or no) plays; other periods are untouched.
    part = f"{out}/songplays/period_year={year}/period_month={month}"
    P.hashed_facts(staged, catalog).write.mode("overwrite").parquet(part)
    month_fact = spark.read.parquet(part)

    users = P.dim_users_by_level(staged).withColumnRenamed("user_id", "userid")
    songs = P.dim_songs(catalog).withColumnRenamed("song_id", "songid").withColumnRenamed("artist_id", "artistid")
    artists = P.dim_artists(catalog).withColumnRenamed("artist_id", "artistid")
    time = month_fact.select("start_time", *date_parts("start_time", weekday="sunday0"))
    for name, batch in {"users": users, "songs": songs, "artists": artists, "time": time}.items():
        current = read_or_empty(spark, f"{out}/{name}", HASHED_DIM_DDL[name])
        # Only whole rows not stored yet are appended (NULLs compare equal), so a rerun adds nothing.
        anti_join_null_safe(batch.distinct(), current, batch.columns).write.mode("append").parquet(f"{out}/{name}")
    tables = {n: spark.read.parquet(f"{out}/{n}") for n in ["users", "songs", "artists", "time"]}
    tables["songplays"] = month_fact
    Q.require(Q.check_has_rows(tables))
    return month_fact


# --------------------------------------------------------------------------- backfill

def backfill_months(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str,
                    first: tuple[int, int] | None = None, last: tuple[int, int] | None = None) -> DataFrame:
    """Rebuild every month in [first, last] (by UTC month of ts) in one job; each month
    is its own partition, months outside the range are untouched, reruns are idempotent.
    An open end of the range reaches as far as the log or the stored months do, so a
    month whose plays are gone is emptied."""
    ym = F.col("year") * 100 + F.col("month")
    stored = read_or_empty(spark, out, BACKFILL_DDL).select("year", "month").distinct().collect() if first is None or last is None else []
    if first is not None:
        log = log.filter(F.col("ts") >= _month_start_ms(*first))
    if last is not None:
        log = log.filter(F.col("ts") < _month_start_ms(*_next_month(last)))
    facts = P.backfill_facts(log, catalog)
    (facts.hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("year", "month").parquet(out))
    # Months in range without new rows are replaced by an empty partition too.
    written = {(r["year"], r["month"]) for r in facts.select("year", "month").distinct().collect()}
    known = {(r["year"], r["month"]) for r in stored}
    in_range = _months(first, last) if first and last else [p for p in known if (not first or p >= tuple(first)) and (not last or p <= tuple(last))]
    empty = facts.limit(0).drop("year", "month")
    for y, m in in_range:
        if (y, m) not in written:
            empty.write.mode("overwrite").parquet(f"{out}/year={y}/month={m}")
    table = read_or_empty(spark, out, BACKFILL_DDL)
    if first is not None:
        table = table.filter(ym >= first[0] * 100 + first[1])
    if last is not None:
        table = table.filter(ym <= last[0] * 100 + last[1])
    return table.select("start_time", "user_id", "session_id", "song_id", "artist_id",
                        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


BACKFILL_DDL = ("start_time TIMESTAMP_NTZ, user_id BIGINT, session_id BIGINT, song_id STRING, artist_id STRING, "
                "year INT, month INT")


def _next_month(month: tuple[int, int]) -> tuple[int, int]:
    return (month[0] + 1, 1) if month[1] == 12 else (month[0], month[1] + 1)


def _months(first: tuple[int, int], last: tuple[int, int]):
    month = tuple(first)
    while month <= tuple(last):
        yield month
        month = _next_month(month)


def _month_start_ms(year: int, month: int) -> int:
    """First millisecond of a UTC month."""
    return calendar.timegm((year, month, 1, 0, 0, 0)) * 1000


# --------------------------------------------------------------------------- users

USERS_LATEST_DDL = ("user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING, "
                    "last_play_time TIMESTAMP_NTZ")


def merge_users(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Merge a batch into the versioned user table and return the new version.

    The merged table is written as a new version beside the old one, so a
    failure mid-write leaves the previous version current."""
    existing = read_current(spark, path, USERS_LATEST_DDL)
    merged = P.merge_users_latest(existing, log)
    return write_version(merged, path)


# --------------------------------------------------------------------------- query tables

QUERY_TABLES = {
    "plays_by_session": (P.plays_by_session, ["session_id"], ["item_in_session"]),
    "plays_by_user_session": (P.plays_by_user_session, ["session_id"], ["user_id", "item_in_session"]),
    "listeners_by_song": (P.listeners_by_song, ["song_title"], ["user_id"]),
}


def build_session_query_tables(spark: SparkSession, log: DataFrame, out: str, db: str = "starloom_query_tables") -> DataFrame:
    """Build the three query tables, bucketed on their partition keys and sorted on
    the full key; report rows and whether each is unique on its full key."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    report = None
    for name, (build, pk, ck) in QUERY_TABLES.items():
        table = P.build_query_table(spark, build(log), f"{db}.{name}", f"{out}/{name}", pk, ck)
        dup = Q.duplicate_groups(table, [*pk, *ck])
        counts = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")
        stats = dup.select(F.lit(name).alias("table"), (F.col("groups") == 0).alias("unique_on_key"))
        part = counts.join(stats, "table")
        report = part if report is None else report.unionByName(part)
    return report


def session_playlist(spark: SparkSession, log: DataFrame, out: str, user_id: int = 42, session_id: int | None = None,
                     db: str = "starloom_query_tables") -> DataFrame:
    """One user's playlist for one session, in item order, read from the query table
    (default session: the user's smallest session with a play)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    build, pk, ck = QUERY_TABLES["plays_by_user_session"]
    table = P.build_query_table(spark, build(log), f"{db}.plays_by_user_session", f"{out}/plays_by_user_session", pk, ck)
    if session_id is None:
        row = table.filter(F.col("user_id") == user_id).agg(F.min("session_id").alias("s")).first()
        session_id = None if row is None else row["s"]
    if session_id is None:
        return table.limit(0).select("item_in_session", "artist_name", "song_title", "user_first_name", "user_last_name")
    rows = P.key_lookup(table, ["item_in_session"], user_id=user_id, session_id=session_id)
    return rows.select("item_in_session", "artist_name", "song_title", "user_first_name", "user_last_name")


# --------------------------------------------------------------------------- consolidation and bad records

CONSOLIDATED_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "sessionId", "song", "userId"]


def consolidate_daily_files(log: DataFrame, out: str, partitions: int | None = None) -> DataFrame:
    """Write the play-relevant columns of every event with an artist as one ordered
    CSV text with a header and every field quoted, and return the rows in order.

    The text is produced in parallel: rows are range-partitioned by (file_date,
    source order) and each task writes one ordered part; the header row sorts
    before every data row, so the part files concatenated in name order are the
    single CSV file.
    """
    spark = log.sparkSession
    rows = P.consolidated_events(log)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def quoted(c):
        text = c.cast("string")
        return F.concat(F.lit('"'), F.coalesce(F.replace(text, F.lit('"'), F.lit('""')), F.lit("")), F.lit('"'))

    line = F.concat_ws(",", *[quoted(F.col(c)) for c in CONSOLIDATED_COLUMNS])
    body = rows.select(F.lit(1).alias("_h"), "file_date", "_order", line.alias("value"))
    header = spark.createDataFrame([(0, None, None, ",".join(f'"{c}"' for c in CONSOLIDATED_COLUMNS))],
                                   "_h int, file_date date, _order bigint, value string")
    text = header.unionByName(body).repartitionByRange(n, "_h", "file_date", "_order").sortWithinPartitions("_h", "file_date", "_order")
    text.select("value").write.mode("overwrite").text(out)
    return rows.orderBy("file_date", "_order").select(*CONSOLIDATED_COLUMNS)


def split_bad_records(log: DataFrame, out: str) -> DataFrame:
    """Set aside rows whose ts or userId is not all digits; write kept and set-aside
    rows in one pass (partitioned by the outcome) and count each check while writing."""
    ts_bad = ~F.coalesce(F.col("ts").cast("string").rlike("^[0-9]+$"), F.lit(False))
    user_bad = ~F.coalesce(F.col("userId").rlike("^[0-9]+$"), F.lit(False))
    obs = Observation("bad_records")
    flagged = log.withColumn("set_aside", ts_bad | user_bad).observe(
        obs,
        F.count_if(ts_bad).alias("ts_not_digits"), F.count_if(user_bad).alias("user_not_digits"),
        F.count_if(~(ts_bad | user_bad)).alias("kept"), F.count_if(ts_bad | user_bad).alias("set_aside"),
    )
    flagged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("set_aside").parquet(out)
    counts = obs.get
    rows = [(k, int(counts[k])) for k in ["ts_not_digits", "user_not_digits", "kept", "set_aside"]]
    return log.sparkSession.createDataFrame(rows, "check string, rows bigint")


# --------------------------------------------------------------------------- jobs

def _inputs(spark, root):
    from starloom.session import use_utc
    from starloom.sources.tables import read_table
    use_utc(spark)
    return read_table(spark, root, "play_log"), read_table(spark, root, "song_files")


def _scratch(spark, label):
    from starloom.session import scratch_path
    return scratch_path(spark, label)


def plays_star_daily_loads_job(spark, root):
    """Load the catalog, then the daily files, as many at a time as a month has."""
    log, catalog = _inputs(spark, root)
    out = _scratch(spark, "plays-star-daily")
    load_catalog(catalog, out)
    days = log.select(F.year("file_date").alias("year"), F.month("file_date").alias("month")).distinct().orderBy("year", "month").collect()
    for period in days:
        month = (period.year, period.month)
        users = load_daily_files(spark, log.filter(in_months("file_date", month, month, "date")), out)
    return users if days else read_or_empty(spark, f"{out}/users", DAILY_USERS_DDL)


def plays_star_lookup_load_job(spark, root):
    log, catalog = _inputs(spark, root)
    return run_lookup_load(spark, log, catalog, _scratch(spark, "plays-lookup-star"))


def plays_lake_load_job(spark, root):
    log, catalog = _inputs(spark, root)
    return run_lake_load(spark, log, catalog, _scratch(spark, "plays-lake"))


def plays_hashed_period_load_job(spark, root, year: int | None = None, month: int | None = None):
    """Default period: the latest month of daily files present."""
    log, catalog = _inputs(spark, root)
    if year is None or month is None:
        row = log.agg(F.max("file_date").alias("d")).first()
        year, month = row["d"].year, row["d"].month
    return run_hashed_period_load(spark, log, catalog, _scratch(spark, "plays-hashed"), year, month)


def plays_monthly_backfill_job(spark, root, first=None, last=None):
    log, catalog = _inputs(spark, root)
    return backfill_months(spark, log, catalog, _scratch(spark, "plays-backfill"), first, last)


def dim_users_latest_level_job(spark, root):
    log, _ = _inputs(spark, root)
    return merge_users(spark, log, _scratch(spark, "users-latest"))


def session_query_tables_job(spark, root):
    log, _ = _inputs(spark, root)
    return build_session_query_tables(spark, log, _scratch(spark, "session-tables"))


def session_playlist_lookup_job(spark, root, user_id: int = 42, session_id: int | None = None):
    log, _ = _inputs(spark, root)
    return session_playlist(spark, log, _scratch(spark, "session-tables"), user_id, session_id)


def daily_log_consolidation_job(spark, root):
    log, _ = _inputs(spark, root)
    return consolidate_daily_files(log, _scratch(spark, "event-datafile"))


def bad_record_split_job(spark, root):
    log, _ = _inputs(spark, root)
    return split_bad_records(log, _scratch(spark, "event-records"))


def split_bad_json(spark: SparkSession, path: str, schema: str, digit_cols: Sequence[str], out: str) -> DataFrame:
    """Read JSON lines as text, parse with ``from_json`` (a raw-file query on only the
    corrupt-record column is not allowed), set aside unparsable lines and rows whose
    ``digit_cols`` are not all digits, and count both while writing."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    parsed = lines.select("value", F.from_json("value", f"{schema}, _corrupt string", options).alias("r"))
    unparsable = F.col("r._corrupt").isNotNull()
    bad_digits = F.lit(False)
    for c in digit_cols:
        bad_digits = bad_digits | ~F.coalesce(F.col(f"r.{c}").cast("string").rlike("^[0-9]+$"), F.lit(False))
    obs = Observation("bad_json")
    flagged = parsed.withColumn("set_aside", unparsable | bad_digits).observe(
        obs, F.count_if(unparsable).alias("unparsable"), F.count_if(~unparsable & bad_digits).alias("not_digits"),
        F.count_if(~(unparsable | bad_digits)).alias("kept"))
    flagged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("set_aside").parquet(out)
    counts = obs.get
    return spark.createDataFrame([(k, int(counts[k])) for k in ["unparsable", "not_digits", "kept"]], "check string, rows bigint")


VARIANTS = ("lookup", "incremental", "lake", "hashed")


def run_plays_etl(spark: SparkSession, song_path: str, log_path: str, out: str, variant: str = "lake",
                  period: tuple[int, int] | None = None) -> DataFrame:
    """Raw JSON song files and event log in, the play star out, for one loader variant.

    Both inputs are read with declared schemas (the log as text under its source
    key names, then typed). ``period`` (year, month) is required by the hashed
    variant and ignored by the others. Returns the fact table as stored.
    """
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}; use one of {VARIANTS}")
    from starloom.session import use_utc
    use_utc(spark)
    songs = read_song_files(spark, song_path)
    raw = read_json_tree(spark, log_path, all_text_schema([*EVENT_KEYS, "file_date"]))
    if variant == "incremental":
        fact, _counts = run_incremental_load(spark, raw.drop("file_date"), songs, out)
        return fact
    log = type_events(raw).withColumn("file_date", F.col("file_date").cast("date"))
    if variant == "lookup":
        return run_lookup_load(spark, log, songs, out)
    if variant == "lake":
        return run_lake_load(spark, log, songs, out)
    if period is None:
        raise ValueError("the hashed variant loads one period: pass period=(year, month)")
    return run_hashed_period_load(spark, log, songs, out, period[0], period[1])
