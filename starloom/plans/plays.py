"""Music-streaming plays: catalog and event-log dimensions, play facts, query tables
and clickstream analytics.

Inputs are the raw song catalog (one row per song file: ``num_songs, artist_id,
artist_latitude, artist_longitude, artist_location, artist_name, song_id, title,
duration, year``) and the app event log (``artist, auth, firstName, gender,
itemInSession, lastName, length, level, location, method, page, registration,
sessionId, song, status, ts, userAgent, userId, file_date``), where ``ts`` is
epoch milliseconds and a play is an event with ``page = 'NextSong'``.

Four ways of building the same star coexist because loaders differ:

* lookup      -- every play kept, at most one catalog song per play (smallest song_id)
* incremental -- only matched plays, appended once, ids continuing after the maximum
* lake        -- distinct plays matched on title and duration, partitioned by year/month
* hashed      -- every play kept, keyed by an MD5 of session and second, replaced per period

Every function takes and returns DataFrames; ``*_job`` functions read the named
tables from a folder and are the entry points a scheduler calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import digits_to_long
from starloom.functions.time import date_parts, from_epoch_ms
from starloom.operators import keys as K
from starloom.operators.relational import values_not_seen
from starloom.operators.windows import avg_events_between, event_phase
from starloom.session import scratch_path, use_utc
from starloom.sources.tables import read_table

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def known_user() -> Column:
    return F.col("userId") != F.lit("")


def has_artist() -> Column:
    return F.col("artist").isNotNull() & (F.col("artist") != F.lit(""))


def user_id() -> Column:
    """userId text as BIGINT; '' and non-digit text give NULL."""
    return digits_to_long("userId")


# --------------------------------------------------------------------------- dimensions

def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per distinct song record; year 0 (unknown) kept."""
    return catalog.filter(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute rows; one artist may have several location spellings."""
    return catalog.filter(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def dim_artists_first(catalog: DataFrame) -> DataFrame:
    """One row per artist_id, its attributes from the smallest attribute row."""
    rows = dim_artists(catalog)
    return K.pick_per_key(rows, ["artist_id"], ["name", "location", "latitude", "longitude"], "first")


USER_ATTRS = {"first_name": "firstName", "last_name": "lastName", "gender": "gender", "level": "level"}


def _user_rows(log: DataFrame) -> DataFrame:
    return log.filter(is_play() & known_user())


def dim_users_first(log: DataFrame) -> DataFrame:
    """One row per user seen in plays, attributes from the earliest play
    (ties: sessionId, then itemInSession)."""
    rows = _user_rows(log).select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession",
                                  *[F.col(src).alias(dst) for dst, src in USER_ATTRS.items()])
    first = K.pick_per_key(rows, ["user_id"], ["ts", "sessionId", "itemInSession"], "first", values=list(USER_ATTRS))
    return first.select("user_id", *USER_ATTRS)


def dim_users_by_level(log: DataFrame) -> DataFrame:
    """Distinct user attribute rows from plays: one row per level a user had."""
    return _user_rows(log).select(user_id().alias("user_id"), *[F.col(src).alias(dst) for dst, src in USER_ATTRS.items()]).distinct()


def latest_user_rows(log: DataFrame) -> DataFrame:
    """Per user, attributes of the latest play (ties: greatest sessionId, then
    itemInSession) and its time as ``last_play_time``."""
    rows = _user_rows(log).select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession",
                                  *[F.col(src).alias(dst) for dst, src in USER_ATTRS.items()])
    # Attributes only break ties between rows equal on the declared order.
    order = ["ts", "sessionId", "itemInSession", *K.nulls_low(*USER_ATTRS)]
    last = K.pick_per_key(rows, ["user_id"], order, "last", values=[*USER_ATTRS, "ts"])
    return last.select("user_id", *USER_ATTRS, from_epoch_ms("ts").alias("last_play_time"))


def merge_users_latest(existing: DataFrame, log: DataFrame) -> DataFrame:
    """Merge a batch of plays into a user table: a user's row is replaced when the
    batch's latest play is at or after the stored ``last_play_time``. Idempotent."""
    batch = latest_user_rows(log)
    cols = ["user_id", *USER_ATTRS, "last_play_time"]
    # Existing rows lose ties to the batch; rows only in one side are kept.
    return K.upsert_last_wins(existing.select(*cols), batch.select(*cols), ["user_id"], ["last_play_time"])


def dim_time(times: DataFrame, start_col: str, weekday: str) -> DataFrame:
    """Calendar parts (UTC) of each distinct timestamp in ``start_col``."""
    distinct = times.select(F.col(start_col).alias("start_time")).distinct()
    return distinct.select("start_time", *date_parts("start_time", weekday=weekday))


def dim_time_plays(log: DataFrame, weekday: str = "sunday1") -> DataFrame:
    """Time dimension from every distinct play ``ts`` (deduplicated as epoch numbers)."""
    ts = log.filter(is_play()).select("ts").distinct()
    start = ts.select(from_epoch_ms("ts").alias("start_time"))
    return start.select("start_time", *date_parts("start_time", weekday=weekday))


# --------------------------------------------------------------------------- facts

MATCH_FULL = (("song", "title"), ("artist", "artist_name"), ("length", "duration"))
MATCH_TITLE_DURATION = (("song", "title"), ("length", "duration"))


def _match(left: DataFrame, right: DataFrame, pairs) -> Column:
    cond = None
    for l, r in pairs:
        term = left[l] == right[r]
        cond = term if cond is None else cond & term
    return cond


def one_song_per_key(catalog: DataFrame) -> DataFrame:
    """Catalog reduced to one song per (title, artist_name, duration): the smallest song_id."""
    best = catalog.groupBy("title", "artist_name", "duration").agg(F.min(F.struct("song_id", "artist_id")).alias("_s"))
    return best.select("title", "artist_name", "duration", F.col("_s.song_id").alias("song_id"), F.col("_s.artist_id").alias("artist_id"))


def play_fact_lookup(log: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per play, resolved to at most one song and artist (NULL on a miss); ``keep`` names further log columns."""
    p = log.filter(is_play())
    c = one_song_per_key(catalog)
    joined = p.join(c, _match(p, c, MATCH_FULL), "left")
    return joined.select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts", "song", "artist", "length",
        c["song_id"], c["artist_id"], *keep,
    )


def play_fact_matched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (ts, user, session, song, artist) of plays matching the catalog on
    title and duration (artist not compared).

    The result is distinct over its own columns, so plays are projected and
    deduplicated before the join, which only shrinks the shuffled input.
    """
    p = log.filter(is_play()).select("ts", user_id().alias("user_id"), F.col("sessionId").alias("session_id"), "song", "length").distinct()
    c = catalog.select("title", "duration", "song_id", "artist_id").distinct()
    joined = p.join(c, _match(p, c, MATCH_TITLE_DURATION), "inner")
    return joined.select("ts", "user_id", "session_id", "song_id", "artist_id").distinct()


def play_fact_surrogate_keys(log: DataFrame, start: int = 1) -> DataFrame:
    """Every play with a dense ``songplay_id`` from ``start`` in (ts, sessionId, itemInSession) order."""
    p = log.filter(is_play()).select("ts", "sessionId", "itemInSession", user_id().alias("user_id"))
    keyed = K.assign_surrogate_keys(p, ["ts", "sessionId", "itemInSession"], "songplay_id", start=start)
    return keyed.select("songplay_id", "ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "user_id")


# Order among fact rows equal on (ts, session, item): the remaining columns, NULL first.
TIE_BREAK = ["song_id", "artist_id", "user_id", "level", "location", "user_agent"]

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def _fact_columns(df: DataFrame, start_time: Column) -> list[Column]:
    return [
        start_time.alias("start_time"), user_id().alias("user_id"), F.col("level"), F.col("song_id"), F.col("artist_id"),
        F.col("sessionId").alias("session_id"), F.col("location"), F.col("userAgent").alias("user_agent"),
    ]


def fact_plays_lookup(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lookup star fact: every play, one song per play, ids 1..n."""
    p = log.filter(is_play())
    c = one_song_per_key(catalog)
    joined = p.join(c, _match(p, c, MATCH_FULL), "left").select("ts", "itemInSession", *_fact_columns(p, from_epoch_ms("ts")))
    # The other columns only break ties between plays equal on (ts, session, item).
    keyed = K.assign_surrogate_keys(joined, ["ts", "session_id", "itemInSession", *TIE_BREAK], "songplay_id", start=1)
    return keyed.select(*FACT_COLUMNS)


def matched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays joined to every catalog row equal on title, artist name and duration."""
    p = log.filter(is_play())
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    return p.join(c, _match(p, c, MATCH_FULL), "inner")


def lake_facts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake fact: distinct plays matched on title and duration, start_time as epoch ms,
    with the UTC year and month of ``ts`` for partitioning."""
    p = log.filter(is_play()).select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "length").distinct()
    c = catalog.select("title", "duration", "song_id", "artist_id")
    joined = p.join(c, _match(p, c, MATCH_TITLE_DURATION), "inner")
    start = from_epoch_ms("ts")
    return joined.select(
        F.col("ts").alias("start_time"), user_id().alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"), F.month(start).alias("month"),
    ).distinct()


def hashed_facts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hashed fact: every play, matched on title, artist and whole-second duration
    (multiplying on several matches, NULL ids on none), keyed by
    md5(sessionId || 'yyyy-MM-dd HH:mm:ss')."""
    p = log.filter(is_play()).withColumn("_len_s", F.floor("length"))
    c = catalog.select("title", "artist_name", F.floor("duration").alias("_dur_s"), "song_id", "artist_id")
    joined = p.join(c, (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]) & (p["_len_s"] == c["_dur_s"]), "left")
    start = from_epoch_ms("ts", whole_seconds=True)
    out = joined.select(
        K.hash_key([F.col("sessionId"), F.date_format(start, "yyyy-MM-dd HH:mm:ss")]).alias("songplay_id"),
        start.alias("start_time"), user_id().alias("userid"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("sessionid"), "location", F.col("userAgent").alias("useragent"),
    )
    return out


def backfill_facts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-month fact rows: plays left-joined to the catalog on title, artist name and
    duration (multiplying on several matches), with UTC year and month of ``ts``."""
    p = log.filter(is_play())
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    joined = p.join(c, _match(p, c, MATCH_FULL), "left")
    start = from_epoch_ms("ts")
    return joined.select(start.alias("start_time"), user_id().alias("user_id"), F.col("sessionId").alias("session_id"),
                         c["song_id"], c["artist_id"], F.year(start).alias("year"), F.month(start).alias("month"))


# --------------------------------------------------------------------------- query tables

def plays_by_session(log: DataFrame) -> DataFrame:
    """Keyed by (session_id, item_in_session); the row written last wins."""
    rows = log.filter(has_artist())
    last = K.pick_per_key(rows.select("sessionId", "itemInSession", "file_date", "ts", "song", "artist", "length"),
                          ["sessionId", "itemInSession"], ["file_date", "ts", *K.nulls_low("song", "artist", "length")], "last")
    return last.select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        F.col("artist").alias("artist_name"), F.col("song").alias("song_title"), F.col("length").cast("float").alias("song_length"),
    )


def plays_by_user_session(log: DataFrame) -> DataFrame:
    """Keyed by (user_id, session_id, item_in_session); the row written last wins."""
    rows = log.filter(has_artist() & known_user()).select(
        user_id().alias("user_id"), "sessionId", "itemInSession", "file_date", "ts", "song", "artist", "firstName", "lastName")
    # The name columns only break ties between rows equal on the declared order.
    last = K.pick_per_key(rows, ["user_id", "sessionId", "itemInSession"], ["file_date", "ts", *K.nulls_low("song", "artist", "firstName", "lastName")], "last")
    return last.select(
        "user_id", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
        F.col("firstName").alias("user_first_name"), F.col("lastName").alias("user_last_name"),
    )


def listeners_by_song(log: DataFrame) -> DataFrame:
    """Keyed by (song_title, user_id); repeat listens collapse, names from the last row."""
    rows = log.filter(has_artist() & known_user()).select(
        F.col("song").alias("song_title"), user_id().alias("user_id"), "file_date", "ts", "firstName", "lastName")
    last = K.pick_per_key(rows, ["song_title", "user_id"], ["file_date", "ts", *K.nulls_low("firstName", "lastName")], "last")
    return last.select("song_title", "user_id", F.col("firstName").alias("user_first_name"), F.col("lastName").alias("user_last_name"))


def build_query_table(spark: SparkSession, df: DataFrame, name: str, path: str, partition_key: Sequence[str],
                      clustering: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Store a query table bucketed on its partition key and sorted on the full key,
    in one file per bucket. A lookup on a single-column partition key reads one bucket;
    on a wider key it skips row groups by the sorted columns' ranges."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, *partition_key).write.mode("overwrite").format("parquet").option("path", path)
       .bucketBy(n, *partition_key).sortBy(*partition_key, *clustering).saveAsTable(name))
    return spark.table(name)


def key_lookup(table: DataFrame, clustering: Sequence[str], **key) -> DataFrame:
    """Rows for a partition key (and optional clustering prefix), in clustering order."""
    cond = None
    for col, value in key.items():
        term = F.col(col) == F.lit(value)
        cond = term if cond is None else cond & term
    return table.filter(cond).orderBy(*clustering)


# --------------------------------------------------------------------------- analytics

def monthly_active_users(log: DataFrame) -> DataFrame:
    """Distinct users with a play per UTC (year, month) of ts."""
    p = log.filter(is_play() & known_user())
    start = from_epoch_ms("ts")
    return p.groupBy(F.year(start).alias("year"), F.month(start).alias("month")).agg(F.count_distinct("userId").alias("active_users"))


def monthly_active_users_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users with a play per UTC month."""
    p = log.filter(is_play() & known_user())
    start = from_epoch_ms("ts")
    return p.groupBy(F.year(start).alias("year"), F.month(start).alias("month")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("approx_active_users"))


def top_artists(log: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Artists with the most catalog-matched plays; each play counts once.

    Plays are first counted per (song, artist, length), so the semi join and the
    shuffle see one row per distinct play key instead of every play.
    """
    per_key = log.filter(is_play()).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("_n"))
    c = catalog.select("title", "artist_name", "duration")
    matched = per_key.join(c, _match(per_key, c, MATCH_FULL), "left_semi")
    counts = matched.groupBy(F.col("artist").alias("artist_name")).agg(F.sum("_n").cast("bigint").alias("plays"))
    return counts.orderBy(F.col("plays").desc(), F.col("artist_name").asc()).limit(k)


def plays_per_hour(log: DataFrame) -> DataFrame:
    return log.filter(is_play()).groupBy(F.hour(from_epoch_ms("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


def most_played_artist(log: DataFrame) -> DataFrame:
    """Artist on the most rows with a song; ties to the smallest name."""
    counts = log.filter(F.col("artist").isNotNull()).groupBy("artist").agg(F.count("song").alias("plays"))
    return counts.orderBy(F.col("plays").desc(), F.col("artist").asc()).limit(1)


def user_timeline(log: DataFrame, user: str = "42") -> DataFrame:
    rows = log.filter(F.col("userId") == F.lit(user))
    return rows.select("ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "page", "song", "level",
                       F.col("firstName").alias("first_name")).orderBy("ts", "session_id", "item_in_session")


def downgrade_phase(log: DataFrame) -> DataFrame:
    """Each event with the number of its user's downgrade submissions at or after it."""
    phased = event_phase(log.select("userId", "ts", "sessionId", "itemInSession", "page"), "userId", "ts", "page", "Submit Downgrade")
    return phased.select(F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                         F.col("itemInSession").alias("item_in_session"), "page", "phase")


def avg_plays_between_home(log: DataFrame) -> DataFrame:
    return avg_events_between(log.select("userId", "ts", "page"), "userId", "ts", "page", "Home", PLAY_PAGE)


def pages_not_visited_by_guests(log: DataFrame) -> DataFrame:
    return values_not_seen(log, "page", F.col("userId") == F.lit(""))


def title_play_counts(log: DataFrame) -> DataFrame:
    """Each play contributes its title as one line; count the lines per title."""
    return log.filter(is_play()).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Per daily file: rows, rows whose UTC day of ts precedes the file date, and the largest lag."""
    day = F.to_date(from_epoch_ms("ts"))
    lag = F.datediff(F.col("file_date"), day)
    return log.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day < F.col("file_date")).alias("late_rows"),
        F.coalesce(F.max(F.when(day < F.col("file_date"), lag)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def late_event_impact(log: DataFrame, windows=(0, 1, 2, 3)) -> DataFrame:
    """Per UTC event day of plays: plays, distinct known users, and for each reload
    window of w days the plays whose daily file arrived later than day + w, which a
    reload of that width would miss. Conditional counts in one aggregation."""
    day = F.to_date(from_epoch_ms("ts"))
    plays = log.filter(is_play()).select(day.alias("event_day"), "file_date", "userId")
    lag = F.datediff(F.col("file_date"), F.col("event_day"))
    return plays.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"),
        *[F.count_if(lag > w).alias(f"missed_{w}d") for w in windows],
    )


def user_retention_cohorts(log: DataFrame) -> DataFrame:
    """Per registration month (UTC) and month of activity: the cohort's size (known users
    registered that month), the users with a play that month, and their share.
    Users are deduplicated per (cohort, month) before counting, map-side first."""
    reg = from_epoch_ms(F.col("registration").cast("bigint"))
    start = from_epoch_ms("ts")
    users = log.filter(known_user() & F.col("registration").isNotNull()).select(
        "userId", F.date_trunc("month", reg).cast("date").alias("cohort_month"), is_play().alias("_play"),
        F.date_trunc("month", start).cast("date").alias("activity_month"))
    size = users.groupBy("cohort_month").agg(F.count_distinct("userId").alias("cohort_users"))
    active = users.filter("_play").groupBy("cohort_month", "activity_month").agg(F.count_distinct("userId").alias("active_users"))
    out = active.join(size, "cohort_month")
    return out.select("cohort_month", "activity_month", "cohort_users", "active_users",
                      (F.col("active_users") / F.col("cohort_users")).cast("double").alias("share"))


def artist_reach(log: DataFrame) -> DataFrame:
    """Per artist: plays by known users (guest plays are left out), distinct listeners, plays per listener and the share of
    the artist's plays that come from its most active listener (an aggregate over the
    per-(artist, listener) counts, so a hot listener is combined map-side)."""
    per_user = log.filter(is_play() & known_user() & F.col("artist").isNotNull()).groupBy("artist", "userId").agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_user.groupBy("artist").agg(F.sum("_n").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("listeners"),
                                         F.max("_n").alias("_top"))
    return out.select("artist", "plays", "listeners", (F.col("plays") / F.col("listeners")).cast("double").alias("plays_per_listener"),
                      (F.col("_top") / F.col("plays")).cast("double").alias("top_listener_share"))


def log_global_summary(log: DataFrame) -> DataFrame:
    return log.agg(
        F.sum("length").alias("total_length"),
        F.count_if(is_play()).alias("plays"),
        from_epoch_ms(F.min("ts")).alias("first_event"),
        from_epoch_ms(F.max("ts")).alias("last_event"),
    )


def song_key_upsert_last(catalog: DataFrame) -> DataFrame:
    """Catalog keyed by artist name only: the last song by (year, title, song_id) wins,
    showing how too narrow a key silently drops rows."""
    rows = catalog.select("artist_name", "year", "title", "song_id", "duration")
    last = K.pick_per_key(rows, ["artist_name"], ["year", "title", "song_id"], "last")
    return last.select("artist_name", "year", "title", "song_id", "duration")


def consolidated_events(log: DataFrame) -> DataFrame:
    """Play-relevant columns of every event with an artist, in file order."""
    ordered = log.withColumn("_order", F.monotonically_increasing_id()).filter(has_artist())
    return ordered.select(
        "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "sessionId", "song",
        user_id().alias("userId"), "file_date", "_order",
    )


# --------------------------------------------------------------------------- jobs

def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "play_log")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_files")


def dim_songs_job(spark, root):
    return dim_songs(_catalog(spark, root))


def dim_artists_job(spark, root):
    return dim_artists(_catalog(spark, root))


def dim_users_first_job(spark, root):
    return dim_users_first(_log(spark, root))


def dim_users_by_level_job(spark, root):
    return dim_users_by_level(_log(spark, root))


def dim_time_plays_job(spark, root):
    return dim_time_plays(_log(spark, root))


def play_fact_lookup_job(spark, root):
    return play_fact_lookup(_log(spark, root), _catalog(spark, root))


def play_fact_matched_job(spark, root):
    return play_fact_matched(_log(spark, root), _catalog(spark, root))


def play_fact_surrogate_keys_job(spark, root, start: int = 1):
    return play_fact_surrogate_keys(_log(spark, root), start)


def _stored_query_table(spark, rows, name, partition_key, clustering):
    spark.sql("CREATE DATABASE IF NOT EXISTS starloom_query_tables")
    return build_query_table(spark, rows, f"starloom_query_tables.{name}", scratch_path(spark, name), partition_key, clustering)


def plays_by_session_job(spark, root):
    return _stored_query_table(spark, plays_by_session(_log(spark, root)), "plays_by_session", ["session_id"], ["item_in_session"])


def plays_by_user_session_job(spark, root):
    return _stored_query_table(spark, plays_by_user_session(_log(spark, root)), "plays_by_user_session", ["session_id"], ["user_id", "item_in_session"])


def listeners_by_song_job(spark, root):
    return _stored_query_table(spark, listeners_by_song(_log(spark, root)), "listeners_by_song", ["song_title"], ["user_id"])


def monthly_active_users_job(spark, root):
    return monthly_active_users(_log(spark, root))


def monthly_active_users_approx_job(spark, root):
    return monthly_active_users_approx(_log(spark, root))


def top_artists_job(spark, root):
    return top_artists(_log(spark, root), _catalog(spark, root))


def plays_per_hour_job(spark, root):
    return plays_per_hour(_log(spark, root))


def most_played_artist_job(spark, root):
    return most_played_artist(_log(spark, root))


def user_timeline_job(spark, root, user: str = "42"):
    return user_timeline(_log(spark, root), user)


def downgrade_phase_job(spark, root):
    return downgrade_phase(_log(spark, root))


def avg_plays_between_home_job(spark, root):
    return avg_plays_between_home(_log(spark, root))


def pages_not_visited_by_guests_job(spark, root):
    return pages_not_visited_by_guests(_log(spark, root))


def title_play_counts_job(spark, root):
    return title_play_counts(_log(spark, root))


def late_arrival_report_job(spark, root):
    return late_arrival_report(_log(spark, root))


def late_event_impact_job(spark, root):
    return late_event_impact(_log(spark, root))


def user_retention_cohorts_job(spark, root):
    return user_retention_cohorts(_log(spark, root))


def artist_reach_job(spark, root):
    return artist_reach(_log(spark, root))


def log_global_summary_job(spark, root):
    return log_global_summary(_log(spark, root))


def song_key_upsert_last_job(spark, root):
    return song_key_upsert_last(_catalog(spark, root))


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user, session): events, plays, distinct artists played, first and last event
    time (UTC) and the session's span in seconds. Guests ('' user id) get a NULL user_id."""
    plays_only = F.when(is_play(), F.col("artist"))
    out = log.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct(plays_only).alias("distinct_artists"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
    )
    return out.select(
        user_id().alias("user_id"), F.col("sessionId").alias("session_id"), "events", "plays", "distinct_artists",
        from_epoch_ms("_first").alias("first_event"), from_epoch_ms("_last").alias("last_event"),
        ((F.col("_last") - F.col("_first")) / 1000.0).alias("span_seconds"),
    )


def session_summary_job(spark, root):
    return session_summary(_log(spark, root))


def session_churn_signals(log: DataFrame) -> DataFrame:
    """Per user: downgrade submissions, plays before and after the user's last downgrade
    (at the same ts counts as before), and whether the user confirmed a cancellation.

    A user who never downgraded has NULL plays before and after; events without a
    user id belong to no user and are left out. The downgrade phase is the skew-safe
    running count; the per-user totals are conditional counts with map-side
    combining, so a hot user is never one task.
    """
    phased = event_phase(log.filter(F.col("userId") != "").select("userId", "ts", "page"), "userId", "ts", "page", "Submit Downgrade")
    out = phased.groupBy("userId").agg(
        F.count_if(F.col("page") == "Submit Downgrade").alias("downgrades"),
        F.count_if(is_play() & (F.col("phase") > 0)).alias("plays_before_last_downgrade"),
        F.count_if(is_play() & (F.col("phase") == 0)).alias("plays_after_last_downgrade"),
        F.max(F.col("page") == "Cancellation Confirmation").alias("cancelled"),
    )
    plays = [F.when(F.col("downgrades") > 0, F.col(c)).alias(c) for c in ("plays_before_last_downgrade", "plays_after_last_downgrade")]
    return out.select(F.col("userId").alias("user_id"), "downgrades", *plays, "cancelled")


def session_churn_signals_job(spark, root):
    return session_churn_signals(_log(spark, root))


def song_pair_affinity(log: DataFrame) -> DataFrame:
    """How often two different songs were played next to each other within a session.

    A song is its title and artist. Each position of a session holds one play, so
    repeated rows count once; pages between two plays do not part them.
    """
    plays = log.filter(is_play() & F.col("song").isNotNull())
    once = plays.groupBy("userId", "sessionId", "itemInSession").agg(F.max(F.struct("song", "artist")).alias("_play"))
    before = F.lag("_play").over(Window.partitionBy("userId", "sessionId").orderBy("itemInSession"))
    pairs = once.select("_play", before.alias("_before")).filter(F.col("_before").isNotNull() & ~F.col("_play").eqNullSafe(F.col("_before")))
    ordered = pairs.select(F.least("_play", "_before").alias("a"), F.greatest("_play", "_before").alias("b"))
    return ordered.groupBy(F.col("a.song").alias("song_1"), F.col("a.artist").alias("artist_1"), F.col("b.song").alias("song_2"),
                           F.col("b.artist").alias("artist_2")).agg(F.count(F.lit(1)).alias("times"))


def song_pair_affinity_job(spark, root):
    return song_pair_affinity(_log(spark, root))
