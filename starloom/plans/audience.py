"""Who listens, on which level, and who is about to leave: user analytics of the event log.

The busiest user may hold a large part of the log, so per-user order is first
settled within slices of time; only what a slice leaves over is ordered as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_ms, in_months
from starloom.functions.udf import register_sql_functions
from starloom.operators.layout import BLOCK_ROWS, share_read, store_two_way
from starloom.operators.sketch_cube import part_cells, read_cube, refresh_part
from starloom.plans.plays import is_play, known_user, user_id
from starloom.session import scratch_path, use_utc
from starloom.sources.tables import read_table

SLICE_MS = 3_600_000
# Weight of the squared coefficients beside the mean log loss of the churn model.
CHURN_PENALTY = 0.005


def user_level_history(log: DataFrame) -> DataFrame:
    """Each period in which a user was free or paid, so that an event can be joined to the level valid at its time.

    Periods of a user follow one another without gaps; the last one is open
    (valid_to is NULL) and current. Events at the same moment count as one, with
    the greatest level text.
    """
    moments = log.filter(known_user()).groupBy("userId", "ts").agg(F.max("level").alias("level"))

    def changes(rows: DataFrame, *group) -> DataFrame:
        before = F.lag(F.struct("level")).over(Window.partitionBy("userId", *group).orderBy("ts"))
        return rows.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.struct("level"))).drop("_before")

    periods = changes(changes(moments, F.floor(F.col("ts") / SLICE_MS)))
    following = F.lead("ts").over(Window.partitionBy("userId").orderBy("ts"))
    return periods.withColumn("_next", following).select(
        user_id().alias("user_id"), "level", from_epoch_ms("ts").alias("valid_from"), from_epoch_ms("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"))


def churn_features(log: DataFrame, day: dt.date) -> DataFrame:
    """Per user active before ``day`` (UTC) and not cancelled by then: whether they cancel later, and four logarithmic activity counts."""
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    before, cancels = F.col("ts") < start, F.col("page") == "Cancellation Confirmation"
    sessions = log.filter(known_user()).groupBy("userId", "sessionId").agg(
        F.count_if(before).alias("rows"), F.count_if(before & cancels).alias("left"), F.count_if(~before & cancels).alias("leaves"),
        *[F.count_if(before & (F.col("page") == page)).alias(name) for page, name in (("NextSong", "plays"), ("Thumbs Down", "dislikes"), ("Roll Advert", "adverts"))])
    sums = [F.sum(c).alias(c) for c in ("rows", "left", "leaves", "plays", "dislikes", "adverts")]
    users = sessions.groupBy("userId").agg(*sums, F.count_if(F.col("rows") > 0).alias("sessions")).filter((F.col("rows") > 0) & (F.col("left") == 0))
    return users.select(user_id().alias("user_id"), (F.col("leaves") > 0).alias("churned"),
                        *[F.log1p(c).alias(c) for c in ("plays", "dislikes", "adverts", "sessions")])


def churn_risk(log: DataFrame, day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Estimated risk that a user who is active before ``day`` cancels from then on.

    A logistic regression over all those users, with scaled features and a
    light penalty. Where nobody (or everybody) cancels, every risk is 0 (or 1).
    """
    path = scratch_path(log.sparkSession, "churn-features")
    churn_features(log, day).write.parquet(path)
    users = log.sparkSession.read.parquet(path)
    names = ["plays", "dislikes", "adverts", "sessions"]
    seen = users.agg(F.avg(F.col("churned").cast("double")).alias("share"), *[F.stddev_samp(n).alias(n) for n in names]).first()
    if seen.share in (None, 0.0, 1.0):
        return users.select("user_id", "churned", F.lit(seen.share).cast("double").alias("risk"))
    used = [n for n in names if seen[n]]
    if not used:
        return users.select("user_id", "churned", F.lit(seen.share).alias("risk"))
    scaled = [F.col(n) / seen[n] for n in used]
    rows = users.select(F.col("churned").cast("double").alias("label"), array_to_vector(F.array(*scaled)).alias("features"))
    # Spark halves the squared coefficients in its penalty.
    model = LogisticRegression(regParam=2 * CHURN_PENALTY, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10).fit(rows)
    total = sum((x * float(w) for x, w in zip(scaled, model.coefficients)), F.lit(float(model.intercept)))
    return users.select("user_id", "churned", (1 / (1 + F.exp(-total))).alias("risk"))


AUDIENCE_BY_GENDER = """
WITH hourly AS (
  SELECT gender, userId, get_hour(ts) AS hour, count_if(page = 'NextSong') AS plays
  FROM {log} WHERE userId <> '' GROUP BY gender, userId, get_hour(ts)),
hours AS (SELECT gender, hour, sum(plays) AS plays FROM hourly GROUP BY gender, hour),
busiest AS (
  SELECT gender, sum(plays) AS plays, max_by(hour, struct(plays, -hour)) FILTER (WHERE plays > 0) AS busiest_hour
  FROM hours GROUP BY gender),
people AS (SELECT gender, count(DISTINCT userId) AS users FROM hourly GROUP BY gender)
SELECT people.gender, users, plays, busiest_hour FROM people JOIN busiest ON people.gender <=> busiest.gender
"""


def audience_by_gender(log: DataFrame) -> DataFrame:
    """Users, plays and the hour with most plays (UTC, the earliest on ties) per gender; an unknown gender is one of its own."""
    register_sql_functions(log.sparkSession)
    return log.sparkSession.sql(AUDIENCE_BY_GENDER, log=log)


def catalog_gaps(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played songs that the catalog lacks as logged: what differs, the plays lost and their listeners.

    ``reason`` is 'length' where the catalog has the title by that artist,
    'artist' where it has the title, and 'title' where it has neither.
    """
    plays = log.filter(is_play()).groupBy("song", "artist", "length", "userId").agg(F.count(F.lit(1)).alias("n"))
    named = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    found = plays.join(named.distinct(), ["song", "artist", "length"], "left_anti")
    for flag, by in (("_by_artist", ["song", "artist"]), ("_titled", ["song"])):
        found = found.join(named.select(*by).distinct().withColumn(flag, F.lit(True)), by, "left")
    reason = F.when(F.col("_by_artist"), "length").when(F.col("_titled"), "artist").otherwise("title")
    listener = F.when(known_user(), F.col("userId"))
    return found.groupBy("song", "artist", reason.alias("reason")).agg(F.sum("n").alias("plays"), F.count_distinct(listener).alias("listeners"))


CUBE_DIMS = ["day", "level", "gender"]


def refresh_audience_cube(log: DataFrame, cube: str, year: int, month: int) -> None:
    """Bring the stored cube of plays and listeners up to date with one month of daily files.

    Only that month's files are read. Late events count on their own day. A
    month that is delivered again replaces what it brought before.
    """
    plays = log.filter(in_months("file_date", (year, month), (year, month), "date") & is_play() & known_user())
    cells = part_cells(plays.select(from_epoch_ms("ts").cast("date").alias("day"), "level", "gender", "userId"), CUBE_DIMS, "userId")
    refresh_part(cells, cube, f"{year:04d}-{month:02d}")


def audience_cube(spark: SparkSession, cube: str) -> DataFrame:
    """Plays and distinct listeners (estimated within a few percent) by day, level and gender, with all subtotals."""
    cells = read_cube(spark, cube, CUBE_DIMS)
    return cells.select(*CUBE_DIMS, "grouping_id", F.col("n").alias("plays"), F.hll_sketch_estimate("members").alias("listeners"))


def artist_fee_shares(log: DataFrame) -> DataFrame:
    """What each artist gets per month if every paying listener's fee of 1 is split among the artists they played.

    Copies of an event, late ones included, count once. Only paid plays count, and the shares of
    a month add up to its paying listeners.
    """
    plays = log.filter(is_play() & known_user() & (F.col("level") == "paid")).drop("file_date").distinct()
    at = from_epoch_ms("ts")
    played = plays.groupBy(F.year(at).alias("year"), F.month(at).alias("month"), "userId", "artist").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("year", "month", "userId"))  # over one listener's artists of a month
    return played.withColumn("share", share).groupBy("year", "month", "artist").agg(F.count(F.lit(1)).alias("listeners"), F.sum("share").alias("fee_share"))


# --------------------------------------------------------------------------- jobs

def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "play_log")


def user_level_history_job(spark, root):
    return user_level_history(_log(spark, root))


def churn_risk_job(spark, root, day: dt.date = dt.date(2025, 1, 1)):
    return churn_risk(_log(spark, root), day)


def audience_by_gender_job(spark, root):
    return audience_by_gender(_log(spark, root))


def catalog_gaps_job(spark, root):
    return catalog_gaps(_log(spark, root), read_table(spark, root, "song_files"))


def artist_fee_shares_job(spark, root):
    return artist_fee_shares(_log(spark, root))


def audience_cube_refresh_job(spark, root):
    """Build the cube from the first month of files, refresh it with each later one, and return it."""
    log, cube = _log(spark, root), scratch_path(spark, "audience-cube")
    months = log.filter(F.col("file_date").isNotNull()).select(F.year("file_date").alias("year"), F.month("file_date").alias("month")).distinct().collect()
    for year, month in sorted(months) or [(1970, 1)]:  # a log without files gives a cube without cells
        refresh_audience_cube(log, cube, year, month)
    return audience_cube(spark, cube)


def play_log_two_way_layout_job(spark, root, block_rows: int = BLOCK_ROWS):
    """Store the log for searches by user and by day, and report how much of it each of them reads."""
    log = _log(spark, root).withColumn("event_date", from_epoch_ms("ts").cast("date"))
    table = store_two_way(log, scratch_path(spark, "play-log-two-way"), "userId", "event_date", block_rows)
    return share_read(table, ["userId", "event_date"], block_rows)
