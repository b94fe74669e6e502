"""Structured Streaming over daily event files as they land.

* ``ingest_plays``   -- a deduplicated play table, appended per micro-batch
* ``plays_per_hour`` -- running play counts per event-time hour, late rows included

Hours are counted per micro-batch and summed on read, so a play counts whenever it
arrives, however late. Both read a folder of JSON-lines files with a declared schema (no inference on a
stream), keep their progress in a checkpoint folder so a restart resumes where
it stopped, and write through ``foreachBatch`` sinks that are safe to replay: a
re-run micro-batch changes nothing that the first run already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import digits_to_long
from starloom.functions.time import from_epoch_ms
from starloom.plans.play_loads import EVENT_KEYS, EVENT_TYPES
from starloom.sources.files import read_or_empty

RAW_EVENT_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in EVENT_KEYS] + [T.StructField("file_date", T.DateType())])

PLAY_COLUMNS = ["start_time", "user_id", "session_id", "item_in_session", "song", "artist", "length", "level", "file_date"]
PLAY_DDL = ("row_key BINARY, start_time TIMESTAMP_NTZ, user_id BIGINT, session_id BIGINT, item_in_session INT, song STRING, "
            "artist STRING, length DOUBLE, level STRING, file_date DATE, event_date DATE")

def event_stream(spark: SparkSession, landing: str, files_per_batch: int = 7) -> DataFrame:
    """Daily event files under ``landing/<day>/`` as a stream of raw text rows, oldest files first."""
    return (spark.readStream.schema(RAW_EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .json(f"{landing.rstrip('/')}/*/"))


def play_rows(raw: DataFrame) -> DataFrame:
    """Plays in the stored shape, each with ``row_key``: a hash of every source column
    except file_date, which identifies repeats of the same event."""
    typed = raw.select(*[F.col(k).try_cast(EVENT_TYPES[k]).alias(k) if k in EVENT_TYPES else F.col(k) for k in EVENT_KEYS], "file_date")
    plays = typed.filter(F.col("page") == "NextSong")
    key = F.unhex(F.md5(F.to_json(F.struct(*[F.col(k) for k in EVENT_KEYS]))))  # 16 bytes, as every play is shuffled and stored with it
    start = from_epoch_ms("ts")
    return plays.select(
        key.alias("row_key"), start.alias("start_time"), digits_to_long("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "song", "artist", "length", "level",
        "file_date", F.to_date(start).alias("event_date"),
    )


def append_new_plays(batch: DataFrame, table: str) -> None:
    """Append the batch's plays that the table does not hold yet.

    Within the batch each repeated event keeps its earliest file_date. Only the
    stored days that the batch touches are read: its few event dates are
    collected and become a partition filter. A replayed batch finds its rows
    present and appends nothing.
    """
    spark = batch.sparkSession
    rows = play_rows(batch)
    first = rows.groupBy("event_date", "row_key").agg(F.min_by(F.struct(*[c for c in rows.columns if c not in ("event_date", "row_key")]),
                                                               F.col("file_date")).alias("r"))
    first = first.select("row_key", "r.*", "event_date")
    days = [r["event_date"] for r in rows.select("event_date").distinct().collect()]
    stored = read_or_empty(spark, table, PLAY_DDL).filter(F.col("event_date").isin(days)).select("event_date", "row_key")
    first = first.join(stored, ["event_date", "row_key"], "left_anti")
    first.select(*[c.split(" ")[0] for c in PLAY_DDL.split(", ")]).write.mode("append").partitionBy("event_date").parquet(table)


def ingest_plays(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 7,
                 available_now: bool = True):
    """Start (or resume) the ingest stream; returns the StreamingQuery."""
    raw = event_stream(spark, landing, files_per_batch)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, _id: append_new_plays(df, table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_plays(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*PLAY_COLUMNS)


def write_hourly_counts(batch: DataFrame, batch_id: int, table: str) -> None:
    """Count one micro-batch's plays per event-time hour into a folder named by the batch; a replay replaces it."""
    hour = F.date_trunc("hour", from_epoch_ms(F.col("ts").try_cast("bigint"))).cast("timestamp_ntz")
    counts = batch.filter(F.col("page") == "NextSong").groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("plays"))
    counts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def count_plays_per_hour(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 7,
                         available_now: bool = True):
    """Start (or resume) the hourly count stream; returns the StreamingQuery."""
    writer = (event_stream(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_hourly_counts(df, batch_id, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Plays per hour over all micro-batches so far; plays without a time are left out."""
    rows = read_or_empty(spark, table, "window_start TIMESTAMP_NTZ, plays BIGINT, batch_id BIGINT").filter(F.col("window_start").isNotNull())
    return rows.groupBy("window_start").agg(F.sum("plays").cast("bigint").alias("plays")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "plays")
