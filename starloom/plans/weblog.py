"""Web access logs in Common Log Format: schema-on-read parsing with a rejects
table, and top hosts, endpoints and responses.

A line parses when ``ACCESS_LOG_PATTERN`` matches at its start; text after the
match is ignored. Parsing is nine ``regexp_extract`` calls and a timestamp parse,
all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Window, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from starloom.session import scratch_path, use_utc
from starloom.sources.tables import read_table

# host ident user [dd/MMM/yyyy:HH:mm:ss +zzzz] "METHOD endpoint PROTOCOL" status size
ACCESS_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
FIELDS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol", "response_code", "content_size"]
PARSED_COLUMNS = [*FIELDS, "event_time"]


def parse_access_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every line with its typed fields and a ``parsed`` flag (fields NULL when not parsed)."""
    v = F.col(col)
    ok = F.coalesce(v.rlike(ACCESS_LOG_PATTERN), F.lit(False))
    g = {name: F.regexp_extract(v, ACCESS_LOG_PATTERN, i + 1) for i, name in enumerate(FIELDS)}
    size = g["content_size"]
    typed = {
        "host": g["host"], "client_identd": g["client_identd"], "user_id": g["user_id"], "date_time": g["date_time"],
        "method": g["method"], "endpoint": g["endpoint"], "protocol": g["protocol"],
        "response_code": g["response_code"].try_cast("int"),
        "content_size": F.when(size == F.lit("-"), F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")),
    }
    cols = [F.when(ok, expr).alias(name) for name, expr in typed.items()]
    event = F.when(ok, F.try_to_timestamp(g["date_time"], F.lit(ACCESS_TIME_FORMAT)).cast("timestamp_ntz")).alias("event_time")
    return lines.select(v.alias("value"), ok.alias("parsed"), *cols, event)


def parsed_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    return parse_access_log(lines, col).filter("parsed").select(*PARSED_COLUMNS)


def split_and_write(lines: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """One scan: write parsed lines and rejected lines (partitioned by the flag) and
    count both while writing. Returns the parsed table read back and the counts."""
    spark = lines.sparkSession
    obs = Observation("access_log_split")
    parsed = parse_access_log(lines).observe(obs, F.count_if("parsed").alias("parsed"), F.count_if(~F.col("parsed")).alias("rejected"))
    parsed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("parsed").parquet(path)
    counts = obs.get
    good = spark.read.parquet(f"{path}/parsed=true").select(*PARSED_COLUMNS) if counts["parsed"] else parse_access_log(lines.limit(0)).select(*PARSED_COLUMNS)
    return good, counts


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/parsed=false").select("value")


def top_requests(parsed: DataFrame, k: int = 10, by: tuple[str, ...] = ("host", "endpoint")) -> DataFrame:
    """The k most frequent values of each ``by`` column (ties by value).

    Every line is counted once per column in one long-form aggregation, so the
    log is scanned and parsed once. Ranking filters that aggregate, and each task
    passes on only its own k best values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("by"), F.col(c).alias("value")) for c in by])
    counts = parsed.select(F.inline(pairs)).groupBy("by", "value").agg(F.count(F.lit(1)).alias("requests"))
    rank = F.row_number().over(Window.partitionBy("by").orderBy(F.col("requests").desc(), F.col("value").asc()))
    return counts.withColumn("_rank", rank).filter(F.col("_rank") <= k).drop("_rank")


def largest_responses(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The k largest responses by numeric size ('-' counts as 0), ties by endpoint, host."""
    return parsed.orderBy(F.col("content_size").desc_nulls_last(), "endpoint", "host").limit(k).select("endpoint", "host", "content_size")


def status_summary(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per (UTC hour of event_time, response code), with the code's
    share of that hour's requests. The share's denominator is a per-hour aggregate
    joined back, so no window holds an hour's lines."""
    hour = F.date_trunc("hour", F.col("event_time")).alias("hour")
    cells = parsed.groupBy(hour, "response_code").agg(F.count(F.lit(1)).alias("requests"),
                                                      F.sum(F.coalesce("content_size", F.lit(0))).cast("bigint").alias("bytes"))
    totals = cells.groupBy("hour").agg(F.sum("requests").alias("_total"))
    joined = cells.join(totals, cells["hour"].eqNullSafe(totals["hour"])).drop(totals["hour"])
    return joined.select("hour", "response_code", "requests", "bytes", (F.col("requests") / F.col("_total")).cast("double").alias("share"))


# --------------------------------------------------------------------------- jobs

def _lines(spark, root):
    use_utc(spark)
    return read_table(spark, root, "access_log")


def access_log_parse_job(spark, root):
    good, _counts = split_and_write(_lines(spark, root), scratch_path(spark, "access-log"))
    return good


def top_requests_job(spark, root):
    return top_requests(parsed_lines(_lines(spark, root)))


def access_log_status_summary_job(spark, root):
    return status_summary(parsed_lines(_lines(spark, root)))


def largest_responses_job(spark, root):
    return largest_responses(parsed_lines(_lines(spark, root)))


def visits(parsed: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Group each host's requests into visits, parted by pauses longer than ``pause_minutes``.

    Requests are first joined into visits within each hour, in parallel even for
    a host with much of the traffic; the few that are left per hour are then
    joined across hours. Lines without a time belong to no visit.
    """
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    moments = parsed.filter(F.col("event_time").isNotNull()).groupBy("host", "event_time").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("content_size", F.lit(0))).alias("bytes"))

    def joined(parts: DataFrame, *group) -> DataFrame:
        in_order = Window.partitionBy("host", *group).orderBy("visit_start")
        begins = F.coalesce(F.col("visit_start") > F.lag("visit_end").over(in_order) + pause, F.lit(False)).cast("int")
        numbered = parts.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(in_order))
        return numbered.groupBy("host", *group, "_visit").agg(
            F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))

    parts = moments.select("host", F.col("event_time").alias("visit_start"), F.col("event_time").alias("visit_end"), "requests", "bytes",
                           F.date_trunc("hour", "event_time").alias("_hour"))
    return joined(joined(parts, "_hour")).select("host", "visit_start", "visit_end", "requests", "bytes")


def access_log_visits_job(spark, root, pause_minutes: int = 30):
    use_utc(spark)
    return visits(parsed_lines(read_table(spark, root, "access_log")), pause_minutes)
