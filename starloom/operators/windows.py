"""Running counts over event time, split so that one hot key never lands in one task.

A per-user window over a raw event log puts every event of the busiest user in
one partition. ``suffix_count`` instead windows over (key, time bucket) slices
and adds the flagged rows of later buckets from a small per-bucket aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def suffix_count(df: DataFrame, key: str, ts: str, flag: Column, name: str, bucket_ms: int = 60_000) -> DataFrame:
    """Add ``name``: the number of rows with the same ``key`` where ``flag`` holds
    and ``ts`` (epoch ms) is at or after this row's ``ts``.

    Rows that share a ``ts`` share the value, and repeated flagged rows each count.
    """
    # Rows with a NULL key or time are groups of their own. Columns without NULLs say so, which lets
    # the join use plain equality on the window's own partitioning: the log is shuffled once.
    group = ["_no_key", "_key", "_no_bucket", "_bucket"]
    bucket = F.floor(F.col(ts) / bucket_ms)
    flagged = df.withColumns({
        "_flag": F.when(flag, F.lit(1)).otherwise(F.lit(0)), "_no_key": F.col(key).isNull(), "_key": F.coalesce(F.col(key).cast("string"), F.lit("")),
        "_no_bucket": bucket.isNull(), "_bucket": F.coalesce(bucket, F.lit(0))})
    within = Window.partitionBy(*group).orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, 0)
    per_bucket = flagged.groupBy(*group).agg(F.sum("_flag").alias("_total"))
    later = Window.partitionBy("_no_key", "_key").orderBy("_no_bucket", F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*group, F.coalesce(F.sum("_total").over(later), F.lit(0)).alias("_later"))
    out = flagged.withColumn("_within", F.sum("_flag").over(within)).join(per_bucket, group)
    return out.withColumn(name, (F.col("_within") + F.col("_later")).cast("bigint")).drop("_flag", "_within", "_later", *group)


def event_phase(df: DataFrame, user: str, ts: str, marker_col: str, marker_value: str, name: str = "phase") -> DataFrame:
    """Count each user's marker events (e.g. downgrade submissions) at or after every row."""
    return suffix_count(df, user, ts, F.col(marker_col) == F.lit(marker_value), name)


def avg_events_between(df: DataFrame, user: str, ts: str, page_col: str, marker: str, counted: str) -> DataFrame:
    """Mean number of ``counted`` events between consecutive ``marker`` events per user.

    Runs are numbered by the count of marker events at or after each row; runs
    with no counted event do not exist, and the open runs at both ends count.
    """
    rows = df.filter(F.col(page_col).isin(marker, counted))
    phased = suffix_count(rows, user, ts, F.col(page_col) == F.lit(marker), "_run")
    runs = phased.filter(F.col(page_col) == counted).groupBy(user, "_run").agg(F.count(F.lit(1)).alias("_plays"))
    return runs.agg(F.avg(F.col("_plays").cast("double")).alias("avg_plays"))
