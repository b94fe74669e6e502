"""Bike-share trips: staging with checks, duration statistics, rider cohorts,
fleet counts and station traffic.

Inputs: ``bike_trips`` (trip_id, start_time, end_time, bikeid, tripduration,
from/to station ids and names, usertype, gender, birthyear) and
``bike_stations`` (id, name, city, latitude, longitude, dpcapacity, online_date).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import in_months
from starloom.operators import quality as Q
from starloom.session import scratch_path, use_utc
from starloom.sources.files import write_partitioned
from starloom.sources.gzip_members import read_gzip_members
from starloom.sources.loads import read_split_gzip
from starloom.sources.tables import read_table


def duration_stats(trips: DataFrame) -> DataFrame:
    """Max, min and mean trip duration per bike."""
    return trips.groupBy("bikeid").agg(
        F.max("tripduration").alias("max_tripduration"),
        F.min("tripduration").alias("min_tripduration"),
        F.avg("tripduration").cast("double").alias("average_tripduration"),
    )


def younger_riders(trips: DataFrame, after: int = 2000) -> DataFrame:
    return trips.filter(F.col("birthyear") > after)


def older_riders(trips: DataFrame, up_to: int = 1945) -> DataFrame:
    return trips.filter((F.col("birthyear") > 0) & (F.col("birthyear") <= up_to))


def rider_cohorts(trips: DataFrame, after: int = 2000, up_to: int = 1945) -> DataFrame:
    """Trips and extreme birth years of younger and older riders, in one pass."""
    young = F.col("birthyear") > after
    old = (F.col("birthyear") > 0) & (F.col("birthyear") <= up_to)
    one = trips.agg(
        F.count_if(young).alias("y_n"), F.max(F.when(young, F.col("birthyear"))).alias("y_max"), F.min(F.when(young, F.col("birthyear"))).alias("y_min"),
        F.count_if(old).alias("o_n"), F.max(F.when(old, F.col("birthyear"))).alias("o_max"), F.min(F.when(old, F.col("birthyear"))).alias("o_min"),
    )
    rows = F.array(
        F.struct(F.lit("younger").alias("cohort"), F.col("y_n").cast("bigint").alias("trips"), F.col("y_max").cast("int").alias("youngest"),
                 F.col("y_min").cast("int").alias("oldest")),
        F.struct(F.lit("older").alias("cohort"), F.col("o_n").cast("bigint").alias("trips"), F.col("o_max").cast("int").alias("youngest"),
                 F.col("o_min").cast("int").alias("oldest")),
    )
    return one.select(F.inline(rows))


def write_cohort_tables(trips: DataFrame, path: str) -> None:
    """Replace the older and younger trip tables."""
    younger_riders(trips).write.mode("overwrite").parquet(f"{path}/younger_riders")
    older_riders(trips).write.mode("overwrite").parquet(f"{path}/older_riders")


def fleet_counts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides per bike and stations per city (the NULL city counts 0 non-NULL values)."""
    bikes = trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("bike").alias("kind"), F.col("bikeid").cast("string").alias("member"), "count")
    cities = stations.groupBy("city").agg(F.count("city").alias("count")).select(
        F.lit("city").alias("kind"), F.col("city").alias("member"), "count")
    return bikes.unionByName(cities)


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station, both trip ends in one aggregation."""
    ends = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("to_station_id").alias("station_id"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    )
    long = trips.select(F.inline(ends))
    return long.groupBy("station_id").agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))


def station_rebalancing_needs(trips: DataFrame) -> DataFrame:
    """Per station and day: departures (by start day), arrivals (by end day) and the net
    outflow, the number of bikes to bring in to end the day level. Both trip ends
    go through one aggregation."""
    ends = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.to_date("start_time").alias("day"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("to_station_id").alias("station_id"), F.to_date("end_time").alias("day"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    )
    out = trips.select(F.inline(ends)).groupBy("station_id", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    return out.withColumn("net_outflow", F.col("departures") - F.col("arrivals"))


def station_hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures per station and hour of day (of start_time), with the hour's share of
    the station's departures. The share's denominator is a per-station aggregate
    joined back, so no window holds a busy station's trips."""
    per_hour = trips.groupBy(F.col("from_station_id").alias("station_id"), F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"))
    totals = per_hour.groupBy("station_id").agg(F.sum("departures").alias("_total"))
    return per_hour.join(totals, "station_id").select(
        "station_id", "hour", "departures", (F.col("departures") / F.col("_total")).cast("double").alias("share"))


def trip_duration_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per user type and start month: trips, and the median and 90th-percentile trip
    duration. A user type can hold a third of all trips, so exact percentiles (which
    gather a group's values) are replaced by ``percentile_approx``, whose state is
    bounded and merges map-side; its rank error is at most 1 / ``accuracy``."""
    start = F.col("start_time")
    q = F.percentile_approx("tripduration", [0.5, 0.9], accuracy)
    out = trips.groupBy("usertype", F.year(start).alias("year"), F.month(start).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("usertype", "year", "month", "trips", F.col("_q")[0].alias("median_duration"), F.col("_q")[1].alias("p90_duration"))


def stage_trips(trips: DataFrame, months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Trips whose start month is among ``months`` ((year, month) pairs); all when None."""
    if months is None:
        return trips
    cond = F.lit(False)
    for month in months:
        cond = cond | in_months("start_time", month, month)
    return trips.filter(cond)


def run_trips_etl(spark: SparkSession, trips: DataFrame, stations: DataFrame, path: str,
                  months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Stage the months' trips (replacing those months, also by nothing) and all stations,
    require both staged tables to have rows, and recreate the per-bike statistics table."""
    if months is None:
        staged = trips.withColumns({"_y": F.year("start_time"), "_m": F.month("start_time")})
        write_partitioned(staged, f"{path}/staging_trips", ["_y", "_m"])
    else:
        for year, month in months:
            stage_trips(trips, [(year, month)]).write.mode("overwrite").parquet(f"{path}/staging_trips/_y={year}/_m={month}")
    stations.write.mode("overwrite").parquet(f"{path}/staging_stations")
    staged_trips = spark.read.parquet(f"{path}/staging_trips")
    if months is not None:
        staged_trips = stage_trips(staged_trips, months)
    staged_stations = spark.read.parquet(f"{path}/staging_stations")
    Q.require(Q.check_has_rows({"staging_trips": staged_trips, "staging_stations": staged_stations}))
    duration_stats(staged_trips.drop("_y", "_m")).write.mode("overwrite").parquet(f"{path}/bike_duration_stats")
    return spark.read.parquet(f"{path}/bike_duration_stats")


ARCHIVE_COLUMNS = (
    "trip_id long, start_time timestamp_ntz, end_time timestamp_ntz, bikeid long, tripduration double, from_station_id int, "
    "from_station_name string, to_station_id int, to_station_name string, usertype string, gender string, birthyear int")


def load_trip_archive(spark: SparkSession, parts: str, whole: str, out: str) -> DataFrame:
    """Load an archive of trips from many gzip files (a prefix) and from one large gzip file; returns the table of the latter.

    Both tables are stored under ``out``. Raises ValueError if they differ, or if the large file is damaged.
    """
    split = read_split_gzip(spark, parts, ARCHIVE_COLUMNS, sep=";", multiLine=True, escape='"', nullValue="\0", mode="FAILFAST")
    split.write.parquet(f"{out}/from_parts")
    read_gzip_members(spark, whole, ARCHIVE_COLUMNS).write.parquet(f"{out}/from_whole")
    names = split.columns
    row = F.xxhash64(*names, *[F.col(c).isNull() for c in names]).cast("decimal(38,0)")
    tables = [spark.read.parquet(f"{out}/{name}") for name in ("from_parts", "from_whole")]
    few, one = (t.agg(F.count(F.lit(1)), F.sum(row)).first() for t in tables)
    if few != one:
        raise ValueError(f"the two forms of the archive differ: {few[0]} and {one[0]} rows")
    return tables[1]


# --------------------------------------------------------------------------- jobs

def _trips(spark, root):
    use_utc(spark)
    return read_table(spark, root, "bike_trips")


def bike_duration_stats_job(spark, root):
    return duration_stats(_trips(spark, root))


def rider_cohorts_job(spark, root):
    trips = _trips(spark, root)
    write_cohort_tables(trips, scratch_path(spark, "rider-cohorts"))
    return rider_cohorts(trips)


def fleet_counts_job(spark, root):
    return fleet_counts(_trips(spark, root), read_table(spark, root, "bike_stations"))


def station_traffic_job(spark, root):
    return station_traffic(_trips(spark, root))


def station_hourly_departures_job(spark, root):
    return station_hourly_departures(_trips(spark, root))


def trip_duration_percentiles_job(spark, root):
    return trip_duration_percentiles(_trips(spark, root))


def station_rebalancing_needs_job(spark, root):
    return station_rebalancing_needs(_trips(spark, root))


def trips_warehouse_load_job(spark, root, months=None):
    return run_trips_etl(spark, _trips(spark, root), read_table(spark, root, "bike_stations"), scratch_path(spark, "trips-warehouse"), months)
