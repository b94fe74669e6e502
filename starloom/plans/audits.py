"""Load gates and table profiles over the raw input tables.

These are the checks a scheduled load runs before and after writing: row
presence, duplicate natural keys, declared constraints, orphan foreign keys and
schema drift, plus the profiles used to choose partition keys.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions.text import id_from_uri
from starloom.operators import profile as P
from starloom.operators import quality as Q
from starloom.session import use_utc
from starloom.sources.tables import TableFolder

INPUT_TABLES = ["song_files", "play_log", "expense_rows", "legislatures", "deputies", "deputy_profiles", "bike_stations",
                "bike_trips", "access_log"]

# The event log's declared columns and Spark types.
PLAY_LOG_COLUMNS = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"), ("itemInSession", "int"),
    ("lastName", "string"), ("length", "double"), ("level", "string"), ("location", "string"), ("method", "string"),
    ("page", "string"), ("registration", "double"), ("sessionId", "bigint"), ("song", "string"), ("status", "int"),
    ("ts", "bigint"), ("userAgent", "string"), ("userId", "string"), ("file_date", "date"),
]

# Natural keys that should hold one row each.
NATURAL_KEYS = {
    "play_log": ["sessionId", "itemInSession", "ts"],
    "expense_rows": ["documentId", "parcelNu"],
    "bike_trips": ["trip_id"],
    "deputies": ["uri"],
}

SKEW_CANDIDATES = ["userId", "sessionId", "page", "artist"]
PROFILED_COLUMNS = ["itemInSession", "length", "registration", "sessionId", "status", "ts"]


def _folder(spark, root):
    use_utc(spark)
    return TableFolder(spark, root)


def table_row_counts_job(spark, root):
    t = _folder(spark, root)
    return Q.table_counts({name: t[name] for name in INPUT_TABLES})


def quality_has_rows_job(spark, root):
    t = _folder(spark, root)
    names = ["song_files", "play_log", "expense_rows", "bike_trips", "bike_stations"]
    return Q.require(Q.check_has_rows({name: t[name] for name in names}))


def quality_duplicate_groups_job(spark, root):
    """The report of duplicate key groups; a load gate passes it to ``require``."""
    t = _folder(spark, root)
    return Q.check_duplicates({name: (t[name], keys) for name, keys in NATURAL_KEYS.items()})


def quality_constraint_violations_job(spark, root):
    plays = _folder(spark, root).play_log.filter(F.col("page") == "NextSong")
    return Q.check_constraints(
        plays,
        not_null={"user_id_not_null": F.col("userId") == F.lit(""), "start_time_not_null": F.col("ts").isNull()},
        max_length={"level_length": ("level", 10)},
        primary_key=["sessionId", "itemInSession", "ts"],
    )


def quality_orphan_keys_job(spark, root):
    t = _folder(spark, root)
    deputies = t.deputies.select(id_from_uri("uri").alias("deputyId"))
    return Q.check_foreign_keys({
        "bike_trips.from_station_id": (t.bike_trips, "from_station_id", t.bike_stations, "id"),
        "bike_trips.to_station_id": (t.bike_trips, "to_station_id", t.bike_stations, "id"),
        "expense_rows.deputyId": (t.expense_rows, "deputyId", deputies, "deputyId"),
        "expense_rows.legislatureId": (t.expense_rows, "legislatureId", t.legislatures, "legislatureId"),
    })


def quality_schema_match_job(spark, root):
    return Q.check_schema(spark, _folder(spark, root).play_log, PLAY_LOG_COLUMNS)


def column_profile_job(spark, root):
    return P.profile_columns(_folder(spark, root).play_log, PROFILED_COLUMNS)


def key_skew_report_job(spark, root):
    return P.key_skew(_folder(spark, root).play_log, SKEW_CANDIDATES)


def key_skew_sampled_job(spark, root, fraction: float = 0.1, seed: int | None = None):
    return P.key_skew_sampled(_folder(spark, root).play_log, SKEW_CANDIDATES, fraction, seed)
