"""Raw nested event files to a typed table, by a list of paths that says where each column's value lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.time import from_epoch_ms
from starloom.session import use_utc
from starloom.sources.files import stage_json_paths

# Column: (path in the document, type of the value there). Times are epoch milliseconds.
EVENT_PATHS = {
    "start_time": ("$.ts", "bigint"),
    "user_id": ("$.user.id", "string"),
    "first_name": ("$.user.names[0]", "string"),
    "last_name": ("$.user.names[1]", "string"),
    "session_id": ("$.session.id", "bigint"),
    "item_in_session": ("$.session.item", "int"),
    "page": ("$.page", "string"),
    "song": ("$.track.song", "string"),
    "artist": ("$.track.artist", "string"),
    "length": ("$.track.length", "double"),
}


def load_raw_events(spark: SparkSession, files: str, table: str, paths: dict[str, tuple[str, str]] | None = None, times: tuple[str, ...] = ("start_time",)) -> DataFrame:
    """Store one typed row per JSON document under ``files`` in ``table`` and return it; ``times`` are read as epoch milliseconds."""
    use_utc(spark)
    paths = paths or EVENT_PATHS
    staged = stage_json_paths(spark, files, {c: path for c, (path, _) in paths.items()}, {c: kind for c, (_, kind) in paths.items()})
    typed = staged.withColumns({c: from_epoch_ms(staged[c]) for c in times if c in paths})
    typed.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
