"""Load only files that are new or changed, by a stored record of what was loaded.

A load writes its rows into a folder of its own and then stores a new version of
the record, which names the load that holds each source's rows. Only rows that
the current record names belong to the table. So a run that stops half-way
leaves the table as it was, and repeating it neither loses nor doubles rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import cut_lineage
from starloom.sources.files import read_current, source_manifest, write_version

FILES = "array<struct<path: string, length: long, modificationTime: timestamp>>"
RECORD = f"source string, files {FILES}, load string"


def compare_files(spark: SparkSession, landing: str, table: str, source: Callable[[Column], Column], glob: str | None = None) -> DataFrame:
    """Every source found under ``landing`` or recorded: source, its files, the load that holds it, and what changed.

    ``change`` is new, changed, unchanged or gone. A source that is gone stays in the table.
    """
    found = source_manifest(spark, landing, glob).groupBy(source(F.col("path")).alias("source")).agg(
        F.array_sort(F.collect_list(F.struct("path", "length", "modificationTime"))).cast(FILES).alias("now"))
    recorded = read_current(spark, f"{table}/record", RECORD)
    change = (
        F.when(F.col("files").isNull(), "new").when(F.col("now").isNull(), "gone")
        .when(F.col("now") == F.col("files"), "unchanged").otherwise("changed"))
    return found.join(recorded, "source", "full").select("source", F.coalesce("now", "files").alias("files"), "load", change.alias("change"))


def load_changed_files(
        spark: SparkSession, landing: str, table: str, read: Callable[[list[str]], DataFrame],
        source: Callable[[Column], Column] = lambda path: path, glob: str | None = None) -> DataFrame:
    """Bring ``table`` in line with the files under ``landing``; returns each source and its change.

    ``read`` reads a list of paths. ``source`` names the source that a file's path belongs to, by default the file
    itself; a source of several files is replaced as a whole, also by files without rows.
    """
    compared = cut_lineage(compare_files(spark, landing, table, source, glob))  # files may go on arriving
    fresh = F.col("change").isin("new", "changed")
    paths = [row.path for row in compared.where(fresh).select(F.explode("files.path").alias("path")).collect()]
    if paths:
        load = uuid.uuid4().hex
        # Rows carry their file's address with special characters encoded; the manifest has plain paths.
        path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")
        rows = read(paths).withColumn("source", source(path))
        rows.write.parquet(f"{table}/rows/load={load}")
        write_version(compared.select("source", "files", F.when(fresh, load).otherwise(F.col("load")).alias("load")), f"{table}/record")
    return compared.select("source", "change")


def read_loaded(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of the table with their ``source``; ``schema`` lists the columns that were read."""
    current = read_current(spark, f"{table}/record", RECORD).select("load", "source")
    loads = [row.load for row in current.select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], f"{schema}, source string")
    stored = spark.read.schema(f"{schema}, source string, load string").option("basePath", f"{table}/rows").parquet(*[f"{table}/rows/load={load}" for load in loads])
    return stored.join(current, ["load", "source"], "left_semi").drop("load")
