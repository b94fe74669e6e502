"""File sources and sinks: JSON trees, delimited text, text lines, file manifests,
compressed columnar tables, partitioned tables and versioned tables.

Schemas are declared on read: inference costs an extra scan of the input and
silently changes types between runs. Source key names are kept as they are
(camelCase included) and renamed and cast afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_tree(spark: SparkSession, path: str, schema=None, glob: str | None = None) -> DataFrame:
    """Every JSON-lines file under a folder tree (or glob) as one table."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def all_text_schema(names: Sequence[str]) -> T.StructType:
    """A schema reading every listed key as text under its own name."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def stage_json_auto(spark: SparkSession, path: str, names: Sequence[str], types: dict[str, str]) -> DataFrame:
    """Load JSON keys as text under their own names, then cast each to its declared type.

    Reading as text first accepts quoted numbers (``"userId": "26"``) that a
    typed JSON read would reject, and keeps a key's exact spelling.
    """
    raw = read_json_tree(spark, path, all_text_schema(names))
    return raw.select(*[F.col(n).try_cast(types.get(n, "string")).alias(n) for n in names])


def stage_json_paths(spark: SparkSession, path: str, columns: dict[str, str], types: dict[str, str] | None = None) -> DataFrame:
    """The i-th JSON path feeds the i-th column: ``{"column": "$.a.b[0]"}``; other keys are ignored.

    Each document is parsed once, whatever the number of paths. A path gives NULL where the document lacks its key, a
    parent of it or that place in an array, where the value is a JSON null or doesn't fit the column's type (text by
    default), and in every column of a line that isn't JSON.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    documents = lines.select(F.try_parse_json("value").alias("document"))
    kinds = types or {}
    return documents.select(*[F.try_variant_get("document", p, kinds.get(c, "string")).alias(c) for c, p in columns.items()])


def unwrap_json_envelope(spark: SparkSession, path: str, element_schema: T.StructType, field: str = "data") -> DataFrame:
    """``{"data": [ {...}, ... ]}`` documents to one row per array element; files are read in parallel."""
    envelope = T.StructType([T.StructField(field, T.ArrayType(element_schema))])
    docs = spark.read.option("multiLine", True).schema(envelope).json(path)
    return docs.select(F.inline(F.col(field)))


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = False, schema=None) -> DataFrame:
    """Schema-on-read CSV: declared types, or every column as text."""
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def stage_delimited(spark: SparkSession, path: str, schema, sep: str = ",", skip_header: bool = False, quote: str = '"',
                    date_format: str | None = None, time_format: str | None = None, keep_empty_strings: bool = True,
                    line_breaks_in_text: bool = False) -> DataFrame:
    """Typed, positional bulk load of delimited text.

    Fields are read as text (the i-th field feeds the i-th column) and then
    cast. Spark's reader turns an empty field into NULL; with
    ``keep_empty_strings`` an empty field stays ``''`` in string columns, as a
    bulk loader keeps it, and is NULL in typed columns. Files whose quoted text
    holds line breaks are read whole, one task each.
    """
    target = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in target.fields])
    reader = spark.read.schema(text).option("sep", sep).option("header", skip_header).option("quote", quote).option("escape", quote)
    if keep_empty_strings:
        reader = reader.option("nullValue", "\u0000")
    if line_breaks_in_text:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    raw = reader.option("mode", "FAILFAST").csv(path)
    cols = []
    for f in target.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
            continue
        c = F.nullif(c, F.lit(""))
        if isinstance(f.dataType, T.DateType) and date_format:
            cols.append(F.try_to_date(c, F.lit(date_format)).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) and time_format:
            cols.append(F.try_to_timestamp(c, F.lit(time_format)).cast(f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of plain or compressed text."""
    return spark.read.text(path)


def source_manifest(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(path, length, modificationTime) of the files under a prefix, without reading their content.

    Spark's file reader passes over empty files, which are added from its listing: their length is 0 and their time NULL.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    filled = files.select("path", "length", "modificationTime")
    listed = spark.createDataFrame([(unquote(name),) for name in files.inputFiles()], "path string")
    listed = listed.select(F.regexp_replace("path", "^file:/+", "file:/").alias("path"))
    empty = listed.join(filled.select("path"), "path", "left_anti")
    return filled.unionByName(empty.select("path", F.lit(0).cast("long").alias("length"), F.lit(None).cast("timestamp").alias("modificationTime")))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table with its declared schema; no rows if its folder does not exist yet.

    Only a missing path counts as an empty table. Any other error is raised, so
    that a load never mistakes an unreadable table for a new one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_columnar(df: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Overwrite a compressed Parquet table and return it read back."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """Directory-partitioned sink; rows are rebalanced on the partition columns first
    so each folder gets a few large files instead of one file per task."""
    df.hint("rebalance", *by).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def write_many_folders(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite a table with very many small partition folders.

    Making folders takes longer than writing their rows, so all tasks get a share of the folders, however few bytes
    they hold, and each moves its own files into place instead of leaving all to the driver. A write that fails may
    leave some of the new files behind, which the next one replaces.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(tasks, *by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy(*by).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, quote_all: bool = False) -> None:
    df.write.mode("overwrite").option("header", header).option("quoteAll", quote_all).option("escape", '"').csv(path)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and return it read back.

    Versions are folders ``version=N``; a new version never touches the old one,
    so a failed write leaves the current version readable, and the job's commit
    makes the new one visible at once.
    """
    spark = df.sparkSession
    current = latest_version(spark, path)
    nxt = 1 if current is None else current + 1
    target = f"{path.rstrip('/')}/version={nxt}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def latest_version(spark: SparkSession, path: str) -> int | None:
    try:
        versions = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select(
            F.regexp_extract("path", r"/version=(\d+)/", 1).cast("int").alias("v"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = versions.agg(F.max("v").alias("v")).first()
    return None if row is None else row["v"]


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The latest version of a versioned table (an empty frame of ``schema`` when none)."""
    v = latest_version(spark, path)
    if v is None:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path.rstrip('/')}/version={v}")
