"""Table loads, layouts and period reads over catalog tables and Parquet folders.

A load writes through Spark's commit protocol, so a failed job leaves no
partial files visible. Appends match columns by position against the target's
declared schema, as INSERT ... SELECT does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from starloom.operators import quality as Q


def reset_tables(spark: SparkSession, namespace: str, specs: dict[str, str], location: str | None = None) -> None:
    """Drop and recreate a namespace's typed, empty Parquet tables (``{name: DDL}``)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name, ddl in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        where = f" LOCATION '{location.rstrip('/')}/{name}'" if location else ""
        spark.sql(f"CREATE TABLE {namespace}.{name} ({ddl}) USING parquet{where}")


def load_append(spark: SparkSession, df: DataFrame, target: str, columns: Sequence[str] | None = None) -> None:
    """INSERT ... SELECT: the i-th column of ``df`` feeds the i-th listed (or declared)
    column of ``target``, cast to its type; unlisted target columns get NULL."""
    schema = spark.table(target).schema
    listed = list(columns) if columns else [f.name for f in schema.fields]
    if len(listed) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(listed)} columns of {target}")
    by_name = dict(zip(listed, df.columns))
    cols = [(F.col(by_name[f.name]) if f.name in by_name else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    df.select(*cols).write.insertInto(target)


def load_replace(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Delete every row of ``target``, then insert ``df`` (by position)."""
    schema = spark.table(target).schema
    df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]).write.insertInto(target, overwrite=True)


def create_table_as(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Drop a table and recreate it from a query, taking the query's schema."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_distributed(df: DataFrame, name: str, style: str, dist_key: str | None = None, sort_key: Sequence[str] | None = None,
                      buckets: int | None = None, path: str | None = None) -> DataFrame:
    """Lay a table out for joins.

    EVEN spreads rows round-robin; KEY buckets on ``dist_key`` (co-located
    joins between tables bucketed alike need no exchange); ALL writes the table
    whole for broadcast on read; AUTO leaves placement to adaptive execution.
    ``sort_key`` sorts within files so Parquet min/max statistics skip row groups.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = list(sort_key or [])
    writer_df = df
    if style == "EVEN":
        writer_df = df.repartition(n)
    if sort and style != "KEY":
        writer_df = writer_df.sortWithinPartitions(*sort)
    writer = writer_df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if style == "KEY":
        if not dist_key:
            raise ValueError("KEY distribution needs dist_key")
        writer = df.repartition(n, dist_key).write.mode("overwrite").format("parquet")
        writer = (writer.option("path", path) if path else writer).bucketBy(n, dist_key).sortBy(*(sort or [dist_key]))
    elif style not in ("EVEN", "ALL", "AUTO"):
        raise ValueError(f"unknown distribution style {style!r}")
    writer.saveAsTable(name)
    return spark.table(name)


def stage_and_check(df: DataFrame, path: str) -> DataFrame:
    """Replace a staging table with ``df`` and require at least one row, counted
    while writing instead of by a second scan."""
    obs = Observation("staged_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = obs.get["rows"]
    if rows == 0:
        raise Q.CheckFailed(f"staging table {path} has no rows")
    return df.sparkSession.read.parquet(path)


def backfill_periods(source: DataFrame, path: str, period_cols: Sequence[str], transform: Callable[[DataFrame], DataFrame],
                     where=None) -> DataFrame:
    """Load every period in one job: ``transform`` the source (optionally restricted by
    ``where``) and overwrite exactly the period partitions it produces."""
    rows = transform(source.filter(where) if where is not None else source)
    (rows.hint("rebalance", *period_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*period_cols).parquet(path))
    return source.sparkSession.read.parquet(path)


def read_period(spark: SparkSession, template: str, period, reader: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Read only the slice a run date names: ``template`` is formatted with the period
    (``"s3a://logs/{year}/{month:02d}/"``); partitioned tables are better read whole
    and filtered on their partition columns, which prunes folders the same way."""
    values = period if isinstance(period, dict) else {"year": period.year, "month": period.month, "day": getattr(period, "day", 1)}
    path = template.format(**values)
    return reader(path) if reader else spark.read.parquet(path)


def read_split_gzip(spark: SparkSession, prefix: str, schema: T.StructType | str, sep: str = ",", header: bool = False,
                    partitions: int | None = None, **options) -> DataFrame:
    """Every gzip part that shares a prefix (or one whole gzip file), with further CSV ``options``.
    Spark reads a gzip file in one task; ``partitions`` spreads it after reading, and
    ``gzip_members.read_gzip_members`` reads one of several members in parallel."""
    df = spark.read.schema(schema).options(sep=sep, header=header, **options).csv(f"{prefix}*")
    return df.repartition(partitions) if partitions else df


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames (column names resolve case-insensitively)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
