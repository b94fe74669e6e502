"""Data-quality checks that gate loads.

Each check returns a small report DataFrame; ``require`` raises ``ValueError``
when any row failed. All counting happens in Spark, one aggregate per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CheckFailed(ValueError):
    """A data-quality gate did not pass."""


def require(report: DataFrame, passed: str = "passed") -> DataFrame:
    """Raise ``CheckFailed`` listing the failed rows; return the report, which is computed once, otherwise."""
    rows = report.collect()
    failed = [r.asDict() for r in rows if r[passed] is False]
    if failed:
        raise CheckFailed(f"data-quality check failed: {failed}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def _stack(spark: SparkSession, frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_counts(tables: Mapping[str, DataFrame], count_name: str = "row_count") -> DataFrame:
    """Row count of each named table, repeats included, in one result."""
    frames = [df.agg(F.count(F.lit(1)).alias(count_name)).select(F.lit(name).alias("table"), count_name) for name, df in tables.items()]
    return _stack(None, frames)


def check_has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every table has at least one row: (table, observed, passed)."""
    counts = table_counts(tables, "observed")
    return counts.withColumn("passed", F.col("observed") > 0)


def check_row_counts(staging: DataFrame, final: DataFrame, exact: bool = False) -> DataFrame:
    """Both non-empty and final >= staging (or equal when ``exact``)."""
    tagged = staging.select(F.lit(1).alias("_s"), F.lit(0).alias("_f")).unionByName(final.select(F.lit(0).alias("_s"), F.lit(1).alias("_f")))
    both = tagged.agg(F.sum("_s").cast("bigint").alias("staging_rows"), F.sum("_f").cast("bigint").alias("final_rows")).fillna(0)
    cmp = (F.col("final_rows") == F.col("staging_rows")) if exact else (F.col("final_rows") >= F.col("staging_rows"))
    return both.withColumn("passed", (F.col("staging_rows") > 0) & (F.col("final_rows") > 0) & cmp)


def duplicate_groups(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row: the number of key groups with two or more rows (NULLs group together)."""
    groups = df.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.count_if(F.col("_n") > 1).alias("groups"))


def check_duplicates(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: key groups held by more than one row; passes at 0."""
    frames = [duplicate_groups(df, keys).select(F.lit(name).alias("table"), "groups") for name, (df, keys) in tables.items()]
    return _stack(None, frames).withColumn("passed", F.col("groups") == 0)


def check_foreign_keys(refs: Mapping[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per reference: child rows whose non-NULL key is missing from the parent."""
    frames = []
    for name, (child, child_key, parent, parent_key) in refs.items():
        parents = parent.select(F.col(parent_key).alias("_pk")).dropDuplicates()
        kids = child.select(F.col(child_key).alias("_ck")).filter(F.col("_ck").isNotNull())
        orphans = kids.join(parents, kids["_ck"] == parents["_pk"], "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("reference"), "orphans"))
    return _stack(None, frames).withColumn("passed", F.col("orphans") == 0)


def check_constraints(df: DataFrame, not_null: Mapping[str, object] = (), max_length: Mapping[str, tuple] = (),
                      primary_key: Sequence[str] | None = None, primary_key_name: str = "primary_key") -> DataFrame:
    """Count NOT NULL, length and primary-key violations in one pass plus one grouping.

    ``not_null`` maps a check name to a Column that is true on a violating row;
    ``max_length`` maps a check name to (column, limit).
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in dict(not_null).items()]
    aggs += [F.count_if(F.length(F.col(col)) > limit).alias(name) for name, (col, limit) in dict(max_length).items()]
    names = list(dict(not_null)) + list(dict(max_length))
    counts = df.agg(*aggs)
    rows = counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations")) for n in names])).alias("r")).select("r.*")
    if primary_key:
        pk = duplicate_groups(df, primary_key).select(F.lit(primary_key_name).alias("check"), F.col("groups").cast("bigint").alias("violations"))
        rows = rows.unionByName(pk)
    return rows.withColumn("passed", F.col("violations") == 0)


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def check_schema(spark: SparkSession, df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Compare column names and types with the declared list, one row per name in either."""
    actual = [(f.name, _type_name(f.dataType)) for f in df.schema.fields]
    exp = [(n, t.lower()) for n, t in expected]
    schema = "column string, type string"
    a = spark.createDataFrame(actual, schema).withColumnRenamed("type", "actual_type")
    e = spark.createDataFrame(exp, schema).withColumnRenamed("type", "expected_type")
    joined = e.join(a, "column", "full_outer")
    return joined.select(
        "column", "expected_type", "actual_type",
        F.coalesce(F.col("expected_type") == F.col("actual_type"), F.lit(False)).alias("passed"),
    )
