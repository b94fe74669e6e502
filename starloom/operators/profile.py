"""Table profiles: column statistics, global summaries and key-skew reports.

Used to choose partition keys before a large load: a candidate whose largest
group holds a big share of the rows will concentrate work in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, max per column, in one pass over the table."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__stddev"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").cast("bigint").alias("count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols
    ])
    return one.select(F.inline(rows))


def _long_form(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """(candidate, value-as-text) per row and candidate; NULL stays NULL."""
    pairs = F.array(*[F.struct(F.lit(c).alias("candidate"), F.col(c).cast("string").alias("value")) for c in candidates])
    return df.select(F.inline(pairs))


def _top(groups: DataFrame) -> DataFrame:
    """Per candidate: the largest group, ties to the smallest value text."""
    return groups.groupBy("candidate").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.max("rows").alias("max_rows"),
        F.sum("rows").alias("total_rows"),
        F.min_by("value", F.struct((-F.col("rows")).alias("r"), F.col("value").alias("v"))).alias("top_value"),
    )


def key_skew(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Exact spread of rows over each candidate key: distinct values, largest group,
    mean group size and skew = largest / mean."""
    groups = _long_form(df, candidates).groupBy("candidate", "value").agg(F.count(F.lit(1)).alias("rows"))
    top = _top(groups)
    mean = F.col("total_rows") / F.col("distinct_values")
    return top.select(
        "candidate",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("max_rows").cast("bigint").alias("max_rows"),
        mean.cast("double").alias("mean_rows"),
        (F.col("max_rows") / mean).cast("double").alias("skew"),
        "top_value",
    )


def key_skew_sampled(df: DataFrame, candidates: Sequence[str], fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Estimate each candidate's largest group and its share of rows from a Bernoulli sample."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    groups = _long_form(sample, candidates).groupBy("candidate", "value").agg(F.count(F.lit(1)).alias("rows"))
    top = _top(groups)
    return top.select("candidate", "top_value", (F.col("max_rows") / F.col("total_rows")).cast("double").alias("est_share"))
