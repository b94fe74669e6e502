"""Reject documents whose statistics lie far from the bulk of their language and source.

The bulk is described by a minimum-covariance-determinant estimate: mean and
covariance of the three quarters of documents that are closest to that very
mean. It is found by concentration steps over all documents: measure distances,
keep the closest share, estimate again. The steps begin at several places, the
medians and some documents of the group, and the estimate with the smallest
determinant goes on. Every step is a grouped aggregate. Models are repeated for
a few slices of each group, so that a source with a large part of the corpus is
matched and summed up in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared_files import stored
from starloom.llm.text_statistics import text_statistics
from starloom.sources.tables import read_table

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GROUP = ["lang", "source"]
SHARE = 0.75
# Starts per group, the concentration steps taken from each, and those that the best of them takes after that.
STARTS, FIRST_STEPS, STEPS = 4, 2, 6
SLICES = 16
# Chi-square with five degrees of freedom: its median, and a value exceeded once in 100,000.
MEDIAN, CUTOFF = 4.351, 30.86
# Smallest spread taken for each value of the vector. Most documents have no symbols or repeats
# at all, and without a floor the first one would lie infinitely far out.
FLOORS = [0.03, 0.3, 0.3, 0.6, 0.6]
SIZE = len(FLOORS)
# Words of five characters and no oddities added to every text, so that a short one is not an outlier by chance.
ADDED = 50
START = [*GROUP, "start"]
MODEL = "lang string, source string, start int, centre array<double>, inverse array<double>, log_determinant double"


def statistic_vector() -> list[Column]:
    """Word length, symbols, repeated lines, repeated words and length, on scales where the bulk is about normal."""
    words = F.col("n_words") + ADDED
    return [F.log((F.col("word_chars") + 5 * ADDED) / words), *[F.log1p(100 * F.col(c) / words) for c in STATISTICS[2:]], F.log("n_words")]


def squared_distance() -> Column:
    """Squared Mahalanobis distance of x0, x1... from a model's centre."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(SIZE)]
    terms = [off[i] * off[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2) for i in range(SIZE) for j in range(i, SIZE)]
    return sum(terms[1:], terms[0])


def estimate(moments: DataFrame) -> DataFrame:
    """Centre, inverse covariance and its determinant per group and start from a count, sums and sums of products."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for group in batch.to_pylist():
                centre = np.array(group["sums"]) / group["n"]
                cov = np.array(group["products"]).reshape(SIZE, SIZE) / group["n"] - np.outer(centre, centre)
                cov = (cov + cov.T) / 2 + np.diag(np.square(FLOORS))
                rows.append({name: group[name] for name in START} | {
                    "centre": centre.tolist(), "inverse": np.linalg.inv(cov).ravel().tolist(), "log_determinant": float(np.linalg.slogdet(cov)[1])})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("lang", pa.string()), ("source", pa.string()), ("start", pa.int32()), ("centre", pa.list_(pa.float64())),
                    ("inverse", pa.list_(pa.float64())), ("log_determinant", pa.float64())]))

    return moments.mapInArrow(run, MODEL)


def with_models(vectors: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """Each row of ``vectors`` with the models of its group; a large group is joined slice by slice."""
    return vectors.join(model.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))), [*GROUP, "slice"], how)


def with_distance(vectors: DataFrame, model: DataFrame, share: float, name: str) -> DataFrame:
    """Add to each model the squared distance within which ``share`` of its group lies."""
    reach = with_models(vectors, model).groupBy(*START).agg(F.percentile_approx(squared_distance(), share, 10000).alias(name))
    return stored(model.join(reach, START), "model")


def starting_models(vectors: DataFrame) -> DataFrame:
    """Models around the medians of each group and around some of its vectors, drawn by their hashes."""
    values = [F.col(f"x{i}") for i in range(SIZE)]
    drawn = [F.min_by(F.array(*values), F.xxhash64(F.lit(k), "slice", *values)).alias(f"start{k}") for k in range(1, STARTS)]
    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, x in enumerate(values)]
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(FLOORS[i])) for i in range(SIZE)]
    inverse = F.array(*[1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)])
    centres = F.array(F.array(*[F.col(f"q{i}")[1] for i in range(SIZE)]), *[F.col(f"start{k}") for k in range(1, STARTS)])
    groups = vectors.groupBy(*GROUP).agg(*quartiles, *drawn)
    return stored(groups.select(*GROUP, inverse.alias("inverse"), F.posexplode(centres).alias("start", "centre")), "model")


def closest_share_model(vectors: DataFrame, share: float = SHARE) -> DataFrame:
    """Minimum-covariance-determinant model of each group of vectors (lang, source, slice, x0...), with its distance ``scale``."""
    sums = F.array(*[F.sum(f"x{i}") for i in range(SIZE)]).alias("sums")
    products = F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(SIZE) for j in range(SIZE)]).alias("products")
    model = starting_models(vectors)
    for step in range(FIRST_STEPS + STEPS):
        near = with_models(vectors, with_distance(vectors, model, share, "reach")).where(squared_distance() <= F.col("reach"))
        model = stored(estimate(near.groupBy(*START).agg(F.count("*").alias("n"), sums, products)), "model")
        if step == FIRST_STEPS - 1:
            best = model.groupBy(*GROUP).agg(F.min_by("start", F.struct("log_determinant", "start")).alias("start"))
            model = stored(model.join(best, START), "model")
    placed = with_distance(vectors, model, 0.5, "middle")
    return placed.select(*GROUP, "centre", "inverse", F.greatest(F.col("middle") / MEDIAN, F.lit(1.0)).alias("scale"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated five-word windows; they take no part in the estimate. Of
    the rest, ``kept`` is false for outliers. A null text has no words; a null
    language or source is a group of its own with the empty ones. The floors
    keep small groups and groups of equal documents well defined.
    """
    named = docs.select("doc_id", *[F.coalesce(g, F.lit("")).alias(g) for g in GROUP], "text")
    counted = text_statistics(named, ["doc_id", *GROUP], names=STATISTICS)
    counted = stored(counted.withColumn("slice", F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)).cast("int")), "statistics")
    judged = counted.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    placed = judged.select("*", *[F.when(F.col("n_words") > 0, x).alias(f"x{i}") for i, x in enumerate(statistic_vector())])
    model = closest_share_model(placed.where(~F.col("base_failed")).select(*GROUP, "slice", *[f"x{i}" for i in range(SIZE)]))
    near = squared_distance() <= CUTOFF * F.col("scale")
    return with_models(placed, model, "left").select(
        "doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & F.coalesce(near, F.lit(False))).alias("kept"))


def document_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep, judged by text statistics within their language and source."""
    return judge_documents(read_table(spark, root, "documents"))
