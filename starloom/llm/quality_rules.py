"""Text quality as a sparse, readable set of rules.

Small decision trees are grown on labelled documents; every path through a tree
is a rule, a conjunction of limits on text statistics. A logistic regression
with an L1 penalty keeps the few rules that matter and gives each a weight. The
result is an ordinary column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import functools
import operator

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared_files import stored
from starloom.llm.text_statistics import text_statistics
from starloom.sources.tables import read_table

# Labelled documents that the rules are learnt from, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002
THRESHOLD = 0.3
FEATURES = ["symbols", "capitals", "digits", "marks", "word_length", "repeated_lines", "repeated_words", "distinct_words", "words"]
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words"]

Rule = frozenset[tuple[int, bool, float]]


def features() -> list[Column]:
    """The values that rules test, in the order of ``FEATURES``: rates per word or line, and the log of the length."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    per_word = ["n_symbols", "n_upper", "n_digits", "n_marks", "word_chars"]
    return [*[F.col(c) / words for c in per_word], F.col("n_dup_lines") / lines, F.col("n_repeat_words") / words, F.col("n_distinct_words") / words, F.log1p("n_words")]


def tree_rules(node, path: Rule = frozenset()) -> set[Rule]:
    """Every path from a tree's root to one of its nodes, as a set of (feature, at most, limit)."""
    found = {path} if path else set()
    if node.subtreeDepth():
        split = node.split()
        for below, child in ((True, node.leftChild()), (False, node.rightChild())):
            found |= tree_rules(child, path | {(split.featureIndex(), below, split.threshold())})
    return found


def rule_column(rule: Rule, values: list[Column]) -> Column:
    """1 where a document meets all conditions of a rule, else 0."""
    tests = [values[i] <= limit if below else values[i] > limit for i, below, limit in sorted(rule)]
    return functools.reduce(operator.and_, tests).cast("double")


def held_out() -> Column:
    """A fixed fifth of all doc_ids, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_rules(counted: DataFrame) -> tuple[float, dict[Rule, float]]:
    """Intercept and weighted rules from statistics with a ``quality`` of 0 or 1.

    With labels of one kind only there are no rules and the intercept says so;
    without any labels both kinds are taken to be equally likely.
    """
    kinds = {r.quality: r["count"] for r in counted.groupBy("quality").count().collect()}
    if len(kinds) < 2:
        return {(): 0.0, (0,): -10.0, (1,): 10.0}[tuple(kinds)], {}
    label = F.col("quality").cast("double").alias("label")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(counted.select(label, array_to_vector(F.array(*features())).alias("features")))
    rules = sorted(set().union(*[tree_rules(t._call_java("rootNode")) for t in forest.trees]), key=sorted)
    met = counted.select(label, *[f.alias(n) for f, n in zip(features(), FEATURES)])
    met = met.select("label", array_to_vector(F.array(*[rule_column(r, [F.col(n) for n in FEATURES]) for r in rules])).alias("features"))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60).fit(met)
    return float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w}


def score_column(intercept: float, rules: dict[Rule, float]) -> Column:
    """Probability of good quality from columns named as ``FEATURES``."""
    values = [F.col(n) for n in FEATURES]
    total = functools.reduce(operator.add, [rule_column(r, values) * w for r, w in rules.items()], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[float, dict[Rule, float]]:
    """Learn rules from at most ``rows`` labelled documents outside the held-out fifth, picked by a hash of their ids."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    picked = usable.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # bounded by ``rows``
    return fit_rules(stored(text_statistics(known, ["doc_id", "quality"], names=STATISTICS), "training-statistics"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text): doc_id, held_out, score from 0 to 1, and predicted (1 from ``THRESHOLD`` on).

    Null and empty texts get the score of a text without words. Labels other
    than 0 and 1 are ignored; a doc_id labelled twice counts twice.
    """
    intercept, rules = learn(docs, labels)
    counted = text_statistics(docs, ["doc_id"], names=STATISTICS)
    valued = counted.select("doc_id", *[f.alias(n) for f, n in zip(features(), FEATURES)])
    scored = valued.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score_column(intercept, rules).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least ``THRESHOLD``, with all their columns."""
    intercept, rules = learn(docs, labels)
    counted = text_statistics(docs.select(F.struct("*").alias("row"), "text"), ["row"], names=STATISTICS)
    valued = counted.select("row", *[f.alias(n) for f, n in zip(features(), FEATURES)])
    return valued.where(score_column(intercept, rules) >= THRESHOLD).select("row.*")


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from rules learnt on the labelled ones."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
