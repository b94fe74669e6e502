"""Turn raw documents into token ids: filter by quality, clean, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder of tables) and works on all rows that the
stage before it kept. All but the last return the columns of ``documents``
(doc_id, text, lang, source, n_chars) and whatever others came with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import BYTE_VOCABULARY, vocabulary_path, with_round_trip
from starloom.llm.decontaminate import contaminated
from starloom.llm.line_dedup import drop_boilerplate
from starloom.llm.quality_rules import keep_good
from starloom.llm.shared_files import stored
from starloom.llm.simhash import linked_documents, with_fingerprint
from starloom.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the rules learnt from the labelled ones call good; a null text is judged as an empty one."""
    return keep_good(docs, read_table(spark, root, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the boilerplate lines of each source; no document goes."""
    return drop_boilerplate(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of every group of near duplicates keep the document with the smallest id, once even if its row repeats.

    Texts of different groups that share an id are documents of their own. Rows
    without an id belong to no group and stay.
    """
    groups = stored(linked_documents(docs, shingle=4, radius=4).where(F.col("doc_id").isNotNull()), "linked")
    members = stored(groups.groupBy("doc_id").agg(F.min("component_id").alias("kept"), F.count("*").alias("rows")), "groups")
    firsts = groups.where(F.col("component_id") == F.col("doc_id")).select(
        "doc_id", F.col("fingerprint").alias("first_fingerprint"), F.col("component").alias("first_component"))
    repeated = stored(firsts.join(members.where("rows > 1"), "doc_id", "left_semi").distinct(), "repeated")
    others = members.where((F.col("kept") != F.col("doc_id")) | (F.col("rows") > 1)).select("doc_id")
    marked = with_fingerprint(docs.join(repeated, "doc_id", "left_semi"), 4, out="first_fingerprint")
    once = marked.join(repeated, ["doc_id", "first_fingerprint"]).dropDuplicates(["doc_id", "first_component"]).select(*[f"`{c}`" for c in docs.columns])
    # The ids to leave out grow with the corpus, so they are always shuffled, never broadcast.
    return docs.join(others.hint("merge"), "doc_id", "left_anti").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that contain a benchmark item; rows without an id stay."""
    leaks = contaminated(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives back its text (empty for null)."""
    path = vocabulary_path(BYTE_VOCABULARY)
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    return with_round_trip(texts.withColumn("expected", F.xxhash64("text")), path).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), (F.xxhash64("decoded") == F.col("expected")).alias("exact"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each reading what the one before it stored."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
