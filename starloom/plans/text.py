"""Text corpora: word counts and part-of-speech annotation.

Posts are rows with a text column (here each ``documents`` row is a post whose
text is its title). Tokens are split on runs of white space; a leading or
trailing run yields an empty token, counted like any other.

The tagger is a caller-supplied function ``tagger(word, previous word) ->
tag column``. The default, ``rule_tag``, tags each token in one flat projection:
a short closed-class lexicon, number and punctuation patterns, word suffixes,
and capitalisation away from a sentence start for proper nouns. It stands in for
a pretrained statistical tagger, which is not available here; its tags follow
the Penn Treebank set, so downstream jobs work the same with either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import use_utc
from starloom.sources.tables import read_table

WHITESPACE = r"\s+"
PUNCT_EDGES = r"^\p{Punct}+|\p{Punct}+$"

# Closed-class English words and their Penn Treebank tags.
CLOSED_CLASS = {
    "DT": "a an the this that these those some any each every no another either neither all both",
    "IN": "of in on at by for with from about into over after before under between through during without within "
          "against among upon toward towards across behind beyond near since until because although though while if "
          "whether than as like",
    "CC": "and or but nor yet so",
    "PRP": "i you he she it we they me him her us them myself yourself himself herself itself ourselves themselves",
    "PRP$": "my your his its our their",
    "MD": "can could may might must shall should will would",
    "VBZ": "is has does",
    "VBP": "are am have do",
    "VBD": "was were had did",
    "VB": "be",
    "VBN": "been",
    "WDT": "which whatever",
    "WP": "who whom what",
    "WRB": "when where why how",
    "TO": "to",
    "RB": "not very also just too now then here there never always often",
}
PROPER_NOUN_TAGS = ("NNP", "NNPS")


def _closed_class_tag(lower: Column) -> Column:
    """The closed-class tag of a lower-cased word, or NULL (hash-set membership tests)."""
    out = None
    for tag, words in CLOSED_CLASS.items():
        cond = lower.isin(*words.split())
        out = F.when(cond, F.lit(tag)) if out is None else out.when(cond, F.lit(tag))
    return out


def tokenize_posts(df: DataFrame, col: str = "text") -> Column:
    return F.split(F.col(col), WHITESPACE)


def token_features(word: Column, prev: Column) -> dict[str, Column]:
    """Per-token features the rule tagger decides on."""
    core = F.regexp_replace(word, PUNCT_EDGES, "")
    return {
        "_core": core,
        "_lower": F.lower(core),
        "_start": F.coalesce(prev.rlike(r"[.!?]$") | (prev == F.lit("")), F.lit(True)),
    }


def rule_tag_from_features(word: Column, core: Column, lower: Column, start: Column) -> Column:
    capital = core.rlike(r"^\p{Lu}")
    closed = _closed_class_tag(lower)
    return (
        F.when(core == "", F.when(word == "", F.lit("")).otherwise(F.lit(".")))
        .when(core.rlike(r"^[0-9][0-9.,:/-]*$"), F.lit("CD"))
        .when(closed.isNotNull() & (~capital | start), closed)
        .when(capital & ~start & core.rlike(r"\p{L}s$") & (F.length(core) > 3), F.lit("NNPS"))
        .when(capital & ~start, F.lit("NNP"))
        .when(lower.rlike(r"ly$"), F.lit("RB"))
        .when(lower.rlike(r"ing$"), F.lit("VBG"))
        .when(lower.rlike(r"ed$"), F.lit("VBD"))
        .when(lower.rlike(r"(ous|ful|ive|able|ible|al|ic|less)$"), F.lit("JJ"))
        .when(lower.rlike(r"[^s]s$"), F.lit("NNS"))
        .otherwise(F.lit("NN"))
    )


def rule_tag(word: Column, prev: Column) -> Column:
    """Penn Treebank tag of one token given the previous token (NULL at the start)."""
    f = token_features(word, prev)
    return rule_tag_from_features(word, f["_core"], f["_lower"], f["_start"])


def tag_tokens(posts: DataFrame, col: str = "text", key: str = "doc_id", tagger=None) -> DataFrame:
    """One row per token: (key, index, word, result).

    Each token is paired with its predecessor in one array pass, exploded, and
    tagged in flat projections that whole-stage code generation compiles; the
    rule tagger's features are computed once in their own projection.
    ``tagger(word, prev) -> Column`` may replace the rule tagger.
    """
    tokens = posts.select(key, tokenize_posts(posts, col).alias("_t"))
    prevs = F.concat(F.array(F.lit(None).cast("string")), F.slice("_t", 1, F.greatest(F.size("_t") - 1, F.lit(0))))
    pairs = tokens.select(key, F.posexplode(F.arrays_zip(F.col("_t").alias("w"), prevs.alias("p"))).alias("index", "_pair"))
    pairs = pairs.select(key, "index", F.col("_pair.w").alias("word"), F.col("_pair.p").alias("_prev"))
    if tagger is not None:
        return pairs.select(key, "index", "word", tagger(F.col("word"), F.col("_prev")).alias("result"))
    feats = pairs.select(key, "index", "word", *[c.alias(n) for n, c in token_features(F.col("word"), F.col("_prev")).items()])
    tag = rule_tag_from_features(F.col("word"), F.col("_core"), F.col("_lower"), F.col("_start"))
    return feats.select(key, "index", "word", tag.alias("result"))


def annotate_posts(posts: DataFrame, col: str = "text", key: str = "doc_id", tagger=None) -> DataFrame:
    """Add ``pos: array<struct<result, metadata>>`` with one tag per token, in token order.

    The rule tagger works on whole posts, so only their texts are shuffled. Posts with the same key share the tags of
    all their texts. Another ``tagger`` may be a function that Spark can't call inside an array; its tags are regrouped.
    """
    if tagger is None:
        texts = posts.withColumn("_texts", F.collect_list(col).over(Window.partitionBy(key)))
        tags = F.sort_array(F.flatten(F.transform("_texts", text_tags)))
        pos = F.transform(tags, lambda t: tag_struct(t["result"], t["word"], t["index"]))
        return texts.withColumn("pos", F.when(F.col(key).isNotNull() & (F.size("_texts") > 0), pos)).drop("_texts")
    tags = tag_tokens(posts, col, key, tagger)
    grouped = tags.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("index", "result", "word"))).alias("_tags"))
    pos = grouped.select(key, F.transform("_tags", lambda e: tag_struct(e["result"], e["word"], e["index"])).alias("pos"))
    return posts.join(pos, key, "left")


def text_tags(text: Column) -> Column:
    """The rule tagger's tags of one text: array<struct<index, result, word>>."""
    def tag(words: Column) -> Column:
        features = F.transform(words, lambda word, at: F.struct(
            word.alias("word"), at.alias("index"), *[c.alias(n) for n, c in token_features(word, F.get(words, at - 1)).items()]))
        return F.transform(features, lambda t: F.struct(
            t["index"].alias("index"), rule_tag_from_features(t["word"], t["_core"], t["_lower"], t["_start"]).alias("result"), t["word"].alias("word")))

    return F.transform(F.array(F.split(text, WHITESPACE)), tag)[0]  # so the text is split once


def tag_struct(tag: Column, word: Column, index: Column) -> Column:
    return F.struct(tag.alias("result"), F.create_map(F.lit("word"), word, F.lit("index"), index.cast("string")).alias("metadata"))


def word_count(posts: DataFrame, col: str = "text") -> DataFrame:
    """Case-sensitive counts of white-space separated words (map-side combined)."""
    words = posts.select(F.explode(F.split(F.col(col), WHITESPACE)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def proper_noun_counts(tags: DataFrame) -> DataFrame:
    """Words tagged NNP or NNPS (surrounding punctuation removed), with how often each occurs.

    The tag test is a conditional count rather than a filter: a filter on the tag
    would be pushed into the tagging projection and evaluate the tagger twice per
    token, while partial aggregation keeps the per-word shuffle small.
    """
    word = F.regexp_replace(F.col("word"), PUNCT_EDGES, "")
    counts = tags.groupBy(word.alias("word")).agg(F.count_if(F.col("result").isin(*PROPER_NOUN_TAGS)).alias("count"))
    return counts.filter(F.col("count") > 0)


# --------------------------------------------------------------------------- jobs

def _posts(spark, root):
    use_utc(spark)
    return read_table(spark, root, "documents").select("doc_id", "text")


def word_count_job(spark, root):
    return word_count(_posts(spark, root))


def posts_pos_annotation_job(spark, root):
    return annotate_posts(_posts(spark, root))


def proper_noun_counts_job(spark, root):
    return proper_noun_counts(tag_tokens(_posts(spark, root)))
