"""Drop lines that a site repeats across its pages: menus, licence notices, footers.

A line's frequency is relative to its site: pages that contain it, divided by
all pages of the site. Exact copies of a page count once on both sides, so that
an article a site stores a thousand times is not mistaken for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared_files import stored
from starloom.sources.tables import read_table

# Notices that only some pages carry stand on well under a hundredth of a site. The least number of pages guards small sites.
RATIO, PAGES = 0.002, 5


def line_key(line: Column) -> Column:
    """Two hashes that identify a line without its surrounding blanks; null for a blank line."""
    text = F.trim(line)
    return F.when(text != "", F.struct(F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("check")))


def boilerplate(pages: DataFrame, ratio: float = RATIO, least: int = PAGES) -> DataFrame:
    """Boilerplate per site, from pages (site, text): an array of line keys.

    A line counts once per distinct page. It is boilerplate on more than
    ``ratio`` of the site's pages, and on ``least`` pages at least. A site thus
    has at most the mean number of lines of its pages, divided by the ratio.
    """
    known = pages.select("site", F.xxhash64("text").alias("page"), "text")
    totals = known.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    lines = known.select("site", "page", F.explode(keys).alias("line")).where(F.col("line").isNotNull())
    counted = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("found")).where(F.col("found") >= least)
    frequent = counted.join(totals, "site").where(F.col("found") > ratio * F.col("pages"))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site: Column | str = "source", ratio: float = RATIO, least: int = PAGES) -> DataFrame:
    """Remove boilerplate lines from the ``text`` of documents; all columns, in their order, and all rows stay.

    Null texts stay null, and a text of boilerplate only becomes empty. A null
    site is one of its own, together with the empty name. Blank lines stay. A
    column ``n_chars``, if there is one, is updated.
    """
    name = F.coalesce(F.col(site) if isinstance(site, str) else site, F.lit(""))
    found = stored(boilerplate(docs.select(name.alias("site"), "text"), ratio, least), "boilerplate")
    lines = F.col("boilerplate.lines")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains(lines, line_key(line)), F.lit(False)))
    joined = docs.join(found.alias("boilerplate"), name == F.col("boilerplate.site"), "left")
    text = F.when(lines.isNull() | docs["text"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return joined.select(*[changed[c].alias(c) if c in changed else docs[f"`{c}`"] for c in docs.columns])


def deduplicated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, root, "documents"))
