"""Near-duplicate documents by SimHash fingerprints and a covering family of bit masks.

Masks are chosen so that for any few differing bits at least one mask avoids
them all: every fingerprint bit gets a non-zero code of radius + 1 binary
digits, and the mask of a code v keeps the bits whose code has an odd overlap
with v. Codes of ``radius`` differing bits leave some v orthogonal to all of
them, so every pair within the radius agrees under some mask and none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.llm.arrow_tasks import map_text
from starloom.llm.components import connected_components
from starloom.llm.shared_files import stored
from starloom.sources.tables import read_table

SEED = 42
HASHES_AT_ONCE = 1 << 16
# Fingerprints compared with one another in one go; larger buckets are cut into blocks of this size.
BLOCK = 1024


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words, joined by blanks; fewer words are one run, no words none."""
    if not words:
        return np.empty(0, np.uint64)
    size = max(1, len(words) - shingle + 1)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:size - 1] + 1]).tolist()
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[-size:].tolist())), np.uint64, size)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; 0 for a text without words.

    Words are separated by ASCII white space and lower-cased from A to Z.
    Shingles count as often as they occur; a shorter text is one shingle.
    """
    hashes, ones = shingle_hashes((text or "").encode().lower().split(), shingle), np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        rows = hashes[at:at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text; replaces a column named ``out``."""
    return map_text(docs, text, out, LongType(), lambda: lambda texts: pa.array([fingerprint(t, shingle) for t in texts], pa.int64()))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one leaves out any ``radius`` bits, as signed 64-bit integers."""
    codes = 2 ** (radius + 1) - 1
    masks = [sum(1 << bit for bit in range(64) if ((1 + bit % codes) & v).bit_count() % 2) for v in range(1, codes + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_groups(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected by steps of at most ``radius`` bits: one fewer than members of each group."""
    bits, left, links = members.view(np.uint64), np.arange(len(members)), []
    while len(left):
        waiting, left = [left[0]], left[1:]
        root = int(members[waiting[0]])
        while waiting and len(left):
            near = np.bitwise_count(bits[left] ^ bits[waiting.pop()]) <= radius
            found, left = left[near], left[~near]
            waiting.extend(found)
            links.extend((root, int(members[i])) for i in found)
    return links


def fingerprint_links(prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) within ``radius`` bits of one another."""
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(covering_masks(radius))])
    keyed = prints.select("fingerprint", F.explode(masks).alias("bucket")).select("fingerprint", "bucket.mask", "bucket.kept")
    crowds = stored(keyed.groupBy("mask", "kept").agg(F.count("*").alias("size")).where(F.col("size") > block), "crowded-buckets")

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compare(lists: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in near_groups(np.array(x, np.int64), radius)] for x in lists.to_pylist()], kind)

    def linked(groups: DataFrame, *by: str | Column) -> DataFrame:
        lists = groups.groupBy(*by).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        return lists.select(F.explode(compare("members")).alias("link")).select("link.a", "link.b")

    # Crowded buckets: every block meets every block, each meeting in a group of its own.
    blocks = F.ceil(F.col("size") / block).cast("int")
    crowded = keyed.join(crowds, ["mask", "kept"]).withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    meetings = crowded.withColumn("other", other).withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
    return linked(keyed.join(crowds, ["mask", "kept"], "left_anti"), "mask", "kept").unionByName(linked(meetings, "mask", "kept", "one", "two"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents (doc_id, text) as ``linked_documents`` does; returns doc_id, fingerprint and component_id."""
    return linked_documents(docs, shingle, radius).drop("component")


def linked_documents(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns doc_id, fingerprint, component and component_id, the smallest doc_id
    that can be reached, for every row. Groups differ in component even if an
    id that repeats is the smallest of both. Texts without words share the fingerprint zero
    and are linked like any others. Rows without a doc_id take part in no
    group; their component_id is null.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "fingerprints")
    distinct = stored(prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    reached = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component", "component_id")
    joined = prints.join(named, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", "component", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, fingerprints linked at four or fewer differing bits."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
