"""Find benchmark items inside training documents, however long the documents are.

A MinHash comparison of a short item with a whole long document says little,
as the two sets differ so much in size. So items are partitioned by size, and
for each size class documents are cut into overlapping windows of twice that
size: a window around the item then shares a fair part of its shingles, and one
of many minimum hashes is all but sure to agree. Each agreement names a
candidate, which counts only if the document really contains the item's
five-word shingles. An item of a single shingle is sought by that shingle, as a
window around it would hold too many others.

Two bitmaps of fixed size, one of the items' minimum hashes and one of their
shingles, go to every task, so that documents that resemble no item send
nothing over the network, whatever the size of the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrow_tasks import text_slices
from starloom.llm.shared_files import stored
from starloom.llm.simhash import shingle_hashes
from starloom.sources.tables import read_table

SHINGLE, CONTAINED = 5, 0.8
HASHES, LEAST_SIZE, SINGLE = 64, 8, 1
# Odd factors; multiplying by one puts all 64-bit hashes into another order.
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
BITMAP_BITS = 25
HASHES_AT_ONCE = 1 << 14
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return [w.encode() for w in WORD.findall((text or "").lower())]


def minima(hashes: np.ndarray, unit: int) -> np.ndarray:
    """Minimum of every reordered hash over successive runs of ``unit`` shingles: one row per run."""
    step, found = max(unit, HASHES_AT_ONCE // unit * unit), []
    for at in range(0, len(hashes), step):
        ordered = hashes[at:at + step, None] * FACTORS
        found.append(np.minimum.reduceat(ordered, np.arange(0, len(ordered), unit), axis=0))
    return np.concatenate(found)


def bit_of(values: np.ndarray) -> np.ndarray:
    """A value's place in a bitmap."""
    return ((values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITMAP_BITS)


def band(values: np.ndarray, size: int) -> np.ndarray:
    """Tell the minima of different hash orders and size classes apart."""
    return values ^ (np.arange(1, values.shape[-1] + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(size))


def sketch_items(items: DataFrame) -> DataFrame:
    """Per item of five words or more: item_id, size class, number of shingles, their hashes, and the banded minima."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            rows = []
            for item, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = words_of(text)
                if len(words) < SHINGLE:
                    continue
                hashes = shingle_hashes(words, SHINGLE)
                size = max(LEAST_SIZE, 1 << (len(hashes) - 1).bit_length()) if (hashes != hashes[0]).any() else SINGLE
                least = band(minima(hashes, len(hashes)).min(axis=0), size)
                shingles = sorted({b" ".join(words[i:i + SHINGLE]).decode() for i in range(len(hashes))})
                rows.append({"item_id": item, "size": size, "shingles": shingles, "bits": sorted(set(bit_of(hashes).tolist())),
                             "minima": least.view(np.int64).tolist(), "minima_bits": bit_of(least).astype(np.int64).tolist()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("item_id", pa.int64()), ("size", pa.int64()), ("shingles", pa.list_(pa.string())),
                    ("bits", pa.list_(pa.int64())), ("minima", pa.list_(pa.int64())), ("minima_bits", pa.list_(pa.int64()))]))

    known = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    return known.mapInArrow(run, "item_id long, size long, shingles array<string>, bits array<long>, minima array<long>, minima_bits array<long>")


def bitmap(sketches: DataFrame, column: str) -> np.ndarray:
    """Bits set by an array column of bit numbers; 2 to the power of BITMAP_BITS bits, whatever the number of rows."""
    bits = sketches.select(F.explode(column).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("set")).collect()
    out = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    out[[w.at for w in words]] = [w.set for w in words]
    return out


def among(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values may be in a bitmap; a few that are not pass as well."""
    at = bit_of(values)
    return (bits[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & 1 == 1


def suspects(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Documents that may hold an item: doc_id, the agreeing minima, and the shingles that may be an item's."""
    context = docs.sparkSession.sparkContext
    classes = {r.size for r in sketches.select("size").distinct().collect()}  # powers of two: a few dozen at most
    sizes = sorted(classes - {SINGLE})
    least, shingles = context.broadcast(bitmap(sketches, "minima_bits")), context.broadcast(bitmap(sketches, "bits"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            rows = []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = words_of(text)
                if len(words) < SHINGLE or not classes:
                    continue
                hashes = shingle_hashes(words, SHINGLE)
                known = np.flatnonzero(among(shingles.value, hashes))
                if not len(known):
                    continue
                found = set()
                if SINGLE in classes:
                    alone = band((hashes[known] * FACTORS[0])[:, None], SINGLE)
                    found.update(alone[among(least.value, alone)].view(np.int64).tolist())
                runs = minima(hashes, sizes[0]) if sizes else None
                for size in sizes:
                    folded = np.minimum.reduceat(runs, np.arange(0, len(runs), size // sizes[0]), axis=0)
                    windows = band(np.minimum(folded, np.concatenate([folded[1:], folded[-1:]])), size)
                    found.update(windows[among(least.value, windows)].view(np.int64).tolist())
                if found:
                    rows.append({"doc_id": doc, "minima": sorted(found), "shingles": sorted({b" ".join(words[i:i + SHINGLE]).decode() for i in known})})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("minima", pa.list_(pa.int64())), ("shingles", pa.list_(pa.string()))]))

    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return known.mapInArrow(run, "doc_id long, minima array<long>, shingles array<string>")


def contaminated(docs: DataFrame, items: DataFrame, least: float = CONTAINED) -> DataFrame:
    """Pairs (doc_id, item_id, containment) where a document holds at least ``least`` of an item's five-word shingles.

    ``docs`` has doc_id and text, ``items`` item_id and text. Words are compared
    in lower case without punctuation. Items under five words, null texts and
    rows without an id match nothing; rows that share an id count as one.
    """
    sketches = stored(sketch_items(items), "item-sketches")
    found = stored(suspects(docs, sketches), "suspects")
    minimum = sketches.select("item_id", F.explode("minima").alias("minimum")).distinct()
    candidates = found.select("doc_id", F.explode("minima").alias("minimum")).join(minimum, "minimum").select("doc_id", "item_id").distinct()
    of_items = sketches.select("item_id", F.explode("shingles").alias("shingle")).distinct()
    sizes = of_items.groupBy("item_id").agg(F.count("*").alias("shingles"))
    shared = found.select("doc_id", F.explode("shingles").alias("shingle")).distinct().join(of_items, "shingle")
    counted = shared.groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")).join(candidates, ["doc_id", "item_id"]).join(sizes, "item_id")
    return counted.select("doc_id", "item_id", (F.col("shared") / F.col("shingles")).alias("containment")).where(F.col("containment") >= least)


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that was found."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
