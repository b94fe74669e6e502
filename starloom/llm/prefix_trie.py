"""The trie of conversations that begin alike: who shares which opening, and what sharing it saves.

A node is a distinct sequence of first turns, known by its depth and a 128-bit
fingerprint that grows with each turn. Totals over subtrees are taken in bands
of fixed height: every node adds its values to its ancestors within its band
only, then the finished totals of each band's topmost nodes are added to the
band above. Those nodes form a trie of their own that is summed in the same way,
so that even very long conversations take few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.shared_files import stored

BAND = 16
# Turns of one conversation that are numbered together; a longer conversation is spread over tasks.
SLICE = 1024
NODE = ["depth", "high", "low"]
WORD = r"[^\x20\x09-\x0D]+"


def numbered_prefixes(turns: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """One row per turn: conv_id, the node it leads to, the fingerprint of the node before (parent_high, parent_low) and its words."""
    clean = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]).withColumn("slice", F.coalesce(F.floor(F.col("turn") / slice_size), F.lit(-1 << 62)))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "slice")

    sizes = clean.groupBy("conv_id", "slice").agg(F.count("*").alias("size"))
    before = sizes.select("conv_id", "slice", F.sum("size").over(earlier).alias("before")).where("before > 0")
    placed = clean.withColumn("place", F.row_number().over(within.orderBy("turn", "role", "text"))).join(before, ["conv_id", "slice"], "left")
    placed = placed.withColumn("depth", F.col("place") + F.coalesce("before", F.lit(0)))
    said = placed.select(
        "conv_id", "slice", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64(F.lit("second"), "text", "role", "depth").alias("b"))
    said = stored(said, "turn-fingerprints")

    totals = said.groupBy("conv_id", "slice").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    carried = totals.select("conv_id", "slice", F.bit_xor("a").over(earlier).alias("carried_a"), F.bit_xor("b").over(earlier).alias("carried_b")).where("carried_a is not null")
    so_far = within.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = said.withColumn("high", F.bit_xor("a").over(so_far)).withColumn("low", F.bit_xor("b").over(so_far)).join(carried, ["conv_id", "slice"], "left")
    high, low = (F.col(c).bitwiseXOR(F.coalesce(k, F.lit(0))) for c, k in (("high", "carried_a"), ("low", "carried_b")))
    return running.select("conv_id", "depth", high.alias("high"), low.alias("low"), high.bitwiseXOR(F.col("a")).alias("parent_high"), low.bitwiseXOR(F.col("b")).alias("parent_low"), "words")


def subtree_totals(paths: DataFrame, values: DataFrame, names: list[str], band: int = BAND) -> DataFrame:
    """Sum the columns ``names`` of ``values`` (one row per node) over each node's subtree, its top included.

    ``paths`` lists every conversation's nodes: conv_id, step (0 for the root, then one more each) and the node.
    """
    # A band's topmost node also leaves the band above, which gives it that band's nodes as ancestors.
    level = F.floor(F.col("step") / band)
    leaves_above = (F.col("step") % band == 0) & (F.col("step") > 0)
    banded = paths.select("conv_id", "step", *NODE, F.explode(F.when(leaves_above, F.array(level, level - 1)).otherwise(F.array(level))).alias("band"))
    banded = banded.withColumn("leaves", F.col("band") < level)
    up_to_here = Window.partitionBy("conv_id", "band").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    banded = banded.withColumn("above", F.collect_list(F.when(~F.col("leaves"), F.struct(*NODE))).over(up_to_here))
    ancestors = stored(banded.groupBy(*NODE, "leaves").agg(F.any_value("above").alias("above")), "ancestors")

    def added_above(values: DataFrame, leaves: bool) -> DataFrame:
        shares = values.join(ancestors.where(F.col("leaves") == leaves), NODE).select(F.explode("above").alias("node"), *names)
        return shares.select("node.*", *names).groupBy(*NODE).agg(*[F.sum(n).alias(n) for n in names])

    within = added_above(values, False)
    if not paths.where(F.col("step") >= band).limit(1).count():
        return within
    within = stored(within, "band-totals")
    tops = paths.where(F.col("step") % band == 0).withColumn("step", F.floor(F.col("step") / band))
    finished = subtree_totals(tops, within.join(tops.select(*NODE).distinct(), NODE, "left_semi"), names, band)
    return within.unionByName(added_above(finished, True)).groupBy(*NODE).agg(*[F.sum(n).alias(n) for n in names])


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids of each node, ascending and joined by commas.

    Ids are sorted and joined in many tasks, whichever node they belong to; only the joined text of a node is hashed
    in one, piece by piece.
    """
    def join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.stack([batch.column(i).to_numpy() for i in range(3)])
            starts = np.flatnonzero(np.r_[True, (nodes[:, 1:] != nodes[:, :-1]).any(axis=0)]) if batch.num_rows else np.empty(0, np.int64)
            ids, stops = batch.column(3).to_pylist(), [*starts[1:].tolist(), batch.num_rows]
            joined = [",".join(map(str, ids[a:b])) for a, b in zip(starts.tolist(), stops)]
            yield pa.RecordBatch.from_arrays([*[batch.column(i).take(pa.array(starts)) for i in range(4)], pa.array(joined, pa.string())], names=[*NODE, "first_id", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 2, 4)]):
                if key == node:
                    found.update(b",")
                else:
                    if node:
                        done.append([*node, found.hexdigest()])
                    node, found = key, hashlib.sha256()
                found.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], row)) for row in done])
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], [*node, found.hexdigest()]))])

    schema = "depth long, high long, low long, "
    ordered = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = ordered.mapInArrow(join_ids, schema + "first_id long, ids string").repartition(*NODE).sortWithinPartitions(*NODE, "first_id")
    return pieces.mapInArrow(digest, schema + "ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND, slice_size: int = SLICE) -> DataFrame:
    """Every node of the trie of conversations' first turns, from the root, which has none.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list all conv_ids, those without turns included,
    which belong to the root only. Returns per node conv_id (its smallest member; with the depth it names the node),
    depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that need no second reading if each
    opening is read once) and ends_sha256, a digest of the ids of the conversations that end there.

    Null turns come first and null roles and texts are empty; turns of equal number stand in order of role and text,
    and repeated rows all count; rows without a conv_id are left out. Without conversations there is no node.
    """
    prefixes = numbered_prefixes(turns, slice_size)
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = known.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", *[zero.alias(c) for c in NODE], *[F.lit(None).cast("long").alias(c) for c in ("parent_high", "parent_low")], zero.alias("words"))
    prefixes = stored(prefixes.withColumn("depth", F.col("depth").cast("long")).unionByName(roots), "prefixes")

    nodes = stored(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("parent_high").alias("parent_high"), F.max("parent_low").alias("parent_low")), "nodes")
    of_parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low")]
    children = nodes.where("depth > 0").groupBy(*of_parent).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    counted = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero))
    own = counted.select(*NODE, ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), (F.col("n_children") == 0).cast("long").alias("n_leaves"))
    totals = subtree_totals(prefixes.select("conv_id", F.col("depth").alias("step"), *NODE), own, ["saved_tokens", "n_leaves"], band)
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    joined = counted.join(totals, NODE).join(digest_ids(ends), NODE, "left").join(parents, ["depth", "parent_high", "parent_low"], "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
