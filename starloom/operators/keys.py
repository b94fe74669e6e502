"""Keys: first/last row per key, insert-if-absent, upserts, dense surrogate keys, content hashes.

"First" and "last" always need a total order given by the caller; file order is
never trusted. Picking a row per key is an aggregate (``min_by``/``max_by`` over a
struct), so Spark combines map-side before the shuffle and a hot key costs one
partial row per task instead of one giant sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def nulls_low(*cols: str) -> list[Column]:
    """Order terms that rank NULL below any value, the same in every engine."""
    out = []
    for c in cols:
        out += [F.col(c).isNotNull(), F.col(c)]
    return out


def pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, pick: str = "first", values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row smallest (``first``) or greatest (``last``) by ``order_by``.

    Ties on the full order pick any of the tied rows, so callers give an order
    that ties only on rows they consider equal.
    """
    values = [c for c in (values or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in values])
    order = F.struct(*_cols(order_by))
    chooser = F.min_by if pick == "first" else F.max_by
    picked = df.groupBy(*keys).agg(chooser(row, order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def insert_if_absent(existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Rows to append under ON CONFLICT DO NOTHING: the first batch row per key,
    for keys the existing table does not hold. NULL keys never conflict."""
    first = pick_per_key(batch, keys, order_by, "first")
    return first.join(existing.select(*keys), on=list(keys), how="left_anti")


def upsert_last_wins(existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """The whole table after a last-write-wins upsert: for each key the row greatest
    by ``order_by`` among existing and batch rows (batch wins ties)."""
    tagged = existing.withColumn("_batch", F.lit(0)).unionByName(batch.withColumn("_batch", F.lit(1)))
    merged = pick_per_key(tagged, keys, [*order_by, "_batch"], "last")
    return merged.drop("_batch")


def hash_key(cols: Sequence) -> Column:
    """Lowercase hex MD5 of the columns' text joined with no separator."""
    return F.md5(F.concat(*[c.cast("string") if isinstance(c, Column) else F.col(c).cast("string") for c in cols]))


def assign_surrogate_keys(df: DataFrame, order_by: Sequence, name: str, start=1, num_partitions: int | None = None) -> DataFrame:
    """Dense integer keys ``start .. start + n - 1`` in ``order_by`` order.

    Distributed: rows are range-partitioned on the order and sorted within each
    partition, then checkpointed so the sampled range bounds cannot change
    between the two passes. Each row's key is its partition's offset (a running
    sum over per-partition counts -- one row per partition) plus its position in
    the partition. No step holds more than one partition's rows.
    ``start`` may be a number or a one-row DataFrame column value computed in Spark.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: a size fixed by the partition count, safe to broadcast.
    keyed = ranged.join(F.broadcast(offsets), "_part")
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    key = (F.col("_offset") + position + F.lit(start)).cast("bigint") if not isinstance(start, Column) else (F.col("_offset") + position + start).cast("bigint")
    return keyed.withColumn(name, key).drop("_part", "_pos", "_offset")


def next_key_after(existing: DataFrame, key: str, empty_start: int) -> int:
    """The first free key after the existing maximum, or ``empty_start`` for an empty table."""
    row = existing.agg(F.max(key).alias("m")).first()
    return empty_start if row is None or row["m"] is None else int(row["m"]) + 1
