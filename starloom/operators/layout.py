"""One stored copy of a table that is quick to search by either of two columns.

Readers skip blocks (Parquet row groups) by the lowest and highest value in them.
Sorting by one column leaves every value of the other in nearly all blocks. Here
the rows are cut into slabs along the first column and each slab is sorted by the
second. With as many slabs as blocks in a slab, a value of either column is found
in about the square root of the number of blocks. Slabs and blocks hold equal
numbers of rows, so frequent values don't unbalance them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys
from starloom.session import cut_lineage

BLOCK_ROWS = 10_000
BLOCKS_PER_TASK = 1_000


def store_two_way(df: DataFrame, path: str, first: str, second: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Store ``df`` in blocks of at most ``block_rows`` rows that serve filters on both columns; returns the stored table.

    A column ``slab`` is added. Rows are dealt to slabs by the first column, the
    second and a hash, so that one very frequent value may fill several slabs.
    """
    blocks = -(-df.count() // block_rows)
    slabs = max(1, math.isqrt(max(0, blocks - 1)) + 1)
    rest = F.xxhash64(*df.columns)
    # Stored before the second shuffle: the borders of slabs are sampled and must not change between its passes.
    dealt = cut_lineage(df.repartitionByRange(slabs, first, second, rest).withColumn("slab", F.spark_partition_id()))
    tasks = max(slabs, -(-blocks // BLOCKS_PER_TASK))
    placed = dealt.repartitionByRange(tasks, "slab", second, first, rest).sortWithinPartitions("slab", second, first)
    placed.write.option("parquet.block.row.count.limit", block_rows).partitionBy("slab").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def block_ranges(table: DataFrame, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of a table stored by ``store_two_way``, with <column>_low and <column>_high."""
    block = [F.col("_metadata.file_path").alias("file"), F.floor(F.col("_metadata.row_index") / block_rows).alias("block")]
    ends = [end for c in columns for end in (F.min(c).alias(f"{c}_low"), F.max(c).alias(f"{c}_high"))]
    return table.select(*block, *columns).groupBy("file", "block").agg(*ends)


def share_read(table: DataFrame, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """What part of the blocks a search for one value has to read, on average over the values of each column.

    Returns filter_column, blocks and mean_share_read (null without rows). A
    block is read for all values between its ends; as these are values
    themselves, their places in the sorted list of values say how many that are.
    """
    ranges = cut_lineage(block_ranges(table, columns, block_rows))
    blocks, parts = ranges.count(), []
    for c in columns:
        values = cut_lineage(assign_surrogate_keys(table.where(F.col(c).isNotNull()).select(c).distinct(), [c], "place"))
        low, high = (values.select(F.col(c).alias(f"{c}_{end}"), F.col("place").alias(end)) for end in ("low", "high"))
        read = F.sum(F.col("high") - F.col("low") + 1) / F.lit(float(max(1, blocks * values.count())))
        found = ranges.join(low, f"{c}_low").join(high, f"{c}_high").agg(read.alias("mean_share_read"))
        parts.append(found.select(F.lit(c).alias("filter_column"), F.lit(blocks).cast("long").alias("blocks"), "mean_share_read"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
