"""Stored cubes of counts and distinct members that grow by parts, such as months of files.

Distinct counts of two parts can't be added up, as a member may be in both. The
cube therefore stores a sketch of each cell's members: sketches merge into that
of the combined cell, with the same small error at every level. Each part keeps
its own cells in a folder of its own. Loading a part reads its rows only, and
loading it again replaces its cells and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 2**14 registers: a standard error of 0.8 %, in at most 16 KB a cell.
SKETCH_BITS = 14


def part_cells(rows: DataFrame, dims: Sequence[str], member: str) -> DataFrame:
    """Cells of all groupings of ``dims``: grouping_id (a bit set for each column left out), n rows and a sketch of ``member``."""
    finest = rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(member, SKETCH_BITS).alias("members"))
    return finest.cube(*dims).agg(F.grouping_id().cast("int").alias("grouping_id"), F.sum("n").alias("n"), F.hll_union_agg("members").alias("members"))


def refresh_part(cells: DataFrame, cube: str, part: str) -> None:
    """Store the cells of one part, in place of those it had. A run that stopped half-way is repaired by repeating it."""
    cells.write.mode("overwrite").parquet(f"{cube}/part={part}")


def read_cube(spark: SparkSession, cube: str, dims: Sequence[str]) -> DataFrame:
    """The cells of all parts together: ``dims``, grouping_id, n and members (a sketch)."""
    cells = spark.read.parquet(cube).groupBy(*dims, "grouping_id")
    return cells.agg(F.sum("n").alias("n"), F.hll_union_agg("members").alias("members"))
