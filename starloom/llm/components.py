"""Connected components of a graph given as a table of links, by alternating star contractions.

Both steps point nodes at the smallest node they know of and need only grouped
minima and joins, so a node with very many links is spread like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.shared_files import stored


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Connect every neighbour above a node with the smallest neighbour of that node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Connect a node and its neighbours below it with the smallest of them; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component: links (a, b) in, (node, component) out.

    Direction, repeats and self-links do not matter; links with a null end are
    left out. The smallest node itself is included.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    state = None
    while True:
        links = stored(_smaller_to_smallest(_larger_to_smallest(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
