"""Stored cubes with distinct counts, and the layout for searches by two columns."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.operators import layout, sketch_cube
from starloom.plans import audience, audience_sql
from tests.compare import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_cube_counts_like_the_whole_log(spark, folder):
    root = data_dir(folder)
    exact = {r[:4]: r[4:] for r in duck(root).sql(audience_sql.AUDIENCE_CUBE_SQL).fetchall()}
    rows = audience.audience_cube_refresh_job(spark, root).collect()
    assert {tuple(r[:4]): r.plays for r in rows} == {k: v[0] for k, v in exact.items()} and len(rows) == len(exact)
    assert all(abs(r.listeners - exact[tuple(r[:4])][1]) <= max(1, 0.05 * exact[tuple(r[:4])][1]) for r in rows)


def test_a_part_loaded_again_replaces_its_own_cells(spark, tmp_path):
    rows = spark.createDataFrame([(p, c, u) for p in (1, 2) for c in ("a", None) for u in range(200 * p)], "part int, c string, u long")
    cube = str(tmp_path / "cube")
    load = lambda part, data: sketch_cube.refresh_part(sketch_cube.part_cells(data.where(F.col("part") == part), ["c"], "u"), cube, str(part))
    read = lambda: {(r.c, r.grouping_id): (r.n, r.members) for r in sketch_cube.read_cube(spark, cube, ["c"]).withColumn("members", F.hll_sketch_estimate("members")).collect()}
    load(1, rows), load(2, rows)
    first = read()
    assert first[None, 1][0] == 1200 and first[None, 0][0] == first["a", 0][0] == 600 and abs(first[None, 1][1] - 400) <= 8
    load(1, rows)
    assert read() == first
    load(2, rows.limit(0))
    assert read()[None, 1][0] == 400


def test_both_filters_skip_most_blocks(spark, tmp_path):
    # Made-up events: one user has a third of them, some have no user.
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 3 == 0, "u7").when(F.col("id") % 97 == 0, None).otherwise(F.concat(F.lit("u"), F.col("id") * 7919 % 500)).alias("user"),
        (F.col("id") * 104729 % 90).cast("int").alias("day"), "id")
    table = layout.store_two_way(rows, str(tmp_path / "t"), "user", "day", 400)
    groups = [pq.ParquetFile(f).metadata for f in (tmp_path / "t").rglob("*.parquet")]
    sizes = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    ranges = layout.block_ranges(table, ["user", "day"], 400).collect()
    assert max(sizes) <= 400 and len(sizes) == len(ranges)
    assert sorted(r.id for r in table.collect()) == list(range(40_000))
    found = {r.filter_column: r for r in layout.share_read(table, ["user", "day"], 400).collect()}
    for c in ("user", "day"):
        values = [r[0] for r in rows.select(c).distinct().collect() if r[0] is not None]
        shares = [sum(r[f"{c}_low"] is not None and r[f"{c}_low"] <= v <= r[f"{c}_high"] for r in ranges) / len(ranges) for v in values]
        assert found[c].blocks == len(ranges) and found[c].mean_share_read == pytest.approx(sum(shares) / len(shares))
        assert found[c].mean_share_read <= 3 / math.sqrt(len(ranges))
    empty = layout.share_read(layout.store_two_way(rows.limit(0), str(tmp_path / "e"), "user", "day"), ["user", "day"])
    assert [(r.blocks, r.mean_share_read) for r in empty.collect()] == [(0, None)] * 2
