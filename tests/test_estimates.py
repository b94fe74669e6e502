"""Estimating queries stay within their stated error of the exact answer."""

import math

import pytest
from pyspark.sql import functions as F

from starloom.plans import audits, plays
from starloom.sources.tables import read_table
from tests.compare import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_active_users_estimate_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = {(r["year"], r["month"]): r["active_users"] for r in plays.monthly_active_users_job(spark, root).collect()}
    approx = {(r["year"], r["month"]): r["approx_active_users"] for r in plays.monthly_active_users_approx_job(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sampled_key_skew_within_bound(spark, seed):
    root = data_dir("sf0.01")
    log = read_table(spark, root, "play_log")
    total = log.count()
    sampled = audits.key_skew_sampled_job(spark, root, 0.1, seed).collect()
    s_rows = log.sample(False, 0.1, seed).count()
    for r in sampled:
        c = r["candidate"]
        counts = log.groupBy(F.col(c).cast("string").alias("v")).count().orderBy(F.col("count").desc()).limit(2).collect()
        top = (log.filter(F.col(c).cast("string").eqNullSafe(F.lit(r["top_value"]))).count()) / total
        bound = max(0.1 * top, 4 * math.sqrt(top * (1 - top) / s_rows) + 0.005)
        assert abs(r["est_share"] - top) <= bound
        first, second = counts[0]["count"] / total, (counts[1]["count"] / total if len(counts) > 1 else 0.0)
        if first - second > 4 / math.sqrt(s_rows) + 0.01:
            assert r["top_value"] == counts[0]["v"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_duration_percentiles_within_rank_error(spark, folder):
    import bisect
    from starloom.plans import trips
    root = data_dir(folder)
    got = {(r["usertype"], r["year"], r["month"]): r for r in trips.trip_duration_percentiles_job(spark, root).collect()}
    raw = read_table(spark, root, "bike_trips").select("usertype", F.year("start_time").alias("y"), F.month("start_time").alias("m"),
                                                       "tripduration").collect()
    groups = {}
    for r in raw:
        groups.setdefault((r["usertype"], r["y"], r["m"]), []).append(r["tripduration"])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["trips"] == n
        for q, col in [(0.5, "median_duration"), (0.9, "p90_duration")]:
            v = got[key][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, "the estimate is one of the values"
            assert lo / n - 0.01 <= q <= hi / n + 0.01
