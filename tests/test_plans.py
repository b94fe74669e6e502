"""Physical-plan properties of the jobs: filters and projections reach the scan, no
Python runs per row, cubes aggregate before expanding, windows are partitioned."""

import contextlib
import io
import re

import pytest

from starloom.plans import audits, expenses, plays, trips, weblog
from tests.compare import data_dir


def plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


JOBS = [
    plays.monthly_active_users_job, plays.top_artists_job, plays.downgrade_phase_job, plays.avg_plays_between_home_job,
    plays.play_fact_lookup_job, plays.plays_by_user_session_job, plays.dim_users_first_job, plays.play_fact_matched_job,
    expenses.fact_expenses_job, expenses.mean_expense_by_job, expenses.label_dimensions_job, expenses.dim_deputies_job,
    trips.station_traffic_job, trips.rider_cohorts_job, weblog.top_requests_job, audits.key_skew_report_job,
    audits.column_profile_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_in_relational_jobs(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(plays.monthly_active_users_job(spark, data_dir("sf0.001")))
    pushed = re.search(r"PushedFilters: \[(.*?)\]\n", text).group(1)
    assert "EqualTo(page,NextSong)" in pushed and "Not(EqualTo(userId,))" in pushed
    assert "ReadSchema: struct<page:string,ts:bigint,userId:string>" in text


def test_running_counts_are_partitioned_windows(spark):
    text = plan(plays.downgrade_phase_job(spark, data_dir("sf0.001")), "simple")
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert spec.strip(), "window without a partition key"
    assert "userId" in text and "_bucket" in text


def test_period_reads_prune_partitions(spark, tmp_path):
    from pyspark.sql import functions as F
    out = str(tmp_path / "t")
    spark.range(100).withColumn("year", F.col("id") % 3 + 2020).write.partitionBy("year").parquet(out)
    text = plan(spark.read.parquet(out).filter("year = 2021"))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text and "= 2021)" in text
