"""User analytics, visits and receipts against reference SQL, and the churn model against a plain minimiser."""

import datetime as dt

import numpy as np
import pytest

from starloom.plans import audience, audience_sql, expenses, expenses_sql, weblog, weblog_sql
from tests.compare import check_against_sql, data_dir, duck

CASES = [
    (audience.user_level_history_job, audience_sql.USER_LEVEL_HISTORY_SQL),
    (audience.audience_by_gender_job, audience_sql.AUDIENCE_BY_GENDER_SQL),
    (audience.catalog_gaps_job, audience_sql.CATALOG_GAPS_SQL),
    (audience.artist_fee_shares_job, audience_sql.ARTIST_FEE_SHARES_SQL),
    (weblog.access_log_visits_job, weblog_sql.ACCESS_LOG_VISITS_SQL),
    (expenses.receipts_claimed_twice_job, expenses_sql.RECEIPTS_CLAIMED_TWICE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    check_against_sql(job(spark, root), duck(root), sql)


def test_visit_ends_only_after_a_longer_pause(spark):
    at = [dt.datetime(2025, 1, 1, 10, 50) + dt.timedelta(seconds=s) for s in (0, 1800, 3601)]
    rows = spark.createDataFrame([("h", t, 5) for t in at] + [("h", None, 5)], "host string, event_time timestamp_ntz, content_size long")
    assert sorted((r.visit_start, r.visit_end, r.requests, r.bytes) for r in weblog.visits(rows).collect()) == [(at[0], at[1], 2, 10), (at[2], at[2], 1, 5)]


def test_churn_risk_minimises_the_penalised_loss(spark):
    log = audience._log(spark, data_dir("sf0.01"))
    day = dt.date(2025, 1, 1)
    names = ["plays", "dislikes", "adverts", "sessions"]
    users = sorted(audience.churn_features(log, day).collect(), key=lambda r: r.user_id)
    x = np.array([[r[n] for n in names] for r in users])
    spread = x.std(axis=0, ddof=1)
    x, y = np.c_[np.ones(len(x)), x[:, spread > 0] / spread[spread > 0]], np.array([float(r.churned) for r in users])
    penalty, w = np.diag([0.0] + [0.01] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ w)
    found = {r.user_id: r.risk for r in audience.churn_risk(log, day).collect()}
    assert 0 < y.sum() < len(y)
    np.testing.assert_allclose([found[r.user_id] for r in users], 1 / (1 + np.exp(-x @ w)), rtol=2e-3)


def test_churn_risk_is_certain_without_two_outcomes(spark):
    rows = [("1", 5, "NextSong", 0), ("2", 6, "Home", 0), ("", 7, "Home", 0)]
    log = spark.createDataFrame(rows, "userId string, sessionId long, page string, ts long")
    assert {(r.user_id, r.churned, r.risk) for r in audience.churn_risk(log).collect()} == {(1, False, 0.0), (2, False, 0.0)}
