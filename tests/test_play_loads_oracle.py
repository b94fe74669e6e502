"""Play-star loads against reference SQL over the same Parquet tables."""

import pytest

from starloom.plans import play_loads, play_loads_sql
from tests.compare import check_against_sql, data_dir, duck

CASES = [
    (play_loads.plays_star_lookup_load_job, play_loads_sql.PLAYS_STAR_LOOKUP_LOAD_SQL, False),
    (play_loads.plays_star_daily_loads_job, play_loads_sql.PLAYS_STAR_DAILY_LOADS_SQL, False),
    (play_loads.plays_lake_load_job, play_loads_sql.PLAYS_LAKE_LOAD_SQL, False),
    (play_loads.plays_hashed_period_load_job, play_loads_sql.PLAYS_HASHED_PERIOD_LOAD_SQL, False),
    (play_loads.plays_monthly_backfill_job, play_loads_sql.PLAYS_MONTHLY_BACKFILL_SQL, False),
    (play_loads.dim_users_latest_level_job, play_loads_sql.DIM_USERS_LATEST_LEVEL_SQL, False),
    (play_loads.session_playlist_lookup_job, play_loads_sql.SESSION_PLAYLIST_LOOKUP_SQL, True),
    (play_loads.daily_log_consolidation_job, play_loads_sql.DAILY_LOG_CONSOLIDATION_SQL, False),
    (play_loads.bad_record_split_job, play_loads_sql.BAD_RECORD_SPLIT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    check_against_sql(job(spark, root), duck(root), sql, ordered)
