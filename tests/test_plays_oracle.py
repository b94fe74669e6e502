"""Play jobs against reference SQL over the same Parquet tables."""

import pytest

from starloom.plans import plays, plays_sql
from tests.compare import check_against_sql, data_dir, duck

CASES = [
    (plays.monthly_active_users_job, plays_sql.MONTHLY_ACTIVE_USERS_SQL, False),
    (plays.plays_per_hour_job, plays_sql.PLAYS_PER_HOUR_SQL, False),
    (plays.most_played_artist_job, plays_sql.MOST_PLAYED_ARTIST_SQL, True),
    (plays.top_artists_job, plays_sql.TOP_ARTISTS_SQL, True),
    (plays.user_timeline_job, plays_sql.USER_TIMELINE_SQL, False),
    (plays.downgrade_phase_job, plays_sql.DOWNGRADE_PHASE_SQL, False),
    (plays.avg_plays_between_home_job, plays_sql.AVG_PLAYS_BETWEEN_HOME_SQL, False),
    (plays.pages_not_visited_by_guests_job, plays_sql.PAGES_NOT_VISITED_BY_GUESTS_SQL, False),
    (plays.title_play_counts_job, plays_sql.TITLE_PLAY_COUNTS_SQL, False),
    (plays.late_arrival_report_job, plays_sql.LATE_ARRIVAL_REPORT_SQL, False),
    (plays.log_global_summary_job, plays_sql.LOG_GLOBAL_SUMMARY_SQL, False),
    (plays.dim_songs_job, plays_sql.DIM_SONGS_SQL, False),
    (plays.dim_artists_job, plays_sql.DIM_ARTISTS_SQL, False),
    (plays.dim_users_first_job, plays_sql.DIM_USERS_FIRST_SQL, False),
    (plays.dim_users_by_level_job, plays_sql.DIM_USERS_BY_LEVEL_SQL, False),
    (plays.dim_time_plays_job, plays_sql.DIM_TIME_PLAYS_SQL, False),
    (plays.play_fact_lookup_job, plays_sql.PLAY_FACT_LOOKUP_SQL, False),
    (plays.play_fact_matched_job, plays_sql.PLAY_FACT_MATCHED_SQL, False),
    (plays.play_fact_surrogate_keys_job, plays_sql.PLAY_FACT_SURROGATE_KEYS_SQL, False),
    (plays.plays_by_session_job, plays_sql.PLAYS_BY_SESSION_SQL, False),
    (plays.plays_by_user_session_job, plays_sql.PLAYS_BY_USER_SESSION_SQL, False),
    (plays.listeners_by_song_job, plays_sql.LISTENERS_BY_SONG_SQL, False),
    (plays.song_key_upsert_last_job, plays_sql.SONG_KEY_UPSERT_LAST_SQL, False),
    (plays.session_summary_job, plays_sql.SESSION_SUMMARY_SQL, False),
    (plays.session_churn_signals_job, plays_sql.SESSION_CHURN_SIGNALS_SQL, False),
    (plays.late_event_impact_job, plays_sql.LATE_EVENT_IMPACT_SQL, False),
    (plays.user_retention_cohorts_job, plays_sql.USER_RETENTION_COHORTS_SQL, False),
    (plays.artist_reach_job, plays_sql.ARTIST_REACH_SQL, False),
    (plays.song_pair_affinity_job, plays_sql.SONG_PAIR_AFFINITY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_play_job_matches_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    check_against_sql(job(spark, root), duck(root), sql, ordered)
