"""Trip, web-log and audit jobs against reference SQL over the same Parquet tables."""

import pytest

from starloom.plans import audits, audits_sql, trips, trips_sql, weblog, weblog_sql
from tests.compare import check_against_sql, data_dir, duck

CASES = [
    (trips.bike_duration_stats_job, trips_sql.BIKE_DURATION_STATS_SQL, False),
    (trips.rider_cohorts_job, trips_sql.RIDER_COHORTS_SQL, False),
    (trips.fleet_counts_job, trips_sql.FLEET_COUNTS_SQL, False),
    (trips.station_traffic_job, trips_sql.STATION_TRAFFIC_SQL, False),
    (trips.station_hourly_departures_job, trips_sql.STATION_HOURLY_DEPARTURES_SQL, False),
    (trips.station_rebalancing_needs_job, trips_sql.STATION_REBALANCING_NEEDS_SQL, False),
    (trips.trips_warehouse_load_job, trips_sql.TRIPS_WAREHOUSE_LOAD_SQL, False),
    (weblog.access_log_parse_job, weblog_sql.ACCESS_LOG_PARSE_SQL, False),
    (weblog.top_requests_job, weblog_sql.TOP_REQUESTS_SQL, False),
    (weblog.largest_responses_job, weblog_sql.LARGEST_RESPONSES_SQL, True),
    (weblog.access_log_status_summary_job, weblog_sql.ACCESS_LOG_STATUS_SUMMARY_SQL, False),
    (audits.table_row_counts_job, audits_sql.TABLE_ROW_COUNTS_SQL, False),
    (audits.quality_has_rows_job, audits_sql.QUALITY_HAS_ROWS_SQL, False),
    (audits.quality_duplicate_groups_job, audits_sql.QUALITY_DUPLICATE_GROUPS_SQL, False),
    (audits.quality_constraint_violations_job, audits_sql.QUALITY_CONSTRAINT_VIOLATIONS_SQL, False),
    (audits.quality_orphan_keys_job, audits_sql.QUALITY_ORPHAN_KEYS_SQL, False),
    (audits.quality_schema_match_job, audits_sql.QUALITY_SCHEMA_MATCH_SQL, False),
    (audits.column_profile_job, audits_sql.COLUMN_PROFILE_SQL, False),
    (audits.key_skew_report_job, audits_sql.KEY_SKEW_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    check_against_sql(job(spark, root), duck(root), sql, ordered)
