"""Reference SQL (DuckDB dialect) for the load gates and profiles over the raw input tables."""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", COUNT(*) AS row_count FROM {t}"
    for t in ["song_files", "play_log", "expense_rows", "legislatures", "deputies", "deputy_profiles", "bike_stations",
              "bike_trips", "access_log"]
)

QUALITY_HAS_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", COUNT(*) AS observed, COUNT(*) > 0 AS passed FROM {t}"
    for t in ["song_files", "play_log", "expense_rows", "bike_trips", "bike_stations"]
)

QUALITY_DUPLICATE_GROUPS_SQL = """
SELECT 'play_log' AS "table", COUNT(*) FILTER (WHERE n > 1) AS groups, COUNT(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT COUNT(*) AS n FROM play_log GROUP BY sessionId, itemInSession, ts)
UNION ALL SELECT 'expense_rows', COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE n > 1) = 0
FROM (SELECT COUNT(*) AS n FROM expense_rows GROUP BY documentId, parcelNu)
UNION ALL SELECT 'bike_trips', COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE n > 1) = 0
FROM (SELECT COUNT(*) AS n FROM bike_trips GROUP BY trip_id)
UNION ALL SELECT 'deputies', COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE n > 1) = 0
FROM (SELECT COUNT(*) AS n FROM deputies GROUP BY uri)
"""

QUALITY_CONSTRAINT_VIOLATIONS_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
c AS (
  SELECT 'user_id_not_null' AS "check", COUNT(*) FILTER (WHERE userId = '') AS violations FROM p
  UNION ALL SELECT 'start_time_not_null', COUNT(*) FILTER (WHERE ts IS NULL) FROM p
  UNION ALL SELECT 'level_length', COUNT(*) FILTER (WHERE length(level) > 10) FROM p
  UNION ALL SELECT 'primary_key', COUNT(*) FILTER (WHERE n > 1)
    FROM (SELECT COUNT(*) AS n FROM p GROUP BY sessionId, itemInSession, ts))
SELECT "check", violations, violations = 0 AS passed FROM c
"""

QUALITY_ORPHAN_KEYS_SQL = """
WITH c AS (
  SELECT 'bike_trips.from_station_id' AS reference, COUNT(*) AS orphans FROM bike_trips t
  WHERE t.from_station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bike_stations s WHERE s.id = t.from_station_id)
  UNION ALL SELECT 'bike_trips.to_station_id', COUNT(*) FROM bike_trips t
  WHERE t.to_station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bike_stations s WHERE s.id = t.to_station_id)
  UNION ALL SELECT 'expense_rows.deputyId', COUNT(*) FROM expense_rows e
  WHERE e.deputyId IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM deputies d WHERE TRY_CAST(split_part(d.uri, '/', -1) AS INT) = e.deputyId)
  UNION ALL SELECT 'expense_rows.legislatureId', COUNT(*) FROM expense_rows e
  WHERE e.legislatureId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legislatures l WHERE l.legislatureId = e.legislatureId))
SELECT reference, orphans, orphans = 0 AS passed FROM c
"""

_DECLARED = ", ".join(f"('{n}', '{t}')" for n, t in [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"), ("itemInSession", "int"),
    ("lastName", "string"), ("length", "double"), ("level", "string"), ("location", "string"), ("method", "string"),
    ("page", "string"), ("registration", "double"), ("sessionId", "bigint"), ("song", "string"), ("status", "int"),
    ("ts", "bigint"), ("userAgent", "string"), ("userId", "string"), ("file_date", "date"),
])

QUALITY_SCHEMA_MATCH_SQL = f"""
WITH a AS (
  SELECT column_name AS "column",
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
           WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'play_log'),
e AS (SELECT * FROM (VALUES {_DECLARED}) t("column", expected_type))
SELECT COALESCE(e."column", a."column") AS "column", e.expected_type, a.actual_type,
       COALESCE(e.expected_type = a.actual_type, false) AS passed
FROM e FULL OUTER JOIN a ON e."column" = a."column"
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean, STDDEV_SAMP({c}::DOUBLE) AS stddev, "
    f"MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max FROM play_log"
    for c in ["itemInSession", "length", "registration", "sessionId", "status", "ts"]
)

KEY_SKEW_REPORT_SQL = """
WITH l AS (
  SELECT 'userId' AS candidate, CAST(userId AS VARCHAR) AS value FROM play_log
  UNION ALL SELECT 'sessionId', CAST(sessionId AS VARCHAR) FROM play_log
  UNION ALL SELECT 'page', page FROM play_log
  UNION ALL SELECT 'artist', artist FROM play_log),
g AS (SELECT candidate, value, COUNT(*) AS rows FROM l GROUP BY 1, 2)
SELECT candidate, COUNT(*) AS distinct_values, MAX(rows) AS max_rows, SUM(rows)::DOUBLE / COUNT(*) AS mean_rows,
       MAX(rows) / (SUM(rows)::DOUBLE / COUNT(*)) AS skew,
       arg_min_null(value, (-rows, value IS NOT NULL, value)) AS top_value
FROM g GROUP BY candidate
"""
