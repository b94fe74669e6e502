"""Reference SQL (DuckDB dialect) stating what the play queries return.

Each constant reads the raw tables as views named ``play_log`` and
``song_files`` and is compared with the Spark job of the same name in tests.
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(year(epoch_ms(ts)) AS INT) AS year, CAST(month(epoch_ms(ts)) AS INT) AS month,
       COUNT(DISTINCT userId) AS active_users
FROM play_log WHERE page = 'NextSong' AND userId <> ''
GROUP BY 1, 2
"""

PLAYS_PER_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INT) AS hour, COUNT(*) AS plays
FROM play_log WHERE page = 'NextSong' GROUP BY 1
"""

MOST_PLAYED_ARTIST_SQL = """
SELECT artist, COUNT(song) AS plays FROM play_log WHERE artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist ASC LIMIT 1
"""

TOP_ARTISTS_SQL = """
SELECT p.artist AS artist_name, COUNT(*) AS plays
FROM play_log p
WHERE p.page = 'NextSong' AND EXISTS (
  SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
GROUP BY p.artist ORDER BY plays DESC, artist_name ASC LIMIT 5
"""

USER_TIMELINE_SQL = """
SELECT ts, sessionId AS session_id, itemInSession AS item_in_session, page, song, level, firstName AS first_name
FROM play_log WHERE userId = '42'
"""

DOWNGRADE_PHASE_SQL = """
SELECT userId AS user_id, ts, sessionId AS session_id, itemInSession AS item_in_session, page,
       SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
         OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM play_log
"""

AVG_PLAYS_BETWEEN_HOME_SQL = """
WITH r AS (
  SELECT userId, page,
         SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM play_log WHERE page IN ('NextSong', 'Home')
), c AS (SELECT userId, run, COUNT(*) AS n FROM r WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT AVG(n::DOUBLE) AS avg_plays FROM c
"""

PAGES_NOT_VISITED_BY_GUESTS_SQL = """
SELECT DISTINCT page FROM play_log
EXCEPT
SELECT DISTINCT page FROM play_log WHERE userId = ''
"""

TITLE_PLAY_COUNTS_SQL = """
SELECT song, COUNT(*) AS plays FROM play_log WHERE page = 'NextSong' GROUP BY song
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT file_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) < file_date) AS late_rows,
       CAST(COALESCE(MAX(date_diff('day', CAST(epoch_ms(ts) AS DATE), file_date))
            FILTER (WHERE CAST(epoch_ms(ts) AS DATE) < file_date), 0) AS INT) AS max_days_late
FROM play_log GROUP BY file_date
"""

LOG_GLOBAL_SUMMARY_SQL = """
SELECT SUM(length) AS total_length, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       epoch_ms(MIN(ts)) AS first_event, epoch_ms(MAX(ts)) AS last_event
FROM play_log
"""

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_files WHERE artist_id IS NOT NULL
"""

DIM_USERS_FIRST_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         ROW_NUMBER() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn
  FROM play_log WHERE page = 'NextSong' AND userId <> '') WHERE rn = 1
"""

DIM_USERS_BY_LEVEL_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId <> ''
"""

DIM_TIME_PLAYS_SQL = """
SELECT DISTINCT epoch_ms(ts) AS start_time, CAST(hour(epoch_ms(ts)) AS INT) AS hour, CAST(day(epoch_ms(ts)) AS INT) AS day,
       CAST(week(epoch_ms(ts)) AS INT) AS week, CAST(month(epoch_ms(ts)) AS INT) AS month,
       CAST(year(epoch_ms(ts)) AS INT) AS year, CAST(dayofweek(epoch_ms(ts)) + 1 AS INT) AS weekday
FROM play_log WHERE page = 'NextSong'
"""

PLAY_FACT_LOOKUP_SQL = """
WITH best AS (
  SELECT title, artist_name, duration, MIN(song_id) AS song_id FROM song_files GROUP BY 1, 2, 3
), ids AS (
  SELECT b.title, b.artist_name, b.duration, b.song_id, MIN(s.artist_id) AS artist_id
  FROM best b JOIN song_files s ON s.song_id = b.song_id
   AND s.title = b.title AND s.artist_name = b.artist_name AND s.duration = b.duration
  GROUP BY 1, 2, 3, 4
)
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, p.ts, p.song, p.artist, p.length, i.song_id, i.artist_id
FROM play_log p LEFT JOIN ids i ON i.title = p.song AND i.artist_name = p.artist AND i.duration = p.length
WHERE p.page = 'NextSong'
"""

PLAY_FACT_MATCHED_SQL = """
SELECT DISTINCT p.ts, TRY_CAST(p.userId AS BIGINT) AS user_id, p.sessionId AS session_id, s.song_id, s.artist_id
FROM (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong') p
JOIN song_files s ON s.title = p.song AND s.duration = p.length
"""

PLAY_FACT_SURROGATE_KEYS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY ts, sessionId, itemInSession) AS songplay_id, ts, sessionId AS session_id,
       itemInSession AS item_in_session, TRY_CAST(userId AS BIGINT) AS user_id
FROM play_log WHERE page = 'NextSong'
"""

PLAYS_BY_SESSION_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       arg_max_null(artist, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, length IS NOT NULL, length)) AS artist_name,
       arg_max_null(song, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, length IS NOT NULL, length)) AS song_title,
       CAST(arg_max_null(length, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, length IS NOT NULL, length)) AS FLOAT) AS song_length
FROM play_log WHERE artist IS NOT NULL AND artist <> ''
GROUP BY 1, 2
"""

PLAYS_BY_USER_SESSION_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       arg_max_null(artist, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS artist_name,
       arg_max_null(song, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS song_title,
       arg_max_null(firstName, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS user_first_name,
       arg_max_null(lastName, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS user_last_name
FROM play_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''
GROUP BY 1, 2, 3
"""

LISTENERS_BY_SONG_SQL = """
SELECT song AS song_title, CAST(userId AS BIGINT) AS user_id,
       arg_max_null(firstName, (file_date, ts, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS user_first_name,
       arg_max_null(lastName, (file_date, ts, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS user_last_name
FROM play_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''
GROUP BY 1, 2
"""

SONG_KEY_UPSERT_LAST_SQL = """
SELECT artist_name, arg_max_null(year, (year, title, song_id)) AS year, arg_max_null(title, (year, title, song_id)) AS title,
       arg_max_null(song_id, (year, title, song_id)) AS song_id, arg_max_null(duration, (year, title, song_id)) AS duration
FROM song_files GROUP BY artist_name
"""

SESSION_SUMMARY_SQL = """
SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' THEN artist END) AS distinct_artists,
       epoch_ms(MIN(ts)) AS first_event, epoch_ms(MAX(ts)) AS last_event, (MAX(ts) - MIN(ts)) / 1000.0 AS span_seconds
FROM play_log GROUP BY userId, sessionId
"""

SESSION_CHURN_SIGNALS_SQL = """
WITH p AS (
  SELECT userId, page,
         SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
  FROM play_log WHERE userId <> '')
SELECT userId AS user_id, COUNT(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       CASE WHEN BOOL_OR(page = 'Submit Downgrade') THEN COUNT(*) FILTER (WHERE page = 'NextSong' AND phase > 0) END AS plays_before_last_downgrade,
       CASE WHEN BOOL_OR(page = 'Submit Downgrade') THEN COUNT(*) FILTER (WHERE page = 'NextSong' AND phase = 0) END AS plays_after_last_downgrade,
       BOOL_OR(page = 'Cancellation Confirmation') AS cancelled
FROM p GROUP BY userId
"""

LATE_EVENT_IMPACT_SQL = """
WITH p AS (SELECT CAST(epoch_ms(ts) AS DATE) AS event_day, file_date, userId FROM play_log WHERE page = 'NextSong')
SELECT event_day, COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       COUNT(*) FILTER (WHERE date_diff('day', event_day, file_date) > 0) AS missed_0d,
       COUNT(*) FILTER (WHERE date_diff('day', event_day, file_date) > 1) AS missed_1d,
       COUNT(*) FILTER (WHERE date_diff('day', event_day, file_date) > 2) AS missed_2d,
       COUNT(*) FILTER (WHERE date_diff('day', event_day, file_date) > 3) AS missed_3d
FROM p GROUP BY event_day
"""

USER_RETENTION_COHORTS_SQL = """
WITH u AS (
  SELECT userId, CAST(date_trunc('month', epoch_ms(CAST(registration AS BIGINT))) AS DATE) AS cohort_month,
         page = 'NextSong' AS play, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS activity_month
  FROM play_log WHERE userId <> '' AND registration IS NOT NULL),
s AS (SELECT cohort_month, COUNT(DISTINCT userId) AS cohort_users FROM u GROUP BY 1),
a AS (SELECT cohort_month, activity_month, COUNT(DISTINCT userId) AS active_users FROM u WHERE play GROUP BY 1, 2)
SELECT a.cohort_month, a.activity_month, s.cohort_users, a.active_users, a.active_users / s.cohort_users AS share
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""

ARTIST_REACH_SQL = """
WITH u AS (SELECT artist, userId, COUNT(*) AS n FROM play_log
           WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL GROUP BY 1, 2)
SELECT artist, SUM(n) AS plays, COUNT(*) AS listeners, SUM(n)::DOUBLE / COUNT(*) AS plays_per_listener,
       MAX(n)::DOUBLE / SUM(n) AS top_listener_share
FROM u GROUP BY artist
"""

SONG_PAIR_AFFINITY_SQL = """
WITH p AS (
  SELECT userId, sessionId, itemInSession, song, artist,
         ROW_NUMBER() OVER (PARTITION BY userId, sessionId, itemInSession ORDER BY song DESC, artist DESC NULLS LAST) AS n
  FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL),
w AS (
  SELECT song, artist, LAG(song) OVER s AS song_b, LAG(artist) OVER s AS artist_b
  FROM p WHERE n = 1 WINDOW s AS (PARTITION BY userId, sessionId ORDER BY itemInSession)),
o AS (
  SELECT *, song < song_b OR (song = song_b AND (artist IS NULL OR artist < artist_b)) AS first
  FROM w WHERE song_b IS NOT NULL AND (song <> song_b OR artist IS DISTINCT FROM artist_b))
SELECT CASE WHEN first THEN song ELSE song_b END AS song_1, CASE WHEN first THEN artist ELSE artist_b END AS artist_1,
       CASE WHEN first THEN song_b ELSE song END AS song_2, CASE WHEN first THEN artist_b ELSE artist END AS artist_2, COUNT(*) AS times
FROM o GROUP BY ALL
"""
