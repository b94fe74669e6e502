"""Reference SQL (DuckDB dialect) for the play-star loads over ``play_log`` and ``song_files``."""

PLAYS_STAR_LOOKUP_LOAD_SQL = """
WITH best AS (
  SELECT title, artist_name, duration, MIN(song_id) AS song_id FROM song_files GROUP BY 1, 2, 3
), ids AS (
  SELECT b.title, b.artist_name, b.duration, b.song_id, MIN(s.artist_id) AS artist_id
  FROM best b JOIN song_files s ON s.song_id = b.song_id AND s.title = b.title AND s.artist_name = b.artist_name
   AND s.duration = b.duration
  GROUP BY 1, 2, 3, 4
)
SELECT ROW_NUMBER() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, i.song_id NULLS FIRST, i.artist_id NULLS FIRST, TRY_CAST(p.userId AS BIGINT) NULLS FIRST, p.level NULLS FIRST, p.location NULLS FIRST, p.userAgent NULLS FIRST) AS songplay_id, epoch_ms(p.ts) AS start_time,
       TRY_CAST(p.userId AS BIGINT) AS user_id, p.level, i.song_id, i.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM play_log p LEFT JOIN ids i ON i.title = p.song AND i.artist_name = p.artist AND i.duration = p.length
WHERE p.page = 'NextSong'
"""

PLAYS_LAKE_LOAD_SQL = """
SELECT DISTINCT p.ts AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INT) AS year, CAST(month(epoch_ms(p.ts)) AS INT) AS month
FROM (SELECT DISTINCT * FROM play_log) p JOIN song_files s ON s.title = p.song AND s.duration = p.length
WHERE p.page = 'NextSong'
"""

PLAYS_HASHED_PERIOD_LOAD_SQL = """
WITH period AS (SELECT year(MAX(file_date)) AS y, month(MAX(file_date)) AS m FROM play_log),
p AS (SELECT l.*, epoch_ms((l.ts // 1000) * 1000) AS st FROM play_log l, period
      WHERE l.page = 'NextSong' AND year(l.file_date) = period.y AND month(l.file_date) = period.m)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id, p.st AS start_time,
       TRY_CAST(p.userId AS BIGINT) AS userid, p.level, s.song_id, s.artist_id, p.sessionId AS sessionid, p.location,
       p.userAgent AS useragent
FROM p LEFT JOIN song_files s ON s.title = p.song AND s.artist_name = p.artist AND floor(s.duration) = floor(p.length)
"""

PLAYS_MONTHLY_BACKFILL_SQL = """
SELECT epoch_ms(p.ts) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.sessionId AS session_id, s.song_id, s.artist_id,
       CAST(year(epoch_ms(p.ts)) AS INT) AS year, CAST(month(epoch_ms(p.ts)) AS INT) AS month
FROM play_log p LEFT JOIN song_files s ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
WHERE p.page = 'NextSong'
"""

_LATEST_KEY = ("(ts, sessionId, itemInSession, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName, "
               "gender IS NOT NULL, gender, level IS NOT NULL, level)")

DIM_USERS_LATEST_LEVEL_SQL = f"""
SELECT CAST(userId AS BIGINT) AS user_id, arg_max_null(firstName, {_LATEST_KEY}) AS first_name,
       arg_max_null(lastName, {_LATEST_KEY}) AS last_name, arg_max_null(gender, {_LATEST_KEY}) AS gender,
       arg_max_null(level, {_LATEST_KEY}) AS level, epoch_ms(MAX(ts)) AS last_play_time
FROM play_log WHERE page = 'NextSong' AND userId <> '' GROUP BY userId
"""

_BY_USER_SESSION = """
SELECT CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       arg_max_null(artist, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS artist_name,
       arg_max_null(song, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS song_title,
       arg_max_null(firstName, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS user_first_name,
       arg_max_null(lastName, (file_date, ts, song IS NOT NULL, song, artist IS NOT NULL, artist, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS user_last_name
FROM play_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''
GROUP BY 1, 2, 3
"""

SESSION_PLAYLIST_LOOKUP_SQL = f"""
WITH t AS ({_BY_USER_SESSION})
SELECT item_in_session, artist_name, song_title, user_first_name, user_last_name FROM t
WHERE user_id = 42 AND session_id = (SELECT MIN(session_id) FROM t WHERE user_id = 42)
ORDER BY item_in_session
"""

DAILY_LOG_CONSOLIDATION_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       TRY_CAST(userId AS BIGINT) AS userId
FROM play_log WHERE artist IS NOT NULL AND artist <> ''
"""

BAD_RECORD_SPLIT_SQL = """
WITH f AS (SELECT NOT COALESCE(regexp_full_match(CAST(ts AS VARCHAR), '[0-9]+'), false) AS tb,
                  NOT COALESCE(regexp_full_match(userId, '[0-9]+'), false) AS ub FROM play_log)
SELECT 'ts_not_digits' AS "check", COUNT(*) FILTER (WHERE tb) AS rows FROM f
UNION ALL SELECT 'user_not_digits', COUNT(*) FILTER (WHERE ub) FROM f
UNION ALL SELECT 'kept', COUNT(*) FILTER (WHERE NOT tb AND NOT ub) FROM f
UNION ALL SELECT 'set_aside', COUNT(*) FILTER (WHERE tb OR ub) FROM f
"""

PLAYS_STAR_DAILY_LOADS_SQL = """
WITH p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY userId ORDER BY file_date, ts, sessionId, itemInSession, level NULLS FIRST,
                               firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS n
  FROM play_log WHERE page = 'NextSong' AND userId <> '')
SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level, file_date AS loaded_on FROM p WHERE n = 1
"""
