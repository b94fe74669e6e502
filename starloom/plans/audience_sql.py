"""Reference SQL (DuckDB dialect) for the user analytics over ``play_log`` and ``song_files``."""

USER_LEVEL_HISTORY_SQL = """
WITH m AS (SELECT userId, ts, MAX(level) AS level FROM play_log WHERE userId <> '' GROUP BY 1, 2),
c AS (SELECT *, LAG(level) OVER (PARTITION BY userId ORDER BY ts) AS before FROM m),
p AS (SELECT userId, ts, level, LEAD(ts) OVER (PARTITION BY userId ORDER BY ts) AS next FROM c WHERE level IS DISTINCT FROM before)
SELECT CAST(userId AS BIGINT) AS user_id, level, epoch_ms(ts) AS valid_from, epoch_ms(next) AS valid_to, next IS NULL AS is_current FROM p
"""

AUDIENCE_BY_GENDER_SQL = """
WITH u AS (SELECT gender, userId, page = 'NextSong' AS play, hour(epoch_ms(ts)) AS hour FROM play_log WHERE userId <> ''),
h AS (SELECT gender, hour, ROW_NUMBER() OVER (PARTITION BY gender ORDER BY COUNT(*) DESC, hour) AS place FROM u WHERE play GROUP BY 1, 2),
g AS (SELECT gender, COUNT(DISTINCT userId) AS users, COUNT(*) FILTER (WHERE play) AS plays FROM u GROUP BY 1)
SELECT g.gender, users, plays, hour AS busiest_hour FROM g LEFT JOIN h ON g.gender IS NOT DISTINCT FROM h.gender AND place = 1
"""

CATALOG_GAPS_SQL = """
WITH p AS (
  SELECT song, artist, userId,
         EXISTS (SELECT 1 FROM song_files f WHERE f.title = song AND f.artist_name = artist AND f.duration = length) AS matched,
         CASE WHEN EXISTS (SELECT 1 FROM song_files f WHERE f.title = song AND f.artist_name = artist) THEN 'length'
              WHEN EXISTS (SELECT 1 FROM song_files f WHERE f.title = song) THEN 'artist' ELSE 'title' END AS reason
  FROM play_log WHERE page = 'NextSong')
SELECT song, artist, reason, COUNT(*) AS plays, COUNT(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners
FROM p WHERE matched IS NOT TRUE GROUP BY 1, 2, 3
"""

ARTIST_FEE_SHARES_SQL = """
WITH p AS (
  SELECT DISTINCT * EXCLUDE (file_date) FROM play_log WHERE page = 'NextSong' AND level = 'paid' AND userId <> ''),
n AS (
  SELECT year(epoch_ms(ts)) AS year, month(epoch_ms(ts)) AS month, userId, artist, COUNT(*) AS n FROM p GROUP BY ALL),
s AS (
  SELECT *, n / SUM(n) OVER (PARTITION BY year, month, userId) AS share FROM n)
SELECT year::INT AS year, month::INT AS month, artist, COUNT(*) AS listeners, SUM(share) AS fee_share FROM s GROUP BY 1, 2, 3
"""

# Exact listeners; the stored cube estimates them.
AUDIENCE_CUBE_SQL = """
SELECT epoch_ms(ts)::DATE AS day, level, gender, GROUPING(epoch_ms(ts)::DATE, level, gender)::INT AS grouping_id,
       COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
FROM play_log WHERE page = 'NextSong' AND userId <> '' AND file_date IS NOT NULL
GROUP BY CUBE (epoch_ms(ts)::DATE, level, gender)
"""
