"""Reference SQL (DuckDB dialect) for the access-log queries over ``access_log``."""

_PARSED = r"""
WITH m AS (
  SELECT value FROM access_log
  WHERE regexp_matches(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)')),
p AS (
  SELECT regexp_extract(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)',
           ['host', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint', 'protocol', 'response_code', 'content_size']) AS g
  FROM m),
parsed AS (
  SELECT g.host, g.client_identd, g.user_id, g.date_time, g.method, g.endpoint, g.protocol,
         TRY_CAST(g.response_code AS INT) AS response_code,
         CASE WHEN g.content_size = '-' THEN 0 ELSE TRY_CAST(g.content_size AS BIGINT) END AS content_size,
         CAST(try_strptime(g.date_time, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS event_time
  FROM p)
"""

ACCESS_LOG_PARSE_SQL = _PARSED + "SELECT * FROM parsed"

TOP_REQUESTS_SQL = _PARSED + """
, h AS (SELECT 'host' AS "by", host AS value, COUNT(*) AS requests FROM parsed GROUP BY host
        ORDER BY requests DESC, value ASC LIMIT 10),
e AS (SELECT 'endpoint' AS "by", endpoint AS value, COUNT(*) AS requests FROM parsed GROUP BY endpoint
      ORDER BY requests DESC, value ASC LIMIT 10)
SELECT * FROM h UNION ALL SELECT * FROM e
"""

LARGEST_RESPONSES_SQL = _PARSED + """
SELECT endpoint, host, content_size FROM parsed ORDER BY content_size DESC NULLS LAST, endpoint, host LIMIT 10
"""

ACCESS_LOG_STATUS_SUMMARY_SQL = _PARSED + """
, c AS (SELECT date_trunc('hour', event_time) AS hour, response_code, COUNT(*) AS requests,
               CAST(SUM(COALESCE(content_size, 0)) AS BIGINT) AS bytes
        FROM parsed GROUP BY 1, 2)
SELECT hour, response_code, requests, bytes, requests / SUM(requests) OVER (PARTITION BY hour) AS share FROM c
"""

ACCESS_LOG_VISITS_SQL = _PARSED + """
, b AS (SELECT *, COALESCE(event_time > LAG(event_time) OVER (PARTITION BY host ORDER BY event_time) + INTERVAL 30 MINUTES, FALSE) AS begins
        FROM parsed WHERE event_time IS NOT NULL),
v AS (SELECT *, SUM(begins::INT) OVER (PARTITION BY host ORDER BY event_time) AS visit FROM b)
SELECT host, MIN(event_time) AS visit_start, MAX(event_time) AS visit_end, COUNT(*) AS requests, CAST(SUM(COALESCE(content_size, 0)) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""
