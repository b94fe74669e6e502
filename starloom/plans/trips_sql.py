"""Reference SQL (DuckDB dialect) for the bike-trip queries over ``bike_trips`` and ``bike_stations``."""

BIKE_DURATION_STATS_SQL = """
SELECT bikeid, MAX(tripduration) AS max_tripduration, MIN(tripduration) AS min_tripduration,
       AVG(tripduration) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""

RIDER_COHORTS_SQL = """
SELECT 'younger' AS cohort, COUNT(*) AS trips, CAST(MAX(birthyear) AS INT) AS youngest, CAST(MIN(birthyear) AS INT) AS oldest
FROM bike_trips WHERE birthyear > 2000
UNION ALL
SELECT 'older', COUNT(*), CAST(MAX(birthyear) AS INT), CAST(MIN(birthyear) AS INT)
FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
"""

FLEET_COUNTS_SQL = """
SELECT 'bike' AS kind, CAST(bikeid AS VARCHAR) AS member, COUNT(*) AS count FROM bike_trips GROUP BY bikeid
UNION ALL
SELECT 'city', city, COUNT(city) FROM bike_stations GROUP BY city
"""

STATION_TRAFFIC_SQL = """
WITH e AS (
  SELECT from_station_id AS station_id, 1 AS d, 0 AS a FROM bike_trips
  UNION ALL SELECT to_station_id, 0, 1 FROM bike_trips)
SELECT station_id, SUM(d) AS departures, SUM(a) AS arrivals FROM e GROUP BY station_id
"""

TRIPS_WAREHOUSE_LOAD_SQL = BIKE_DURATION_STATS_SQL

STATION_HOURLY_DEPARTURES_SQL = """
WITH h AS (SELECT from_station_id AS station_id, CAST(hour(start_time) AS INT) AS hour, COUNT(*) AS departures
           FROM bike_trips GROUP BY 1, 2)
SELECT station_id, hour, departures, departures / SUM(departures) OVER (PARTITION BY station_id) AS share FROM h
"""

STATION_REBALANCING_NEEDS_SQL = """
WITH e AS (
  SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS d, 0 AS a FROM bike_trips
  UNION ALL SELECT to_station_id, CAST(end_time AS DATE), 0, 1 FROM bike_trips)
SELECT station_id, day, SUM(d) AS departures, SUM(a) AS arrivals, SUM(d) - SUM(a) AS net_outflow FROM e GROUP BY 1, 2
"""
