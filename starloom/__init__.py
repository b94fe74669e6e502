"""starloom: dimensional ETL and OLAP on Apache Spark.

Stage raw JSON, CSV and text into typed tables, build star schemas and
per-access-pattern query tables, load them incrementally with surrogate keys
and period backfills, gate loads on data-quality checks, and answer cube,
clickstream, web-log and text questions -- all as DataFrame and Spark SQL
plans over Parquet.

Layout:

* ``sources``   -- readers and writers (JSON, CSV, text, Parquet, versioned tables)
* ``functions`` -- column expressions (epoch times, calendar parts, labels, JSON paths)
* ``operators`` -- reusable relational building blocks (keys, joins, OLAP, windows, checks)
* ``plans``     -- domain jobs: plays, sales, expenses, trips, web log, text
* ``streaming`` -- Structured Streaming ingest of daily event files
"""

from starloom.session import build_session, checkpoint_dir, scratch_path

__all__ = ["build_session", "checkpoint_dir", "scratch_path"]
