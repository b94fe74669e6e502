"""Event features, SQL-callable functions, regex captures and user functions.

Everything the clickstream notebooks did with Python UDFs has a native
expression here; ``map_column`` remains for a caller's own Python logic and uses
Arrow-batched pandas UDFs, never row-at-a-time calls.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_ms


def event_features(df: DataFrame, ts: str = "ts", page: str = "page") -> DataFrame:
    """Hour of day (UTC, an integer) and 0/1 flags for downgrade submissions and Home visits."""
    return df.withColumns({
        "hour": F.hour(from_epoch_ms(ts)),
        "downgraded": F.when(F.col(page) == "Submit Downgrade", 1).otherwise(0),
        "is_home": F.when(F.col(page) == "Home", 1).otherwise(0),
    })


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``get_hour(ts)`` and ``is_home(page)`` callable from SQL as SQL functions
    (inlined by the optimizer, no Python at run time)."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION get_hour(ts BIGINT) RETURNS INT "
              "RETURN hour(CAST(timestamp_millis(ts) AS TIMESTAMP_NTZ))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION is_home(page STRING) RETURNS INT "
              "RETURN CASE WHEN page = 'Home' THEN 1 ELSE 0 END")


def regex_to_map(df: DataFrame, col: str, pattern: str, names: Sequence[str], name: str = "fields") -> DataFrame:
    """Add a ``map<string,string>`` of named regex captures (empty strings when no match)."""
    pairs = []
    for i, n in enumerate(names):
        pairs += [F.lit(n), F.regexp_extract(F.col(col), pattern, i + 1)]
    return df.withColumn(name, F.create_map(*pairs))


def map_column(df: DataFrame, col: str, fn: Callable, return_type, name=None) -> DataFrame:
    """Apply a caller's Python function to every value of a column, in Arrow batches."""
    import pandas as pd

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn)

    return df.withColumn(name or col, apply(F.col(col)))


def is_digits(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike("^[0-9]+$"), F.lit(False))
