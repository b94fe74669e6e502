"""Star-benchmark line orders: four queries and two physical layouts to compare.

Input ``LineOrderStar``:

* lineorder -- orderdate DATE, custkey, partkey, suppkey, quantity INT,
               extendedprice DECIMAL(18,2), discount INT (percent), revenue DECIMAL(18,2)
* part      -- partkey, category, brand
* supplier  -- suppkey, city, region
* customer  -- custkey, city

Layouts: ``even`` spreads rows without regard to keys; ``keyed`` buckets the
fact and the part dimension on the part key (sorted), so the fact-part join runs
as a sort-merge join with no exchange, buckets the customer dimension on its
key, and keeps the supplier dimension whole.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import in_months

DEC = "decimal(38,2)"


@dataclass
class LineOrderStar:
    lineorder: DataFrame
    part: DataFrame
    supplier: DataFrame
    customer: DataFrame


def ssb_one_dim(star: LineOrderStar, year: int = 1997, discount=(1, 3), quantity_below: int = 24) -> DataFrame:
    """Sum of price x discount for one year, a discount range and small quantities."""
    lo = star.lineorder.filter(
        in_months("orderdate", (year, 1), (year, 12), "date") & F.col("discount").between(discount[0], discount[1]) & (F.col("quantity") < quantity_below))
    return lo.agg(F.sum(F.col("extendedprice") * F.col("discount")).cast(DEC).alias("revenue"))


def ssb_two_dim(star: LineOrderStar, category: str = "PROMO", region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and one supplier region."""
    part = star.part.filter(F.col("category") == category).select("partkey", "brand")
    supp = star.supplier.filter(F.col("region") == region).select("suppkey")
    lo = star.lineorder.join(part, "partkey", "inner").join(supp, "suppkey", "left_semi")
    out = lo.groupBy(F.year("orderdate").alias("year"), "brand").agg(F.sum("revenue").cast(DEC).alias("revenue"))
    return out


def ssb_drill(star: LineOrderStar, cities=("NATION_1", "NATION_7"), year: int = 1997, month: int = 12) -> DataFrame:
    """Revenue by customer city, supplier city and year for two cities in one month."""
    lo = star.lineorder.filter(in_months("orderdate", (year, month), (year, month), "date"))
    cust = star.customer.filter(F.col("city").isin(list(cities))).select("custkey", F.col("city").alias("c_city"))
    supp = star.supplier.filter(F.col("city").isin(list(cities))).select("suppkey", F.col("city").alias("s_city"))
    j = lo.join(cust, "custkey", "inner").join(supp, "suppkey", "inner")
    out = j.groupBy("c_city", "s_city", F.year("orderdate").alias("year")).agg(F.sum("revenue").cast(DEC).alias("revenue"))
    return out.orderBy(F.col("year").asc(), F.col("revenue").desc(), "c_city", "s_city")


def ssb_same_dist(star: LineOrderStar) -> DataFrame:
    """Sum of price x discount per order date after the join to part."""
    j = star.lineorder.join(star.part.select("partkey"), "partkey", "inner")
    out = j.groupBy(F.col("orderdate").alias("order_date")).agg(F.sum(F.col("extendedprice") * F.col("discount")).cast(DEC).alias("revenue"))
    return out.orderBy(F.col("order_date").asc_nulls_last())


QUERIES = {"ssb_one_dim": ssb_one_dim, "ssb_two_dim": ssb_two_dim, "ssb_drill": ssb_drill, "ssb_same_dist": ssb_same_dist}


def write_even(spark: SparkSession, star: LineOrderStar, prefix: str, partitions: int) -> LineOrderStar:
    """Round-robin layout: every table spread evenly, no keys."""
    tables = {}
    for name, df in vars(star).items():
        path = f"{prefix}/even/{name}"
        df.repartition(partitions).write.mode("overwrite").parquet(path)
        tables[name] = spark.read.parquet(path)
    return LineOrderStar(**tables)


def write_keyed(spark: SparkSession, star: LineOrderStar, prefix: str, buckets: int, db: str) -> LineOrderStar:
    """Join-aware layout: fact and part bucketed and sorted on partkey, customer on
    custkey, supplier kept whole."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")

    def bucketed(df, name, key):
        (df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", f"{prefix}/keyed/{name}")
           .bucketBy(buckets, key).sortBy(key).saveAsTable(f"{db}.{name}"))
        return spark.table(f"{db}.{name}")

    lineorder = bucketed(star.lineorder, "lineorder", "partkey")
    part = bucketed(star.part, "part", "partkey")
    customer = bucketed(star.customer, "customer", "custkey")
    supp_path = f"{prefix}/keyed/supplier"
    star.supplier.sortWithinPartitions("suppkey").write.mode("overwrite").parquet(supp_path)
    return LineOrderStar(lineorder, part, spark.read.parquet(supp_path), customer)


def table_layout_load(spark: SparkSession, star: LineOrderStar, prefix: str, db: str = "starloom_layouts",
                      partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write both layouts, run the four queries on each, and return
    (row counts per layout and table, query seconds per layout and query)."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layouts = {"even": write_even(spark, star, prefix, n), "keyed": write_keyed(spark, star, prefix, n, db)}
    counts = None
    timings = []
    for layout, tables in layouts.items():
        for name, df in vars(tables).items():
            c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layout).alias("layout"), F.lit(name).alias("table"), "row_count")
            counts = c if counts is None else counts.unionByName(c)
        for qname, q in QUERIES.items():
            started = time.perf_counter()
            q(tables).write.format("noop").mode("overwrite").save()
            timings.append((layout, qname, time.perf_counter() - started))
    times = spark.createDataFrame(timings, "layout string, query string, seconds double")
    return counts, times
