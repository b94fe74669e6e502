"""Rental-shop sales: a star built from normalised tables, and OLAP over it.

Normalised inputs (``Shop``):

* payment  -- customer_id, film_id, store_id, amount DECIMAL(18,2), payment_date DATE
* customer -- customer_id, city_id, district
* city     -- city_id, city, country_id
* country  -- country_id, country
* film     -- film_id, title, rating
* store    -- store_id, city_id

The star has a date dimension of the dates that occur, customer, movie and store
dimensions (geography flattened, validity dates stamped with the load date) and a
payment fact keyed by integer dimension keys. The same revenue question can be
answered from the star (3 joins) or from the normalised tables (more joins); both
must agree.

No table is broadcast by a hint: adaptive execution does so for those it measures
small, and joins the others by shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import date_key, is_weekend, stamp_validity
from starloom.operators import olap
from starloom.operators.keys import assign_surrogate_keys


@dataclass
class Shop:
    payment: DataFrame
    customer: DataFrame
    city: DataFrame
    country: DataFrame
    film: DataFrame
    store: DataFrame


def _geo(shop: Shop, with_country: bool = True, how: str = "inner") -> DataFrame:
    """city_id -> city, and country when asked for (a small reference list).

    ``how='left'`` keeps a city whose country row is missing (country NULL), as
    dimensions must; questions grouped by country use the inner join.
    """
    geo = shop.city.select("city_id", "city", "country_id")
    if with_country:
        geo = geo.join(shop.country.select("country_id", "country"), "country_id", how)
    else:
        geo = geo.withColumn("country", F.lit(None).cast("string"))
    return geo.select("city_id", "city", "country")


def customer_geography(shop: Shop, with_country: bool = True, how: str = "inner") -> DataFrame:
    """customer_id, district, city, country (NULL unless ``with_country``)."""
    return shop.customer.join(_geo(shop, with_country, how), "city_id", how).select("customer_id", "district", "city", "country")


def revenue_rows(shop: Shop, with_film: bool = True, with_country: bool = False) -> DataFrame:
    """Payments joined through the normalised tables: customer geography (city,
    district, and country when asked for) and, when asked for, film title and rating.

    Columns: amount, payment_date, day, month, year, city, country, district[, title, rating].
    Only the tables a question needs are joined, so a payment is dropped only by
    a missing row on a path the question uses.
    """
    p = shop.payment
    if with_film:
        p = p.join(shop.film.select("film_id", "title", "rating"), "film_id", "inner")
    p = p.join(customer_geography(shop, with_country), "customer_id", "inner")
    d = F.col("payment_date")
    cols = ["amount", "payment_date", F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"),
            "city", "country", "district"]
    if with_film:
        cols += ["title", "rating"]
    return p.select(*cols)


# --------------------------------------------------------------------------- star

def dim_date(dates: DataFrame, col: str = "payment_date") -> DataFrame:
    """One row per date that occurs: yyyymmdd key, calendar parts, weekend flag."""
    d = dates.select(F.to_date(col).alias("date")).distinct()
    small = "smallint"
    return d.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").cast(small).alias("year"), F.quarter("date").cast(small).alias("quarter"),
        F.month("date").cast(small).alias("month"), F.dayofmonth("date").cast(small).alias("day"),
        F.weekofyear("date").cast(small).alias("week"), is_weekend("date").alias("is_weekend"),
    )


def dim_customer(shop: Shop, as_of=None) -> DataFrame:
    geo = customer_geography(shop, True, "left")
    return stamp_validity(geo.select(F.col("customer_id").cast("bigint").alias("customer_key"), "district", "city", "country"), as_of)


def dim_movie(shop: Shop) -> DataFrame:
    return shop.film.select(F.col("film_id").cast("bigint").alias("movie_key"), "title", "rating")


def dim_store(shop: Shop, as_of=None) -> DataFrame:
    stores = shop.store.join(_geo(shop, True, "left"), "city_id", "left")
    return stamp_validity(stores.select(F.col("store_id").cast("bigint").alias("store_key"), "city", "country"), as_of)


def fact_sales(shop: Shop, dense_keys: bool = False) -> DataFrame:
    """One row per payment whose customer, film and store exist.

    ``sales_key`` is unique; by default it is Spark's per-partition id (no extra
    shuffle, fixed once the fact is written). ``dense_keys`` numbers the rows
    1..n instead, at the cost of a range shuffle and a checkpoint.
    """
    p = shop.payment
    p = p.join(shop.customer.select("customer_id"), "customer_id", "left_semi")
    p = p.join(shop.film.select("film_id"), "film_id", "left_semi")
    p = p.join(shop.store.select("store_id"), "store_id", "left_semi")
    rows = p.select(
        date_key("payment_date").alias("date_key"), F.col("customer_id").cast("bigint").alias("customer_key"),
        F.col("film_id").cast("bigint").alias("movie_key"), F.col("store_id").cast("bigint").alias("store_key"),
        F.col("amount").cast("decimal(18,2)").alias("sales_amount"),
    )
    if dense_keys:
        keyed = assign_surrogate_keys(rows, ["date_key", "customer_key", "movie_key", "store_key", "sales_amount"], "sales_key", start=1)
    else:
        keyed = rows.withColumn("sales_key", F.monotonically_increasing_id() + 1)
    return keyed.select("sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount")


@dataclass
class SalesStar:
    fact: DataFrame
    date: DataFrame
    customer: DataFrame
    movie: DataFrame
    store: DataFrame


def build_star(shop: Shop, as_of=None) -> SalesStar:
    return SalesStar(fact_sales(shop), dim_date(shop.payment), dim_customer(shop, as_of), dim_movie(shop), dim_store(shop, as_of))


def write_star(star: SalesStar, path: str) -> SalesStar:
    """Write the four dimensions and the fact (the fact partitioned by year of date_key)."""
    star.date.write.mode("overwrite").parquet(f"{path}/dim_date")
    star.customer.write.mode("overwrite").parquet(f"{path}/dim_customer")
    star.movie.write.mode("overwrite").parquet(f"{path}/dim_movie")
    star.store.write.mode("overwrite").parquet(f"{path}/dim_store")
    star.fact.withColumn("year", (F.col("date_key") / 10000).cast("int")).write.mode("overwrite").partitionBy("year").parquet(f"{path}/fact_sales")
    return read_star(star.fact.sparkSession, path)


def read_star(spark, path: str) -> SalesStar:
    fact = spark.read.parquet(f"{path}/fact_sales").drop("year")
    return SalesStar(fact, spark.read.parquet(f"{path}/dim_date"), spark.read.parquet(f"{path}/dim_customer"),
                     spark.read.parquet(f"{path}/dim_movie"), spark.read.parquet(f"{path}/dim_store"))


def with_languages(movies: DataFrame, films: DataFrame, languages: DataFrame) -> DataFrame:
    """Add ``language`` and ``original_language`` to the film dimension; films without a language are left out.

    ``films`` has film_id, language_id and original_language_id, ``languages`` language_id and name.
    """
    ids = films.select(F.col("film_id").cast("bigint").alias("movie_key"), "language_id", "original_language_id")
    original = languages.select(F.col("language_id").alias("original_language_id"), F.col("name").alias("original_language"))
    spoken = ids.join(languages.withColumnRenamed("name", "language"), "language_id").join(original, "original_language_id", "left")
    return movies.join(spoken.select("movie_key", "language", "original_language"), "movie_key")


def with_managers(stores: DataFrame, managers: DataFrame) -> DataFrame:
    """Add ``manager`` from (store_id, name) to the store dimension; stores without a manager are left out."""
    return stores.join(managers.select(F.col("store_id").cast("bigint").alias("store_key"), F.col("name").alias("manager")), "store_key")


def revenue_by_language_and_manager(fact: DataFrame, movies: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and sales per film language, original language and store manager; a sale counts where its dimension row exists."""
    films = movies.select("movie_key", "language", "original_language", F.lit(True).alias("_film"))
    rows = fact.join(films, "movie_key", "left").join(stores.select("store_key", "manager", F.lit(True).alias("_store")), "store_key", "left")
    members = [("language", "language", "_film"), ("originalLanguage", "original_language", "_film"), ("manager", "manager", "_store")]
    pairs = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(c).alias("member"), F.col(has).alias("_has")) for g, c, has in members])
    sales = rows.select(F.inline(pairs), "sales_amount").filter("_has")
    return sales.groupBy("grouping", "member").agg(F.sum("sales_amount").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("sales"))


def star_foreign_key_report(star: SalesStar) -> DataFrame:
    from starloom.operators.quality import check_foreign_keys
    return check_foreign_keys({
        "fact_sales.date_key": (star.fact, "date_key", star.date, "date_key"),
        "fact_sales.customer_key": (star.fact, "customer_key", star.customer, "customer_key"),
        "fact_sales.movie_key": (star.fact, "movie_key", star.movie, "movie_key"),
        "fact_sales.store_key": (star.fact, "store_key", star.store, "store_key"),
    })


def revenue_title_month_city_star(star: SalesStar) -> DataFrame:
    f = star.fact.join(star.movie.select("movie_key", "title"), "movie_key", "inner")
    f = f.join(star.customer.select("customer_key", "city"), "customer_key", "inner")
    f = f.join(star.date.select("date_key", F.col("month").cast("int").alias("month")), "date_key", "inner")
    return f.groupBy("title", "month", "city").agg(F.sum("sales_amount").alias("revenue"))


def revenue_title_month_city_3nf(shop: Shop) -> DataFrame:
    rows = revenue_rows(shop)
    return rows.groupBy("title", "month", "city").agg(F.sum("amount").alias("revenue"))


def revenue_star_vs_3nf(shop: Shop, star: SalesStar) -> DataFrame:
    """The same grouping from both models, side by side, with an agreement flag."""
    a = revenue_title_month_city_3nf(shop).withColumnRenamed("revenue", "revenue_3nf")
    b = revenue_title_month_city_star(star).withColumnRenamed("revenue", "revenue_star")
    keys = ["title", "month", "city"]  # any of them can be NULL, which is one value here
    b = b.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    j = a.join(b, same, "full_outer")
    dec = "decimal(38,2)"
    return j.select(*[F.coalesce(k, f"_{k}").alias(k) for k in keys], F.col("revenue_3nf").cast(dec).alias("revenue_3nf"),
                    F.col("revenue_star").cast(dec).alias("revenue_star"),
                    F.coalesce(F.col("revenue_3nf") == F.col("revenue_star"), F.lit(False)).alias("agree"))


# --------------------------------------------------------------------------- OLAP

DEC = "decimal(38,2)"


def _rev(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.col("revenue").cast(DEC))


def olap_cuboid(rows: DataFrame, k: int = 20) -> DataFrame:
    """Revenue by (day, rating, city); the k largest cells (ties by day, rating, city)."""
    cells = _rev(olap.cuboid(rows, ["day", "rating", "city"], "amount"))
    return olap.top_cells(cells, [F.col("revenue").desc(), "day", "rating", "city"], k)


def olap_slice(rows: DataFrame, rating: str = "PROMO") -> DataFrame:
    return _rev(olap.cuboid(olap.slice_cells(rows, "rating", rating), ["day", "rating", "city"], "amount"))


def olap_dice(rows: DataFrame, ratings=("PROMO", "SMALL"), cities=("NATION_1", "NATION_7"), days=(1, 15, 30)) -> DataFrame:
    kept = olap.dice_cells(rows, {"rating": ratings, "city": cities, "day": days})
    return _rev(olap.cuboid(kept, ["day", "rating", "city"], "amount"))


def olap_roll_up(rows: DataFrame) -> DataFrame:
    """One level coarser on geography (city -> country); no subtotal rows."""
    return _rev(olap.cuboid(rows, ["day", "rating", "country"], "amount"))


def olap_drill_down(rows: DataFrame) -> DataFrame:
    """One level finer on geography (city -> district), from the base rows."""
    return _rev(olap.cuboid(rows, ["day", "rating", "district"], "amount"))


MONTH_COUNTRY_SETS = [[], ["month"], ["country"], ["month", "country"]]


def grouping_sets_revenue(rows: DataFrame) -> DataFrame:
    return _rev(olap.grouping_sets(rows, ["month", "country"], MONTH_COUNTRY_SETS, "amount"))


def cube_revenue(rows: DataFrame) -> DataFrame:
    return _rev(olap.cube(rows, ["month", "country", "rating"], "amount"))


def union_all_subtotals(rows: DataFrame) -> DataFrame:
    stacked = olap.union_all_subtotals(rows, ["month", "country"], MONTH_COUNTRY_SETS, "amount")
    return stacked.select(F.col("month").cast("string").alias("month"), "country", F.col("revenue").cast(DEC).alias("revenue"))


def materialized_cube(rows: DataFrame, path: str) -> DataFrame:
    """Compute the (month, country, rating) cube with sale counts once and store it
    partitioned by grouping_id; later groupings read only their folder."""
    cells = olap.cube(rows, ["month", "country", "rating"], "amount", count_name="order_count")
    olap.write_cube(_rev(cells), path)
    stored = rows.sparkSession.read.parquet(path)
    return stored.select("month", "country", "rating", F.col("grouping_id").cast("int").alias("grouping_id"), "revenue", "order_count")


def answer_from_cube(spark, path: str, kept) -> DataFrame:
    return olap.answer_from_cube(spark, path, ["month", "country", "rating"], kept, ["revenue", "order_count"])


def top_districts(shop: Shop, k: int = 10) -> DataFrame:
    """Districts with the most customer addresses."""
    addresses = shop.customer.join(shop.city.select("city_id"), "city_id", "left_semi")
    counts = addresses.groupBy("district").agg(F.count(F.lit(1)).alias("addresses"))
    return counts.orderBy(F.col("addresses").desc(), "district").limit(k)


def top_grossing_titles(shop: Shop, k: int = 10) -> DataFrame:
    p = shop.payment.join(shop.film.select("film_id", "title"), "film_id", "inner")
    rev = _rev(p.groupBy("title").agg(F.sum("amount").alias("revenue")))
    return rev.orderBy(F.col("revenue").desc(), "title").limit(k)


def top_grossing_cities(shop: Shop, k: int = 10) -> DataFrame:
    rows = revenue_rows(shop, with_film=False)
    rev = _rev(rows.groupBy("city").agg(F.sum("amount").alias("revenue")))
    return rev.orderBy(F.col("revenue").desc(), "city").limit(k)


def revenue_by_month_number(payment: DataFrame) -> DataFrame:
    """Revenue per month number (1-12), all years merged."""
    return _rev(payment.groupBy(F.month("payment_date").alias("month")).agg(F.sum("amount").alias("revenue")))
