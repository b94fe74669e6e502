"""Public-expenses warehouse: a snowflake of legislatures, deputies, label
dimensions (parties, states, school levels, expense types) and an expense fact.

Inputs: ``legislatures`` (legislatureId, uri, startDate, endDate, electionYear),
the deputy roster ``deputies`` (uri ending in ``/<id>``, names, dates...), the
fetched per-deputy ``profiles`` (uri, dados struct) and the yearly expense lines
``expense_rows``.

Loads are incremental: each branch computes only the rows the warehouse lacks
(NOT IN with SQL semantics for the small dimensions, null-safe anti joins for the
fact), gives them surrogate ids after the current maximum, appends them, and
ends in checks. Only deputies the warehouse lacks get their profile fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.json import field_or_empty
from starloom.functions.text import digits_only, id_from_uri, int_or_unknown, normalize_code, title_case
from starloom.operators import quality as Q
from starloom.operators.keys import next_key_after
from starloom.operators.relational import anti_join_null_safe, not_in
from starloom.session import scratch_path, use_utc
from starloom.sources.files import read_or_empty
from starloom.sources.tables import read_table

FACT_COLUMNS = [
    "legislatureId", "deputyId", "expenseType", "emissionDate", "provider", "providerDocumentId", "month", "year",
    "documentValue", "glValue", "liqValue", "parcelNu", "documentId", "documentUrl",
]
# A staged line is already loaded when a fact row equals it on these (NULLs equal).
LOADED_MATCH = ["documentId", "documentValue", "emissionDate", "parcelNu", "providerDocumentId", "legislatureId", "month", "year"]


def upper_label(c) -> Column:
    return normalize_code(F.coalesce(c, F.lit("")), "upper", trim=True)


def title_label(c) -> Column:
    return F.trim(title_case(F.coalesce(c, F.lit(""))))


# --------------------------------------------------------------------------- dimensions

def profile_fields(profiles: DataFrame) -> DataFrame:
    """Fetched profile responses flattened to text; a NULL field or parent gives ''."""
    return profiles.select(
        field_or_empty("dados.id").alias("deputyId"),
        field_or_empty("dados.cpf").alias("deputyDocumentId"),
        field_or_empty("dados.ultimoStatus.siglaPartido").alias("party"),
        field_or_empty("dados.ultimoStatus.siglaUf").alias("electionState"),
        field_or_empty("dados.escolaridade").alias("schoolLevel"),
    )


def new_legislatures(legislatures: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Distinct (legislatureId, electionYear) not in the loaded dimension (SQL NOT IN)."""
    rows = legislatures.select("legislatureId", "electionYear").distinct()
    if loaded is None:
        return rows
    return not_in(rows, "legislatureId", loaded, "legislatureId")


def roster(deputies: DataFrame) -> DataFrame:
    """Distinct roster rows with the numeric deputyId taken from the uri."""
    return deputies.distinct().withColumn("deputyId", id_from_uri("uri"))


def new_deputies_to_fetch(deputies: DataFrame, loaded_ids: DataFrame | None = None, id_col: str = "deputyId") -> DataFrame:
    """(deputyId, uri) of roster deputies the warehouse lacks (SQL NOT IN)."""
    rows = deputies.select(id_from_uri("uri").alias("deputyId"), "uri").distinct()
    if loaded_ids is None:
        return rows
    return not_in(rows, "deputyId", loaded_ids, id_col)


def fetch_profiles(to_fetch: DataFrame, responses: DataFrame) -> DataFrame:
    """Profiles of the deputies to fetch, from a table of responses keyed by uri."""
    return responses.join(to_fetch.select("uri").distinct(), "uri", "left_semi")


def enrich_from_api(df: DataFrame, url_col: str, fetch: Callable[[str], str | None], partitions: int | None = None) -> DataFrame:
    """Fetch each distinct URL once on the executors with ``fetch(url) -> body``.

    Bodies come back as (url, body) rows; parse them with ``from_json``. Retried
    tasks may call ``fetch`` again, so write the result once and read it back.
    """
    import pandas as pd

    urls = df.select(F.col(url_col).alias("url")).distinct()
    if partitions:
        urls = urls.repartition(partitions)

    def call(batches):
        for batch in batches:
            yield pd.DataFrame({"url": batch["url"], "body": [fetch(u) for u in batch["url"]]})

    return urls.mapInPandas(call, "url string, body string")


def label_rows(profiles: DataFrame, expense_rows: DataFrame) -> DataFrame:
    """(dimension, label) of every normalised label, distinct."""
    fields = profile_fields(profiles)
    parts = [
        fields.select(F.lit("party").alias("dimension"), upper_label(F.col("party")).alias("label")),
        fields.select(F.lit("state").alias("dimension"), upper_label(F.col("electionState")).alias("label")),
        fields.select(F.lit("schoolLevel").alias("dimension"), title_label(F.col("schoolLevel")).alias("label")),
        expense_rows.select(F.lit("expenseType").alias("dimension"), title_label(F.col("description")).alias("label")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def label_dimensions(profiles: DataFrame, expense_rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New (dimension, label, label_id) rows: labels not yet present, with ids after
    each dimension's current maximum. A label dimension is a short list, so the
    per-dimension numbering window is small."""
    labels = label_rows(profiles, expense_rows)
    if existing is not None:
        labels = labels.join(existing.select("dimension", "label"), ["dimension", "label"], "left_anti")
        base = existing.groupBy("dimension").agg(F.max("label_id").alias("_base"))
        labels = labels.join(base, "dimension", "left")
    else:
        labels = labels.withColumn("_base", F.lit(None).cast("int"))
    number = F.row_number().over(Window.partitionBy("dimension").orderBy("label"))
    return labels.select("dimension", "label", (F.coalesce(F.col("_base"), F.lit(0)) + number).cast("int").alias("label_id"))


def dim_deputies(deputies: DataFrame, profiles: DataFrame, loaded_ids: DataFrame | None = None, id_col: str = "deputyId") -> DataFrame:
    """Roster joined to profile details, names title-cased, labels normalised,
    only deputies not yet loaded."""
    r = roster(deputies)
    fields = profile_fields(profiles).withColumn("_pid", F.col("deputyId").try_cast("int")).drop("deputyId")
    j = r.join(fields, r["deputyId"] == fields["_pid"], "inner")
    out = j.select(
        F.col("deputyId").cast("int").alias("deputyId"), title_case("name").alias("name"), title_case("civilName").alias("civilName"),
        "gender", "birthDate", "deathDate", F.col("deputyDocumentId"),
        upper_label(F.col("party")).alias("party"), upper_label(F.col("electionState")).alias("state"),
        title_label(F.col("schoolLevel")).alias("schoolLevel"),
    )
    if loaded_ids is None:
        return out
    return not_in(out, "deputyId", loaded_ids, id_col)


# --------------------------------------------------------------------------- fact

def clean_expenses(expense_rows: DataFrame) -> DataFrame:
    """Staged lines cleaned into the fact's 14 columns and made distinct."""
    return expense_rows.select(
        F.col("legislatureId").cast("int").alias("legislatureId"),
        int_or_unknown("registerId").alias("deputyId"),
        title_label(F.col("description")).alias("expenseType"),
        F.to_date("emissionDate").alias("emissionDate"),
        F.upper("provider").alias("provider"),
        digits_only("providerDocumentId").alias("providerDocumentId"),
        F.col("month").cast("int").alias("month"), F.col("year").cast("int").alias("year"),
        "documentValue", "glValue", "liqValue",
        F.col("parcelNu").cast("int").alias("parcelNu"),
        F.col("documentId").cast("bigint").alias("documentId"), "documentUrl",
    ).distinct()


def fact_expenses(expense_rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Cleaned distinct lines that the existing fact does not already hold
    (equal on the loaded-match columns, NULLs equal)."""
    cleaned = clean_expenses(expense_rows)
    if existing is None:
        return cleaned
    return anti_join_null_safe(cleaned, existing, LOADED_MATCH)


def with_expense_ids(rows: DataFrame, start: int) -> DataFrame:
    """Unique expenseId values from ``start`` for rows to append, numbered within each partition, so with gaps between them."""
    return rows.select((F.monotonically_increasing_id() + start).alias("expenseId"), *FACT_COLUMNS)


def top_expenses(fact: DataFrame, k: int = 10) -> DataFrame:
    return fact.orderBy(F.col("liqValue").desc(), "documentId", "parcelNu").limit(k).select(
        "documentId", "parcelNu", "deputyId", "expenseType", "provider", "liqValue")


def expense_type_totals(fact: DataFrame) -> DataFrame:
    """Net spending and line counts per expense type and per deputy (-1: party expenses),
    one shuffle for both groupings."""
    pairs = F.array(
        F.struct(F.lit("expenseType").alias("grouping"), F.col("expenseType").alias("member")),
        F.struct(F.lit("deputy").alias("grouping"), F.col("deputyId").cast("string").alias("member")),
    )
    long = fact.select(F.inline(pairs), "liqValue")
    return long.groupBy("grouping", "member").agg(F.sum("liqValue").cast("decimal(38,2)").alias("total_liq"),
                                                  F.count(F.lit(1)).alias("expenses"))


def mean_expense_by(fact: DataFrame, legislatures: DataFrame, deputies_dim: DataFrame) -> DataFrame:
    """Mean net expense overall and by election year, party, state and school level.

    Each fact row is expanded into the groupings it has a member for and all
    groupings are aggregated in one shuffle; facts without a matching
    legislature or deputy only count where they have a member.
    """
    leg = legislatures.select("legislatureId", "electionYear").distinct()
    dep = deputies_dim.select("deputyId", "party", "state", "schoolLevel")
    f = fact.select("legislatureId", "deputyId", "liqValue").join(leg, "legislatureId", "left").join(dep, "deputyId", "left")
    pairs = F.array(
        F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("member"), F.lit(True).alias("has")),
        F.struct(F.lit("electionYear").alias("grouping"), F.col("electionYear").cast("string").alias("member"),
                 F.col("electionYear").isNotNull().alias("has")),
        F.struct(F.lit("party").alias("grouping"), F.col("party").alias("member"), F.col("party").isNotNull().alias("has")),
        F.struct(F.lit("state").alias("grouping"), F.col("state").alias("member"), F.col("state").isNotNull().alias("has")),
        F.struct(F.lit("schoolLevel").alias("grouping"), F.col("schoolLevel").alias("member"), F.col("schoolLevel").isNotNull().alias("has")),
    )
    long = f.select(F.inline(pairs), "liqValue").filter("has")
    return long.groupBy("grouping", "member").agg(F.avg(F.col("liqValue").cast("double")).alias("mean_liq"),
                                                  F.count(F.lit(1)).alias("expenses"))


def expense_monthly_trend(fact: DataFrame) -> DataFrame:
    """Net spending per (year, month, expense type) with the previous month's total
    for the same type and the change. The window runs over the monthly aggregate
    (one row per type and month), never over raw lines."""
    monthly = fact.groupBy("year", "month", "expenseType").agg(
        F.sum("liqValue").cast("decimal(38,2)").alias("total_liq"), F.count(F.lit(1)).alias("expenses"))
    ym = F.col("year") * 12 + F.col("month")
    prev = Window.partitionBy("expenseType").orderBy(ym)
    with_prev = monthly.withColumn("_ym", ym).withColumn("_prev_ym", F.lag("_ym").over(prev)) \
        .withColumn("_prev_total", F.lag("total_liq").over(prev))
    is_prev_month = F.col("_prev_ym") == F.col("_ym") - 1
    return with_prev.select(
        "year", "month", "expenseType", "total_liq", "expenses",
        F.when(is_prev_month, F.col("_prev_total")).alias("prev_total_liq"),
        F.when(is_prev_month, F.col("total_liq") - F.col("_prev_total")).cast("decimal(38,2)").alias("change_liq"),
    )


def deputy_spending_outliers(fact: DataFrame, factor: float = 3.0) -> DataFrame:
    """Months in which a deputy's net spending exceeds ``factor`` times that deputy's
    median month. The median is exact and runs over the monthly aggregate, at most
    one row per calendar month per deputy, never over raw lines. Party expenses,
    which carry the unknown deputy -1, are left out."""
    monthly = fact.filter(F.col("deputyId") != -1).groupBy("deputyId", "year", "month").agg(F.sum("liqValue").cast("decimal(38,2)").alias("total_liq"))
    medians = monthly.groupBy("deputyId").agg(F.median(F.col("total_liq").cast("double")).alias("median_liq"))
    joined = monthly.join(medians, "deputyId")
    ratio = F.col("total_liq").cast("double") / F.col("median_liq")
    return joined.filter((F.col("median_liq") > 0) & (ratio > factor)).select(
        "deputyId", "year", "month", "total_liq", "median_liq", ratio.alias("ratio"))


def provider_concentration(fact: DataFrame, k: int = 3) -> DataFrame:
    """Per expense type: net spending, number of providers, and the share going to the
    k largest providers (ties by provider name). Totals are a plain aggregate over the
    (type, provider) sums; the ranking keeps k providers per type before anything is
    gathered, so a type with very many providers is never sorted in one task."""
    per_provider = fact.groupBy("expenseType", "provider").agg(F.sum("liqValue").alias("_liq"))
    rank = F.row_number().over(Window.partitionBy("expenseType").orderBy(F.col("_liq").desc(), F.col("provider").asc_nulls_first()))
    largest = per_provider.withColumn("_rank", rank).filter(F.col("_rank") <= k)
    top = largest.groupBy("expenseType").agg(F.sum("_liq").cast("decimal(38,2)").alias("top_liq"))
    totals = per_provider.groupBy("expenseType").agg(F.sum("_liq").cast("decimal(38,2)").alias("total_liq"), F.count(F.lit(1)).alias("providers"))
    out = totals.join(top, "expenseType").select("expenseType", "total_liq", "providers", "top_liq")
    share = F.col("top_liq").cast("double") / F.col("total_liq").cast("double")
    return out.withColumn("top_share", F.when(F.col("total_liq") != 0, share))


def receipts_claimed_twice(expense_rows: DataFrame) -> DataFrame:
    """Receipts (provider's tax number and receipt number) reimbursed under more than one expense document.

    Repeated lines count once and instalments of one document are one claim;
    lines without either number are left out. Refunds lower the total.
    """
    rows = expense_rows.distinct().select(
        digits_only("providerDocumentId").alias("provider_document_id"), F.trim("number").alias("receipt_number"), "documentId", "registerId", "liqValue")
    known = rows.filter((F.col("provider_document_id") != "") & (F.col("receipt_number") != ""))
    claims = known.groupBy("provider_document_id", "receipt_number").agg(
        F.count_distinct("documentId").alias("documents"), F.count_distinct("registerId").alias("deputies"),
        F.sum("liqValue").cast("decimal(38,2)").alias("total_liq"))
    return claims.filter(F.col("documents") > 1)


def row_count_reconcile(expense_rows: DataFrame, exact: bool = False) -> DataFrame:
    """Staged lines (distinct over all columns) against the fact built from them."""
    staging = expense_rows.distinct()
    final = fact_expenses(staging)
    return Q.check_row_counts(staging, final, exact)


# --------------------------------------------------------------------------- warehouse

class Warehouse:
    """A folder of warehouse tables: staging, dimensions and the fact.

    Appends add files; a staging table is replaced one year partition at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schemas = {}

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, schema=None) -> DataFrame:
        """A table; with a schema, one that was never written is empty."""
        if schema is None:
            return self.spark.read.parquet(self.table_path(name))
        return read_or_empty(self.spark, self.table_path(name), schema)

    def append(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> None:
        df.write.mode("append").partitionBy(*by).parquet(self.table_path(name))

    def replace_year(self, name: str, df: DataFrame, year: int) -> None:
        """Replace one year's partition, also when the year has no rows any more."""
        df.drop("year").write.mode("overwrite").parquet(f"{self.table_path(name)}/year={year}")


LEGISLATURE_SCHEMA = "legislatureId INT, electionYear INT"
DEPUTY_SCHEMA = ("deputyId INT, name STRING, civilName STRING, gender STRING, birthDate DATE, deathDate DATE, "
                 "deputyDocumentId STRING, party STRING, state STRING, schoolLevel STRING")
LABEL_SCHEMA = "dimension STRING, label STRING, label_id INT"
FACT_SCHEMA = ("expenseId BIGINT, legislatureId INT, deputyId INT, expenseType STRING, emissionDate DATE, provider STRING, "
               "providerDocumentId STRING, month INT, year INT, documentValue DECIMAL(9,2), glValue DECIMAL(9,2), "
               "liqValue DECIMAL(9,2), parcelNu INT, documentId BIGINT, documentUrl STRING")


def load_expense_year(wh: Warehouse, staged_year: DataFrame, year: int) -> DataFrame:
    """Replace the year's staging, append its unseen fact lines with new ids, and
    check staged against loaded rows. Returns the count report."""
    wh.replace_year("staging_expenses", staged_year, year)
    staged = wh.read("staging_expenses").filter(F.col("year") == year)
    existing = wh.read("fact_expenses", FACT_SCHEMA)
    new_rows = fact_expenses(staged, existing.filter(F.col("year") == year))
    start = next_key_after(existing, "expenseId", 1)
    wh.append("fact_expenses", with_expense_ids(new_rows, start), by=["year"])
    loaded = wh.read("fact_expenses").filter(F.col("year") == year).select(*FACT_COLUMNS)
    return Q.require(Q.check_row_counts(clean_expenses(staged), loaded))


def load_dimensions(wh: Warehouse, legislatures: DataFrame, deputies: DataFrame, responses: DataFrame, expense_rows: DataFrame) -> None:
    """Legislatures, then labels and deputies (fetching only new deputies' profiles), each checked."""
    loaded_leg = wh.read("dim_legislatures", LEGISLATURE_SCHEMA)
    wh.append("dim_legislatures", new_legislatures(legislatures, loaded_leg))

    loaded_dep = wh.read("dim_deputies", DEPUTY_SCHEMA)
    # A run that stopped half-way has stored some profiles already; those are not fetched again.
    fetched = fetch_profiles(new_deputies_to_fetch(deputies, loaded_dep), responses)
    known = wh.read("profiles", fetched.schema).select("uri").distinct()
    wh.append("profiles", fetched.join(known, "uri", "left_anti").select(*fetched.columns))
    profiles = wh.read("profiles")

    wh.append("dim_labels", label_dimensions(profiles, expense_rows, wh.read("dim_labels", LABEL_SCHEMA)))
    fresh = dim_deputies(deputies, profiles, loaded_dep)
    Q.require(Q.check_duplicates({"new deputies": (fresh, ["deputyId"])}))
    wh.append("dim_deputies", fresh)

    Q.require(Q.check_duplicates({
        "dim_legislatures": (wh.read("dim_legislatures"), ["legislatureId"]),
        "dim_deputies": (wh.read("dim_deputies"), ["deputyId"]),
        "dim_labels": (wh.read("dim_labels"), ["dimension", "label"]),
    }))


def run_expenses_etl(spark: SparkSession, legislatures: DataFrame, deputies: DataFrame, responses: DataFrame,
                     expense_rows: DataFrame, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """Load the whole warehouse for the given years (default: every year present).

    Returns the fact table's columns without the surrogate id."""
    wh = Warehouse(spark, path)
    if years is None:
        years = [r["year"] for r in expense_rows.select("year").distinct().orderBy("year").collect()]
    chosen = expense_rows.filter(F.col("year").isin(list(years)))
    load_dimensions(wh, legislatures, deputies, responses, chosen)
    for y in years:
        load_expense_year(wh, chosen.filter(F.col("year") == y), y)
    fact = wh.read("fact_expenses")
    Q.require(Q.check_duplicates({"fact_expenses": (fact, ["expenseId"])}))
    return fact.select(*FACT_COLUMNS)


def reload_years(spark: SparkSession, expense_rows: DataFrame, path: str, repeats: int = 2) -> DataFrame:
    """Load each year in order ``repeats`` times in a row, as a scheduler re-staging the
    current year's file does; returns the final fact without ids."""
    wh = Warehouse(spark, path)
    years = [r["year"] for r in expense_rows.select("year").distinct().orderBy("year").collect()]
    for y in years:
        for _ in range(repeats):
            load_expense_year(wh, expense_rows.filter(F.col("year") == y), y)
    return wh.read("fact_expenses").select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- jobs

def _t(spark, root, name):
    use_utc(spark)
    return read_table(spark, root, name)


def deputy_profile_fields_job(spark, root):
    return profile_fields(_t(spark, root, "deputy_profiles"))


def new_legislatures_job(spark, root):
    return new_legislatures(_t(spark, root, "legislatures"))


def new_deputies_to_fetch_job(spark, root):
    return new_deputies_to_fetch(_t(spark, root, "deputies"))


def label_dimensions_job(spark, root):
    return label_dimensions(_t(spark, root, "deputy_profiles"), _t(spark, root, "expense_rows"))


def dim_deputies_job(spark, root):
    return dim_deputies(_t(spark, root, "deputies"), _t(spark, root, "deputy_profiles"))


def fact_expenses_job(spark, root):
    """Load the cleaned lines into an empty fact under new ids, and return the fact without them."""
    wh = Warehouse(spark, scratch_path(spark, "expense-fact"))
    wh.append("fact_expenses", with_expense_ids(fact_expenses(_t(spark, root, "expense_rows")), 1), by=["year"])
    return wh.read("fact_expenses", FACT_SCHEMA).select(*FACT_COLUMNS)


def top_expenses_job(spark, root):
    return top_expenses(fact_expenses(_t(spark, root, "expense_rows")))


def expense_type_totals_job(spark, root):
    return expense_type_totals(fact_expenses(_t(spark, root, "expense_rows")))


def mean_expense_by_job(spark, root):
    fact = fact_expenses(_t(spark, root, "expense_rows"))
    deps = dim_deputies(_t(spark, root, "deputies"), _t(spark, root, "deputy_profiles"))
    return mean_expense_by(fact, _t(spark, root, "legislatures"), deps)


def expense_monthly_trend_job(spark, root):
    return expense_monthly_trend(fact_expenses(_t(spark, root, "expense_rows")))


def deputy_spending_outliers_job(spark, root, factor: float = 3.0):
    return deputy_spending_outliers(fact_expenses(_t(spark, root, "expense_rows")), factor)


def provider_concentration_job(spark, root, k: int = 3):
    return provider_concentration(fact_expenses(_t(spark, root, "expense_rows")), k)


def receipts_claimed_twice_job(spark, root):
    return receipts_claimed_twice(_t(spark, root, "expense_rows"))


def quality_row_count_reconcile_job(spark, root, exact: bool = False):
    return Q.require(row_count_reconcile(_t(spark, root, "expense_rows"), exact))


def expenses_warehouse_load_job(spark, root, years=None):
    return run_expenses_etl(spark, _t(spark, root, "legislatures"), _t(spark, root, "deputies"), _t(spark, root, "deputy_profiles"),
                            _t(spark, root, "expense_rows"), scratch_path(spark, "expenses-warehouse"), years)


def expenses_year_reload_job(spark, root):
    return reload_years(spark, _t(spark, root, "expense_rows"), scratch_path(spark, "expenses-reload"))
