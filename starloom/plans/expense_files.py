"""Load the public-expenses warehouse from its raw files, with labels stored once and pointed to by id.

Sources are one ``;``-separated text file per year of expenses, JSON envelopes
of legislatures and deputies, and the fetched deputy profiles. Every load stages
the files anew and appends only what the warehouse lacks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality as Q
from starloom.operators.keys import next_key_after
from starloom.operators.relational import resolve_labels
from starloom.plans import expenses as E
from starloom.sources.files import stage_delimited, unwrap_json_envelope

EXPENSE_FILE = (
    "name STRING, deputyDocumentId STRING, registerId STRING, deputyDocumentNu STRING, legislatureNu INT, stateCode STRING, party STRING, "
    "legislatureId INT, subQuotaNu STRING, description STRING, subQuotaSpecificationNu STRING, specificationDescription STRING, provider STRING, "
    "providerDocumentId STRING, number STRING, documentType STRING, emissionDate TIMESTAMP_NTZ, documentValue DECIMAL(9,2), glValue DECIMAL(9,2), "
    "liqValue DECIMAL(9,2), month INT, year INT, parcelNu STRING, passenger STRING, flight STRING, batchNu INT, refundNu STRING, "
    "restitutionNu STRING, deputyId BIGINT, documentId BIGINT, documentUrl STRING")
LEGISLATURE_FILE = "legislatureId INT, uri STRING, startDate DATE, endDate DATE, electionYear INT"
DEPUTY_FILE = ("uri STRING, name STRING, firstLegislatureId INT, lastLegislatureId INT, civilName STRING, gender STRING, birthDate DATE, "
               "deathDate DATE, birthState STRING, birthCounty STRING")
DEPUTY_LABELS = ("party", "state", "schoolLevel")
DEPUTIES = E.DEPUTY_SCHEMA.replace("party STRING, state STRING, schoolLevel STRING", "partyId INT, stateId INT, schoolLevelId INT")
FACT = E.FACT_SCHEMA.replace("expenseType STRING", "expenseTypeId INT")


def with_label_id(df: DataFrame, labels: DataFrame, dimension: str) -> DataFrame:
    """Swap the label in the column named like its dimension for its id."""
    return resolve_labels(df, labels.filter(F.col("dimension") == dimension), dimension, lambda c: c, f"{dimension}Id").drop(dimension)


def with_label(df: DataFrame, labels: DataFrame, dimension: str) -> DataFrame:
    """The label that an id stands for; NULL for a NULL id."""
    named = labels.filter(F.col("dimension") == dimension).select(F.col("label_id").alias(f"{dimension}Id"), F.col("label").alias(dimension))
    return df.join(named, f"{dimension}Id", "left").drop(f"{dimension}Id")


def load_raw_files(spark: SparkSession, legislatures: str, deputies: str, expenses: Mapping[int, str], profiles: DataFrame, path: str) -> DataFrame:
    """Load the warehouse at ``path`` from files; loading the same files again changes nothing.

    ``expenses`` names the file of each year. Returns the staged and loaded row
    counts per year. Raises if a count, a key or a label reference is wrong.
    """
    wh = E.Warehouse(spark, path)
    for name, file, schema in (("legislatures", legislatures, LEGISLATURE_FILE), ("deputies", deputies, DEPUTY_FILE)):
        rows = unwrap_json_envelope(spark, file, spark.createDataFrame([], schema).schema)
        rows.write.mode("overwrite").parquet(wh.table_path(f"staging_{name}"))
    for year, file in expenses.items():
        rows = stage_delimited(spark, file, EXPENSE_FILE, sep=";", skip_header=True, line_breaks_in_text=True)
        wh.replace_year("staging_expenses", rows, year)
    staged = wh.read("staging_expenses").filter(F.col("year").isin(list(expenses)))

    wh.append("dim_legislatures", E.new_legislatures(wh.read("staging_legislatures"), wh.read("dim_legislatures", E.LEGISLATURE_SCHEMA)))
    wh.append("dim_labels", E.label_dimensions(profiles, staged, wh.read("dim_labels", E.LABEL_SCHEMA)))
    labels = wh.read("dim_labels")
    fresh = E.dim_deputies(wh.read("staging_deputies"), profiles, wh.read("dim_deputies", DEPUTIES))
    for dimension in DEPUTY_LABELS:
        fresh = with_label_id(fresh, labels, dimension)
    wh.append("dim_deputies", fresh)

    stored = wh.read("fact_expenses", FACT)
    new = E.with_expense_ids(E.fact_expenses(staged, stored.filter(F.col("year").isin(list(expenses)))), next_key_after(stored, "expenseId", 1))
    wh.append("fact_expenses", with_label_id(new, labels, "expenseType"), by=["year"])
    return check_warehouse(wh, staged)


def check_warehouse(wh: E.Warehouse, staged: DataFrame) -> DataFrame:
    """Require unique keys, a label for every stored id, and no fewer loaded than staged expenses; returns the counts per year."""
    labels, deputies, fact = wh.read("dim_labels"), wh.read("dim_deputies"), wh.read("fact_expenses", FACT)
    Q.require(Q.check_duplicates({
        "dim_legislatures": (wh.read("dim_legislatures"), ["legislatureId"]), "dim_deputies": (deputies, ["deputyId"]),
        "dim_labels": (labels, ["dimension", "label_id"]), "fact_expenses": (fact, ["expenseId"])}))
    holders = {**{d: deputies for d in DEPUTY_LABELS}, "expenseType": fact}
    Q.require(Q.check_foreign_keys({d: (df, f"{d}Id", labels.filter(F.col("dimension") == d), "label_id") for d, df in holders.items()}))
    counts = E.clean_expenses(staged).groupBy("year").agg(F.count("*").alias("staged")).join(fact.groupBy("year").agg(F.count("*").alias("loaded")), "year", "left")
    return Q.require(counts.withColumn("passed", F.coalesce(F.col("loaded") >= F.col("staged"), F.lit(False))))


def read_expenses(spark: SparkSession, path: str) -> DataFrame:
    """The stored expenses with their labels, election year and deputy's party, state and school level in place of ids."""
    wh = E.Warehouse(spark, path)
    labels, deputies = wh.read("dim_labels"), wh.read("dim_deputies").select("deputyId", *[f"{d}Id" for d in DEPUTY_LABELS])
    for dimension in DEPUTY_LABELS:
        deputies = with_label(deputies, labels, dimension)
    rows = with_label(wh.read("fact_expenses", FACT), labels, "expenseType").join(wh.read("dim_legislatures"), "legislatureId", "left").join(deputies, "deputyId", "left")
    rest = [c for c in E.FACT_COLUMNS if c not in ("legislatureId", "deputyId")]
    return rows.select("legislatureId", "electionYear", "deputyId", *DEPUTY_LABELS, *rest)
