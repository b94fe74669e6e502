r"""Reference SQL (DuckDB dialect) stating what the expense queries return.

Views: ``legislatures``, ``deputies``, ``deputy_profiles``, ``expense_rows``.
Title case is spelled out character by character: a letter is upper case at
the start or after a character that is neither letter nor digit.
"""


def title_case_sql(x: str) -> str:
    """DuckDB expression title-casing the text expression ``x``."""
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({x}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring({x}, i - 1, 1), '[\\p{{L}}\\p{{N}}]') "
        f"THEN upper(substring({x}, i, 1)) ELSE lower(substring({x}, i, 1)) END), '') END)"
    )


_PROFILE_FIELDS = """
SELECT COALESCE(CAST(dados.id AS VARCHAR), '') AS deputyId, COALESCE(dados.cpf, '') AS deputyDocumentId,
       COALESCE(dados.ultimoStatus.siglaPartido, '') AS party, COALESCE(dados.ultimoStatus.siglaUf, '') AS electionState,
       COALESCE(dados.escolaridade, '') AS schoolLevel
FROM deputy_profiles
"""

DEPUTY_PROFILE_FIELDS_SQL = _PROFILE_FIELDS

NEW_LEGISLATURES_SQL = """
SELECT DISTINCT legislatureId, electionYear FROM legislatures
"""

NEW_DEPUTIES_TO_FETCH_SQL = """
SELECT DISTINCT TRY_CAST(split_part(uri, '/', -1) AS INT) AS deputyId, uri FROM deputies
"""

LABEL_DIMENSIONS_SQL = f"""
WITH f AS ({_PROFILE_FIELDS}),
l AS (
  SELECT 'party' AS dimension, trim(upper(party)) AS label FROM f
  UNION SELECT 'state', trim(upper(electionState)) FROM f
  UNION SELECT 'schoolLevel', trim({title_case_sql("schoolLevel")}) FROM f
  UNION SELECT 'expenseType', trim({title_case_sql("COALESCE(description, '')")}) FROM expense_rows)
SELECT dimension, label, CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY label) AS INT) AS label_id FROM l
"""

DIM_DEPUTIES_SQL = f"""
WITH f AS ({_PROFILE_FIELDS}),
r AS (SELECT DISTINCT *, TRY_CAST(split_part(uri, '/', -1) AS INT) AS did FROM deputies)
SELECT r.did AS deputyId, {title_case_sql("r.name")} AS name, {title_case_sql("r.civilName")} AS civilName,
       r.gender, r.birthDate, r.deathDate, f.deputyDocumentId, trim(upper(f.party)) AS party,
       trim(upper(f.electionState)) AS state, trim({title_case_sql("f.schoolLevel")}) AS schoolLevel
FROM r JOIN f ON r.did = TRY_CAST(f.deputyId AS INT)
"""

FACT_EXPENSES_SQL = f"""
SELECT DISTINCT CAST(legislatureId AS INT) AS legislatureId,
       CASE WHEN registerId IS NULL OR registerId = '' THEN -1 ELSE CAST(registerId AS INT) END AS deputyId,
       trim({title_case_sql("description")}) AS expenseType, CAST(emissionDate AS DATE) AS emissionDate,
       upper(provider) AS provider, regexp_replace(providerDocumentId, '[^0-9]', '', 'g') AS providerDocumentId,
       CAST(month AS INT) AS month, CAST(year AS INT) AS year, documentValue, glValue, liqValue,
       CAST(parcelNu AS INT) AS parcelNu, CAST(documentId AS BIGINT) AS documentId, documentUrl
FROM expense_rows
"""

TOP_EXPENSES_SQL = f"""
SELECT documentId, parcelNu, deputyId, expenseType, provider, liqValue FROM ({FACT_EXPENSES_SQL})
ORDER BY liqValue DESC, documentId, parcelNu LIMIT 10
"""

EXPENSE_TYPE_TOTALS_SQL = f"""
WITH f AS ({FACT_EXPENSES_SQL})
SELECT 'expenseType' AS "grouping", expenseType AS member, CAST(SUM(liqValue) AS DECIMAL(38,2)) AS total_liq, COUNT(*) AS expenses
FROM f GROUP BY expenseType
UNION ALL
SELECT 'deputy', CAST(deputyId AS VARCHAR), CAST(SUM(liqValue) AS DECIMAL(38,2)), COUNT(*) FROM f GROUP BY deputyId
"""

MEAN_EXPENSE_BY_SQL = f"""
WITH f AS ({FACT_EXPENSES_SQL}),
leg AS (SELECT DISTINCT legislatureId, electionYear FROM legislatures),
dep AS ({DIM_DEPUTIES_SQL}),
j AS (SELECT f.liqValue, leg.electionYear, dep.party, dep.state, dep.schoolLevel
      FROM f LEFT JOIN leg ON f.legislatureId = leg.legislatureId LEFT JOIN dep ON f.deputyId = dep.deputyId)
SELECT 'all' AS "grouping", NULL::VARCHAR AS member, AVG(liqValue::DOUBLE) AS mean_liq, COUNT(*) AS expenses FROM j
UNION ALL SELECT 'electionYear', CAST(electionYear AS VARCHAR), AVG(liqValue::DOUBLE), COUNT(*) FROM j
  WHERE electionYear IS NOT NULL GROUP BY electionYear
UNION ALL SELECT 'party', party, AVG(liqValue::DOUBLE), COUNT(*) FROM j WHERE party IS NOT NULL GROUP BY party
UNION ALL SELECT 'state', state, AVG(liqValue::DOUBLE), COUNT(*) FROM j WHERE state IS NOT NULL GROUP BY state
UNION ALL SELECT 'schoolLevel', schoolLevel, AVG(liqValue::DOUBLE), COUNT(*) FROM j WHERE schoolLevel IS NOT NULL GROUP BY schoolLevel
"""

QUALITY_ROW_COUNT_RECONCILE_SQL = f"""
WITH s AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM expense_rows)),
f AS (SELECT COUNT(*) AS n FROM ({FACT_EXPENSES_SQL}))
SELECT s.n AS staging_rows, f.n AS final_rows, (s.n > 0 AND f.n > 0 AND f.n >= s.n) AS passed FROM s, f
"""

EXPENSE_MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT year, month, expenseType, CAST(SUM(liqValue) AS DECIMAL(38,2)) AS total_liq, COUNT(*) AS expenses
  FROM ({FACT_EXPENSES_SQL}) GROUP BY 1, 2, 3),
w AS (
  SELECT *, year * 12 + month AS ym,
         LAG(year * 12 + month) OVER (PARTITION BY expenseType ORDER BY year * 12 + month) AS prev_ym,
         LAG(total_liq) OVER (PARTITION BY expenseType ORDER BY year * 12 + month) AS prev_total
  FROM m)
SELECT year, month, expenseType, total_liq, expenses,
       CASE WHEN prev_ym = ym - 1 THEN prev_total END AS prev_total_liq,
       CAST(CASE WHEN prev_ym = ym - 1 THEN total_liq - prev_total END AS DECIMAL(38,2)) AS change_liq
FROM w
"""

DEPUTY_SPENDING_OUTLIERS_SQL = f"""
WITH m AS (
  SELECT deputyId, year, month, CAST(SUM(liqValue) AS DECIMAL(38,2)) AS total_liq
  FROM ({FACT_EXPENSES_SQL}) WHERE deputyId <> -1 GROUP BY 1, 2, 3),
d AS (SELECT deputyId, MEDIAN(CAST(total_liq AS DOUBLE)) AS median_liq FROM m GROUP BY 1)
SELECT m.deputyId, m.year, m.month, m.total_liq, d.median_liq, CAST(m.total_liq AS DOUBLE) / d.median_liq AS ratio
FROM m JOIN d ON m.deputyId = d.deputyId
WHERE d.median_liq > 0 AND CAST(m.total_liq AS DOUBLE) / d.median_liq > 3.0
"""

PROVIDER_CONCENTRATION_SQL = f"""
WITH p AS (SELECT expenseType, provider, SUM(liqValue) AS liq FROM ({FACT_EXPENSES_SQL}) GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY expenseType ORDER BY liq DESC, provider ASC NULLS FIRST) AS rk FROM p),
t AS (SELECT expenseType, CAST(SUM(liq) AS DECIMAL(38,2)) AS total_liq, COUNT(*) AS providers,
             CAST(SUM(liq) FILTER (WHERE rk <= 3) AS DECIMAL(38,2)) AS top_liq
      FROM r GROUP BY 1)
SELECT *, CASE WHEN total_liq <> 0 THEN CAST(top_liq AS DOUBLE) / CAST(total_liq AS DOUBLE) END AS top_share FROM t
"""

RECEIPTS_CLAIMED_TWICE_SQL = """
WITH r AS (SELECT DISTINCT * FROM expense_rows),
k AS (SELECT regexp_replace(providerDocumentId, '[^0-9]', '', 'g') AS provider_document_id, trim(number) AS receipt_number, documentId, registerId, liqValue FROM r)
SELECT provider_document_id, receipt_number, COUNT(DISTINCT documentId) AS documents, COUNT(DISTINCT registerId) AS deputies,
       CAST(SUM(liqValue) AS DECIMAL(38,2)) AS total_liq
FROM k WHERE provider_document_id <> '' AND receipt_number <> '' GROUP BY 1, 2 HAVING COUNT(DISTINCT documentId) > 1
"""
