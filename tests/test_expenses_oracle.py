"""Expense jobs against reference SQL over the same Parquet tables."""

import pytest

from starloom.plans import expenses, expenses_sql
from tests.compare import check_against_sql, data_dir, duck

CASES = [
    (expenses.deputy_profile_fields_job, expenses_sql.DEPUTY_PROFILE_FIELDS_SQL, False),
    (expenses.new_legislatures_job, expenses_sql.NEW_LEGISLATURES_SQL, False),
    (expenses.new_deputies_to_fetch_job, expenses_sql.NEW_DEPUTIES_TO_FETCH_SQL, False),
    (expenses.label_dimensions_job, expenses_sql.LABEL_DIMENSIONS_SQL, False),
    (expenses.dim_deputies_job, expenses_sql.DIM_DEPUTIES_SQL, False),
    (expenses.fact_expenses_job, expenses_sql.FACT_EXPENSES_SQL, False),
    (expenses.top_expenses_job, expenses_sql.TOP_EXPENSES_SQL, True),
    (expenses.expense_type_totals_job, expenses_sql.EXPENSE_TYPE_TOTALS_SQL, False),
    (expenses.mean_expense_by_job, expenses_sql.MEAN_EXPENSE_BY_SQL, False),
    (expenses.expense_monthly_trend_job, expenses_sql.EXPENSE_MONTHLY_TREND_SQL, False),
    (expenses.deputy_spending_outliers_job, expenses_sql.DEPUTY_SPENDING_OUTLIERS_SQL, False),
    (expenses.provider_concentration_job, expenses_sql.PROVIDER_CONCENTRATION_SQL, False),
    (expenses.expenses_warehouse_load_job, expenses_sql.FACT_EXPENSES_SQL, False),
    (expenses.expenses_year_reload_job, expenses_sql.FACT_EXPENSES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_expense_job_matches_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    check_against_sql(job(spark, root), duck(root), sql, ordered)
