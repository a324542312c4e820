"""Tests that each job with an equivalent SQL statement returns the same result as that statement."""

import pytest

from holdfast.cli import discover_jobs
from holdfast.equivalent_sql import load_sql_statements
from tests.comparing import assert_same_table, connect, run_jobs

STATEMENTS = load_sql_statements()
# Reports that return one row per column, column pair or value set even when there are no customers.
FIXED_ROW_COUNTS = {
    "cardinality_profile": 53,
    "import_type_check": 59,
    "income_imputation_shift": 4,
    "missing_value_profile": 53,
    "mutual_info_age": 15,
    "mutual_info_churn": 33,
    "numeric_summary": 13,
    "pearson_matrix": 196,
    "target_association": 29,
}


def assert_job_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_table(
        discover_jobs()[name](spark, data_dir).toArrow(),
        connect(data_dir).sql(STATEMENTS[name]).to_arrow_table(),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "box_stats",
        "constraint_check",
        "early_stopping_report",
        "pr_curve",
        "risk_tiers",
        "target_encode",
        "trial_report",
    ],
)
def test_job_matches_sql_without_broadcast_joins(spark, awkward_dir, as_if_large, name):
    assert_job_matches_sql(spark, name, awkward_dir)


def test_jobs_handle_empty_tables(spark, empty_dir):
    results = run_jobs(spark, empty_dir, [discover_jobs()[name] for name in STATEMENTS])
    assert {
        name: len(rows) for name, rows in results.items() if len(rows)
    } == FIXED_ROW_COUNTS
