"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from coverlens.plans import sql
from coverlens.plans.catalogue import JOBS
from tests.support import assert_same_table, run_reference_sql, write_source

JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]

# These jobs subtract nearly equal numbers, so they need a larger absolute tolerance.
MODEL_FITTING_JOBS = {
    "trend_regression",
    "expanding_backtest",
    "seasonal_decomposition",
}


def assert_job_matches_sql(spark, name, source_dir):
    result = JOBS[name](spark, source_dir).toArrow()
    assert_same_table(
        result,
        run_reference_sql(name, source_dir),
        1e-6 if name in MODEL_FITTING_JOBS else 1e-12,
    )
    return result


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_with_nulls_duplicates_and_edge_cases(spark, awkward, name):
    assert len(assert_job_matches_sql(spark, name, awkward)) > 0


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "churn_training_set",
        "sales_lines_prepare",
        "adjustment_impact",
        "premium_bridge",
        "describe_numeric",
        "status_drilldown",
        "termination_reasons",
        "contract_pseudonyms_extend",
        "contract_history_backtest",
        "stream_ledger_ingest",
        "stream_monthly_premium",
    ],
)
def test_job_matches_sql_without_broadcast_joins_in_another_time_zone(
    spark, tiny, name
):
    assert_job_matches_sql(spark, name, tiny)


@pytest.mark.parametrize(
    "name",
    [
        "mart_refresh",
        "cleaning_audit",
        "churn_training_set",
        "split_distribution",
        "status_drilldown",
        "knn_sweep",
        "sales_overview",
        "premium_bridge",
        "unusual_contracts",
        "stream_contract_totals",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_job_matches_sql(spark, name, write_source(tmp_path))
