"""Properties of the physical plans that keep jobs fast on large tables."""

import re

import pytest

from coverlens.plans.catalogue import JOBS
from coverlens.session import configured
from coverlens.workspace import materialize

# Jobs that build a single lazy plan, mapped to (max ledger columns read, max shuffles).
BUDGETS = {
    "ledger_normalize": (12, 0),
    "last_adjustment_asof": (6, 2),
    "contract_activity": (8, 2),
    "monthly_premium": (7, 1),
    "lag_features": (7, 2),
    "seasonal_decomposition": (7, 2),
    "stationarity_screen": (7, 2),
    "expanding_backtest": (7, 2),
    "zone_premium_levels": (7, 2),
    "sales_overview": (8, 2),
    "adjustment_impact": (7, 2),
    "monthly_contracts_approx": (4, 2),
    "describe_categorical": (24, 2),
    "null_profile": (48, 1),
}


@pytest.mark.parametrize("name", BUDGETS)
def test_job_scans_ledger_once_within_column_and_shuffle_budgets(
    spark, tiny, capsys, name
):
    JOBS[name](spark, tiny).explain("formatted")
    plan = capsys.readouterr().out
    max_columns, max_shuffles = BUDGETS[name]
    (read_schema,) = re.findall(
        r"ledger\.parquet\].*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert read_schema.count(":") <= max_columns
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= max_shuffles
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_ledger_filters_are_pushed_down_to_parquet_scan(spark, tiny, capsys):
    JOBS["monthly_premium"](spark, tiny).explain("formatted")
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", capsys.readouterr().out)
    for predicate in (
        "EqualTo(line_kind,P)",
        "In(product_group",
        "LessThan(period_start",
    ):
        assert predicate in pushed_filters


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame write, including intermediate tables."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("premium_extract", 2),
        ("contract_features_export", 2),
        ("contract_pseudonyms_extend", 1),
        ("export_reconciliation", 1),
        ("mart_refresh", 4),
    ],
)
def test_ledger_scan_count_without_broadcast_joins(
    spark, tiny, written_plans, name, scans
):
    materialize(JOBS[name](spark, tiny))
    assert "".join(written_plans).count("/ledger.parquet") == scans


@pytest.mark.usefixtures("as_on_a_cluster")
def test_contract_activity_shuffles_lines_once_then_only_partial_sums(
    spark, tiny, written_plans
):
    materialize(JOBS["contract_activity"](spark, tiny))
    plan_above_scan = written_plans[-1].partition("/ledger.parquet")[0]
    sums_exchange, lines_exchange = re.findall(
        r"Exchange hashpartitioning.*\n.*", plan_above_scan
    )
    assert "partial_sum" in sums_exchange and "_salt" in lines_exchange


def test_premium_bridge_shuffles_lines_once_before_exploding_into_two_years(
    spark, tiny, written_plans
):
    JOBS["premium_bridge"](spark, tiny)
    (ledger_plan,) = (plan for plan in written_plans if "/ledger.parquet" in plan)
    assert re.findall(r"(Generate|Exchange) ", ledger_plan) == [
        "Exchange",
        "Generate",
        "Exchange",
    ]


def test_sales_overview_has_no_aggregation_in_scan_stage(spark, tiny):
    plan = (
        JOBS["sales_overview"](spark, tiny)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    downstream_stages, _, scan_stage = plan.rpartition("Exchange ")
    assert "Aggregate" not in scan_stage
    assert downstream_stages.count("Exchange ") == 1


def test_sales_overview_shuffle_partitions_scale_with_input_splits(spark, medium):
    def count_shuffle_partitions(split_size: str) -> int:
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            plan = (
                JOBS["sales_overview"](spark, medium)
                ._jdf.queryExecution()
                .executedPlan()
            )
            return int(
                re.findall(r"hashpartitioning\(.*, (\d+)\)", plan.toString())[-1]
            )

    assert count_shuffle_partitions("128k") > 3 * count_shuffle_partitions("1m")
