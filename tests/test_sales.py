from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from coverlens import session
from coverlens.operators.kernel_machines import KernelParams
from coverlens.plans import sales
from coverlens.plans.reporting import read_report
from coverlens.sales import (
    adjustments,
    cancellations,
    monthly,
    overview,
    response,
    size_classes,
)
from coverlens.sales.lines import select_health_lines, select_premium_lines
from coverlens.sources.adjustments import parse_adjustments
from coverlens.sources.storage import read_table
from tests.support import (
    assert_same_table,
    connect_duckdb,
    make_df,
    make_raw_df,
    rows,
    run_reference_sql,
    write_source,
)

DEFAULT_LINE = {
    "line_kind": "P",
    "product_code": "Q",
    "product_group": "100",
    "zone_model": "M2",
    "zone_code": "1",
    "deductible": 0,
}


def make_health_lines_df(spark, records):
    return select_health_lines(
        make_raw_df(spark, "ledger", [DEFAULT_LINE | record for record in records])
    )


def make_adjustments_df(spark, *csv_lines):
    records = [
        ("prices.csv", line_no, text) for line_no, text in enumerate(csv_lines, start=2)
    ]
    return parse_adjustments(make_raw_df(spark, "adjustment_files", records)).valid


def test_filters_lines_by_model_zone_unified_zone_or_both(spark):
    zones = [("M1", "2"), ("M2", "3"), ("M2", "1")]
    ledger_df = make_raw_df(
        spark,
        "ledger",
        [DEFAULT_LINE | {"zone_model": m, "zone_code": c} for m, c in zones],
    )
    assert select_health_lines(ledger_df, zone="CAN").count() == 2
    assert select_health_lines(ledger_df, model_zone="M1/2").count() == 1
    assert select_health_lines(ledger_df, model_zone="M1/2", zone="DE").count() == 0


def test_quartiles_are_computed_before_trimming_latest_months(spark):
    amounts = {1: 10, 2: 20, 4: 60, 5: 70, 6: 80}
    ledger = [
        {"period_start": date(2020, month, 9), "net_amount": a}
        for month, a in amounts.items()
    ]
    sales_df = monthly.build_sales_table(make_health_lines_df(spark, ledger), trim=2)
    assert rows(sales_df, "premium", "size_class", "rolling_mean", "prior_mean") == [
        (10, "XS", 10, None),
        (20, "XS", 15, 10),
        (60, "S", 30, 15),
    ]


def test_line_is_priced_by_latest_matching_age_band(spark):
    adjustments_df = make_adjustments_df(
        spark,
        "Q;;;1;0;;;01.01.2019;1;2",
        "Q;;;1;0;;50;01.01.2020;10;30",
        "Q;;;1;0;51;;01.01.2020;100;300",
        "Q;;;1;0;51;60;01.01.2020;100;400",
    )
    people = [("2018-12-01", "1970-01-01"), ("2020-01-01", "1970-01-01")]
    people += [("2020-02-01", "1969-02-01"), ("2020-03-01", None)]
    lines_df = make_health_lines_df(
        spark, [{"period_start": start, "birth_date": dob} for start, dob in people]
    )
    impact = rows(adjustments.compute_monthly_impact(lines_df, adjustments_df))
    assert [(row[3], row[-1]) for row in impact] == [(0, 0), (1, 20), (1, 300), (1, 1)]


@pytest.fixture
def cancelled(spark):
    amounts = {1: 5, 2: 9, 3: 5}
    return make_health_lines_df(
        spark,
        [
            {"contract_id": id, "net_amount": a, "status_code": "S"}
            for id, a in amounts.items()
        ],
    )


@pytest.mark.parametrize("short_search", [0, 10])
def test_rank_lookup_supports_positive_and_negative_indices(
    cancelled, monkeypatch, short_search
):
    monkeypatch.setattr(cancellations, "SHORT_SEARCH", short_search)
    assert [
        cancellations.get_contract_at_rank(cancelled, rank) for rank in (0, 1, -1, -3)
    ] == [2, 1, 3, 2]
    for invalid_rank in (3, -4):
        with pytest.raises(IndexError, match="3 contracts"):
            cancellations.get_contract_at_rank(cancelled, invalid_rank)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_lines_get_consecutive_line_numbers(spark):
    entry_ids = [1, *[2] * 300, 3]
    lines_df = make_health_lines_df(
        spark, [{"contract_id": 7, "entry_id": id, "net_amount": 1} for id in entry_ids]
    )
    history_df = cancellations.get_premium_history(lines_df.repartition(6), 7)
    assert rows(history_df, "line_no", "entry_id", "status_premium") == [
        (line_no, entry_id, 302) for line_no, entry_id in enumerate(entry_ids, start=1)
    ]


def test_approx_contract_counts_are_accurate_and_ignore_duplicates_and_partitioning(
    spark,
):
    lines_df = select_premium_lines(
        spark.range(600_000).selectExpr(
            "'P' AS line_kind",
            "'G' AS main_product_code",
            "id div 2 AS contract_id",
            "add_months(DATE '2020-11-01', int(id % 3)) AS period_start",
        )
    )
    estimates = rows(
        overview.estimate_paying_contracts(lines_df), "grain", "period", "contracts"
    )
    expected = [300_000, 200_000, 200_000, 200_000, 300_000, 200_000]
    assert [row[2] for row in estimates] == pytest.approx(expected, rel=0.03)
    recomputed_df = overview.estimate_paying_contracts(
        lines_df.union(lines_df).repartition(3)
    )
    assert rows(recomputed_df, "grain", "period", "contracts") == estimates


def test_small_contract_counts_are_exact(spark, awkward):
    exact_counts = connect_duckdb(awkward).sql(
        "SELECT main_product_code, count(*), count(DISTINCT contract_id) FROM ledger "
        "WHERE line_kind = 'P' AND main_product_code || contract_id || period_start IS NOT NULL "
        "GROUP BY ALL ORDER BY ALL"
    )
    overall_df = sales.monthly_contracts_approx(spark, awkward).where("grain = 'all'")
    assert (
        rows(overall_df, "main_product_code", "lines", "contracts")
        == exact_counts.fetchall()
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, awkward):
    groups = connect_duckdb(awkward).sql(
        "SELECT line_kind, main_product_code, list(net_amount ORDER BY net_amount) FROM ledger "
        "WHERE line_kind IN ('P', 'S') AND net_amount IS NOT NULL GROUP BY ALL"
    )
    amounts = {(kind, code): values for kind, code, values in groups.fetchall()}
    estimates = rows(sales.amount_quartiles_approx(spark, awkward))
    assert len(estimates) == 4 * len(amounts)
    for kind, code, percent, count, amount in estimates:
        values, rank, tolerance = (
            amounts[kind, code],
            count * percent / 100,
            count / 1000 + 1,
        )
        assert count == len(values)
        assert (
            rank - tolerance - values.count(amount)
            <= values.index(amount)
            <= rank + tolerance
        )


def make_portfolio(product_code, extra_notice_rate):
    """Return contract and ledger records for a growing portfolio with seasonal cancellations.

    The monthly notice rate is 1% (4% in November), plus `extra_notice_rate` in December 2019.
    Contracts pay 100 a month, rising to 110 in 2020 for product 'raised'.
    """
    active, terminated, ledger = [], [], []
    for month_index, month in enumerate(
        pd.date_range("2017-01-01", "2020-12-01", freq="MS")
    ):
        new_contract = {
            "product_code": product_code,
            "start_date": month.date(),
            "sign_date": month,
        }
        active += [new_contract] * (2000 if month_index == 0 else 60)
        notice_rate = (0.04 if month.month == 11 else 0.01) + extra_notice_rate * (
            month_index == 35
        )
        notice_count = round(notice_rate * len(active))
        price = 110 if product_code == "raised" and month.year == 2020 else 100
        ledger.append({"product_code": product_code, "period_start": month.date()})
        ledger[-1]["net_amount"] = price * len(active)
        terminated += [
            contract | {"notice_date": month} for contract in active[:notice_count]
        ]
        del active[:notice_count]
    return active + terminated, ledger


@pytest.mark.parametrize("extra_notices", [0, 0.05, 0.2])
def test_net_effect_is_close_to_true_gain_despite_growth_and_seasonality(
    spark, extra_notices
):
    contracts, ledger = make_portfolio("raised", extra_notices)
    control_contracts, control_ledger = make_portfolio("unchanged", 0)
    effect, total = response.estimate_net_effect(
        make_health_lines_df(spark, ledger + control_ledger),
        make_raw_df(spark, "policies", contracts + control_contracts),
        make_adjustments_df(spark, "raised;;;1;0;;;01.01.2020;100;110"),
        as_of=date(2020, 12, 31),
    ).collect()
    assert (total.product_code, total.net_gain) == (
        None,
        pytest.approx(effect.net_gain),
    )
    income, control_income = (
        sum(m["net_amount"] for m in lines[-12:]) for lines in (ledger, control_ledger)
    )
    assert (effect.price_change, effect.billed) == (pytest.approx(0.1), income)
    assert effect.gross_gain == pytest.approx(income / 11)
    assert effect.income_change == pytest.approx(income / control_income - 1, abs=0.015)


def test_small_product_shrinks_to_pooled_estimate_and_product_without_contracts_gets_null(
    spark,
):
    contracts, ledger = make_portfolio("raised", 0.05)
    active_contract = {
        "product_code": "tiny",
        "start_date": "2018-01-01",
        "sign_date": "2018-01-01",
    }
    contracts += [active_contract, active_contract | {"notice_date": "2019-12-01"}]
    product_codes = ("ghost", "raised", "tiny")
    ledger += [
        {"product_code": code, "period_start": "2020-02-01", "net_amount": 110}
        for code in product_codes
    ]
    effects_df = response.estimate_net_effect(
        make_health_lines_df(spark, ledger),
        make_raw_df(spark, "policies", contracts),
        make_adjustments_df(
            spark, *(f"{code};;;1;0;;;01.01.2020;100;110" for code in product_codes)
        ),
        as_of=date(2020, 12, 31),
    )
    total, no_contracts, raised, tiny = effects_df.orderBy("product_code").collect()
    assert (
        no_contracts.gross_gain,
        no_contracts.net_gain,
        no_contracts.net_gain_error,
    ) == (10, None, None)
    assert raised.lost_share < tiny.lost_share < raised.lost_share + 0.01
    assert total.net_gain == pytest.approx(raised.net_gain + tiny.net_gain)


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_adjustment_response_satisfies_invariants(spark, request, tables):
    effects = sales.adjustment_response(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert not effects.duplicated(["product_code", "adjustment_date"]).any()
    non_null = effects.dropna(subset="net_gain").astype({"billed": float})
    assert len(non_null) > 100 and np.allclose(
        non_null.net_gain, non_null.gross_gain - non_null.lost_premium
    )
    assert (non_null.net_gain.abs() < non_null.billed).all() and (
        non_null.lost_premium < non_null.billed
    ).all()
    assert (non_null.net_gain_error > 0).all() and (
        non_null.income_change * non_null.net_gain >= 0
    ).all()
    assert non_null.excess_notices.sum() > 0 and non_null.gross_gain.sum() > 0


@pytest.fixture(scope="module")
def months(spark):
    """Return labelled series of varying scale and length whose size class is determined by `prior_mean`."""
    records = [
        {
            "product_code": f"Q{scale}",
            "zone_united": "DE",
            "premium_month": month.date(),
            "mean_age": 40.0 if i else None,
            "mean_policy_months": float(i % 7),
            "prior_mean": scale * 1000.0 * (i * 37 % 80),
            "size_class": ["XS", "S", "M", "L"][i * 37 % 80 // 20],
        }
        for scale, length in [(1, 80), (5, 80), (900, 80), (7, 24)]
        for i, month in enumerate(
            pd.date_range("2015-01-01", periods=length, freq="MS")
        )
    ]
    return size_classes.build_labelled_months(
        make_df(spark, monthly.SALES_TABLE_SCHEMA, records)
    )


def test_knn_classifies_user_supplied_rows(spark, months):
    schema = "product_code string, zone_united string, " + " double, ".join(
        size_classes.FEATURES
    )
    queries = [(code, "DE", 2024, 1, 40, 3, 70_000) for code in ("Q1", "Q5", "Q7")]
    predictions_df = size_classes.classify_with_knn(
        months, {"manhattan": [3]}, make_df(spark, f"{schema} double", queries)
    )
    assert rows(predictions_df, "product_code", "predicted") == [
        ("Q1", "L"),
        ("Q5", "XS"),
        ("Q7", None),
    ]


def test_knn_classifies_only_complete_rows_from_feature_csv(
    spark, tiny, tmp_path, folder
):
    series_key = ";".join(
        run_reference_sql("sales_class_knn", tiny)
        .to_pandas()
        .iloc[0][list(monthly.SERIES_KEY)]
    )
    header = ";".join([*monthly.SERIES_KEY, *size_classes.FEATURES])
    path = tmp_path / "months.csv"
    path.write_text(
        f"{header}\n{series_key};2024;1;40;12;300\n{series_key};2024;2;;12;300\n"
    )
    predictions_df = sales.sales_class_knn(
        spark, tiny, folder.path, neighbours={"manhattan": 1}, feature_csv=str(path)
    )
    assert set(rows(predictions_df, "metric", "k")) == {("manhattan", 1)}
    supplied_df = read_table(folder / "supplied_months")
    assert rows(supplied_df, "month_no", "predicted IS NULL AS open") == [
        (1, False),
        (2, True),
    ]


def test_svm_selects_params_with_best_validation_score(months):
    grid = [KernelParams("rbf", 0.1, 0.001), KernelParams("linear", 10.0, 0.001)]
    predictions = size_classes.classify_with_svm(months, grid).toPandas()
    assert len(predictions) == 3 * 16 and set(predictions.kernel) == {"linear"}
    assert (predictions.actual == predictions.predicted).mean() > 0.85


def test_svm_beats_majority_class_baseline_on_ledger(spark, small, folder):
    predictions_df = sales.sales_class_svm(spark, small, folder.path)
    reference_df = spark.createDataFrame(
        run_reference_sql("sales_class_knn", small)
    ).where("k = 3")
    assert rows(predictions_df, *monthly.SERIES_MONTH_KEY, "actual") == rows(
        reference_df, *monthly.SERIES_MONTH_KEY, "actual"
    )
    baseline_accuracy = (
        predictions_df.toPandas().actual.value_counts(normalize=True).max()
    )
    assert (
        read_report(folder, "sales_class_svm", "accuracy").first().accuracy
        > baseline_accuracy
    )


def test_svm_returns_no_predictions_for_empty_input(spark, tmp_path):
    assert sales.sales_class_svm(spark, write_source(tmp_path)).collect() == []


def test_premium_bridge_scales_task_count_with_input_size(spark, tmp_path, monkeypatch):
    ledger = [
        DEFAULT_LINE
        | {"main_product_code": "G", "contract_id": i % 700, "net_amount": i % 13}
        | {"period_start": date(2019 + i % 3, 1 + i % 2, 1)}
        for i in range(1500)
    ]
    source = write_source(tmp_path, ledger=ledger)
    sc = spark.sparkContext
    ledger_path = tmp_path / "ledger.parquet"
    pq.write_table(pq.read_table(ledger_path), ledger_path, row_group_size=50)
    monkeypatch.setattr(
        session, "SMALL_TASK_BYTES", ledger_path.stat().st_size // 20, raising=False
    )
    tracker = sc.statusTracker()
    original_partitions = session.get_shuffle_partitions(spark)
    previous_job_ids = set(tracker.getJobIdsForGroup())
    bridge_df = sales.premium_bridge(spark, source)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 20
    assert session.get_shuffle_partitions(spark) == original_partitions
    assert_same_table(bridge_df.toArrow(), run_reference_sql("premium_bridge", source))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_premium_bridge_handles_null_keys_duplicate_lines_and_year_gaps(
    spark, tmp_path
):
    records = [
        (1, None, "2020-03-05", 10),
        (1, None, "2021-03-01", 6),
        (1, None, "2021-03-01", 6),
        (1, 2, "2020-03-01", None),
        (2, 1, "2020-03-01", 7),
        (2, 1, "2022-03-31", 7),
        (None, None, "2021-03-01", 3),
        (None, 1, "2021-03-01", 4),
        (3, 1, None, 99),
    ]
    input_cols = "contract_id", "contract_line", "period_start", "net_amount"
    ledger = [
        DEFAULT_LINE | dict(zip(input_cols, record), main_product_code="G")
        for record in records
    ]
    no_main_product_line = DEFAULT_LINE | {
        "contract_id": 1,
        "period_start": "2021-03-01",
        "net_amount": 99,
    }
    policies = [{"contract_id": 1, "notice_date": "2021-04-01"}, {"contract_id": 2}]
    source = write_source(
        tmp_path, ledger=[*ledger, no_main_product_line], policies=policies
    )
    output_cols = "year(premium_month)", "cause", "members", "premium_before", "premium"
    assert rows(sales.premium_bridge(spark, source), *output_cols) == [
        (2020, "new", 3, 0, 17),
        (2021, "ended", 2, 7, 0),
        (2021, "raised", 1, 10, 12),
        (2021, "unassigned", 0, 0, 7),
        (2022, "new", 1, 0, 7),
        (2022, "terminated", 1, 12, 0),
        (2022, "unassigned", 0, 7, 0),
    ]


def test_premium_bridge_is_empty_for_empty_input(spark, tmp_path):
    assert sales.premium_bridge(spark, write_source(tmp_path)).collect() == []
