"""Tests that check jobs against hand-computed results on small inputs."""

from datetime import date
from functools import partial
from math import sqrt

import pytest

from coverlens.plans.catalogue import JOBS
from tests.support import parse_date, rows, write_source

DEFAULT_PREMIUM_LINE = {
    "line_kind": "P",
    "product_code": "Q100.1",
    "product_group": "100",
    "main_product_code": "G007",
    "main_product_name": "Cover",
    "zone_model": "M2",
    "zone_code": "1",
}
COUNTRIES = [(1, '[{"alpha2Code": "FR", "name": "France", "region": "Europe"}]')]


def premium(contract_id, period_start, net_amount, **overrides):
    fields = {
        "contract_id": contract_id,
        "period_start": period_start,
        "net_amount": net_amount,
    }
    return DEFAULT_PREMIUM_LINE | fields | overrides


def make_tariff_version(
    tariff_code, valid_from, zone_model="M1", product_code="Q100.1"
):
    fields = {
        "valid_from": valid_from,
        "zone_model": zone_model,
        "product_code": product_code,
    }
    return {"tariff_code": tariff_code, **fields}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_source(tmp_path / job_name, **tables)
    )


def test_ledger_normalize_splits_amounts_by_kind_and_computes_ages_in_full_years(run):
    dates = {
        "birth_date": "2000-02-29",
        "start_date": "2019-03-01",
        "treat_start": "2021-02-27",
    }
    dates |= {"claim_date": "2021-03-10", "close_date": "2021-03-08"}
    ledger = [premium(1, "2021-02-28", 5, line_kind=kind, **dates) for kind in "KPS"]
    output_cols = (
        "kind_text",
        "premium_amount",
        "payout_amount",
        "payout_days",
        "line_age",
    )
    assert rows(
        run("ledger_normalize", ledger=ledger),
        "line_kind",
        *output_cols,
        "line_policy_age",
    ) == [
        ("K", "Premium", None, None, None, None, None),
        ("P", "Premium", 5, None, None, 21, 1),
        ("S", "Claim", None, 5, -2, 20, 1),
    ]


def test_products_are_numbered_by_name_and_mapped_to_ledger_names(run):
    code_name_pairs = [
        ("G007", "b"),
        ("G007", "B"),
        ("G007", "b"),
        ("G007", ""),
        ("G1", "B"),
        (None, None),
    ]
    ledger = [
        {"main_product_code": code, "main_product_name": name}
        for code, name in code_name_pairs
    ]
    assert rows(run("product_pseudonyms", ledger=ledger)) == [
        (None, None, "Product1", "Product "),
        ("G007", "", "Product2", "Product 07"),
        ("G007", "B", "Product3", "Product 07"),
        ("G007", "b", "Product5", "Product 07"),
        ("G1", "B", "Product4", "Product "),
    ]
    products = [
        {"product_code": "Q1", "main_product_code": "G007"},
        {"product_code": "Q2"},
    ]
    assert rows(
        run("product_name_map", ledger=ledger, products=products).drop("short_name")
    ) == [
        ("Q1", "G007", "Product 07", "B"),
        ("Q1", "G007", "Product 07", "b"),
        ("Q2", None, "Product ", None),
    ]


def test_unmatched_tariff_codes_are_kept_in_matrix_and_dropped_from_definitions(run):
    versions = [
        make_tariff_version("T1", "2020-01-01"),
        make_tariff_version("T2", None, product_code="?"),
    ]
    run = partial(run, tariff_versions=versions)
    lines = [
        {"tariff_code": code, "line_no": 1, "zone1_price": 9}
        for code in ("T1", "T2", "T3")
    ]
    products = [{"product_code": "Q100.1", "product_family": "Q100"}]
    matrix_df = run("tariff_matrix", tariff_lines=lines, products=products)
    assert rows(
        matrix_df, "tariff_code", "zone1_price", "product_code", "product_family"
    ) == [
        ("T1", 9, "Q100.1", "Q100"),
        ("T2", 9, "?", None),
        ("T3", 9, None, None),
    ]
    tariff_products = [
        ("T1", "Q200.5"),
        ("T1", "Q200.5"),
        ("T2", "Q"),
        ("T3", "Q300.1"),
    ]
    definitions = [
        {"tariff_code": code, "product_code": product}
        for code, product in tariff_products
    ]
    definitions_df = run("tariff_definitions", premium_definitions=definitions)
    assert rows(definitions_df, "tariff_code", "product_family", "adjustment_date") == [
        *[("T1", "Q200", parse_date("2020-01-01"))] * 2,
        ("T2", "Q", None),
    ]


def test_adjustment_year_windows_are_start_inclusive_and_end_exclusive(run):
    lines = [(1, "2018-12-31", 1), (1, "2019-01-01", 40), (2, "2019-12-31", 60)]
    lines += [(1, "2020-01-01", 70), (1, "2020-12-31", 55), (3, "2021-01-01", 1)]
    notice_dates = ["2019-12-31 23:00", "2020-01-01", "2020-06-01", "2021-01-01"]
    comparison_df = run(
        "adjustment_before_after",
        ledger=[premium(*line) for line in lines],
        policies=[
            {"product_code": "Q100.1", "notice_date": notice_date}
            for notice_date in notice_dates
        ],
        tariff_versions=[
            make_tariff_version("T1", "2015-01-01"),
            make_tariff_version("T2", "2020-01-01"),
        ],
    )
    assert rows(comparison_df) == [
        ("Q100.1", parse_date("2020-01-01"), 100, 125, 2, 1, 1, 2, 0.25)
    ]


def test_retention_counts_contracts_covered_on_day_before_zone_change(run):
    period_ends = {
        1: "2018-06-30",
        2: "2018-12-31",
        3: "2018-06-30",
        4: "2018-06-30",
        5: "2018-06-29",
    }
    old_zone_lines = [
        premium(id, "2018-01-01", 1, zone_model="M1", period_end=period_ends[id])
        for id in period_ends
    ]
    new_zone_lines = [premium(id, "2018-07-01", 1, zone_code="3") for id in (1, 5)]
    retention_df = run(
        "zone_change_retention",
        ledger=[*old_zone_lines, *old_zone_lines, *new_zone_lines],
        tariff_versions=[
            make_tariff_version("T2", "2018-07-01", "M2"),
            make_tariff_version("T3", "2020-01-01", "M2"),
        ],
    )
    assert rows(retention_df) == [("Q100.1", "1", parse_date("2018-07-01"), 4, 1, 0.75)]


def test_computes_churn_rates_by_period_and_termination_reason_shares(run):
    contracts = [
        ("01-31", True, "10014"),
        ("01-01", True, "42"),
        ("02-01", False, "010014"),
    ]
    contracts += [("02-09", True, "moved")]
    defaults = {"insured_id": "K", "holder_id": "K", "sign_date": "2016-12-01"}
    run = partial(
        run,
        policies=[
            defaults
            | {
                "contract_id": i,
                "start_date": f"2020-{start}",
                "termination_reason": reason,
            }
            | {"notice_date": "2021-01-01" if has_notice else None}
            for i, (start, has_notice, reason) in enumerate(contracts)
        ],
        persons=[{"person_id": "K", "group_code": 1}],
        person_groups=[(1, "Students")],
        holder_addresses=[("K", "Peru")],
    )
    assert rows(run("churn_rate_timeline")) == [
        ("start_date", "month", parse_date("2020-01-01"), 2, 1.0, 0.5),
        ("start_date", "month", parse_date("2020-02-01"), 2, 0.5, 0.0),
        ("start_date", "year", parse_date("2020-01-01"), 4, 0.75, 0.25),
    ]
    assert rows(run("termination_reasons")) == [
        ("010014", 1, 0, 0.0, 10014, 2),
        ("10014", 1, 1, 1 / 3, 10014, 2),
        ("42", 1, 1, 1 / 3, 42, 1),
        ("moved", 1, 1, 1 / 3, None, None),
    ]


def test_aggregates_premium_by_month_zone_policy_age_and_region(run):
    ledger = [
        premium(
            1,
            "2020-01-05",
            10,
            zone_desc="Home",
            nationality="DE",
            start_date="2018-01-05",
        ),
        premium(
            1, "2020-01-20", 30, zone_model="M1", nationality="FR", country_code="DE"
        ),
        premium(
            None, "2020-01-31", None, zone_code="9", zone_desc="Home", nationality="DE"
        ),
        premium(2, "2020-01-01", 4, product_group="105", nationality="DE"),
    ]
    january = parse_date("2020-01-01")
    assert rows(run("sales_overview", ledger=ledger).drop("main_product_code")) == [
        ("month", january, None, None, 40, 20.0, 2, 1),
        ("month_zone", january, "Home", None, 10, 10.0, 1, 1),
        ("policy_age", None, None, 2, 10, 10.0, 1, 1),
    ]
    levels_df = run("zone_premium_levels", ledger=ledger)
    assert rows(levels_df, "zone_level", "zone_name", "premium") == [
        ("all", "all", 40),
        ("model", "M1/1", 30),
        ("model", "M2/1", 10),
        ("model", "M2/9", 0),
        ("united", "DE", 10),
        ("united", "noCAN", 30),
    ]
    assert rows(run("premium_by_region", ledger=ledger, country_lists=COUNTRIES)) == [
        ("G007", "DE", "XX", 14, 7.0, 2, 2),
        ("G007", "Europe", "DE", 30, 30.0, 1, 1),
    ]


def test_enriches_sales_lines_with_policy_age_zone_region_and_adjustment_date(run):
    line = premium(
        77, "2020-03-20", 9, start_date="2019-11-30", zone_code="3", nationality="FR"
    )
    prepared_df = run(
        "sales_lines_prepare",
        ledger=[line, line, premium(5, None, 1)],
        country_lists=COUNTRIES,
        tariff_versions=[
            make_tariff_version("T1", "2020-03-01"),
            make_tariff_version("T2", "2020-03-02"),
        ],
    )
    output_cols = (
        "zone_united",
        "nation_region",
        "policy_age_months",
        "last_adjustment_date",
    )
    expected = ("p2", "CAN", "Europe", 4, parse_date("2020-03-01"))
    assert rows(prepared_df, "contract_ref", *output_cols) == [expected] * 2


def test_trend_regression_fits_on_three_months_and_evaluates_on_next_two(run):
    months = ["2021-10-01", "2021-11-01", "2021-12-01", "2022-01-01", "2022-02-01"]
    ledger = [
        premium(1, *month_amount)
        for month_amount in zip(months, [0, 3, 0, 2, 4], strict=True)
    ]
    (trend,) = rows(run("trend_regression", ledger=ledger))
    assert trend[2:] == pytest.approx((3, 2, 0, 1, 0, sqrt(2), -4, sqrt(5)), abs=1e-9)


def test_knn_sweep_has_perfect_accuracy_when_classes_are_separable_by_age(run):
    """Hold out 12 of 60 usable months; each class (young pay 1, old pay 2) keeps over 10 training rows."""
    ledger = [
        premium(1, date(2015 + i // 12, i % 12 + 1, 1), 1 + i % 2, birth_date=dob)
        for i, dob in enumerate(["2000-01-01", "1900-01-01"] * 34)
    ]
    ledger = [line | {"start_date": line["period_start"]} for line in ledger]
    assert rows(run("knn_sweep", ledger=ledger)) == [
        (metric, k, 12, 12, 1.0, k == 1)
        for metric in ("chebyshev", "manhattan", "minkowski")
        for k in range(1, 20)
    ]
