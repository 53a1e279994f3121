from datetime import date
from statistics import NormalDist

import pytest

from coverlens.functions import dates, insurance, numbers, text
from coverlens.functions.sql import is_in, literal, quoted
from tests.support import parse_date, make_df, rows


@pytest.fixture
def evaluate(spark):
    return lambda expression: spark.sql(f"SELECT {expression}").first()[0]


def to_date_literals(*days):
    return [f"date({literal(day)})" for day in days]


@pytest.mark.parametrize(
    ("born", "measured", "years"),
    [
        ("2000-02-29", "2001-02-27", 0),
        ("2000-02-29", "2001-02-28", 1),
        ("2000-02-29", "2004-02-28", 3),
        ("1990-01-01", "2020-09-01", 30),
        ("2020-06-01", "2020-05-31", -1),
        (None, "2020-01-01", None),
    ],
)
def test_completed_years(evaluate, born, measured, years):
    assert evaluate(dates.completed_years(*to_date_literals(born, measured))) == years


def test_rounded_and_calendar_date_diffs_count_partial_periods(evaluate):
    assert (
        evaluate(dates.nearest_years(*to_date_literals("1990-01-01", "2020-09-01")))
        == 31
    )
    assert (
        evaluate(dates.nearest_months(*to_date_literals("2020-01-01", "2020-01-17")))
        == 1
    )
    assert (
        evaluate(dates.calendar_months(*to_date_literals("2020-01-31", "2020-02-01")))
        == 1
    )


@pytest.mark.parametrize(
    ("applied", "days"), [("2020-01-01", 9), ("2020-02-01", 0), (None, 0)]
)
def test_days_in_advance_is_never_negative_or_null(evaluate, applied, days):
    assert (
        evaluate(dates.days_in_advance(*to_date_literals(applied, "2020-01-10")))
        == days
    )


def test_cap_date_preserves_null(evaluate):
    cap = date(2030, 12, 31)
    assert [
        evaluate(dates.cap_date(expr, cap))
        for expr in to_date_literals("2099-01-01", None)
    ] == [cap, None]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    valid = {
        "2020-02-29": "2020-02-29",
        "29.02.2020": "2020-02-29",
        "2020-02": "2020-02-01",
    }
    invalid = [
        "2021-02-29",
        "2020-2-3",
        " 2020-02",
        "2020-02\n",
        "0000-01-01",
        "٢٠٢٠-٠٢",
        "",
        None,
    ]
    df = make_df(spark, "t string", [(value,) for value in [*valid, *invalid]])
    parse_expr = dates.parse_date("t", dates.ISO_DAY, dates.DAY_FIRST, dates.ISO_MONTH)
    assert dict(rows(df, "t", f"{parse_expr} AS d")) == {
        **dict.fromkeys(invalid),
        **{raw: parse_date(iso_date) for raw, iso_date in valid.items()},
    }


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("instant", ["2023-01-01 00:30:00", "1969-12-31 23:59:59.5"])
def test_utc_day_ignores_session_time_zone(evaluate, instant):
    assert evaluate(dates.utc_day(f"TIMESTAMP '{instant}Z'")) == parse_date(
        instant[:10]
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b",
        "${env:HOME}",
        "a\nb",
        "😀",
        "",
        7,
        0.1,
        1e-300,
        True,
        date(1, 2, 3),
    ],
)
def test_literals_round_trip(evaluate, value):
    assert evaluate(literal(value)) == value


def test_quoted_escapes_special_characters_in_identifiers(spark):
    name = "a `b`.c"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_is_in_returns_false_for_empty_list(evaluate):
    assert evaluate(is_in("'a'", [])) is False


def test_product_code_and_yes_no_helpers(evaluate):
    assert evaluate(text.code_pseudonym("'G007'")) == "Product 07"
    assert evaluate(text.code_pseudonym("'G0'")) == "Product "
    assert evaluate(text.product_family("'Q300.001.010'")) == "Q300"
    assert [evaluate(text.parse_yes_no(literal(flag))) for flag in "YNy"] == [
        True,
        False,
        None,
    ]


def test_unified_zone_applies_mapping(spark):
    df = make_df(
        spark, "zone_model string, zone_code string", [("M1", "2"), ("M2", None)]
    )
    assert rows(df, f"{insurance.unified_zone()} AS z") == [(None,), ("CAN",)]
    assert rows(df, f"{insurance.unified_zone({'M1/2': 'far'})} AS z") == [
        (None,),
        ("far",),
    ]
    assert rows(df, f"{insurance.unified_zone({})} AS z") == [(None,), (None,)]


@pytest.mark.parametrize(
    ("total", "count", "mean"), [(3, 2, 1), (-3, 2, -1), (0, 0, None)]
)
def test_truncated_mean_rounds_toward_zero(evaluate, total, count, mean):
    assert evaluate(numbers.truncated_mean(str(total), str(count))) == mean


@pytest.mark.parametrize("z", [-6.0, -1.96, 0.0, 0.3, 4.0])
def test_normal_cdf_matches_standard_library(evaluate, z):
    assert evaluate(numbers.normal_cdf(literal(z))) == pytest.approx(
        NormalDist().cdf(z), abs=1e-7
    )
