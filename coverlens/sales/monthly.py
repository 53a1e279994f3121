"""Monthly premium series, one per product and unified zone.

Lines are aggregated before any series-level computation. A series has at most one row
per calendar month, regardless of the number of input lines.
"""

from pyspark.sql import DataFrame

from coverlens.functions.dates import calendar_months, month_start, utc_day
from coverlens.functions.numbers import money_total, ratio
from coverlens.functions.sql import all_not_null, exprs, over
from coverlens.marts.ledger import AGE_AT_PREMIUM
from coverlens.operators.quantiles import size_class

SERIES_KEY = ("product_code", "zone_united")
SERIES_MONTH_KEY = (*SERIES_KEY, "premium_month")

SALES_TABLE_SCHEMA = """
    product_code string, zone_united string, premium_month date, contracts bigint,
    premium decimal(28,2), mean_age double, mean_policy_months double, size_class string,
    rolling_mean double, prior_mean double
"""

_PREMIUM_AGGREGATES = ("count(*) AS lines", f"{money_total('net_amount')} AS premium")


def _drop_null_series_keys(lines: DataFrame) -> DataFrame:
    return lines.filter(all_not_null([*SERIES_KEY, "period_start"]))


def build_premium_series(lines: DataFrame) -> DataFrame:
    """Aggregate line count and premium per series and month. Missing months are not filled in."""
    return (
        _drop_null_series_keys(lines)
        .groupBy(*SERIES_MONTH_KEY)
        .agg(*exprs(*_PREMIUM_AGGREGATES))
    )


def build_premium_series_with_late_postings(lines: DataFrame) -> DataFrame:
    """Extend :func:`build_premium_series` with totals for lines posted after their month ended."""
    is_late = f"{month_start(utc_day('posted_at'))} > premium_month"
    late_aggregates = (
        f"count_if({is_late}) AS late_lines",
        f"{money_total(f'if({is_late}, net_amount, NULL)')} AS late_premium",
    )
    return (
        _drop_null_series_keys(lines)
        .groupBy(*SERIES_MONTH_KEY)
        .agg(*exprs(*_PREMIUM_AGGREGATES, *late_aggregates))
    )


def build_sales_table(
    lines: DataFrame, *, trim: int = 7, window: int = 12
) -> DataFrame:
    """Compute contracts, premium, mean ages, quartile class and rolling means per series and month.

    The latest ``trim`` months are still being billed, so they are dropped after computing the
    quartiles. ``rolling_mean`` includes the current month, so models should use ``prior_mean``
    to avoid target leakage.
    """
    monthly_totals = (
        _drop_null_series_keys(lines)
        .selectExpr(
            *SERIES_MONTH_KEY,
            "contract_id",
            "net_amount",
            f"{AGE_AT_PREMIUM} AS age",
            f"{calendar_months('start_date', 'period_start')} AS policy_months",
        )
        .groupBy(*SERIES_MONTH_KEY)
        .agg(
            *exprs(
                "count(DISTINCT contract_id) AS contracts",
                f"{money_total('net_amount')} AS premium",
                "avg(age) AS mean_age",
                "avg(policy_months) AS mean_policy_months",
            )
        )
    )

    def build_rolling_mean_expr(start_offset: int, end_offset: int) -> str:
        window_spec = over(
            SERIES_KEY,
            "premium_month",
            f"ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING",
        )
        return ratio(f"sum(premium) {window_spec}", f"count(*) {window_spec}")

    rank_expr = f"(rank() {over(SERIES_KEY, 'premium')} - 1)"
    count_expr = f"count(*) {over(SERIES_KEY)}"
    return (
        monthly_totals.selectExpr(
            "*",
            f"{size_class(rank_expr, count_expr)} AS size_class",
            f"{build_rolling_mean_expr(window - 1, 0)} AS rolling_mean",
            f"{build_rolling_mean_expr(window, 1)} AS prior_mean",
            f"lead(premium_month, {trim}) {over(SERIES_KEY, 'premium_month')} AS _later_month",
        )
        .filter("_later_month IS NOT NULL")
        .drop("_later_month")
    )
