"""Impact of price adjustments and zone model changes on premium and contracts."""

from pyspark.sql import DataFrame

from coverlens.functions.dates import month_start
from coverlens.functions.numbers import money_total, ratio
from coverlens.functions.sql import all_not_null, exprs, literal, over
from coverlens.marts.ledger import AGE_AT_PREMIUM
from coverlens.operators.joins import lookup_join
from coverlens.operators.reshape import union_by_name

ADJUSTMENT_KEY = ("product_code", "adjustment_date")
_PRICE_KEY = ("product_code", "zone_code", "deductible")
_COMPARISON_PERIODS = ("before", "after")


def aggregate_by_price_cell(lines: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Aggregate lines by their pricing attributes and join each group to its adjustment.

    ``fit`` holds the date and the old and new prices of the latest adjustment with a matching age
    band, or null if none matches. Ties go to the highest file name and line number. Aggregating
    first makes the range join scale with the price grid rather than the ledger.
    """
    cell_key = [*_PRICE_KEY, "period_start", "age"]
    cell_totals = (
        lines.filter(all_not_null(["product_code", "period_start"]))
        .selectExpr("*", f"{AGE_AT_PREMIUM} AS age")
        .groupBy(*cell_key)
        .agg(*exprs("count(*) AS lines", "sum(net_amount) AS billed"))
    )
    prices = adjustments.selectExpr(
        *_PRICE_KEY,
        "min_age",
        "max_age",
        "struct(adjustment_date, file_name, line_no, premium_old, premium_new) AS fit",
    )
    join_condition = (
        "fit.adjustment_date <= period_start AND (min_age IS NULL OR min_age <= age) "
        "AND (max_age IS NULL OR age <= max_age)"
    )
    return (
        lookup_join(cell_totals, prices, _PRICE_KEY, where=join_condition)
        .groupBy(*cell_key, "lines", "billed")
        .agg(*exprs("max(fit) AS fit"))
    )


def compute_monthly_impact(lines: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Compute each product's monthly premium at the old and new prices."""
    return (
        aggregate_by_price_cell(lines, adjustments)
        .groupBy(
            *exprs("product_code", f"{month_start('period_start')} AS premium_month")
        )
        .agg(
            *exprs(
                "sum(lines) AS lines",
                "sum(if(fit IS NULL, 0, lines)) AS matched_lines",
                f"{money_total('if(fit IS NULL, NULL, billed)')} AS billed",
                f"{money_total('fit.premium_old * lines')} AS premium_old",
                f"{money_total('fit.premium_new * lines')} AS premium_new",
                f"{money_total('(fit.premium_new - fit.premium_old) * lines')} AS premium_change",
            )
        )
    )


def compare_before_and_after(
    lines: DataFrame, policies: DataFrame, tariff_versions: DataFrame, months: int = 12
) -> DataFrame:
    """Compare premium, paying contracts and notices before and after each adjustment.

    Each period is ``months`` long. A product's first tariff version is not an adjustment.
    """
    adjustments = (
        tariff_versions.selectExpr("product_code", "valid_from AS adjustment_date")
        .dropna()
        .selectExpr(
            "*",
            f"lag(adjustment_date) {over(['product_code'], 'adjustment_date')} AS last",
        )
        .filter("last < adjustment_date")
        .drop("last")
    )

    def join_adjustment_windows(df: DataFrame, date_expr: str) -> DataFrame:
        in_window = (
            f"{date_expr} >= add_months(adjustment_date, {-months}) "
            f"AND {date_expr} < add_months(adjustment_date, {months})"
        )
        matched = lookup_join(
            df, adjustments, ["product_code"], "inner", where=in_window
        )
        return matched.selectExpr(
            "*", f"if({date_expr} < adjustment_date, 'before', 'after') AS span"
        )

    premium_totals = (
        join_adjustment_windows(lines, "period_start")
        .groupBy(*ADJUSTMENT_KEY, "span")
        .agg(
            *exprs(
                "sum(net_amount) AS premium", "count(DISTINCT contract_id) AS contracts"
            )
        )
    )
    notice_counts = (
        join_adjustment_windows(policies, "date(notice_date)")
        .groupBy(*ADJUSTMENT_KEY, "span")
        .agg(*exprs("count(*) AS notices"))
    )
    total_exprs = [
        *(
            f"""{money_total(f"if(span = '{period}', premium, NULL)")} AS premium_{period}"""
            for period in _COMPARISON_PERIODS
        ),
        *(
            f"coalesce(sum({column}) FILTER (WHERE span = '{period}'), 0) AS {column}_{period}"
            for column in ("contracts", "notices")
            for period in _COMPARISON_PERIODS
        ),
    ]
    growth_expr = ratio("premium_after - premium_before", "premium_before")
    return (
        union_by_name([premium_totals, notice_counts, adjustments])
        .groupBy(*ADJUSTMENT_KEY)
        .agg(*exprs(*total_exprs))
        .selectExpr("*", f"{growth_expr} AS premium_growth")
    )


def compute_zone_retention(
    lines: DataFrame,
    tariff_versions: DataFrame,
    old_model: str = "M1",
    new_model: str = "M2",
) -> DataFrame:
    """Compute retention by product and old zone for contracts covered the day before the switch."""
    switch_dates = (
        tariff_versions.filter(f"zone_model = {literal(new_model)}")
        .groupBy("product_code")
        .agg(*exprs("min(valid_from) AS switch_date"))
    )
    covers_day_before_switch = (
        f"zone_model = {literal(old_model)} "
        "AND date_sub(switch_date, 1) BETWEEN period_start AND period_end"
    )
    is_post_switch = "period_start >= switch_date"
    contract_key = ["product_code", "switch_date", "contract_id"]
    retention_flags = (
        lookup_join(
            lines.filter("contract_id IS NOT NULL"),
            switch_dates,
            ["product_code"],
            "inner",
            where=f"({covers_day_before_switch}) OR {is_post_switch}",
        )
        .selectExpr(
            *contract_key,
            f"{is_post_switch} AS stayed",
            f"if({is_post_switch}, NULL, zone_code) AS old_zone",
        )
        .distinct()
    )
    return (
        retention_flags.selectExpr("*", f"max(stayed) {over(contract_key)} AS is_kept")
        .filter("NOT stayed")
        .groupBy("product_code", "old_zone", "switch_date")
        .agg(*exprs("count(*) AS exposed", "count_if(is_kept) AS kept"))
        .selectExpr("*", "1 - kept / exposed AS loss_rate")
    )
