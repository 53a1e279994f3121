"""Estimate the net premium effect of a price adjustment after the churn it causes.

A year-over-year comparison confounds the adjustment with growth and seasonality. Instead, the
year after the adjustment is compared with a counterfactual of the same year at the old prices:

* ``gross_gain`` is the billed premium attributable to the new prices. New customers and
  seasonality affect both sides of the comparison and cancel out.
* ``excess_notices`` is observed minus expected termination notices around the adjustment. The
  expected count is the product's baseline notice rate outside adjustment windows, times the
  seasonal factor across all products, times the active contracts (indirect standardisation).
* ``lost_share`` is the excess notices per retained contract. Small samples are noisy, so each
  adjustment's estimate is blended with the pooled estimate, weighted by its contract count
  (credibility weighting; Buhlmann, 1967).
* ``lost_premium`` is what the excess churned customers would have paid at the old prices, and
  ``net_gain`` is the gross gain minus that loss. ``net_gain_error`` is its standard error,
  assuming Poisson-distributed notice counts.
"""

from datetime import date

from pyspark.sql import DataFrame

from coverlens.functions.dates import calendar_months, month_start
from coverlens.functions.numbers import money_total, ratio, ratio_or_zero
from coverlens.functions.sql import exprs, literal, over
from coverlens.marts.policies import IS_SIGNED_NOT_CANCELLED
from coverlens.operators.joins import lookup_join
from coverlens.operators.reshape import union_by_name
from coverlens.sales.adjustments import ADJUSTMENT_KEY, aggregate_by_price_cell
from coverlens.settings import AS_OF
from coverlens.workspace import materialize

# Pseudo-count that shrinks the notice rate of low-volume products towards the overall rate.
_BASELINE_NOTICES = 10


def estimate_net_effect(
    lines: DataFrame,
    policies: DataFrame,
    adjustments: DataFrame,
    *,
    as_of: date = AS_OF,
    warning_months: int = 3,
    effect_months: int = 12,
    pool_weight: int = 200,
) -> DataFrame:
    """Return the net effect per product and adjustment with billed premium, plus a total row.

    The response window runs from the announcement, ``warning_months`` before the adjustment, to
    the end of the adjustment month. The effect is measured for ``effect_months``, or until
    ``as_of`` or the next adjustment. An adjustment with ``pool_weight`` contracts gets the same
    weight as the pooled estimate.

    Estimates are null if no contracts were active or there would be no income at the old prices.
    The total row excludes those rows and has a null product and date.
    """
    events = adjustments.select(*ADJUSTMENT_KEY).distinct()
    month_offset = calendar_months("adjustment_date", "month")
    in_response = f"{month_offset} BETWEEN {-warning_months} AND 0"
    in_effect = f"{month_offset} BETWEEN 0 AND {effect_months - 1}"

    months = _with_expected_notices(
        _count_monthly_notices(policies, as_of), events, in_response
    )
    responses = (
        lookup_join(
            months,
            events,
            ["product_code"],
            "inner",
            where=f"{in_response} OR {in_effect}",
        )
        .groupBy(*ADJUSTMENT_KEY)
        .agg(
            *exprs(
                f"avg(running) FILTER (WHERE {in_effect}) AS contracts",
                f"sum(if({in_response}, notices, 0)) AS notices",
                f"sum(if({in_response}, expected, 0)) AS expected_notices",
            )
        )
    )
    price_share = ratio_or_zero("fit.premium_new - fit.premium_old", "fit.premium_new")
    list_price_ratio = ratio(
        "sum(fit.premium_new * lines)", "sum(fit.premium_old * lines)"
    )
    gains = (
        aggregate_by_price_cell(
            lines.filter(f"period_start <= {literal(as_of)}"), adjustments
        )
        .filter(f"period_start < add_months(fit.adjustment_date, {effect_months})")
        .groupBy("product_code", "fit.adjustment_date")
        .agg(
            *exprs(
                f"{list_price_ratio} - 1 AS price_change",
                f"{money_total('billed')} AS billed",
                f"coalesce(sum(billed * {price_share}), 0D) AS gross_gain",
            )
        )
    )
    observed = gains.join(responses, list(ADJUSTMENT_KEY), "left")
    return _estimate_lost_premium(
        materialize(
            observed.selectExpr("*", "notices - expected_notices AS excess_notices")
        ),
        pool_weight,
    )


def _estimate_lost_premium(observed: DataFrame, pool_weight: int) -> DataFrame:
    """Estimate lost premium from excess notices and append a total row."""
    is_estimable = "contracts > 0 AND billed > 0 AND billed > gross_gain"
    old_income = "(billed - gross_gain)"
    variance = "greatest(notices, expected_notices)"
    pooled_stats = observed.filter(is_estimable).selectExpr(
        "sum(excess_notices) / sum(contracts)",
        f"greatest(sum({variance}), 1) / sum(contracts)",
        "sum(contracts)",
    )
    pooled_share, unit_variance, contracts = map(literal, pooled_stats.first())
    blended = f"(excess_notices + {pool_weight} * {pooled_share}) / (contracts + {pool_weight})"
    pool_variance = (
        f"{pool_weight} * {unit_variance} * (1 + {pool_weight} / {contracts})"
    )
    std_error = f"sqrt({variance} + {pool_variance}) / (contracts + {pool_weight})"
    estimates = observed.selectExpr(
        "*",
        f"if({is_estimable} AND {blended} > -1, {blended}, NULL) AS lost_share",
        f"lost_share * {old_income} AS lost_premium",
        f"nvl2(lost_share, {std_error} * {old_income}, NULL) AS net_gain_error",
    )
    non_additive = ("price_change", "lost_share", "net_gain_error")
    sum_cols = (
        c
        for c in estimates.columns
        if c not in (*ADJUSTMENT_KEY, *non_additive, "billed")
    )
    total = (
        estimates.filter("lost_share IS NOT NULL")
        .selectExpr(
            f"{money_total('billed')} AS billed",
            *(f"sum({c}) AS {c}" for c in sum_cols),
        )
        .filter("contracts IS NOT NULL")
        .selectExpr(
            "*",
            f"gross_gain / {old_income} AS price_change",
            f"lost_premium / {old_income} AS lost_share",
            f"sqrt({unit_variance} / {contracts}) * {old_income} AS net_gain_error",
        )
    )
    return union_by_name([estimates, total]).selectExpr(
        "* EXCEPT (net_gain_error)",
        "gross_gain - lost_premium AS net_gain",
        "net_gain_error",
        "net_gain / (billed - net_gain) AS income_change",
    )


def _count_monthly_notices(policies: DataFrame, as_of: date) -> DataFrame:
    """Count ``running`` contracts (no prior notice) and new ``notices`` per product and month.

    Each contract emits one entry and one exit event, which avoids a row per contract and month.
    """
    last_month = month_start(literal(as_of))
    intervals = (
        policies.filter(f"{IS_SIGNED_NOT_CANCELLED} AND product_code IS NOT NULL")
        .selectExpr(
            "product_code",
            f"{month_start('start_date')} AS entered",
            f"{month_start('date(notice_date)')} AS noticed",
            f"least(noticed, {month_start('eff_end_date')}, {last_month}) AS left",
        )
        .filter("entered <= left")
    )
    events_expr = "stack(2, entered, 1, 0, 0, left, 0, 1, int(noticed <=> left))"
    window = over(["product_code"], "since")
    changes = (
        intervals.selectExpr(
            "product_code", f"{events_expr} AS (since, joins, exits, notices)"
        )
        .groupBy("product_code", "since")
        .agg(
            *exprs(
                "sum(joins) AS joins", "sum(exits) AS exits", "sum(notices) AS notices"
            )
        )
        .selectExpr(
            "*",
            f"sum(joins - exits) {window} AS staying",
            f"coalesce(add_months(lead(since) {window}, -1), since) AS until",
        )
    )
    return changes.selectExpr(
        "*", "explode(sequence(since, until, INTERVAL 1 MONTH)) AS month"
    ).selectExpr(
        "product_code",
        "month",
        "staying + if(month = since, exits, 0) AS running",
        "if(month = since, notices, 0) AS notices",
    )


def _with_expected_notices(
    months: DataFrame, events: DataFrame, in_response: str
) -> DataFrame:
    """Add ``expected``, the baseline monthly notice count in the absence of an adjustment."""
    months = materialize(months.selectExpr("*", "month(month) AS season"))
    baseline = lookup_join(
        months, events, ["product_code"], "left_anti", where=in_response
    )
    season_rates = baseline.groupBy("season").agg(
        *exprs(f"{ratio('sum(notices)', 'sum(running)')} AS season_rate")
    )
    factor = f"(sum(notices) + {_BASELINE_NOTICES}) / (sum(running * season_rate) + {_BASELINE_NOTICES})"
    factors = (
        lookup_join(baseline, season_rates, ["season"])
        .groupBy("product_code")
        .agg(*exprs(f"{factor} AS product_factor"))
    )
    with_rates = lookup_join(months, season_rates, ["season"]).join(
        factors, "product_code", "left"
    )
    return with_rates.selectExpr(
        "*",
        "running * coalesce(season_rate, 0) * coalesce(product_factor, 1) AS expected",
    )
