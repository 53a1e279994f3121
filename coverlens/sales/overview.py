"""Summary aggregations of premium and contracts per main product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverlens.functions.insurance import IS_CLAIM, IS_PREMIUM
from coverlens.functions.numbers import money_total
from coverlens.functions.sql import all_not_null, exprs, literal_array

ZONE_SERIES_KEY = ("main_product_code", "zone_level", "zone_name")

# A theta sketch keeps the 2^14 smallest hashes: exact up to that count, 0.8% standard error above.
SKETCH_SIZE_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def aggregate_by_zone_level(lines: DataFrame) -> DataFrame:
    """Aggregate monthly premium across all zones, by model zone, and by unified zone."""
    zone_totals = (
        lines.filter(all_not_null(["main_product_code", "period_start"]))
        .groupBy("main_product_code", "model_zone", "zone_united", "premium_month")
        .agg(*exprs("sum(net_amount) AS premium"))
    )
    levels_expr = "stack(3, 'all', 'all', 'model', model_zone, 'united', zone_united)"
    return (
        zone_totals.selectExpr("*", f"{levels_expr} AS (zone_level, zone_name)")
        .filter("zone_name IS NOT NULL")
        .groupBy(*ZONE_SERIES_KEY, "premium_month")
        .agg(*exprs(f"{money_total('premium')} AS premium"))
    )


def estimate_paying_contracts(lines: DataFrame) -> DataFrame:
    """Estimate distinct paying contracts by month, by year and overall, without shuffling IDs.

    One theta sketch is built per month, and these are unioned for coarser grains. Estimates
    depend only on the set of contracts, not on row order or duplicate lines.
    """
    monthly_sketches = (
        lines.filter(all_not_null(["main_product_code", "contract_id", "period_start"]))
        .groupBy("main_product_code", "premium_month")
        .agg(
            *exprs(
                "count(*) AS lines",
                f"theta_sketch_agg(contract_id, {SKETCH_SIZE_BITS}) AS sketch",
            )
        )
    )
    grains_expr = "stack(3, 'month', premium_month, 'year', trunc(premium_month, 'year'), 'all', NULL)"
    estimate_expr = (
        f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_SIZE_BITS}))"
    )
    return (
        monthly_sketches.selectExpr("*", f"{grains_expr} AS (grain, period)")
        .groupBy("main_product_code", "grain", "period")
        .agg(*exprs("sum(lines) AS lines", f"{estimate_expr} AS contracts"))
    )


def estimate_amount_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate premium and payout amount quantiles in a single pass using mergeable sketches."""
    probabilities = literal_array(percentile / 100 for percentile in percentiles)
    return (
        ledger.filter(f"({IS_PREMIUM} OR {IS_CLAIM}) AND net_amount IS NOT NULL")
        .groupBy("line_kind", "main_product_code")
        .agg(
            *exprs(
                "count(*) AS lines",
                f"percentile_approx(net_amount, {probabilities}, {QUANTILE_ACCURACY}) AS amounts",
            )
        )
        .selectExpr("*", "posexplode(amounts) AS (place, amount)")
        .selectExpr(
            "line_kind",
            "main_product_code",
            f"{literal_array(percentiles)}[place] AS percent",
            "lines",
            "amount",
        )
    )
