"""Year-on-year premium bridge: changes in monthly premium broken down by cause."""

from datetime import date

from pyspark.sql import DataFrame

from coverlens.functions.dates import month_start
from coverlens.functions.numbers import MONEY_TOTAL_TYPE, money_total
from coverlens.functions.sql import all_not_null, exprs, literal
from coverlens.operators.joins import lookup_join
from coverlens.session import in_small_tasks, count_small_splits
from coverlens.workspace import materialize

_PRODUCT_MONTH_KEY = ("main_product_code", "premium_month")
_MEMBER_KEY = ("main_product_code", "contract_id", "contract_line")

# Most members have one line per month, and each year-on-year task holds each of its groups twice.
_TASKS_PER_SPLIT = 3

_CHANGE_CAUSE_EXPR = """CASE
    WHEN contract_id IS NULL THEN 'unassigned'
    WHEN premium_before IS NULL THEN 'new'
    WHEN premium IS NULL THEN 'ended'
    WHEN premium > premium_before THEN 'raised'
    WHEN premium < premium_before THEN 'lowered'
    ELSE 'unchanged' END"""


def build_year_on_year_bridge(
    lines: DataFrame, policies: DataFrame, cut_off: date
) -> DataFrame:
    """Break down each main product's year-on-year change in monthly premium by member-level cause.

    A member is a contract line. Members not billed a year earlier are 'new'. Members no longer
    billed are 'terminated' if notice was given by that month, and 'ended' otherwise. The rest
    are 'raised', 'lowered' or 'unchanged'. Premium without a contract is 'unassigned'.

    Each line is emitted for its own month and the same month a year later, so a single aggregation
    compares both years. Lines are repartitioned by member and calendar month before this expansion,
    which co-locates the rows being compared and avoids skew from large contracts.
    """
    amount_expr = "coalesce(net_amount, 0)"
    stack_expr = f"stack(2, billed, NULL, {amount_expr}, add_months(billed, 12), {amount_expr}, NULL)"
    sum_exprs = exprs(
        "sum(premium_before) AS premium_before", "sum(premium) AS premium"
    )
    member_changes = (
        lines.filter(all_not_null(_PRODUCT_MONTH_KEY))
        .selectExpr(*_MEMBER_KEY, "premium_month AS billed", "net_amount")
        .selectExpr("*", "month(billed) AS calendar_month")
        .repartition(
            _TASKS_PER_SPLIT * count_small_splits(lines), *_MEMBER_KEY, "calendar_month"
        )
        .selectExpr("*", f"{stack_expr} AS (premium_month, premium_before, premium)")
        .filter(f"premium_month < {literal(cut_off)}")
        .groupBy(*_MEMBER_KEY, "calendar_month", "premium_month")
        .agg(*sum_exprs)
        .selectExpr("*", f"{_CHANGE_CAUSE_EXPR} AS cause")
    )
    # Only 'ended' members need the contract_id join key, so pre-aggregating keeps the join small.
    cause_totals = member_changes.groupBy(
        *_PRODUCT_MONTH_KEY,
        "cause",
        *exprs("if(cause = 'ended', contract_id, NULL) AS contract_id"),
    ).agg(*exprs("count(contract_id) AS members"), *sum_exprs)
    with in_small_tasks(lines):
        cause_totals = materialize(cause_totals)
    notices = policies.filter("notice_date IS NOT NULL").selectExpr(
        "contract_id", f"{month_start('date(notice_date)')} AS notice_month"
    )
    cause_expr = "if(notice_month <= premium_month, 'terminated', cause) AS cause"
    total_exprs = (
        f"{money_total(name)} AS {name}" for name in ("premium_before", "premium")
    )
    return (
        lookup_join(cause_totals, notices, ["contract_id"])
        .groupBy(*_PRODUCT_MONTH_KEY, *exprs(cause_expr))
        .agg(*exprs("sum(members) AS members", *total_exprs))
        .selectExpr(
            "*",
            f"CAST(premium - premium_before AS {MONEY_TOTAL_TYPE}) AS premium_change",
        )
    )
