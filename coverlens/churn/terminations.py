"""Contract termination analysis by period and reason."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from coverlens.churn.features import CHURN_RATES
from coverlens.functions.insurance import terminated_for
from coverlens.functions.sql import exprs, literal, quoted
from coverlens.functions.text import full_match
from coverlens.operators.grouping import with_share
from coverlens.operators.joins import lookup_join
from coverlens.operators.numbering import number_rows
from coverlens.settings import DS_REASONS
from coverlens.workspace import materialize


def churn_rates_by_period(
    contracts: DataFrame,
    date_columns: Sequence[str],
    grains: Sequence[str] = ("year", "month"),
    reasons: Sequence[str] = DS_REASONS,
) -> DataFrame:
    """Compute contract counts and both churn rates per date column and period in one pass."""
    period_structs = ", ".join(
        f"struct({literal(column)} AS date_column, {literal(grain)} AS grain, "
        f"trunc({quoted(column)}, {literal(grain)}) AS period)"
        for column, grain in product(date_columns, grains)
    )
    rate_exprs = (f"avg({target}) AS {name}" for name, target in CHURN_RATES.items())
    return (
        contracts.selectExpr(
            "terminated",
            f"{terminated_for(reasons)} AS ds_terminated",
            f"inline(array({period_structs}))",
        )
        .filter("period IS NOT NULL")
        .groupBy("date_column", "grain", "period")
        .agg(*exprs("count(*) AS contracts", *rate_exprs))
    )


def summarize_termination_reasons(contracts: DataFrame) -> DataFrame:
    """Compute each non-null reason's share of terminations and rank the numeric reason codes.

    Reasons can be free text, so their cardinality may approach the number of contracts.
    """
    code_expr = f"bigint(if({full_match('termination_reason', '[0-9]{1,18}')}, termination_reason, NULL))"
    reason_counts = materialize(
        contracts.filter("termination_reason IS NOT NULL")
        .groupBy("termination_reason")
        .agg(
            *exprs(
                "count(*) AS contracts",
                "count_if(terminated = 1) AS terminated_contracts",
            )
        )
    )
    reason_shares = with_share(reason_counts, "terminated_contracts").selectExpr(
        "*", f"{code_expr} AS reason_code"
    )
    distinct_codes = reason_shares.select("reason_code").dropna().distinct()
    ranked_codes = number_rows(distinct_codes, ["reason_code"], "place").rows
    return lookup_join(
        reason_shares,
        ranked_codes.selectExpr("reason_code", "int(place) AS code_order"),
        ["reason_code"],
    )
