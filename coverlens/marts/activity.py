"""Premium and claim metrics per contract over several time horizons."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame

from coverlens.functions.dates import utc_day
from coverlens.functions.insurance import IS_CLAIM
from coverlens.functions.numbers import (
    MONEY_TOTAL_TYPE,
    join_cents,
    ratio,
    split_cents,
    truncated_mean,
)
from coverlens.functions.sql import exprs, literal, literal_array
from coverlens.functions.text import flag
from coverlens.marts.ledger import PAYOUT_AMOUNT, PAYOUT_DAYS, PREMIUM_AMOUNT
from coverlens.operators.joins import lookup_join, materialize_for_size_check
from coverlens.settings import AS_OF, HISTORY_START_DATE

_AMOUNT_EXPRS = {
    "premium": PREMIUM_AMOUNT,
    "payout": PAYOUT_AMOUNT,
    "claimed": "claimed_amount",
    "retained": "retained_amount",
}

# Additive components of a ledger line. Every measure is derived from sums of these components,
# so lines can be aggregated in any number of stages.
_COMPONENT_EXPRS = {
    **{
        f"{name}_{unit}": expr
        for name, amount in _AMOUNT_EXPRS.items()
        for unit, expr in zip(("billions", "cents"), split_cents(amount), strict=True)
    },
    "days": PAYOUT_DAYS,
    "settled": flag(f"{PAYOUT_DAYS} IS NOT NULL"),
    "claims": flag(IS_CLAIM),
}


def rollup_filter(history_start: date = HISTORY_START_DATE) -> str:
    """Return the SQL predicate for ledger lines included in the roll-ups."""
    return f"contract_id IS NOT NULL AND period_start > {literal(history_start)}"


def _select_components(ledger: DataFrame, history_start: date) -> DataFrame:
    eligible_lines = ledger.filter(rollup_filter(history_start))
    component_exprs = (f"{expr} AS {name}" for name, expr in _COMPONENT_EXPRS.items())
    return eligible_lines.selectExpr("contract_id", "period_start", *component_exprs)


def _in_year_before(date_expr: str) -> str:
    return f"period_start > add_months({date_expr}, -12)"


def _measure_exprs(horizon: str, *, with_ratio: bool) -> list[str]:
    """Build the expressions that derive a horizon's measures from its summed components."""
    measures = {
        name: join_cents(f"{horizon}.{name}_billions", f"{horizon}.{name}_cents")
        for name in _AMOUNT_EXPRS
    }
    if with_ratio:
        payout_ratio = ratio(f"payout_{horizon}", f"claimed_{horizon}")
        measures["payout_ratio"] = f"if(claimed_{horizon} > 0, {payout_ratio}, 0D)"
    measures["payout_days"] = truncated_mean(f"{horizon}.days", f"{horizon}.settled")
    measures["claims"] = f"coalesce({horizon}.claims, 0)"
    return [f"{measure} AS {name}_{horizon}" for name, measure in measures.items()]


def _aggregate_by_contract(
    components: DataFrame, horizons: Mapping[str, str]
) -> DataFrame:
    """Compute per-contract measures for each horizon over the rows matching its predicate."""

    def build_sums(predicate: str) -> str:
        return ", ".join(
            f"sum({name}) FILTER (WHERE {predicate}) AS {name}"
            for name in _COMPONENT_EXPRS
        )

    totals = components.groupBy("contract_id").agg(
        *exprs(
            *(
                f"struct({build_sums(predicate)}) AS {horizon}"
                for horizon, predicate in horizons.items()
            )
        )
    )
    measures = (
        _measure_exprs(horizon, with_ratio=horizon != "active_year")
        for horizon in horizons
    )
    return totals.selectExpr("contract_id", *chain.from_iterable(measures))


def _calendar_horizons(as_of: date) -> dict[str, str]:
    return {"total": "true", "last_year": _in_year_before(literal(as_of))}


def compute_contract_totals(
    ledger: DataFrame, as_of: date = AS_OF, *, history_start: date = HISTORY_START_DATE
) -> DataFrame:
    """Compute each contract's measures overall and since one year before ``as_of``.

    This is a single aggregation, so ``ledger`` can be a batch or streaming DataFrame.
    """
    return _aggregate_by_contract(
        _select_components(ledger, history_start), _calendar_horizons(as_of)
    )


def roll_up(
    ledger: DataFrame,
    master: DataFrame,
    as_of: date = AS_OF,
    *,
    history_start: date = HISTORY_START_DATE,
    line_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`compute_contract_totals` measures plus each contract's last active year.

    The third horizon makes ended and active contracts comparable. Unless its start dates can be
    broadcast, the column-pruned lines are shuffled once, with skewed contract ids salted. Later
    shuffles move about one row per contract. ``line_counts`` identifies the skewed ids.
    """
    active_year_starts = materialize_for_size_check(
        master.selectExpr("contract_id", "add_months(ref_date, -12) AS active_after")
    )
    components = lookup_join(
        _select_components(ledger, history_start),
        active_year_starts,
        ["contract_id"],
        key_counts=line_counts,
    )
    horizons = _calendar_horizons(as_of) | {
        "active_year": "period_start > active_after"
    }
    return _aggregate_by_contract(components, horizons).selectExpr(
        "*", f"{literal(as_of)} AS update_date"
    )


def history(
    ledger: DataFrame, master: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build point-in-time features and a termination label for contracts active on each date.

    Only lines posted on or before the as-of date are included, which prevents data leakage
    when backtesting a model.
    """
    as_of_expr = f"explode({literal_array(sorted(set(as_of_dates)))}) AS as_of"
    active_contracts = master.selectExpr("*", as_of_expr).filter(
        "start_date <= as_of AND (eff_end_date IS NULL OR eff_end_date >= as_of) "
        "AND (notice_date IS NULL OR notice_date > as_of)"
    )
    amount_columns = ("premium", "payout", "claimed")
    sum_exprs = (f"sum({_AMOUNT_EXPRS[name]}) AS {name}" for name in amount_columns)
    features = (
        ledger.filter(
            f"{_in_year_before(literal(min(as_of_dates)))} AND contract_id IS NOT NULL"
        )
        .filter(f"period_start <= {literal(max(as_of_dates))}")
        .selectExpr("*", as_of_expr)
        .filter(f"period_start <= as_of AND {_in_year_before('as_of')}")
        .filter(f"{utc_day('posted_at')} <= as_of")
        .groupBy("contract_id", "as_of")
        .agg(*exprs(*sum_exprs, f"count_if({IS_CLAIM}) AS claims"))
    )
    return active_contracts.join(features, ["contract_id", "as_of"], "left").selectExpr(
        "contract_id",
        "as_of",
        *(
            f"CAST(coalesce({name}, 0) AS {MONEY_TOTAL_TYPE}) AS {name}"
            for name in amount_columns
        ),
        "coalesce(claims, 0) AS claims",
        f"{flag('notice_date <= add_months(as_of, 12)')} AS terminated_next_year",
    )
