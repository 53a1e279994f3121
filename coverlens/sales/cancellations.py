"""Ranking and premium history of contracts with cancelled premium lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.insurance import IS_CANCELLED
from coverlens.functions.numbers import money_total
from coverlens.functions.sql import exprs, literal
from coverlens.operators.joins import lookup_join, materialize_for_size_check
from coverlens.operators.numbering import number_rows

# Positions up to this threshold use a top-k query, which avoids computing the full ranking.
SHORT_SEARCH = 10_000


def _aggregate_cancellations(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(f"{IS_CANCELLED} AND contract_id IS NOT NULL")
        .groupBy("contract_id")
        .agg(
            *exprs(
                "count(*) AS cancelled_lines",
                f"{money_total('net_amount')} AS cancelled_premium",
            )
        )
    )


def ranking(lines: DataFrame) -> DataFrame:
    """Rank contracts by cancelled premium, with positions from the top (0) and the end (-1)."""
    sort_keys = [F.desc("cancelled_premium"), "contract_id"]
    ranked, row_count = number_rows(
        _aggregate_cancellations(lines), sort_keys, "position", start=0
    )
    return ranked.selectExpr("*", f"position - {row_count} AS position_from_end")


def get_contract_at_rank(lines: DataFrame, position: int) -> int | None:
    """Return the contract ID at ``position`` in :func:`ranking`, or None if it is empty."""
    totals = _aggregate_cancellations(lines)
    if abs(position) > SHORT_SEARCH:
        candidates = ranking(lines).filter(
            f"{position} IN (position, position_from_end)"
        )
    elif position >= 0:
        candidates = totals.orderBy(F.desc("cancelled_premium"), "contract_id").offset(
            position
        )
    else:
        candidates = totals.orderBy("cancelled_premium", F.desc("contract_id")).offset(
            -position - 1
        )
    if (row := candidates.first()) is not None:
        return row.contract_id
    if contract_count := totals.count():
        raise IndexError(
            f"Position {position} is outside the ranking of {contract_count} contracts."
        )
    return None


def get_premium_history(lines: DataFrame, contract_id: int | None) -> DataFrame:
    """Return a contract's premium lines, numbered chronologically, with per-status totals.

    One contract can account for a large share of the ledger, so row numbering is distributed
    and the totals are joined back. Duplicate lines are interchangeable, so using the input
    partition ID as a tiebreaker lets them spread across several tasks too.
    """
    columns = ["contract_id", "entry_id", "premium_month", "status_code", "net_amount"]
    contract_lines = lines.filter(f"contract_id = {literal(contract_id)}").selectExpr(
        *columns, "spark_partition_id() AS read_in"
    )
    sort_keys = [F.asc_nulls_last("premium_month"), "entry_id", "read_in"]
    numbered = number_rows(contract_lines, sort_keys, "line_no").rows.select(
        "line_no", *columns
    )
    status_totals = numbered.groupBy("status_code").agg(
        *exprs(f"{money_total('net_amount')} AS status_premium")
    )
    return lookup_join(
        numbered,
        materialize_for_size_check(status_totals),
        ["status_code"],
        match_nulls=True,
    )
