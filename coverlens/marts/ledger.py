"""Normalisation of premium and claim lines to a common schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from coverlens.functions.dates import completed_years
from coverlens.functions.insurance import IS_CLAIM, IS_PREMIUM
from coverlens.functions.sql import exprs
from coverlens.workspace import materialize

AGE_AT_PREMIUM = completed_years("birth_date", "period_start")
POLICY_AGE_AT_PREMIUM = completed_years("start_date", "period_start")

PREMIUM_AMOUNT = f"if({IS_PREMIUM}, net_amount, NULL)"
PAYOUT_AMOUNT = f"if({IS_CLAIM}, net_amount, NULL)"
PAYOUT_DAYS = f"if({IS_CLAIM}, datediff(close_date, claim_date), NULL)"


def _case_by_line_kind(claim_expr: str, premium_expr: str) -> str:
    return f"CASE WHEN {IS_CLAIM} THEN {claim_expr} WHEN {IS_PREMIUM} THEN {premium_expr} END"


def normalize(ledger: DataFrame) -> DataFrame:
    """Split amounts into premium and payout columns, and add settlement days and six age columns."""
    lines = ledger.selectExpr(
        "entry_id",
        "contract_id",
        "line_kind",
        f"if({IS_CLAIM}, 'Claim', 'Premium') AS kind_text",
        "period_start",
        "net_amount",
        f"{PREMIUM_AMOUNT} AS premium_amount",
        f"{PAYOUT_AMOUNT} AS payout_amount",
        "claimed_amount",
        "retained_amount",
        f"{PAYOUT_DAYS} AS payout_days",
        f"{completed_years('birth_date', 'treat_start')} AS age_at_treatment",
        f"{completed_years('start_date', 'treat_start')} AS policy_age_at_treatment",
        f"if({IS_CLAIM}, NULL, {AGE_AT_PREMIUM}) AS age_at_premium",
        f"if({IS_CLAIM}, NULL, {POLICY_AGE_AT_PREMIUM}) AS policy_age_at_premium",
    )
    return lines.selectExpr(
        "*",
        f"{_case_by_line_kind('age_at_treatment', 'age_at_premium')} AS line_age",
        f"{_case_by_line_kind('policy_age_at_treatment', 'policy_age_at_premium')} AS line_policy_age",
    )


class LedgerKeyCounts(NamedTuple):
    """The ``count`` of ledger lines per contract id, and per main product code and name."""

    contracts: DataFrame
    main_products: DataFrame


def count_ledger_keys(ledger: DataFrame) -> LedgerKeyCounts:
    """Count lines per key in one pass, for pseudonym assignment and join skew detection."""
    key_sets = ["contract_id"], ["main_product_code", "main_product_name"]
    counts = materialize(
        ledger.groupingSets(key_sets, *key_sets[0], *key_sets[1]).agg(
            *exprs("grouping(contract_id) AS set_no", "count(*) AS count")
        )
    )
    return LedgerKeyCounts(
        *(counts.filter(f"set_no = {i}").select(*key_sets[i], "count") for i in (0, 1))
    )
