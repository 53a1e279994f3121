"""Reconciliation of source contracts and ledger lines with the contract export."""

from datetime import date

from pyspark.sql import DataFrame

from coverlens.functions.numbers import money_total
from coverlens.functions.sql import exprs, literal
from coverlens.marts.activity import rollup_filter
from coverlens.marts.ledger import PAYOUT_AMOUNT, PREMIUM_AMOUNT
from coverlens.marts.policies import IS_CUSTOMER_GROUP, Tables
from coverlens.operators.joins import count_keys, lookup_join
from coverlens.settings import HISTORY_START_DATE


def summarise_outcomes(
    tables: Tables, *, history_start: date = HISTORY_START_DATE
) -> DataFrame:
    """Aggregate contracts, lines and amounts by product and ``outcome``.

    The outcome is 'exported' or the first matching exclusion reason, and the line counts sum to
    the ledger's row count. The ledger is aggregated by contract before the join to policies, so
    it is scanned once and its individual lines are never joined.
    """
    ledger_totals = (
        tables["ledger"]
        .groupBy("contract_id")
        .agg(
            *exprs(
                "count(*) AS lines",
                f"count_if({rollup_filter(history_start)}) AS counted_lines",
                f"sum({PREMIUM_AMOUNT}) AS premium",
                f"sum({PAYOUT_AMOUNT}) AS payout",
                f"sum({PREMIUM_AMOUNT}) FILTER (WHERE {rollup_filter(history_start)}) AS counted_premium",
            )
        )
    )
    exclusion_rules = {
        "no_contract": "contract_id IS NULL",
        "unknown": "is_listed IS NULL",
        "unsigned": "sign_date IS NULL",
        "cancelled": "cancel_date IS NOT NULL",
        "early": f"start_date IS NULL OR start_date < {literal(history_start)}",
        "no_person": "has_person IS NULL",
        "group": "is_customer IS NOT TRUE",
        "no_address": "has_address IS NULL",
        "no_lines": "coalesce(counted_lines, 0) = 0",
    }
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {literal(name)}"
        for name, predicate in exclusion_rules.items()
    )
    exported_premium = money_total("if(outcome = 'exported', counted_premium, NULL)")
    return (
        ledger_totals.join(_with_party_flags(tables), "contract_id", "full")
        .selectExpr("*", f"CASE {when_clauses} ELSE 'exported' END AS outcome")
        .groupBy("product_code", "outcome")
        .agg(
            *exprs(
                "count(contract_id) AS contracts",
                "coalesce(sum(lines), 0) AS lines",
                f"{money_total('premium')} AS premium",
                f"{money_total('payout')} AS payout",
                f"{exported_premium} AS exported_premium",
            )
        )
    )


def _with_party_flags(tables: Tables) -> DataFrame:
    """Flag whether each policy has a matching insured person, customer group and holder address."""
    policies = tables["policies"].selectExpr(
        "contract_id",
        "product_code",
        "insured_id",
        "holder_id",
        "sign_date",
        "cancel_date",
        "start_date",
        "true AS is_listed",
    )
    groups = tables["person_groups"].selectExpr(
        "group_code", f"{IS_CUSTOMER_GROUP} AS is_customer"
    )
    persons = lookup_join(
        tables["persons"].select("person_id", "group_code"), groups, ["group_code"]
    )
    persons = persons.selectExpr(
        "person_id AS insured_id", "is_customer", "true AS has_person"
    )
    holders = (
        tables["holder_addresses"]
        .selectExpr("holder_id", "true AS has_address")
        .distinct()
    )
    joined = lookup_join(policies, persons, ["insured_id"])
    return lookup_join(
        joined, holders, ["holder_id"], key_counts=count_keys(policies, ["holder_id"])
    )
