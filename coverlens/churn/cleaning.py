"""Clean the contract export for modelling and report how many rows each rule removes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from coverlens.functions.dates import (
    cap_date,
    days_in_advance,
    nearest_months,
    nearest_years,
    null_if_implausible,
)
from coverlens.functions.insurance import terminated_for
from coverlens.functions.numbers import MONEY_TOTAL_TYPE, ratio, truncated_mean
from coverlens.functions.sql import all_of, assign, literal
from coverlens.functions.text import flag, parse_yes_no
from coverlens.operators.joins import (
    lookup_join,
    require_unique,
    materialize_for_size_check,
)
from coverlens.operators.reshape import get_columns_by_type
from coverlens.settings import DS_REASONS, NO_REASON, OPEN_END_DATE, UNKNOWN_COUNTRY

HORIZONS = ("total", "active_year")

# A contract at or above one of these limits is an outlier or a group contract.
OUTLIER_LIMITS = {
    "days": {"payout_days_total": 300, "payout_days_active_year": 300},
    "claims": {"claims_total": 200, "claims_active_year": 100},
    "claimed": {"claimed_total": 30_000, "claimed_active_year": 20_000},
}

# Schema of the cleaned contracts with the default options.
CLEANED_SCHEMA = """
    contract_ref string, start_date date, eff_end_date date, active int, terminated int,
    ds_terminated int, termination_reason string, product_code string, main_product_code string,
    nationality string, holder_country string, expatriate boolean, additional_insurance boolean,
    gender_f int, gender_e int, paid int, policy_age int, insured_age int, apply_days int,
    start_year int, start_month int, end_year int, end_month int,
    premium_total decimal(28,2), claimed_total decimal(28,2), premium_active_year decimal(28,2),
    claimed_active_year decimal(28,2), claims_total bigint, claims_active_year bigint,
    payout_days_total int, payout_days_active_year int, payout_ratio_total double,
    payout_ratio_active_year double
"""


@dataclass(frozen=True)
class CleaningOptions:
    """Options for :func:`validate_contracts` and :func:`cleaned`.

    If ``impute`` is false, contracts without claims keep their null totals and are removed. If
    ``claim_ratios`` is true, payout ratios replace the payout and retained totals. Unknown names in
    ``drop_columns`` are ignored.
    """

    impute: bool = True
    claim_ratios: bool = True
    year_only: bool = False
    end_date_cap: date | None = None
    drop_columns: Sequence[str] = ()
    reasons: Sequence[str] = DS_REASONS
    min_product_contracts: int = 5


def _horizon_column_names(*measures: str) -> list[str]:
    return [f"{measure}_{horizon}" for horizon in HORIZONS for measure in measures]


def _payout_ratio(horizon: str) -> str:
    return f"if(claimed_{horizon} = 0, 1D, {ratio(f'payout_{horizon}', f'claimed_{horizon}')})"


# Predicates a contract must satisfy, in evaluation order. A null result counts as a failure.
VALIDATION_RULES = {
    "product": "product_code IS NOT NULL",
    "premium": "premium_total IS NOT NULL",
    "negative": all_of(
        f"{name} >= 0"
        for name in _horizon_column_names(
            "payout", "claimed", "retained", "premium", "payout_days"
        )
    ),
    **{
        rule: all_of(f"{name} < {limit}" for name, limit in limits.items())
        for rule, limits in OUTLIER_LIMITS.items()
    },
    "rare": "is_rare IS NULL",
    "ratio": all_of(
        f"{_payout_ratio(horizon)} BETWEEN 0 AND 1" for horizon in HORIZONS
    ),
}


def _first_failed_rule(rules: Sequence[str]) -> str:
    cases = " ".join(
        f"WHEN ({VALIDATION_RULES[rule]}) IS NOT TRUE THEN {literal(rule)}"
        for rule in rules
    )
    return f"CASE {cases} END"


def _impute_missing_values(export_df: DataFrame) -> DataFrame:
    day_columns = _horizon_column_names("payout_days")
    means = export_df.selectExpr(
        *(truncated_mean(f"sum({name})", f"count({name})") for name in day_columns)
    ).first()
    fill_exprs = {
        name: f"coalesce({name}, {mean or 0})"
        for name, mean in zip(day_columns, means, strict=True)
    }
    for name in _horizon_column_names("payout", "claimed", "retained"):
        fill_exprs[name] = f"CAST(coalesce({name}, 0) AS {MONEY_TOTAL_TYPE})"
    return assign(export_df, fill_exprs)


def validate_contracts(
    export_df: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Impute missing values and add ``broken_rule``, the first rule a contract fails, if any.

    ``export_df`` is scanned up to three times, so it should be materialized first.
    """
    contracts = _impute_missing_values(export_df) if options.impute else export_df
    rules = [
        rule for rule in VALIDATION_RULES if options.claim_ratios or rule != "ratio"
    ]
    rare_products = (
        contracts.filter(
            all_of(VALIDATION_RULES[rule] for rule in rules[: rules.index("rare")])
        )
        .groupBy("main_product_code")
        .count()
        .filter(f"count < {options.min_product_contracts}")
        .selectExpr("main_product_code", "true AS is_rare")
    )
    return lookup_join(
        contracts, materialize_for_size_check(rare_products), ["main_product_code"]
    ).selectExpr("* EXCEPT (is_rare)", f"{_first_failed_rule(rules)} AS broken_rule")


def summarize_rule_failures(validated_df: DataFrame) -> DataFrame:
    """Count the contracts removed by each rule, in order, and those remaining after it."""
    failure_counts = [
        f"count_if(broken_rule = {literal(rule)})" for rule in VALIDATION_RULES
    ]
    steps = ", ".join(
        f"struct({step} AS step, {literal(rule)} AS rule, {failure_counts[step - 1]} AS removed, "
        f"count(*) - {' - '.join(failure_counts[:step])} AS remaining)"
        for step, rule in enumerate(VALIDATION_RULES, start=1)
    )
    return validated_df.selectExpr(f"array({steps}) AS steps").selectExpr(
        "inline(steps)"
    )


def cleaned(
    validated_df: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Return valid contracts with derived ages, flags, ratios and the ``ds_terminated`` target."""
    date_exprs = {
        name: null_if_implausible(name)
        for name in get_columns_by_type(validated_df, DateType)
    }
    end_date_expr = f"coalesce({date_exprs['eff_end_date']}, {literal(OPEN_END_DATE)})"
    date_exprs["eff_end_date"] = (
        cap_date(end_date_expr, options.end_date_cap)
        if options.end_date_cap
        else end_date_expr
    )
    date_parts = ("year",) if options.year_only else ("year", "month")
    if options.claim_ratios:
        amount_columns = _horizon_column_names("premium", "claimed")
        ratio_exprs = [
            f"{_payout_ratio(horizon)} AS payout_ratio_{horizon}"
            for horizon in HORIZONS
        ]
    else:
        amount_columns = _horizon_column_names(
            "premium", "payout", "claimed", "retained"
        )
        ratio_exprs = []

    contracts = assign(
        validated_df.filter("broken_rule IS NULL"), date_exprs
    ).selectExpr(
        "contract_ref",
        "start_date",
        "eff_end_date",
        "active",
        "terminated",
        f"{terminated_for(options.reasons)} AS ds_terminated",
        f"coalesce(termination_reason, {literal(NO_REASON)}) AS termination_reason",
        "product_code",
        "main_product_code",
        f"coalesce(nationality, {literal(UNKNOWN_COUNTRY)}) AS nationality",
        f"coalesce(holder_country, {literal(UNKNOWN_COUNTRY)}) AS holder_country",
        f"{parse_yes_no('expatriate')} AS expatriate",
        f"{parse_yes_no('additional_insurance')} AS additional_insurance",
        f"""{flag("gender = 'F'")} AS gender_f""",
        f"""{flag("gender = 'E'")} AS gender_e""",
        f"{flag('paid_until IS NOT NULL')} AS paid",
        f"{nearest_months('start_date', 'ref_date')} AS policy_age",
        f"{nearest_years('birth_date', 'update_date')} AS insured_age",
        f"{days_in_advance('apply_date', 'start_date')} AS apply_days",
        *(f"{part}(start_date) AS start_{part}" for part in date_parts),
        *(f"{part}(eff_end_date) AS end_{part}" for part in date_parts),
        *amount_columns,
        *_horizon_column_names("claims"),
        *_horizon_column_names("payout_days"),
        *ratio_exprs,
    )
    return contracts.drop(*options.drop_columns)


def clean_products(products: DataFrame, drop_columns: Sequence[str] = ()) -> DataFrame:
    """Drop drafts, fee items and name columns from the product export, and cast flags to 0/1."""
    flag_columns = ("own_claims_handling", "own_premium_handling")
    valid_df = products.dropna(subset=["main_product_code", "product_category"])
    parsed_df = assign(
        valid_df, {name: f"int({parse_yes_no(name)})" for name in flag_columns}
    )
    return parsed_df.drop("main_product_name", "group_name", *drop_columns)


def join_product_attributes(contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Join the product attributes missing from the contracts. Fails on duplicate product codes.

    Null age and policy duration upper limits default to the maximum across all contracts. Other
    null limits default to 0.
    """
    require_unique(products, ["product_code"])
    max_policy_age, max_insured_age = contracts.selectExpr(
        "max(policy_age)", "max(insured_age)"
    ).first()
    defaults = {
        "max_policy_duration": max_policy_age,
        "max_renewal_duration": 0,
        "max_renewals": 0,
        "min_age": 0,
        "max_age": max_insured_age,
        "max_sign_age": max_insured_age,
    }
    new_columns = [name for name in products.columns if name not in contracts.columns]
    enriched_df = lookup_join(
        contracts, products.select("product_code", *new_columns), ["product_code"]
    )
    fill_exprs = {
        name: f"coalesce({name}, {literal(defaults[name])})"
        for name in new_columns
        if name in defaults
    }
    return assign(enriched_df, fill_exprs)
