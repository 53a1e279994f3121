from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from coverlens.churn import cleaning
from coverlens.churn.cleaning import CleaningOptions
from coverlens.marts.exports import CONTRACT_SCHEMA, PRODUCT_SCHEMA
from coverlens.plans import preparation
from coverlens.plans.reporting import read_report
from coverlens.sources.csv_files import UTF8_CSV
from tests.support import parse_date, make_df, rows

DEFAULT_CONTRACT = {
    "product_code": "Q1",
    "premium_total": 100,
    "premium_active_year": 10,
    "claims_total": 0,
    "claims_active_year": 0,
}


def make_export_df(spark, **contracts):
    records = [
        {"contract_ref": ref, **DEFAULT_CONTRACT, **fields}
        for ref, fields in contracts.items()
    ]
    return make_df(spark, CONTRACT_SCHEMA, records)


def test_validation_reports_first_failed_rule_per_contract(spark):
    invalid = {
        "product": {"product_code": None, "premium_total": None},
        "premium": {"premium_total": None},
        "negative": {"retained_active_year": "-0.01", "claims_total": 999},
        "days": {"payout_days_total": 300},
        "claims": {"claims_total": 200, "main_product_code": "four left"},
        "claimed": {"claimed_active_year": 20_000},
        "ratio": {"payout_total": 120, "claimed_total": 100},
    }
    rare = {f"rare{i}": {"main_product_code": "four left"} for i in range(4)}
    boundary_values = {
        "main_product_code": "five",
        "claims_total": 199,
        "payout_days_total": 299,
    }
    valid = {f"kept{i}": boundary_values for i in range(5)}
    validated_df = cleaning.validate_contracts(
        make_export_df(spark, **invalid, **rare, **valid)
    )
    assert dict(rows(validated_df, "contract_ref", "broken_rule")) == (
        {rule: rule for rule in invalid}
        | dict.fromkeys(rare, "rare")
        | dict.fromkeys(valid)
    )
    assert [
        row[2:] for row in rows(cleaning.summarize_rule_failures(validated_df))
    ] == [
        *((1, remaining) for remaining in range(15, 9, -1)),
        (4, 6),
        (1, 5),
    ]


def test_contracts_without_claims_are_dropped_unless_imputed(spark):
    measures = {"payout": 50, "claimed": 100, "retained": 50, "payout_days": 9}
    claims = {
        f"{name}_{h}": value
        for name, value in measures.items()
        for h in cleaning.HORIZONS
    }
    contracts = make_export_df(spark, claims=claims, none={})

    def clean(options):
        result = cleaning.cleaned(
            cleaning.validate_contracts(contracts, options), options
        )
        return rows(result, "contract_ref", "payout_days_total", "payout_ratio_total")

    assert clean(CleaningOptions()) == [("claims", 9, 0.5), ("none", 9, 1.0)]
    assert clean(CleaningOptions(impute=False)) == [("claims", 9, 0.5)]


def test_ds_terminated_uses_configured_termination_reasons(spark):
    contracts = make_export_df(
        spark,
        a={"terminated": 1, "termination_reason": "42"},
        b={"terminated": 1, "termination_reason": "10014"},
        c={"terminated": 0, "termination_reason": "42"},
    )
    result = cleaning.cleaned(
        cleaning.validate_contracts(contracts), CleaningOptions(reasons=["42"])
    )
    assert rows(result, "contract_ref", "ds_terminated") == [
        ("a", 1),
        ("b", 0),
        ("c", 0),
    ]


def test_export_with_malformed_dates_is_cleaned_and_audited(spark, folder):
    # Synthetic export row with malformed dates.
    bad_dates = {
        "start_date": "2020-02-30",
        "eff_end_date": "open",
        "paid_until": "9999-12-31",
    }
    values = {"contract_ref": "p1", "nationality": "NA", "termination_reason": "007"}
    columns = StructType.fromDDL(CONTRACT_SCHEMA).names
    line = ",".join(
        str((DEFAULT_CONTRACT | bad_dates | values).get(name, "")) for name in columns
    )
    Path(folder.path, "contracts").mkdir(parents=True)
    Path(folder.path, "contracts", "export.csv").write_text(
        f"{','.join(columns)}\n{line}\n"
    )

    preparation.clean_export(spark, folder.path, output_name="ready")
    output_df = UTF8_CSV.read(folder / "ready", cleaning.CLEANED_SCHEMA)
    assert rows(output_df, *values, "start_date", "eff_end_date", "paid") == [
        (*values.values(), None, parse_date("2099-12-21"), 0)
    ]
    assert set(rows(read_report(folder, "ready", "audit"), "removed", "remaining")) == {
        (0, 1)
    }


def test_policy_age_and_status_depend_on_as_of_date(spark, tiny):
    earlier, later = (
        preparation.clean_contracts(spark, tiny, as_of=parse_date(as_of)).toPandas()
        for as_of in ("2023-09-23", "2023-10-24")
    )
    joined = earlier.merge(later, on="contract_ref", suffixes=("", "_later"))
    active = joined[joined.active_later == 1]
    assert len(active) > 0 and (active.policy_age_later > active.policy_age).all()
    assert (joined.active_later <= joined.active).all()


def test_product_join_fills_missing_limits_and_rejects_duplicate_keys(spark):
    contracts = make_df(
        spark,
        "product_code string, policy_age int, insured_age int",
        [("sold", 3, 70), ("draft", 24, 30)],
    )
    sold = {
        "product_code": "sold",
        "main_product_code": "G",
        "product_category": 1,
        "max_age": 65,
    }
    draft = {"product_code": "draft", "max_age": 1, "min_age": 1}

    def enrich(*product_records):
        products = cleaning.clean_products(
            make_df(spark, PRODUCT_SCHEMA, product_records)
        )
        return cleaning.join_product_attributes(contracts, products)

    assert rows(
        enrich(sold, draft), "product_code", "min_age", "max_age", "max_policy_duration"
    ) == [
        ("draft", 0, 70, 24),
        ("sold", 0, 65, 24),
    ]
    with pytest.raises(ValueError, match="sold"):
        enrich(sold, sold)
