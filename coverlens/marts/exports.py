"""The three pseudonymised tables exported outside the company's systems.

Each schema is an allow-list: only the columns it names are exported.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverlens.functions.insurance import IS_PREMIUM
from coverlens.functions.sql import assign, is_in, literal
from coverlens.functions.text import code_pseudonym
from coverlens.marts.activity import roll_up
from coverlens.marts.ledger import (
    AGE_AT_PREMIUM,
    POLICY_AGE_AT_PREMIUM,
    LedgerKeyCounts,
)
from coverlens.marts.policies import Tables, build_master_list
from coverlens.marts.products import build_catalogue
from coverlens.marts.pseudonyms import number_contracts
from coverlens.operators.joins import count_keys, lookup_join
from coverlens.session import run_in_parallel
from coverlens.settings import AS_OF, FOCUS_MAIN_PRODUCT, HEALTH_GROUPS
from coverlens.workspace import materialize

CONTRACT_SCHEMA = """
    contract_ref string, start_date date, end_date date, eff_end_date date, update_date date,
    ref_date date, active int, apply_date date, sign_date date, paid_until date, notice_date date,
    termination_reason string, terminated int, product_code string, main_product_code string,
    main_product_name string, birth_date date, gender string, nationality string,
    holder_country string, expatriate string, additional_insurance string,
    premium_total decimal(28,2), payout_total decimal(28,2), claimed_total decimal(28,2),
    retained_total decimal(28,2), payout_ratio_total double, payout_days_total int,
    claims_total bigint,
    premium_last_year decimal(28,2), payout_last_year decimal(28,2),
    claimed_last_year decimal(28,2), retained_last_year decimal(28,2),
    payout_ratio_last_year double, payout_days_last_year int, claims_last_year bigint,
    premium_active_year decimal(28,2), payout_active_year decimal(28,2),
    claimed_active_year decimal(28,2), retained_active_year decimal(28,2),
    payout_days_active_year int, claims_active_year bigint
"""

PREMIUM_SCHEMA = """
    line_kind string, status_code string, status_name string, birth_date date, nationality string,
    age_at_premium int, policy_age_at_premium int, period_start date, period_end date,
    start_date date, eff_end_date date, premium_amount decimal(18,2), fee_amount decimal(18,2),
    fee_rate double, contract_ref string, product_code string, main_product_code string,
    main_product_name string, deductible decimal(18,2), cmp_private string, zone_model string,
    zone_code string, zone_desc string, country_code string, country_name string,
    product_group string, product_group_name string
"""

PRODUCT_SCHEMA = """
    product_code string, main_product_code string, main_product_name string,
    product_category int, is_health int, group_code bigint, group_name string,
    own_claims_handling string, own_premium_handling string, max_policy_duration int,
    max_renewal_duration int, max_renewals int, min_age int, max_age int, max_sign_age int
"""

_MASKED_PRODUCT_NAME = {"main_product_name": code_pseudonym("main_product_code")}


def _select_schema_columns(df: DataFrame, schema: str) -> DataFrame:
    return df.selectExpr(*StructType.fromDDL(schema).names)


def build_contract_table(
    master: DataFrame, activity: DataFrame, pseudonyms: DataFrame
) -> DataFrame:
    """Return one pseudonymised row per master list contract with ledger activity."""
    joined = activity.join(master, "contract_id").join(pseudonyms, "contract_id")
    return _select_schema_columns(assign(joined, _MASKED_PRODUCT_NAME), CONTRACT_SCHEMA)


def build_contract_table_from_raw(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Run :func:`build_contract_table` on inputs derived from the raw tables."""
    ledger = tables["ledger"]

    def build_counts_and_pseudonyms() -> tuple[DataFrame, DataFrame]:
        line_counts = materialize(count_keys(ledger, ["contract_id"]))
        return line_counts, number_contracts(line_counts)

    master, (line_counts, pseudonyms) = run_in_parallel(
        ledger.sparkSession,
        [
            lambda: materialize(build_master_list(tables, as_of)),
            build_counts_and_pseudonyms,
        ],
    )
    return build_contract_table(
        master, roll_up(ledger, master, as_of, line_counts=line_counts), pseudonyms
    )


def premium_table(
    ledger: DataFrame,
    key_counts: LedgerKeyCounts,
    contract_pseudonyms: DataFrame,
    product_pseudonyms: DataFrame,
    main_product: str = FOCUS_MAIN_PRODUCT,
    product_groups: Sequence[str] = HEALTH_GROUPS,
) -> DataFrame:
    """Return one main product's premium lines with pseudonymised contract ids and product names."""
    product_filter = f"main_product_code = {literal(main_product)}"
    lines = ledger.filter(
        f"{IS_PREMIUM} AND {product_filter} AND {is_in('product_group', product_groups)}"
    )
    name_lookup = product_pseudonyms.filter(product_filter).select(
        "main_product_name", "pseudonym"
    )
    contract_lookup = contract_pseudonyms.select("contract_id", "contract_ref")
    name_counts = key_counts.main_products.filter(product_filter).drop(
        "main_product_code"
    )
    for pseudonyms, counts in (name_lookup, name_counts), (
        contract_lookup,
        key_counts.contracts,
    ):
        join_keys = counts.columns[:1]
        lines = lookup_join(
            lines,
            pseudonyms,
            join_keys,
            "inner",
            key_counts=counts,
            salt_by=["entry_id"],
        )
    derived_columns = {
        "main_product_name": "pseudonym",
        "premium_amount": "net_amount",
        "age_at_premium": AGE_AT_PREMIUM,
        "policy_age_at_premium": POLICY_AGE_AT_PREMIUM,
    }
    return _select_schema_columns(assign(lines, derived_columns), PREMIUM_SCHEMA)


def build_product_table(products: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Return the product catalogue with product names masked."""
    masked = assign(build_catalogue(products, product_groups), _MASKED_PRODUCT_NAME)
    return _select_schema_columns(masked, PRODUCT_SCHEMA)
