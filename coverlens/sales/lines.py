"""Filtering and enrichment of premium lines for sales analysis."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from coverlens.functions.dates import calendar_months, month_start
from coverlens.functions.insurance import IS_PREMIUM, MODEL_ZONE, unified_zone
from coverlens.functions.sql import all_of, is_in, literal
from coverlens.marts.regions import with_sales_region
from coverlens.operators.joins import as_of_lookup
from coverlens.settings import HEALTH_GROUPS, UNIFIED_ZONES

_PREMIUM_MONTH_EXPR = f"{month_start('period_start')} AS premium_month"


def select_premium_lines(ledger: DataFrame) -> DataFrame:
    """Select premium lines, assigning each fully to the ``premium_month`` its period starts in."""
    return ledger.filter(IS_PREMIUM).selectExpr("*", _PREMIUM_MONTH_EXPR)


def select_health_lines(
    ledger: DataFrame,
    *,
    before: date | None = None,
    model_zone: str | None = None,
    zone: str | None = None,
    product_groups: Sequence[str] | None = HEALTH_GROUPS,
    zones: Mapping[str, str] = UNIFIED_ZONES,
) -> DataFrame:
    """Select health insurance premium lines and add ``model_zone`` and ``zone_united``.

    Optionally filter by periods starting ``before`` a date, by a ``model_zone`` such as 'M1/2', or
    by a unified ``zone``. Pass ``product_groups=None`` to include fees and all other groups.
    """
    conditions = (
        [] if product_groups is None else [is_in("product_group", product_groups)]
    )
    if before:
        conditions.append(f"period_start < {literal(before)}")
    if model_zone:
        conditions.append(f"model_zone = {literal(model_zone)}")
    if zone:
        conditions.append(f"zone_united = {literal(zone)}")
    lines_with_zones = select_premium_lines(ledger).selectExpr(
        "*", f"{MODEL_ZONE} AS model_zone", f"{unified_zone(zones)} AS zone_united"
    )
    return lines_with_zones.filter(all_of(conditions))


def with_effective_tariff(lines: DataFrame, tariff_versions: DataFrame) -> DataFrame:
    """Add the tariff version in effect at the start of each line's month, and its age in months."""
    versions = tariff_versions.selectExpr(
        "product_code", "tariff_code", "valid_from AS last_adjustment_date"
    )
    return as_of_lookup(
        lines,
        versions,
        ["product_code"],
        at="premium_month",
        valid_from="last_adjustment_date",
    ).selectExpr(
        "*",
        f"{calendar_months('last_adjustment_date', 'premium_month')} AS months_since",
    )


def prepare(
    extract: DataFrame,
    tariff_versions: DataFrame,
    countries: DataFrame,
    zones: Mapping[str, str] = UNIFIED_ZONES,
) -> DataFrame:
    """Enrich the premium extract with months, zones, regions and tariffs, dropping undated rows."""
    lines = extract.filter("period_start IS NOT NULL").selectExpr(
        "*", _PREMIUM_MONTH_EXPR
    )
    lines = with_effective_tariff(lines, tariff_versions)
    lines = with_sales_region(lines, countries, "nationality", "nation_region")
    lines = with_sales_region(lines, countries, "country_code", "country_region")
    return lines.selectExpr(
        "contract_ref",
        "product_code",
        "status_code",
        "zone_desc",
        f"{MODEL_ZONE} AS model_zone",
        f"{unified_zone(zones)} AS zone_united",
        "nation_region",
        "country_region",
        "premium_month",
        "birth_date",
        "start_date",
        "eff_end_date",
        f"{month_start('start_date')} AS policy_start_month",
        "last_adjustment_date",
        "age_at_premium",
        "policy_age_at_premium",
        f"{calendar_months('start_date', 'period_start')} AS policy_age_months",
        "premium_amount",
    )
