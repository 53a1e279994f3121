"""The product catalogue and its price lists."""

from datetime import date

from pyspark.sql import DataFrame

from coverlens.functions.sql import exprs
from coverlens.functions.text import code_pseudonym, flag, product_family
from coverlens.marts.policies import IS_SIGNED_NOT_CANCELLED, has_ended
from coverlens.operators.joins import lookup_join, materialize_for_size_check
from coverlens.settings import AS_OF

HEALTH_CATEGORY = 1


def build_catalogue(products: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Enrich products with their group name and a health cover flag."""
    return lookup_join(products, product_groups, ["group_code"]).selectExpr(
        "*", f"{flag(f'product_category = {HEALTH_CATEGORY}')} AS is_health"
    )


def build_name_map(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Map each product to the stable pseudonym and ledger names of its main product."""
    ledger_names = materialize_for_size_check(
        ledger.filter("main_product_name <> ''")
        .selectExpr("main_product_code", "main_product_name AS ledger_name")
        .distinct()
    )
    return lookup_join(products, ledger_names, ["main_product_code"]).selectExpr(
        "product_code",
        "short_name",
        "main_product_code",
        f"""{code_pseudonym("coalesce(main_product_code, '')")} AS main_pseudonym""",
        "ledger_name",
    )


def build_price_matrix(
    price_lines: DataFrame, versions: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each price line to its tariff version and product hierarchy."""
    hierarchy = products.select(
        "product_code",
        "main_product_name",
        "product_family",
        "sub_product_code",
        "sub_product_name",
    )
    return lookup_join(
        lookup_join(price_lines, versions, ["tariff_code"]), hierarchy, ["product_code"]
    )


def join_version_dates(definitions: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the version start date to prices by zone and age band, dropping unknown versions."""
    start_dates = versions.selectExpr("tariff_code", "valid_from AS adjustment_date")
    return lookup_join(definitions, start_dates, ["tariff_code"], "inner").selectExpr(
        "tariff_code",
        "product_code",
        "product_name",
        f"{product_family('product_code')} AS product_family",
        "adjustment_date",
        "* EXCEPT (tariff_code, product_code, product_name, adjustment_date)",
    )


def compute_product_usage(
    products: DataFrame,
    policies: DataFrame,
    definitions: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count active contracts and price adjustments per product.

    The first price list is not an adjustment, so a product with no price lists gets -1. Both
    sides are aggregated before joining to avoid fan-out.
    """
    active_counts = (
        policies.filter(f"{IS_SIGNED_NOT_CANCELLED} AND NOT {has_ended(as_of)}")
        .groupBy("product_code")
        .agg(*exprs("count(*) AS contracts"))
    )
    price_list_counts = definitions.groupBy("product_code").agg(
        *exprs("count(DISTINCT tariff_code) AS price_lists")
    )
    joined = products.join(active_counts, "product_code", "left")
    return joined.join(price_list_counts, "product_code", "left").selectExpr(
        "product_code",
        "product_name",
        "main_product_code",
        "main_product_name",
        "product_family",
        "coalesce(contracts, 0) AS active_policies",
        "coalesce(price_lists, 0) - 1 AS adjustments",
    )
