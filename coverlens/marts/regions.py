"""Country-to-region lookups. The home market and unknown countries each form their own region."""

from pyspark.sql import DataFrame

from coverlens.functions.sql import exprs, is_in, literal, quoted
from coverlens.operators.joins import lookup_join
from coverlens.settings import UNKNOWN_COUNTRY

HOME_CODE = "DE"
HOME_NAME = "Germany"


def _with_region(
    contracts: DataFrame,
    column: str,
    home_country: str,
    region_lookup: DataFrame,
    prefix: str,
) -> DataFrame:
    def build_region_expr(level: str) -> str:
        unknown = literal(UNKNOWN_COUNTRY)
        return (
            f"CASE coalesce({column}, {unknown}) WHEN {unknown} THEN {unknown} "
            f"WHEN {literal(home_country)} THEN {literal(HOME_NAME)} "
            f"ELSE coalesce(place.{level}, {column}) END AS {prefix}_{level}"
        )

    joined = lookup_join(contracts, region_lookup.toDF(column, "place"), [column])
    return joined.selectExpr(
        "* EXCEPT (place)", build_region_expr("region"), build_region_expr("subregion")
    )


def with_contract_regions(contracts: DataFrame, countries: DataFrame) -> DataFrame:
    """Add region and subregion columns for the ``nationality`` code and ``holder_country`` name.

    Unmatched countries fall back to the input value, so the new columns are never null.
    """
    regions_by_code = countries.selectExpr("country_code", "struct(region, subregion)")
    regions_by_name = countries.groupBy("country_name").agg(
        *exprs("max_by(struct(region, subregion), country_code)")
    )
    contracts = _with_region(
        contracts, "nationality", HOME_CODE, regions_by_code, "nation"
    )
    return _with_region(
        contracts, "holder_country", HOME_NAME, regions_by_name, "holder"
    )


def with_sales_region(
    df: DataFrame, countries: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Add the sales region for a country code column, or null for unmatched codes."""
    code = quoted(column)
    regions = countries.selectExpr(f"country_code AS {code}", "region AS _region")
    return lookup_join(df, regions, [column]).selectExpr(
        "* EXCEPT (_region)",
        f"if({is_in(code, [HOME_CODE, UNKNOWN_COUNTRY])}, {code}, _region) AS {quoted(output_column)}",
    )
