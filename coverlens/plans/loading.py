"""Jobs that parse raw files and string columns into typed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverlens.functions.sql import literal
from coverlens.marts.policies import build_master_list
from coverlens.marts.regions import with_contract_regions, with_sales_region
from coverlens.operators import date_columns
from coverlens.operators.reshape import union_by_name, distinct_values
from coverlens.session import run_in_parallel
from coverlens.sources.adjustments import parse_adjustments, read_adjustment_folder
from coverlens.sources.countries import parse_country_lists, read_country_file
from coverlens.sources.storage import resolve_output_folder, publish_table
from coverlens.sources.tables import RawTables
from coverlens.workspace import materialize

__all__ = [
    "adjustments_load",
    "country_list_load",
    "region_lookup",
    "ledger_country_regions",
    "coerce_dates_by_name",
    "infer_date_columns",
]


def adjustments_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the price adjustment files into a typed table and quarantine invalid rows.

    Reads from ``csv_dir`` if provided, otherwise from the source folder.
    """
    if csv_dir:
        raw_lines_df = read_adjustment_folder(spark, csv_dir)
    else:
        raw_lines_df = RawTables(spark, source_dir)["adjustment_files"]
    valid_df, rejected_df = parse_adjustments(raw_lines_df)
    publish_table(
        rejected_df, resolve_output_folder(spark, output_dir) / "adjustment_quarantine"
    )
    return valid_df


def country_list_load(
    spark: SparkSession, source_dir: str, *, json_file: str | None = None
) -> DataFrame:
    """Parse the saved country lists, or a single ``json_file``, into codes, names and regions."""
    if json_file:
        return parse_country_lists(read_country_file(spark, json_file))
    return parse_country_lists(RawTables(spark, source_dir)["country_lists"])


def region_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each contract's regions by insured person nationality and policyholder country."""
    contracts_df = build_master_list(RawTables(spark, source_dir))
    return with_contract_regions(
        contracts_df, country_list_load(spark, source_dir)
    ).select(
        "contract_id",
        "nation_region",
        "nation_subregion",
        "holder_region",
        "holder_subregion",
    )


def ledger_country_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct country codes in the ledger with their sales regions."""
    ledger_df = RawTables(spark, source_dir)["ledger"]
    country_codes_df = distinct_values(
        ledger_df, ["nationality", "country_code"], "country_code"
    )
    return with_sales_region(
        country_codes_df, country_list_load(spark, source_dir), "country_code", "region"
    )


def coerce_dates_by_name(
    spark: SparkSession,
    source_dir: str,
    *,
    fragments: Sequence[str] = date_columns.DATE_NAME_FRAGMENTS,
) -> DataFrame:
    """Cast price validity columns to dates, nulling invalid values and filling open end dates."""
    prices_df = RawTables(spark, source_dir)["premium_definitions"].select(
        "tariff_code",
        "product_code",
        "zone_code",
        "min_age",
        "max_age",
        "eff_start_date",
        "start_date",
        "end_date",
        "eff_end_date",
    )
    return date_columns.coerce_by_name(prices_df, fragments)


def infer_date_columns(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    table_names: Sequence[str] = ("ledger", "premium_definitions"),
) -> DataFrame:
    """Detect string columns that contain only dates.

    Each table is registered as the temporary view ``<table>_typed``, with only those columns cast.
    If ``output_dir`` is set, the table is also published there under the same name.
    """
    tables = RawTables(spark, source_dir)

    def detect_and_cast_dates(name: str) -> DataFrame:
        detection_results_df = materialize(date_columns.detect_dates(tables[name]))
        typed_df = date_columns.convert_detected_dates(
            tables[name], detection_results_df
        )
        typed_df.createOrReplaceTempView(f"{name}_typed")
        if output_dir:
            publish_table(
                typed_df, resolve_output_folder(spark, output_dir) / f"{name}_typed"
            )
        return detection_results_df.selectExpr(f"{literal(name)} AS table_name", "*")

    return union_by_name(
        run_in_parallel(
            spark, [partial(detect_and_cast_dates, name) for name in table_names]
        )
    )
