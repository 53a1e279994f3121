"""Jobs for premium income breakdowns, size classification, and price adjustment analysis."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlens.marts import exports
from coverlens.marts.ledger import POLICY_AGE_AT_PREMIUM
from coverlens.marts.regions import with_sales_region
from coverlens.operators import metrics
from coverlens.operators.grouping import aggregate_grouping_sets, group_apply
from coverlens.operators.kernel_machines import KernelParams
from coverlens.operators.numbering import mark_best
from coverlens.operators.voting import METRICS
from coverlens.plans import marts
from coverlens.plans.loading import country_list_load
from coverlens.plans.reporting import publish_report
from coverlens.sales import (
    adjustments,
    cancellations,
    monthly,
    overview,
    response,
    size_classes,
)
from coverlens.sales.bridge import build_year_on_year_bridge
from coverlens.sales.lines import (
    select_health_lines,
    select_premium_lines,
    prepare,
    with_effective_tariff,
)
from coverlens.session import count_small_splits
from coverlens.settings import (
    AS_OF,
    HEALTH_GROUPS,
    SERIES_CUT_OFF,
    UNIFIED_ZONES,
    UNKNOWN_COUNTRY,
)
from coverlens.sources.adjustments import parse_adjustments
from coverlens.sources.csv_files import LATIN1_CSV, SEMICOLON_CSV, UTF8_CSV, CsvFormat
from coverlens.sources.storage import Folder, resolve_output_folder, publish_table
from coverlens.sources.tables import RawTables

__all__ = [
    "sales_lines_prepare",
    "sales_overview",
    "premium_by_region",
    "zone_premium_levels",
    "premium_bridge",
    "monthly_contracts_approx",
    "amount_quartiles_approx",
    "cancelled_premium_rank",
    "status_drilldown",
    "last_adjustment_asof",
    "adjustment_impact",
    "adjustment_before_after",
    "adjustment_response",
    "zone_change_retention",
    "monthly_sales_table",
    "sales_class_knn",
    "confusion_matrix",
    "classification_report",
    "knn_sweep",
    "sales_class_svm",
]

SALES_TABLE = "monthly_sales"

OVERVIEW_GROUPINGS = {
    "month": ("main_product_code", "premium_month"),
    "month_zone": ("main_product_code", "premium_month", "zone_desc"),
    "policy_age": ("main_product_code", "policy_age_at_premium"),
}
OVERVIEW_AGGREGATES = {"premium": ("sum", "mean"), "contract": ("count", "nunique")}

# Each line yields about two (group, contract) pairs, and the counting task holds each pair twice.
_OVERVIEW_TASKS_PER_SPLIT = 4


def _load_premium_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return select_premium_lines(RawTables(spark, source_dir)["ledger"])


def _load_overview_lines(
    spark: SparkSession,
    source_dir: str,
    product_groups: Sequence[str] | None = HEALTH_GROUPS,
) -> DataFrame:
    ledger = RawTables(spark, source_dir)["ledger"]
    return select_health_lines(ledger, product_groups=product_groups).selectExpr(
        "*",
        f"{POLICY_AGE_AT_PREMIUM} AS policy_age_at_premium",
        "net_amount AS premium",
        "contract_id AS contract",
    )


def _build_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.build_sales_table(
        select_health_lines(RawTables(spark, source_dir)["ledger"])
    )


def sales_lines_prepare(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    zones: Mapping[str, str] = UNIFIED_ZONES,
) -> DataFrame:
    """Export premium lines, enrich them with months, zones, regions and tariffs, and write CSV."""
    output = resolve_output_folder(spark, output_dir)
    marts.premium_extract(spark, source_dir, output.path)
    lines = prepare(
        LATIN1_CSV.read(output / marts.PREMIUM_EXPORT, exports.PREMIUM_SCHEMA),
        RawTables(spark, source_dir)["tariff_versions"],
        country_list_load(spark, source_dir),
        zones,
    )
    return UTF8_CSV.publish(lines, output / "sales_lines")


def sales_overview(
    spark: SparkSession,
    source_dir: str,
    *,
    groupings: Mapping[str, Sequence[str]] = OVERVIEW_GROUPINGS,
    aggregates: Mapping[str, Sequence[str]] = OVERVIEW_AGGREGATES,
) -> DataFrame:
    """Break down each main product's premium and contracts by month, zone and policy age."""
    lines = _load_overview_lines(spark, source_dir)
    num_partitions = _OVERVIEW_TASKS_PER_SPLIT * count_small_splits(lines)
    return aggregate_grouping_sets(
        lines, groupings, aggregates, partitions=num_partitions
    )


def premium_by_region(
    spark: SparkSession, source_dir: str, *, product_groups: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate premium and contracts by main product, region of origin and region of stay.

    All product groups are included unless ``product_groups`` is given.
    """
    countries = country_list_load(spark, source_dir)
    lines = _load_overview_lines(spark, source_dir, product_groups).select(
        "main_product_code", "nationality", "country_code", *OVERVIEW_AGGREGATES
    )
    lines = with_sales_region(lines, countries, "nationality", "origin")
    lines = with_sales_region(lines, countries, "country_code", "stay")
    lines_with_regions = lines.fillna(UNKNOWN_COUNTRY, ["origin", "stay"])
    return group_apply(
        lines_with_regions, ["main_product_code", "origin", "stay"], OVERVIEW_AGGREGATES
    )


def zone_premium_levels(
    spark: SparkSession,
    source_dir: str,
    *,
    model_zone: str | None = None,
    zone: str | None = None,
    cut_off: date = SERIES_CUT_OFF,
) -> DataFrame:
    """Aggregate each main product's monthly premium overall, by model zone and by unified zone."""
    ledger = RawTables(spark, source_dir)["ledger"]
    lines = select_health_lines(
        ledger, before=cut_off, model_zone=model_zone, zone=zone
    )
    return overview.aggregate_by_zone_level(lines)


def premium_bridge(
    spark: SparkSession, source_dir: str, *, cut_off: date = SERIES_CUT_OFF
) -> DataFrame:
    """Break down each main product's year-on-year change in monthly premium by cause."""
    tables = RawTables(spark, source_dir)
    return build_year_on_year_bridge(
        select_health_lines(tables["ledger"], before=cut_off),
        tables["policies"],
        cut_off,
    )


def monthly_contracts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct paying contracts per main product by month, by year and overall."""
    return overview.estimate_paying_contracts(_load_premium_lines(spark, source_dir))


def amount_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quartiles and the 99th percentile of premium and payout amounts per main product."""
    return overview.estimate_amount_quantiles(RawTables(spark, source_dir)["ledger"])


def cancelled_premium_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank contracts by total cancelled premium."""
    return cancellations.ranking(_load_premium_lines(spark, source_dir))


def status_drilldown(
    spark: SparkSession, source_dir: str, *, position: int = 0
) -> DataFrame:
    """Return the premium history of the contract at ``position`` in the cancelled-premium ranking.

    Negative positions count from the end. An out-of-range position raises ``IndexError``.
    """
    lines = _load_premium_lines(spark, source_dir)
    return cancellations.get_premium_history(
        lines, cancellations.get_contract_at_rank(lines, position)
    )


def last_adjustment_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of join each premium line to the tariff version in effect at the start of its month."""
    lines = _load_premium_lines(spark, source_dir).select(
        "entry_id", "contract_id", "product_code", "premium_month", "net_amount"
    )
    return with_effective_tariff(lines, RawTables(spark, source_dir)["tariff_versions"])


def adjustment_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the premium impact of price adjustments per product and month."""
    prices = parse_adjustments(RawTables(spark, source_dir)["adjustment_files"]).valid
    return adjustments.compute_monthly_impact(
        _load_premium_lines(spark, source_dir), prices
    )


def adjustment_before_after(
    spark: SparkSession, source_dir: str, *, months: int = 12
) -> DataFrame:
    """Compare premium, contracts and notices before and after each price adjustment."""
    tables = RawTables(spark, source_dir)
    return adjustments.compare_before_and_after(
        select_premium_lines(tables["ledger"]),
        tables["policies"],
        tables["tariff_versions"],
        months,
    )


def adjustment_response(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warning_months: int = 3,
) -> DataFrame:
    """Estimate each price adjustment's effect net of churn, controlling for growth and seasonality.

    The row with a null product and date is the total, which is far more reliable than the others.
    """
    tables = RawTables(spark, source_dir)
    return response.estimate_net_effect(
        select_premium_lines(tables["ledger"]),
        tables["policies"],
        parse_adjustments(tables["adjustment_files"]).valid,
        as_of=as_of,
        warning_months=warning_months,
    )


def zone_change_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's contract retention after the switch to the new zone model."""
    tables = RawTables(spark, source_dir)
    return adjustments.compute_zone_retention(
        select_premium_lines(tables["ledger"]), tables["tariff_versions"]
    )


def monthly_sales_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly sales table by product and zone and write it as semicolon-separated CSV."""
    folder = resolve_output_folder(spark, output_dir) / SALES_TABLE
    return SEMICOLON_CSV.publish(_build_sales_table(spark, source_dir), folder)


def _predict_knn_size_classes(
    sales: DataFrame, neighbours: Mapping[str, int], queries: DataFrame | None = None
) -> DataFrame:
    k_values_by_metric = {metric: [k] for metric, k in neighbours.items()}
    labelled_months = size_classes.build_labelled_months(sales)
    return size_classes.classify_with_knn(labelled_months, k_values_by_metric, queries)


def sales_class_knn(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    neighbours: Mapping[str, int] = size_classes.NEIGHBOURS,
    feature_csv: str | None = None,
) -> DataFrame:
    """Predict each test month's size class with k-NN and report the accuracy.

    ``neighbours`` maps each distance metric to its k. ``feature_csv`` is an optional
    semicolon-separated file of extra months, whose predictions are written to ``supplied_months``.
    """
    output = resolve_output_folder(spark, output_dir)
    monthly_sales_table(spark, source_dir, output.path)
    sales = SEMICOLON_CSV.read(output / SALES_TABLE, monthly.SALES_TABLE_SCHEMA)
    if feature_csv:
        queries = CsvFormat(";").read(
            Folder(spark, feature_csv), size_classes.FEATURE_SCHEMA
        )
        publish_table(
            _predict_knn_size_classes(sales, neighbours, queries),
            output / "supplied_months",
        )
    columns = [*monthly.SERIES_MONTH_KEY, "metric", "k", "actual", "predicted"]
    predictions = publish_table(
        _predict_knn_size_classes(sales, neighbours).select(*columns),
        output / "sales_class_knn",
    )
    publish_report(
        output,
        "sales_class_knn",
        accuracy=metrics.accuracy(predictions, ["metric", "k"]),
    )
    return predictions


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the confusion matrix of the k-NN size class predictions for each distance metric."""
    predictions = _predict_knn_size_classes(
        _build_sales_table(spark, source_dir), size_classes.NEIGHBOURS
    )
    return metrics.confusion_table(predictions, ["metric"])


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report precision, recall and F1 for the k-NN size class predictions."""
    predictions = _predict_knn_size_classes(
        _build_sales_table(spark, source_dir), size_classes.NEIGHBOURS
    )
    return metrics.class_scores(predictions, ["metric"])


def knn_sweep(
    spark: SparkSession, source_dir: str, *, most_neighbours: int = 19
) -> DataFrame:
    """Evaluate accuracy for each k up to ``most_neighbours`` and flag the best k per metric."""
    labelled_months = size_classes.build_labelled_months(
        _build_sales_table(spark, source_dir)
    )
    k_values_by_metric = dict.fromkeys(METRICS, range(1, most_neighbours + 1))
    predictions = size_classes.classify_with_knn(labelled_months, k_values_by_metric)
    return mark_best(
        metrics.accuracy(predictions, ["metric", "k"]), ["metric"], "correct DESC, k"
    )


def sales_class_svm(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    grid: Sequence[KernelParams] = size_classes.SVM_GRID,
) -> DataFrame:
    """Predict each test month's size class with a tuned support-vector classifier."""
    output = resolve_output_folder(spark, output_dir)
    labelled_months = size_classes.build_labelled_months(
        _build_sales_table(spark, source_dir)
    )
    predictions = publish_table(
        size_classes.classify_with_svm(labelled_months, grid),
        output / "sales_class_svm",
    )
    publish_report(
        output,
        "sales_class_svm",
        accuracy=metrics.accuracy(predictions),
        confusion=metrics.confusion_table(predictions),
    )
    return predictions
