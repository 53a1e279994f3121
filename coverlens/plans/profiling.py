"""Jobs that profile the ledger and contracts, computing the statistics for exploratory charts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DecimalType, NumericType

from coverlens.churn import terminations
from coverlens.churn.features import (
    CHURN_RATES,
    COUNTRY_COLUMNS,
    ONE_HOT_CATEGORIES,
    RARE_LOCATION_FALLBACKS,
    TARGETS,
)
from coverlens.functions.insurance import IS_CLAIM, IS_PREMIUM
from coverlens.marts.activity import roll_up
from coverlens.operators import correlation, distributions, profiling, quantiles
from coverlens.operators.encoding import level_totals
from coverlens.operators.grouping import value_shares
from coverlens.operators.reshape import get_columns_by_type
from coverlens.plans.marts import contract_activity, policy_master
from coverlens.plans.preparation import (
    cleaned_contracts,
    materialize_contract_export,
    materialize_contracts_with_regions,
)
from coverlens.settings import AS_OF
from coverlens.sources.tables import RawTables
from coverlens.workspace import materialize

__all__ = [
    "null_profile",
    "missingness_compare",
    "describe_numeric",
    "describe_categorical",
    "density_curve",
    "contract_null_profile",
    "describe_contracts",
    "histogram_by_label",
    "correlation_matrix",
    "outlier_columns",
    "target_correlation",
    "churn_rate_timeline",
    "termination_reasons",
    "churn_by_category",
    "churn_by_quartile",
]

COMPARED_COLUMNS = (
    "line_kind",
    "status_code",
    "cmp_private",
    "zone_desc",
    "net_amount",
)
HISTOGRAM_MEASURES = (
    "premium_total",
    "claimed_total",
    "claims_total",
    "payout_days_total",
)
CATEGORIES = (
    *TARGETS,
    "main_product_code",
    *COUNTRY_COLUMNS,
    "expatriate",
    "additional_insurance",
    "paid",
)
QUARTILE_FEATURES = (
    "insured_age",
    "premium_active_year",
    "claimed_total",
    "payout_days_total",
)


def null_profile(
    spark: SparkSession, source_dir: str, *, table: str = "ledger"
) -> DataFrame:
    """Count missing values per column of a raw table and rank the ten columns with the most."""
    return profiling.profile_missing_values(RawTables(spark, source_dir)[table])


def missingness_compare(
    spark: SparkSession,
    source_dir: str,
    *,
    gappy: str = "nationality",
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Compare ledger lines with and without a ``gappy`` value to check if missingness is random."""
    ledger = RawTables(spark, source_dir)["ledger"]
    return profiling.compare_missing(ledger, gappy, columns).withColumnRenamed(
        "rows", "lines"
    )


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each monetary column of the ledger, with exact quartiles."""
    ledger = RawTables(spark, source_dir)["ledger"]
    return quantiles.describe_numbers(ledger, get_columns_by_type(ledger, DecimalType))


def describe_categorical(
    spark: SparkSession, source_dir: str, *, table: str = "ledger"
) -> DataFrame:
    """Summarise each string column of a raw table, including its most frequent value."""
    return profiling.describe_text(RawTables(spark, source_dir)[table])


def density_curve(
    spark: SparkSession, source_dir: str, *, points: int = 200
) -> DataFrame:
    """Compute kernel density estimates of premium and payout amounts over the full ledger."""
    lines = RawTables(spark, source_dir)["ledger"].filter(f"{IS_PREMIUM} OR {IS_CLAIM}")
    return distributions.kernel_density(lines, "net_amount", ["line_kind"], points)


def contract_null_profile(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count missing values per column of the contract export before cleaning."""
    return profiling.profile_missing_values(
        materialize_contract_export(spark, source_dir, as_of=as_of)
    )


def describe_contracts(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarise each numeric column of the cleaned contracts, with exact quartiles."""
    contracts = cleaned_contracts(spark, source_dir, as_of=as_of)
    return quantiles.describe_numbers(
        contracts, get_columns_by_type(contracts, NumericType)
    )


def histogram_by_label(
    spark: SparkSession,
    source_dir: str,
    *,
    columns: Sequence[str] = HISTOGRAM_MEASURES,
    bins: int = 10,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute histograms of activity measures for terminated and other contracts on shared bins."""
    policies = materialize(policy_master(spark, source_dir, as_of=as_of))
    activity = roll_up(RawTables(spark, source_dir)["ledger"], policies, as_of)
    contracts = materialize(
        activity.join(policies, "contract_id").select("terminated", *columns)
    )
    label_filters = {
        "terminated_contracts": "terminated = 1",
        "other_contracts": "terminated = 0",
    }
    return distributions.histogram(contracts, columns, label_filters, bins)


def _load_activity_measures(
    spark: SparkSession, source_dir: str, *, as_of: date
) -> DataFrame:
    return contract_activity(spark, source_dir, as_of=as_of).drop(
        "contract_id", "update_date"
    )


def correlation_matrix(
    spark: SparkSession, source_dir: str, *, strong: float = 0.9, as_of: date = AS_OF
) -> DataFrame:
    """Correlate all contract activity measures and flag highly correlated pairs."""
    measures = _load_activity_measures(spark, source_dir, as_of=as_of)
    matrix = correlation.correlate_columns(measures, measures.columns, strong)
    return matrix.withColumnRenamed("rows", "contracts")


def outlier_columns(
    spark: SparkSession, source_dir: str, *, count: int = 4, as_of: date = AS_OF
) -> DataFrame:
    """Return box-plot statistics for the contract measures with the largest relative range."""
    measures = materialize(_load_activity_measures(spark, source_dir, as_of=as_of))
    top_ranges = materialize(
        profiling.rank_by_relative_range(measures, measures.columns, count)
    )
    top_columns = [row.column_name for row in top_ranges.collect()]
    box_stats = quantiles.box_statistics(measures, top_columns or measures.columns)
    return top_ranges.join(box_stats, "column_name").selectExpr(
        "position", "* EXCEPT (position)"
    )


def target_correlation(
    spark: SparkSession, source_dir: str, *, count: int = 20, as_of: date = AS_OF
) -> DataFrame:
    """Rank the encoded contract features that correlate most with each churn target."""
    contracts = materialize_contracts_with_regions(spark, source_dir, as_of=as_of)
    measure_columns = get_columns_by_type(contracts, NumericType, BooleanType)
    features = [name for name in measure_columns if name not in TARGETS]
    level_stats = level_totals(
        contracts, ONE_HOT_CATEGORIES, TARGETS, RARE_LOCATION_FALLBACKS
    )
    measure_correlations = correlation.correlate_with_targets(
        contracts, features, TARGETS
    )
    level_correlations = correlation.correlate_levels(level_stats, TARGETS)
    return correlation.top_correlations(
        measure_correlations.unionByName(level_correlations), count
    )


def churn_rate_timeline(
    spark: SparkSession,
    source_dir: str,
    *,
    date_columns: Sequence[str] = ("start_date", "eff_end_date"),
) -> DataFrame:
    """Compute termination rates by year and month of the contract start and effective end dates."""
    return terminations.churn_rates_by_period(
        policy_master(spark, source_dir), date_columns
    )


def termination_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each reason's share of terminated contracts, and order the numeric reason codes."""
    return terminations.summarize_termination_reasons(policy_master(spark, source_dir))


def churn_by_category(
    spark: SparkSession,
    source_dir: str,
    *,
    features: Sequence[str] = CATEGORIES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute cleaned contract counts and churn rates for each category level and target value."""
    level_stats = value_shares(
        cleaned_contracts(spark, source_dir, as_of=as_of), features, CHURN_RATES
    )
    return level_stats.withColumnsRenamed(
        {"column_name": "feature", "rows": "contracts"}
    )


def churn_by_quartile(
    spark: SparkSession,
    source_dir: str,
    *,
    features: Sequence[str] = QUARTILE_FEATURES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare termination rates across quartile bins of contract measures."""
    quartile_rates = quantiles.rates_by_quartile(
        cleaned_contracts(spark, source_dir, as_of=as_of), features, CHURN_RATES
    )
    return quartile_rates.withColumnsRenamed(
        {"column_name": "feature", "rows": "contracts"}
    )
