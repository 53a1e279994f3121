"""Feature engineering and forecast eligibility checks for monthly series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from coverlens.functions.dates import calendar_months, month_number, month_start
from coverlens.functions.sql import all_not_null, exprs, literal, over, quoted
from coverlens.session import get_shuffle_partitions
from coverlens.settings import SERIES_CUT_OFF, SPLIT_YEAR

SEASON_LENGTH = 12
FEATURE_SETS = ("calendar", "lags", "both")
CALENDAR_PARTS = {
    "quarter_no": "quarter(premium_month)",
    "month_no": "month(premium_month)",
    "year_no": "year(premium_month)",
}


@dataclass(frozen=True)
class ForecastSetup:
    """Configuration for the train/test split, forecast horizon and feature set.

    Months before ``split_year`` form the training set, and the rest up to ``cut_off`` form the
    test set. The next ``horizon`` months are forecast. ``features`` is 'calendar', 'lags' or
    'both'; the time index is always included. At most ``series_per_pool`` series (default 256)
    share a tree model. Larger pools are more accurate but need more memory and time per task.
    """

    lag_count: int = 12
    split_year: int = SPLIT_YEAR
    horizon: int = 6
    features: str = "both"
    cut_off: date = SERIES_CUT_OFF
    min_train_months: int = 36
    series_per_pool: int | None = None

    def __post_init__(self) -> None:
        if self.features not in FEATURE_SETS:
            raise ValueError(
                f"Unknown features {self.features!r}; choose one of {FEATURE_SETS}."
            )
        sizes = self.lag_count, self.horizon, self.series_per_pool
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError(
                "The lag count, the pool size and the horizon must be at least 1."
            )

    @property
    def split_date(self) -> date:
        """The first test month."""
        return date(self.split_year, 1, 1)

    @property
    def last_month(self) -> str:
        """A SQL expression for the last month before the cut-off."""
        return month_start(f"date_sub({literal(self.cut_off)}, 1)")

    @property
    def calendar_parts(self) -> dict[str, str]:
        """SQL expressions for the enabled calendar features, keyed by name."""
        return {} if self.features == "lags" else CALENDAR_PARTS

    @property
    def lags(self) -> list[str]:
        """The names of the enabled lag features, most recent first."""
        num_lags = 0 if self.features == "calendar" else self.lag_count
        return [f"lag{lag}" for lag in range(1, num_lags + 1)]

    @property
    def feature_names(self) -> list[str]:
        """All feature names, in model input order."""
        return [*self.calendar_parts, "time_index", *self.lags]


def repartition_by_series(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key across all shuffle partitions.

    Series are small but compute-heavy, and adaptive query execution would otherwise coalesce
    the partitions by size.
    """
    return monthly.repartition(get_shuffle_partitions(monthly.sparkSession), *keys)


def collect_in_month_order(value: str, condition: str = "true") -> str:
    """Return a SQL aggregate that collects a series' values into an array sorted by month."""
    entries = f"collect_list(struct(premium_month, {value} AS value)) FILTER (WHERE {condition})"
    return f"sort_array({entries}).value"


def time_index(keys: Sequence[str]) -> str:
    """Return SQL for a row's zero-based index in its series, not counting missing months."""
    return f"(row_number() {over(keys, month_number('premium_month'))} - 1)"


def with_features(
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup = ForecastSetup(),
    split_date: date | None = None,
) -> DataFrame:
    """Add calendar features, time index, lags, first difference, log premium and ``split``.

    Lags are calendar-based and null if the lagged month is missing, whereas the difference uses
    the previous row. ``split`` is null if any lag is null. ``split_date`` overrides the split year.
    """

    def build_window(frame: str = "") -> str:
        return over(keys, "_month_number", frame)

    lag_exprs = (
        f"max(premium) {build_window(f'RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING')} AS {name}"
        for lag, name in enumerate(setup.lags, start=1)
    )
    premium_type = monthly.schema["premium"].dataType.simpleString()
    split_expr = f"if(premium_month < {literal(split_date or setup.split_date)}, 'train', 'test')"
    return (
        monthly.selectExpr("*", f"{month_number('premium_month')} AS _month_number")
        .selectExpr(
            *map(quoted, keys),
            "premium_month",
            "premium",
            *(f"{expr} AS {name}" for name, expr in setup.calendar_parts.items()),
            f"row_number() {build_window()} - 1 AS time_index",
            *lag_exprs,
            f"CAST(premium - lag(premium) {build_window()} AS {premium_type}) AS difference",
            "ln(premium) AS log_premium",
        )
        .selectExpr("*", f"if({all_not_null(setup.lags)}, {split_expr}, NULL) AS split")
    )


def apply_transforms(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series in long format, once per ``transform``: 'none', 'difference' and 'log'.

    The difference is null on the first row. If a series has any non-positive value, all of its
    log values are null.
    """
    transformed_df = monthly.selectExpr(
        *map(quoted, keys),
        "premium_month",
        "double(premium) AS none",
        f"double(premium - lag(premium) {over(keys, 'premium_month')}) AS difference",
        f"if(min(premium) {over(keys)} > 0, ln(premium), NULL) AS log",
    )
    return transformed_df.unpivot(
        [*map(quoted, keys), "premium_month"], None, "transform", "premium"
    )


def get_longest_runs(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' longest run of consecutive months, with its length as ``months``.

    Ties go to the most recent run.
    """
    run_id_expr = f"{month_number('premium_month')} - {time_index(keys)} AS _run"
    return (
        repartition_by_series(monthly, keys)
        .selectExpr("*", run_id_expr)
        .selectExpr("*", f"int(count(*) {over([*keys, '_run'])}) AS months")
        .selectExpr("*", f"max(struct(months, _run)) {over(keys)} AS _longest")
        .filter("_run = _longest._run")
        .drop("_run", "_longest")
    )


def _skip_reason(setup: ForecastSetup, window: str = "") -> str:
    """Return a SQL aggregate for the reason a series cannot be forecast (null if it can)."""
    first_month = f"min(premium_month) {window}"
    last_month = f"max(premium_month) {window}"
    train_months = calendar_months(first_month, literal(setup.split_date))
    return (
        f"CASE WHEN {last_month} < {setup.last_month} THEN 'ends early' "
        f"WHEN {train_months} < {setup.min_train_months} THEN 'starts late' "
        f"WHEN count(*) {window} <= {calendar_months(first_month, last_month)} THEN 'has gaps' END"
    )


def _filter_before_cut_off(monthly: DataFrame, setup: ForecastSetup) -> DataFrame:
    return monthly.filter(f"premium_month < {literal(setup.cut_off)}")


def filter_complete_series(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
) -> DataFrame:
    """Keep series with enough training months and no missing months up to the cut-off."""
    return (
        repartition_by_series(_filter_before_cut_off(monthly, setup), keys)
        .selectExpr("*", f"{_skip_reason(setup, over(keys))} AS _obstacle")
        .filter("_obstacle IS NULL")
        .drop("_obstacle")
    )


def get_skipped_series(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
) -> DataFrame:
    """Return the series dropped by :func:`filter_complete_series`, with date range and reason."""
    return (
        _filter_before_cut_off(monthly, setup)
        .groupBy(*keys)
        .agg(
            *exprs(
                "min(premium_month) AS first_month",
                "max(premium_month) AS last_month",
                "int(count(*)) AS months",
                f"{_skip_reason(setup)} AS reason",
            )
        )
        .filter("reason IS NOT NULL")
    )


def build_model_rows(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
) -> DataFrame:
    """Build features for the complete series and drop rows with missing features."""
    if setup.min_train_months - len(setup.lags) < 2:
        raise ValueError(
            "The lags must leave the shortest series at least two training months."
        )
    features_df = with_features(
        filter_complete_series(monthly, keys, setup), keys, setup
    )
    return features_df.filter("split IS NOT NULL").drop("difference", "log_premium")
