"""Premium planning for the coming year, using the model with the lowest backtest error.

A model that is accurate one month ahead may drift over twelve. Candidates are therefore backtested
the way they would be used: forecasting from January 1 with only the preceding months available.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from coverlens.forecast.series import SEASON_LENGTH, ForecastSetup
from coverlens.functions.dates import calendar_months
from coverlens.functions.sql import exprs, literal, over, quoted
from coverlens.operators.reshape import union_by_name
from coverlens.session import run_in_parallel
from coverlens.settings import SERIES_CUT_OFF
from coverlens.workspace import materialize

# Takes monthly series, their keys and a setup, and returns a forecast table.
type Candidate = Callable[[DataFrame, Sequence[str], ForecastSetup], DataFrame]


@dataclass(frozen=True)
class PlanSetup:
    """Configuration for the plan year and the number of preceding years to backtest.

    The first ``horizon`` months of each year are forecast for series with at least
    ``min_train_months`` of history before that year.
    """

    plan_year: int = SERIES_CUT_OFF.year
    backtest_years: int = 4
    lag_count: int = 12
    horizon: int = SEASON_LENGTH
    min_train_months: int = 36
    series_per_pool: int | None = None

    def __post_init__(self) -> None:
        if self.backtest_years < 1:
            raise ValueError("At least one past year is needed to choose a model.")

    @property
    def start(self) -> date:
        """The first month of the plan year."""
        return date(self.plan_year, 1, 1)

    @property
    def min_months(self) -> int:
        """The minimum series length needed for training plus one backtest year."""
        return self.min_train_months + SEASON_LENGTH

    def as_of(self, year: int) -> ForecastSetup:
        """Return the setup as of the start of ``year``, capping backtest horizons at one year."""
        return ForecastSetup(
            lag_count=self.lag_count,
            split_year=year,
            horizon=(
                self.horizon
                if year == self.plan_year
                else min(self.horizon, SEASON_LENGTH)
            ),
            cut_off=date(year, 1, 1),
            min_train_months=self.min_train_months,
            series_per_pool=self.series_per_pool,
        )


def _with_latest_run(
    monthly: DataFrame, keys: Sequence[str], setup: PlanSetup
) -> DataFrame:
    """Flag the consecutive months immediately before the plan as ``in_run`` and count them."""
    plan_start = literal(setup.start)
    recency_rank = f"row_number() {over(keys, 'premium_month DESC')}"
    return (
        monthly.filter(f"premium_month < {plan_start}")
        .selectExpr(
            "*",
            f"{recency_rank} = {calendar_months('premium_month', plan_start)} AS in_run",
        )
        .selectExpr("*", f"int(count_if(in_run) {over(keys)}) AS run_months")
    )


def get_unplanned_series(
    monthly: DataFrame, keys: Sequence[str], setup: PlanSetup
) -> DataFrame:
    """Return series excluded from the plan, with their last month, latest run length and reason."""
    return (
        _with_latest_run(monthly, keys, setup)
        .filter(f"run_months < {setup.min_months}")
        .groupBy(*keys, "run_months")
        .agg(*exprs("max(premium_month) AS last_month"))
        .selectExpr(
            "*",
            "if(run_months = 0, 'ends early', 'too few consecutive months') AS reason",
        )
    )


def compare_candidates(
    monthly: DataFrame,
    keys: Sequence[str],
    candidates: Mapping[str, Candidate],
    setup: PlanSetup,
) -> DataFrame:
    """Forecast the backtest years and the plan year for each series with every candidate model.

    ``backtest_rmse`` is computed per series and ``model`` over all backtest years. The model with
    the lowest RMSE, rounded to cents, is flagged as ``chosen``. Ties are broken by model name.
    """
    runs = _with_latest_run(monthly, keys, setup)
    key_columns = [*map(quoted, keys), "premium_month"]
    eligible_df = runs.filter(f"in_run AND run_months >= {setup.min_months}")
    series_df = materialize(eligible_df.select(*key_columns, "premium", "run_months"))
    max_run_months = series_df.selectExpr("coalesce(max(run_months), 0)").first()[0]
    backtest_years = min(
        setup.backtest_years, (max_run_months - setup.min_train_months) // SEASON_LENGTH
    )
    years = range(setup.plan_year - backtest_years, setup.plan_year + 1)

    def run_forecast(model_name: str, year: int) -> DataFrame:
        forecast_df = candidates[model_name](
            series_df.drop("run_months"), keys, setup.as_of(year)
        )
        future_df = forecast_df.filter("phase = 'future'")
        return materialize(
            future_df.selectExpr(
                *key_columns, f"{literal(model_name)} AS model", "predicted"
            )
        )

    forecasts = run_in_parallel(
        series_df.sparkSession,
        [partial(run_forecast, *pair) for pair in product(candidates, years)],
    )
    empty_df = series_df.limit(0).selectExpr(
        *key_columns, "'' AS model", "0D AS predicted"
    )
    model_window = over([*keys, "model"])
    best_model_expr = f"min(struct(round(backtest_rmse, 2), model)) {over(keys)}"
    return (
        union_by_name([empty_df, *forecasts])
        .join(series_df, [*keys, "premium_month"], "left")
        .selectExpr(
            *map(quoted, keys),
            "model",
            "premium_month",
            "premium AS actual",
            "predicted",
        )
        .selectExpr(
            "*",
            f"sqrt(avg(pow(actual - predicted, 2)) {model_window}) AS backtest_rmse",
        )
        .selectExpr("*", f"model = ({best_model_expr}).model AS chosen")
    )
