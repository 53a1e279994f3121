"""Cross-validated hyperparameter grid search over all series at once."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import DataFrame

from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.folds import assign_blocked_folds, assign_rolling_origin_folds
from coverlens.forecast.linear import linear_prediction, with_coefficients
from coverlens.forecast.pools import REFIT_FOLD, SeriesPools
from coverlens.forecast.series import ForecastSetup, build_model_rows
from coverlens.functions.sql import exprs, literal, quoted
from coverlens.operators.metrics import regression_scores
from coverlens.operators.numbering import mark_best
from coverlens.operators.reshape import union_by_name
from coverlens.operators.splitting import IS_TEST, SPLITS

# Every combination of tree count, depth, rows per leaf and rows per split.
WIDE_FOREST_GRID = tuple(
    ForestSetting(*values) for values in product((100, 500), (5, None), (1, 2), (2, 5))
)

SETTING_COLUMNS = {
    "model": "string",
    "intercept": "boolean",
    "trees": "int",
    "max_depth": "int",
    "min_split": "int",
    "min_leaf": "int",
}


@dataclass(frozen=True)
class SearchGrid:
    """Candidate settings: linear models with or without an intercept, forests and boosted trees."""

    intercepts: Sequence[bool] = (True, False)
    forests: Sequence[ForestSetting] = WIDE_FOREST_GRID
    boosted: Sequence[BoostedSetting] = (BoostedSetting(),)

    def __post_init__(self) -> None:
        if not (self.intercepts or self.forests or self.boosted):
            raise ValueError("The grid has no setting to try.")

    def described(self) -> str:
        """Return a SQL array with each setting's columns and its full ``parameters`` as JSON.

        If there is only one boosted setting, it is not tuned and its parameter columns are null.
        """

        def build_struct(parameters: dict, **column_values: object) -> str:
            fields = (
                f"{dtype}({literal(column_values.get(n))}) {n}"
                for n, dtype in SETTING_COLUMNS.items()
            )
            return f"struct({', '.join(fields)}, {literal(json.dumps(parameters))} parameters)"

        def get_size_params(
            setting: ForestSetting | BoostedSetting,
        ) -> dict[str, int | None]:
            return {"trees": setting.trees, "max_depth": setting.max_depth}

        structs = [
            build_struct({"intercept": i}, model="linear", intercept=i)
            for i in self.intercepts
        ]
        for forest in self.forests:
            min_rows = {
                "min_split": forest.min_split_rows,
                "min_leaf": forest.min_leaf_rows,
            }
            structs.append(
                build_struct(
                    asdict(forest),
                    model="forest",
                    **get_size_params(forest),
                    **min_rows,
                )
            )
        for boosted in self.boosted:
            tuned_params = get_size_params(boosted) if len(self.boosted) > 1 else {}
            structs.append(
                build_struct(asdict(boosted), model="boosted", **tuned_params)
            )
        return f"array({', '.join(structs)})"


def fold_predictions(
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup,
    grid: SearchGrid,
    folds: int,
    *,
    time_ordered: bool,
) -> DataFrame:
    """Return ``predicted`` per ``setting`` index for each validation fold and for the refit."""
    features_df = build_model_rows(monthly, keys, setup)
    if time_ordered:
        folds_df = assign_rolling_origin_folds(features_df, setup, folds)
    else:
        folds_df = assign_blocked_folds(features_df, keys, setup, folds)
    folds_df = folds_df.unionByName(
        features_df.selectExpr("*", f"{REFIT_FOLD} AS fold")
    )
    base_cols = [*map(quoted, keys), "fold", "premium_month", "split", "premium"]
    features = setup.feature_names
    prediction_dfs = [
        with_coefficients(folds_df, [*keys, "fold"], features, intercept=intercept)
        .filter(f"fold = {REFIT_FOLD} OR {IS_TEST}")
        .selectExpr(
            *base_cols,
            f"{setting_id} AS setting",
            f"{linear_prediction(features)} AS predicted",
        )
        for setting_id, intercept in enumerate(grid.intercepts)
    ]
    if ensembles := [*grid.forests, *grid.boosted]:
        ensemble_df = SeriesPools(folds_df, keys, setup, folds).predictions(ensembles)
        prediction_dfs.append(
            ensemble_df.selectExpr(
                *base_cols, f"setting + {len(prediction_dfs)} setting", "predicted"
            )
        )
    return union_by_name(prediction_dfs)


def grid_scores(
    monthly: DataFrame,
    keys: Sequence[str],
    setup: ForecastSetup = ForecastSetup(),
    grid: SearchGrid = SearchGrid(),
    folds: int = 5,
    *,
    time_ordered: bool = False,
) -> DataFrame:
    """Return one row per complete series and setting, with ``cv_mse`` and the refit metrics.

    Each fold holds out a block of consecutive training months. Scaling and fitting use the
    remaining training months, or only the earlier ones if ``time_ordered``. ``best`` flags each
    series' setting with the lowest mean error across folds, with ties broken by grid order.
    """
    predictions_df = fold_predictions(
        monthly, keys, setup, grid, folds, time_ordered=time_ordered
    )
    scores_df = regression_scores(
        predictions_df, [*keys, "setting", "fold", "split"], actual="premium"
    )
    refit_metric_exprs = (
        f"max({metric}) FILTER (WHERE fold = {REFIT_FOLD} AND split = {literal(split)}) {split}_{metric}"
        for metric in ("rmse", "r2")
        for split in SPLITS
    )
    setting_scores_df = scores_df.groupBy(*keys, "setting").agg(
        *exprs(
            f"avg(rmse * rmse) FILTER (WHERE fold <> {REFIT_FOLD}) AS cv_mse",
            *refit_metric_exprs,
        )
    )
    return (
        mark_best(setting_scores_df, keys, "cv_mse, setting")
        .selectExpr("* EXCEPT (setting)", f"{grid.described()}[setting] AS setting")
        .selectExpr("* EXCEPT (setting)", "setting.*")
    )
