"""Partition series into pools and train one tree model per pool.

A single forest would grow with the number of series, since a tree with no depth limit has about
as many nodes as rows. A pool has a bounded number of series, and the date range bounds their
length, so every tree can train on all rows of its pool and more series only add more tasks.
"""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverlens.forecast import scales
from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.series import ForecastSetup
from coverlens.functions.numbers import deterministic_sum
from coverlens.functions.sql import assign, exprs, quoted
from coverlens.operators.arrays import as_matrix
from coverlens.operators.joins import lookup_join
from coverlens.operators.numbering import number_rows
from coverlens.operators.splitting import IS_TRAIN
from coverlens.operators.tasks import group_by_task
from coverlens.session import register_module_by_value
from coverlens.workspace import materialize

register_module_by_value(__name__)

# Fold ID of the final refit, which uses all training months.
REFIT_FOLD = 0

# With this many ten-year series, a sub-forest with no depth limit takes about 100 MB.
SERIES_PER_POOL = 256

# Maximum number of nodes in a model that is held entirely in one task.
NODES_PER_TASK = 3_000_000

type Setting = ForestSetting | BoostedSetting


class SeriesPools:
    """Standardised monthly series, each assigned to one of ``count`` pools.

    Rows with a ``fold`` are scaled and fitted per fold. Series that are adjacent in key order,
    such as the zones of one product, share a pool.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], setup: ForecastSetup, folds: int = 0
    ):
        self.keys, self.setup = keys, setup
        self._fits = folds + 1
        input_df = materialize(
            rows if folds else rows.selectExpr("*", f"{REFIT_FOLD} AS fold")
        )
        series_df, num_series = number_rows(
            input_df.select(*keys).distinct(), keys, "series", start=0
        )
        self.count = ceil(num_series / (setup.series_per_pool or SERIES_PER_POOL))
        pool_expr = f"series * {self.count} div {max(num_series, 1)} AS pool"
        self.members = series_df.selectExpr(*map(quoted, keys), pool_expr)
        scaled_df = self._with_future(scales.with_scales(input_df, [*keys, "fold"]))
        self.rows = materialize(
            lookup_join(scaled_df, series_df, keys, match_nulls=True).selectExpr(
                *self._month,
                "series",
                "ahead",
                pool_expr,
                f"{IS_TRAIN} AS trains",
                f"{scales.inputs(setup)} AS inputs",
                f"{scales.standardised('premium')} AS label",
            )
        )

    @property
    def _month(self) -> list[str]:
        """The columns needed to identify a row and convert its prediction to original units."""
        base_cols = (
            "fold premium_month split premium time_index intercept slope scale".split()
        )
        return [*self.keys, *base_cols]

    def _with_future(self, rows: DataFrame) -> DataFrame:
        """Extend each series over the horizon; ``ahead`` is the offset from its last month."""
        steps_expr = f"sequence(0, if(premium_month = {self.setup.last_month}, {self.setup.horizon}, 0))"
        future_exprs = {
            "premium_month": "add_months(premium_month, ahead)",
            "time_index": "time_index + ahead",
            "premium": "if(ahead = 0, premium, NULL)",
            "split": "if(ahead = 0, split, 'future')",
        }
        exploded_df = rows.selectExpr("*", f"explode({steps_expr}) AS ahead")
        return assign(assign(exploded_df, future_exprs), self.setup.calendar_parts)

    def _run(
        self,
        num_parts: int,
        func: Callable[[pa.Table, int], pa.Table],
        passthrough_cols: Sequence[str],
        extra_ddl: str,
    ) -> DataFrame:
        """Apply ``func`` to the sorted rows of each pool and fold, once per model part."""

        def apply_sorted(rows: pa.Table) -> pa.Table:
            sort_keys = [("series", "ascending"), ("premium_month", "ascending")]
            return func(rows.sort_by(sort_keys), rows["part"][0].as_py())

        replicated_df = self.rows.selectExpr(
            "*", f"explode(sequence(0, {num_parts - 1})) AS part"
        )
        task_id_expr = f"(fold * {self.count}L + pool) * {num_parts} + part"
        schema = StructType(
            [
                *(self.rows.schema[n] for n in passthrough_cols),
                *StructType.fromDDL(extra_ddl),
            ]
        )
        task_groups = group_by_task(
            replicated_df, task_id_expr, self._fits * self.count * num_parts
        )
        return task_groups.applyInArrow(apply_sorted, schema)

    def predictions(self, settings: Sequence[Setting]) -> DataFrame:
        """Return ``predicted`` per ``setting`` index for validation months and all refit months.

        Each sub-forest is trained once and reused by all forests that contain it or a pruned copy.
        """
        setting_ids_by_part: dict[Setting, list[int]] = {}
        for setting_id, setting in enumerate(settings):
            for part in setting.parts():
                setting_ids_by_part.setdefault(part.uncut(), []).append(setting_id)
        parts = list(setting_ids_by_part.items())
        base_cols = self._month

        def predict(rows: pa.Table, part_idx: int) -> pa.Table:
            (part, setting_ids), (x, y, train_mask) = parts[part_idx], _to_numpy_arrays(
                rows
            )
            fitted = list(part.fit(x[train_mask], y[train_mask]))
            predict_mask = (rows["ahead"].to_numpy() == 0) & (
                ~train_mask | (rows["fold"].to_numpy() == REFIT_FOLD)
            )
            base_table = rows.select(base_cols).filter(predict_mask)
            return pa.concat_tables(
                base_table.append_column(
                    "setting", [np.full(len(base_table), idx, np.int32)]
                ).append_column(
                    "share", [settings[idx].predict(fitted, x[predict_mask])]
                )
                for idx in setting_ids
            )

        partials_df = self._run(
            len(parts), predict, base_cols, "setting int, share double"
        )
        predicted_expr = (
            f"{scales.unstandardised(deterministic_sum('share'))} AS predicted"
        )
        return partials_df.groupBy(*base_cols, "setting").agg(*exprs(predicted_expr))

    def importances(
        self, forest: ForestSetting, features: Sequence[str]
    ) -> list[float]:
        """Return each feature's split gain (squared error reduction) over all trees and pools."""
        subforests = forest.parts()
        feature_indices = self._positions(features)

        def compute_gains(rows: pa.Table, part_idx: int) -> pa.Table:
            x, y, train_mask = _to_numpy_arrays(rows)
            fitted = subforests[part_idx].fit(
                x[train_mask][:, feature_indices], y[train_mask]
            )
            gains = sum(
                np.bincount(trees.feature, trees.gain, len(feature_indices))
                for trees in fitted
            )
            return pa.table({"feature": list(features), "gain": gains})

        gains_df = self._run(
            len(subforests), compute_gains, [], "feature string, gain double"
        )
        total_gains = dict(
            gains_df.groupBy("feature").agg(*exprs(deterministic_sum("gain"))).collect()
        )
        return [total_gains.get(feature, 0.0) for feature in features]

    def grown(self, setting: Setting, features: Sequence[str]) -> DataFrame:
        """Train all pools and return a ``roots`` count and serialised ``nodes`` per tree batch."""
        parts = setting.parts()
        feature_indices = self._positions(features)

        def fit_part(rows: pa.Table, part_idx: int) -> pa.Table:
            (x, y, train_mask), pool_id = (
                _to_numpy_arrays(rows),
                rows["pool"][0].as_py(),
            )
            fitted = parts[part_idx].fit(
                x[train_mask][:, feature_indices], y[train_mask]
            )
            return pa.Table.from_pylist(
                [
                    {"pool": pool_id, "roots": trees.count, "nodes": trees.packed()}
                    for trees in fitted
                ]
            )

        return self._run(len(parts), fit_part, ["pool"], "roots bigint, nodes binary")

    def fits_a_task(self, setting: Setting) -> bool:
        """Check whether the largest pool's model is guaranteed to fit in ``NODES_PER_TASK``."""
        max_nodes_per_tree = 2 ** (1 + (setting.max_depth or np.inf))
        if setting.trees * max_nodes_per_tree <= NODES_PER_TASK:
            return True
        pool_sizes_df = self.rows.filter("trains").groupBy("pool").count()
        return pool_sizes_df.filter(
            f"2 * count * {setting.trees} > {NODES_PER_TASK}"
        ).isEmpty()

    def forecast(self, setting: Setting, features: Sequence[str]) -> DataFrame:
        """Return actual and predicted premium for the 'train', 'test' and 'future' phases.

        Observed months are predicted from actual lags, and future months recursively. Each pool
        is trained and forecast in a single task, so the model should pass :meth:`fits_a_task`.
        """
        base_cols = self._month
        feature_indices = self._positions(features)
        lag_indices = self._positions(self.setup.lags)

        def predict(rows: pa.Table, _: int) -> pa.Table:
            (x, y, train_mask), months_ahead = (
                _to_numpy_arrays(rows),
                rows["ahead"].to_numpy(),
            )
            fitted = list(setting.fit(x[train_mask][:, feature_indices], y[train_mask]))
            y_pred = setting.predict(fitted, x[:, feature_indices])
            for step in range(1, months_ahead.max() + 1):
                idx = np.flatnonzero(months_ahead == step)
                x[np.ix_(idx, lag_indices)] = np.column_stack(
                    [y[idx - 1], x[idx - 1][:, lag_indices]]
                )[:, :-1]
                y[idx] = y_pred[idx] = setting.predict(
                    fitted, x[idx][:, feature_indices]
                )
            return rows.select(base_cols).append_column("value", [y_pred])

        return self._run(1, predict, base_cols, "value double").selectExpr(
            *map(quoted, self.keys),
            "premium_month",
            "split AS phase",
            "premium AS actual",
            f"{scales.unstandardised('value')} AS predicted",
        )

    def _positions(self, features: Sequence[str]) -> list[int]:
        return [self.setup.feature_names.index(name) for name in features]


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = as_matrix(rows["inputs"])
    y = rows["label"].to_numpy()
    return x.copy(), y.copy(), rows["trains"].to_numpy()
