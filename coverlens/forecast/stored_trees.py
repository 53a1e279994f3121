"""Store the trees of all pools in one table, for models that are reused or too large for a task.

Each sub-forest is trained in its own task and written immediately. For inference, a pool's feature
rows are joined to its trees without moving the trees, and the partial predictions are summed. No
process holds a whole forest, so memory limits neither the number of trees nor the number of series.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.forecast import scales
from coverlens.forecast.ensembles import BoostedSetting, ForestSetting
from coverlens.forecast.pools import SeriesPools, Setting
from coverlens.forecast.recursion import build_forecast_table, backtest_forecasts
from coverlens.forecast.series import ForecastSetup, build_model_rows
from coverlens.functions.sql import exprs, quoted
from coverlens.operators.joins import lookup_join
from coverlens.operators.regression_trees import Trees
from coverlens.session import register_module_by_value
from coverlens.sources.storage import Folder
from coverlens.workspace import materialize

register_module_by_value(__name__)

_SETTING_CLASSES = {"forest": ForestSetting, "boosted": BoostedSetting}
_METADATA_FILE = "trees.json"

# Partial predictions are summed as fixed-point integers, so the result is order-independent.
_FIXED_POINT_SCALE = 2**44


@dataclass(frozen=True)
class StoredTrees:
    """Fitted ``trees`` for ``pool_count`` pools, with the series-to-pool mapping in ``members``."""

    setting: Setting
    features: Sequence[str]
    pool_count: int
    members: DataFrame
    trees: DataFrame

    @classmethod
    def fit(cls, pools: SeriesPools, setting: Setting, features: Sequence[str]) -> Self:
        """Fit each pool's model on all of its training months."""
        trees_df = materialize(pools.grown(setting, features))
        return cls(setting, list(features), pools.count, pools.members, trees_df)

    def forecast(
        self, monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
    ) -> DataFrame:
        """Return the forecast table for all complete series, including data added since the fit.

        An unseen series uses its own scaling parameters and is assigned to a pool by key hash.
        """
        scaled_df = self._scaled_rows(monthly, keys, setup)
        return build_forecast_table(
            scaled_df, keys, setup, partial(self._predict, setup)
        )

    def replay(
        self, monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
    ) -> DataFrame:
        """Run :func:`backtest_forecasts` on all complete series."""
        scaled_df = self._scaled_rows(monthly, keys, setup)
        return backtest_forecasts(scaled_df, keys, setup, partial(self._predict, setup))

    def _scaled_rows(
        self, monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
    ) -> DataFrame:
        if not set(self.features) <= set(setup.feature_names):
            raise ValueError(
                f"The model was fitted on the features {', '.join(self.features)}."
            )
        df = scales.with_scales(build_model_rows(monthly, keys, setup), keys)
        fallback_pool = (
            f"pmod(xxhash64({', '.join(map(quoted, keys))}), {max(self.pool_count, 1)})"
        )
        if self.members.columns == [*keys, "pool"]:
            df = lookup_join(df, self.members, keys, match_nulls=True)
            df = df.selectExpr(
                "* EXCEPT (pool)", f"coalesce(pool, {fallback_pool}) AS pool"
            )
        else:
            df = df.selectExpr("*", f"{fallback_pool} AS pool")
        df = materialize(df)
        if not self.pool_count and not df.isEmpty():
            raise ValueError(
                "The model was fitted without any series, so it has no trees."
            )
        return df

    def _predict(self, setup: ForecastSetup, df: DataFrame) -> DataFrame:
        """Add ``predicted``. Each pool's collected array is bounded by pool size and date range."""
        inputs_expr = f"{scales.inputs(setup, self.features)} AS inputs"
        pool_inputs_df = materialize(
            df.selectExpr("pool", "struct(*) AS month", inputs_expr)
            .groupBy("pool")
            .agg(*exprs("collect_list(struct(month, inputs)) AS asked"))
            .selectExpr(
                "pool", "asked.month AS months", "flatten(asked.inputs) AS inputs"
            )
        )
        predict_batches = partial(
            _compute_importance_shares, self.setting, len(self.features)
        )
        predictions_df = (
            lookup_join(self.trees, pool_inputs_df.drop("months"), ["pool"], "inner")
            .select("pool", "roots", "nodes", "inputs")
            .mapInArrow(predict_batches, "pool bigint, place bigint, share bigint")
            .groupBy("pool", "place")
            .agg(*exprs(f"sum(share) / {_FIXED_POINT_SCALE} AS value"))
        )
        return (
            pool_inputs_df.selectExpr("pool", "posexplode(months) AS (place, month)")
            .join(predictions_df.hint("shuffle_hash"), ["pool", "place"])
            .select("month.*", "value")
            .selectExpr(
                "* EXCEPT (value)", f"{scales.unstandardised('value')} AS predicted"
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder."""
        self.members.write.parquet((folder / "members").path)
        self.trees.write.parquet((folder / "trees").path)
        (kind,) = (
            name
            for name, setting_cls in _SETTING_CLASSES.items()
            if isinstance(self.setting, setting_cls)
        )
        metadata = {"features": self.features, "pool_count": self.pool_count}
        (folder / _METADATA_FILE).write_json(
            {"kind": kind, "setting": asdict(self.setting), **metadata}
        )

    @staticmethod
    def is_in(folder: Folder) -> bool:
        """Check whether a folder contains a saved tree model."""
        return (folder / _METADATA_FILE).exists()

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved model. The trees are read lazily from storage."""
        metadata = (folder / _METADATA_FILE).read_json()
        dfs = (
            folder.spark.read.parquet((folder / name).path)
            for name in ("members", "trees")
        )
        setting = _SETTING_CLASSES[metadata["kind"]](**metadata["setting"])
        return cls(setting, metadata["features"], metadata["pool_count"], *dfs)


def _compute_importance_shares(
    setting: ForestSetting | BoostedSetting,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pool_totals = defaultdict(int)
        for pool_id, num_trees, nodes, inputs in zip(*batch.columns, strict=True):
            trees = Trees.unpacked(num_trees.as_py(), nodes.as_buffer())
            partial_pred = setting.predict(
                [trees], inputs.values.to_numpy().reshape(-1, width)
            )
            pool_totals[pool_id.as_py()] += np.rint(
                partial_pred * _FIXED_POINT_SCALE
            ).astype(np.int64)
        for pool_id, total in pool_totals.items():
            row_indices = np.arange(len(total))
            yield pa.record_batch(
                {
                    "pool": np.full_like(row_indices, pool_id),
                    "place": row_indices,
                    "share": total,
                }
            )
