"""Forecast with a user-supplied MLlib regressor, trained on all series in one distributed fit."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame

from coverlens.forecast import scales
from coverlens.forecast.recursion import build_forecast_table
from coverlens.forecast.series import ForecastSetup, build_model_rows
from coverlens.functions.sql import quoted
from coverlens.operators.fitting import dense_vector, repartition_for_training
from coverlens.operators.splitting import IS_TRAIN
from coverlens.sources.storage import Folder
from coverlens.workspace import materialize


@dataclass(frozen=True)
class Forecaster:
    """A fitted pipeline that predicts a month's standardised premium from ``features``.

    Scaling parameters are computed per series, outside the pipeline, so it can also forecast
    unseen series.
    """

    stages: PipelineModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        regressor: Estimator,
        monthly: DataFrame,
        keys: Sequence[str],
        setup: ForecastSetup,
    ) -> Self:
        """Fit a regressor or pipeline on the training months of all complete series.

        The estimator must read ``features`` and ``label`` and output a ``prediction`` column.
        """
        train_df = _scaled_rows(monthly, keys, setup).filter(IS_TRAIN)
        if not (row_count := train_df.count()):
            raise ValueError("No series has the training months to fit a regressor to.")
        labelled_df = train_df.selectExpr(
            "*", f"{scales.standardised('premium')} AS label"
        )
        repartitioned_df = repartition_for_training(
            labelled_df, [*keys, "premium_month"], row_count
        )
        pipeline_model = Pipeline(stages=[regressor]).fit(
            _with_feature_vector(repartitioned_df, setup)
        )
        return cls(pipeline_model, setup.feature_names)

    def forecast(
        self, monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
    ) -> DataFrame:
        """Return the forecast table for all complete series, in their original units."""
        if setup.feature_names != list(self.features):
            raise ValueError(
                f"The model was fitted on the features {', '.join(self.features)}."
            )

        def predict(df: DataFrame) -> DataFrame:
            return self.stages.transform(_with_feature_vector(df, setup)).selectExpr(
                *map(quoted, df.columns),
                f"{scales.unstandardised('prediction')} AS predicted",
            )

        return build_forecast_table(
            _scaled_rows(monthly, keys, setup), keys, setup, predict
        )

    def save(self, folder: Folder) -> None:
        """Save the forecaster to a new folder."""
        self.stages.save((folder / "stages").path)
        (folder / "features.json").write_json(self.features)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved forecaster."""
        pipeline_model = PipelineModel.load((folder / "stages").path)
        return cls(pipeline_model, (folder / "features.json").read_json())


def _scaled_rows(
    monthly: DataFrame, keys: Sequence[str], setup: ForecastSetup
) -> DataFrame:
    return materialize(scales.with_scales(build_model_rows(monthly, keys, setup), keys))


def _with_feature_vector(df: DataFrame, setup: ForecastSetup) -> DataFrame:
    return df.select("*", dense_vector(scales.inputs(setup), len(setup.feature_names)))
