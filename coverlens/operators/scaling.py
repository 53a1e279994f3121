"""Feature scaling for numeric columns, fitted on training data only."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from coverlens.functions.sql import assign, literal, quoted
from coverlens.operators.fitting import dense_vector
from coverlens.sources.storage import Folder


class ScaleParams(NamedTuple):
    """Scaling parameters of one column. Offset and mean are None if it had no training values."""

    offset: float | None
    divisor: float
    mean: float | None


@dataclass(frozen=True)
class Scaler:
    """Scales each column to ``(value - offset) / divisor``, without clipping.

    Unlike MLlib's scalers, it works on scalar columns, preserves nulls, and maps a constant
    column to 0.
    """

    scales: Mapping[str, ScaleParams]

    @classmethod
    def min_max(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a min-max scaler that maps the training values to [0, 1]."""
        return cls._fit(
            train_df, columns, lambda x: (f"min({x})", f"max({x}) - min({x})")
        )

    @classmethod
    def standard(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler that standardizes to mean 0 and population standard deviation 1."""
        return cls._fit(train_df, columns, lambda x: (f"avg({x})", f"stddev_pop({x})"))

    @classmethod
    def unscaled(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit an identity scaler that only learns the column means for imputing nulls."""
        scales = cls.min_max(train_df, columns).scales
        return cls(
            {
                name: ScaleParams(0.0, 1.0, params.mean or 0.0)
                for name, params in scales.items()
            }
        )

    @classmethod
    def _fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        build_exprs: Callable[[str], tuple[str, str]],
    ) -> Self:
        def params_expr(name: str) -> str:
            x = f"double({quoted(name)})"
            offset, divisor = build_exprs(x)
            non_constant = f"min({x}) < max({x})"
            return f"array(if({non_constant}, {offset}, min({x})), if({non_constant}, {divisor}, 1D), avg({x}))"

        stats = train_df.selectExpr(*map(params_expr, columns)).first()
        return cls(
            {
                name: ScaleParams(*values)
                for name, values in zip(columns, stats, strict=True)
            }
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the scaled columns."""
        return tuple(self.scales)

    def restricted_to(self, columns: Sequence[str]) -> Self:
        """Return a scaler for a subset of the columns."""
        return type(self)({name: self.scales[name] for name in columns})

    def transform(self, df: DataFrame, *, fill_nulls: bool = False) -> DataFrame:
        """Scale the columns. With ``fill_nulls``, first impute nulls with the training mean."""

        def scaled_expr(name: str, params: ScaleParams) -> str:
            if params.offset is None:
                return "0D" if fill_nulls else "double(NULL)"
            value = f"double({quoted(name)})"
            if fill_nulls:
                value = f"coalesce({value}, {literal(params.mean)})"
            return f"({value} - {literal(params.offset)}) / {literal(params.divisor)}"

        return assign(
            df,
            {name: scaled_expr(name, params) for name, params in self.scales.items()},
        )

    def save(self, folder: Folder) -> None:
        """Save the scaler to a folder."""
        (folder / "scales.json").write_json(
            {name: params._asdict() for name, params in self.scales.items()}
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved scaler."""
        saved_params = (folder / "scales.json").read_json()
        return cls(
            {name: ScaleParams(**params) for name, params in saved_params.items()}
        )


@dataclass(frozen=True)
class StageScaler:
    """Scales columns with user-supplied MLlib stages, which need not be linear or column-wise.

    The stages receive all columns in ``means`` as one vector, with nulls imputed by those
    training means.
    """

    means: Mapping[str, float]
    stages: PipelineModel
    columns: Sequence[str]

    @classmethod
    def fit(
        cls, stage: Estimator | Transformer, train_df: DataFrame, columns: Sequence[str]
    ) -> Self:
        """Fit a stage that maps a vector to one of the same size, such as ``RobustScaler``.

        A pipeline, or a stage without column parameters, must read ``features`` and add ``scaled``.
        """
        column_params = {"inputCol": "features", "outputCol": "scaled"}
        configured_stage = stage.copy(
            {
                stage.getParam(p): col
                for p, col in column_params.items()
                if stage.hasParam(p)
            }
        )
        means = {
            name: params.mean
            for name, params in Scaler.unscaled(train_df, columns).scales.items()
        }
        vectors_df = _with_vector(train_df, means)
        pipeline_model = Pipeline(stages=[configured_stage]).fit(vectors_df)
        for row in pipeline_model.transform(vectors_df).select("scaled").take(1):
            if len(row.scaled) != len(columns):
                raise ValueError(
                    "A scaler must give one value for each feature that it is given."
                )
        return cls(means, pipeline_model, list(columns))

    def restricted_to(self, columns: Sequence[str]) -> Self:
        """Return a scaler for a subset of the columns. Its stages still read all fitted columns."""
        return replace(self, columns=list(columns))

    def transform(self, df: DataFrame, *, fill_nulls: bool = False) -> DataFrame:
        """Scale the columns. With ``fill_nulls``, first impute nulls with the training mean."""
        scaled_exprs = {
            name: f"if({fill_nulls} OR {quoted(name)} IS NOT NULL, scaled[{index}], NULL)"
            for index, name in enumerate(self.means)
            if name in self.columns
        }
        vectors_df = self.stages.transform(_with_vector(df, self.means))
        arrays_df = vectors_df.withColumn("scaled", vector_to_array("scaled"))
        return assign(arrays_df, scaled_exprs).select(*map(quoted, df.columns))

    def save(self, folder: Folder) -> None:
        """Save the scaler to a folder."""
        self.stages.save((folder / "stages").path)
        (folder / "stages.json").write_json(
            {"means": self.means, "columns": self.columns}
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved scaler."""
        pipeline_model = PipelineModel.load((folder / "stages").path)
        return cls(stages=pipeline_model, **(folder / "stages.json").read_json())


def load_scaler(folder: Folder) -> Scaler | StageScaler:
    """Load a saved ``Scaler`` or ``StageScaler``, whichever the folder contains."""
    return (StageScaler if (folder / "stages.json").exists() else Scaler).load(folder)


def _with_vector(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    imputed_exprs = (
        f"coalesce(double({quoted(name)}), {literal(mean)})"
        for name, mean in means.items()
    )
    return df.select(
        "*", dense_vector(f"array({', '.join(imputed_exprs)})", len(means))
    )
