"""Training, scoring and persistence of churn models."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from time import perf_counter
from typing import Any, Self
from warnings import warn

from pyspark.ml import Model, PipelineModel, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.churn.features import CONTRACT_KEY, Experiment, FeatureEncoding, Scaling
from coverlens.churn.learners import Boosted, Forest, Learner, describe, described
from coverlens.functions.sql import double_array, literal, quoted
from coverlens.functions.text import flag
from coverlens.operators.fitting import binary_label, repartition_for_training
from coverlens.operators.forests import fit_forest
from coverlens.operators.scaling import Scaler
from coverlens.operators.splitting import IS_TRAIN
from coverlens.operators.support_vectors import SupportVector
from coverlens.operators.trees import MAX_CONCURRENT_TREE_GROUPS, NodeTable
from coverlens.operators.vocabulary import HOT_LEVELS_COLUMN
from coverlens.sources.storage import Folder, Releases
from coverlens.workspace import materialize


class NotConverged(RuntimeWarning):
    """Warning issued when a solver reaches its iteration limit."""


@dataclass(frozen=True)
class Study:
    """Cleaned contracts, split and encoded once for reuse across models.

    ``contracts`` holds the original values and ``encoded`` holds the same rows as model inputs.
    """

    experiment: Experiment
    encoding: FeatureEncoding
    contracts: DataFrame
    encoded: DataFrame

    @classmethod
    def prepare(
        cls,
        cleaned_df: DataFrame,
        experiment: Experiment = Experiment(),
        *,
        drop_unseen: Sequence[str] = (),
        scaling: Scaling = Scaler.min_max,
    ) -> Self:
        """Split the contracts, fit the encoding on the training set, and apply it to all rows."""
        contracts = experiment.labelled(cleaned_df)
        encoding = FeatureEncoding.fit(
            contracts.filter(IS_TRAIN), experiment, scaling=scaling
        )
        return cls.of(contracts, experiment, encoding, drop_unseen)

    @classmethod
    def of(
        cls,
        contracts: DataFrame,
        experiment: Experiment,
        encoding: FeatureEncoding,
        drop_unseen: Sequence[str] = (),
    ) -> Self:
        """Apply an encoding to contracts that already have ``split`` and ``label`` columns."""
        encoded_df = encoding.transform(
            contracts, drop_unseen=drop_unseen, fill_nulls=True
        )
        return cls(experiment, encoding, contracts, materialize(encoded_df))

    @property
    def train(self) -> DataFrame:
        """The encoded training rows."""
        return self.encoded.filter(IS_TRAIN)

    def laid_out(self, targets: Sequence[str]) -> DataFrame:
        """Repartition and materialize training ``features`` and ``targets`` for repeated fits."""
        key_columns = _get_key_columns(self.train)
        projected_df = self.train.select(
            *key_columns, *dict.fromkeys(targets), self.encoding.vector()
        )
        return repartition_for_training(projected_df, key_columns, self.train.count())

    def fit(
        self,
        learner: Learner,
        rows: DataFrame | None = None,
        *,
        side_by_side: int = 1,
        laid_out: DataFrame | None = None,
    ) -> "ChurnModel":
        """Fit a model on the training set, or on ``rows`` such as a fold or a resample.

        ``side_by_side`` is the number of concurrent fits. Boosting runs thousands of short jobs,
        which use fewer tasks when fits run concurrently. Fits on the full training set can share
        the result of :meth:`laid_out`, provided it includes their target.
        """
        start_time = perf_counter()
        rows = self.train if rows is None else rows
        row_count = rows.count()
        if not row_count:
            raise ValueError("There are no training rows to fit a churn model to.")
        if self._outgrows_mllib(learner, row_count):
            fitted = self._by_branches(learner, rows, _get_key_columns(rows))
        else:
            fitted = self._by_mllib(learner, rows, laid_out, row_count, side_by_side)
        metadata = {
            "train_rows": row_count,
            "fit_seconds": round(perf_counter() - start_time, 3),
        }
        if isinstance(learner, SupportVector):
            metadata["converged"] = (
                fitted.summary().totalIterations < learner.max_iterations
            )
            if not metadata["converged"]:
                warn(
                    f"{learner} stopped before it converged.",
                    NotConverged,
                    stacklevel=2,
                )
        return ChurnModel(self.experiment, self.encoding, learner, fitted, metadata)

    def _outgrows_mllib(self, learner: Learner, row_count: int) -> bool:
        """Check if sub-forest fits would queue on the driver. Only MLlib supports sparse input."""
        if not isinstance(learner, Forest) or self.encoding.is_sparse:
            return False
        return (
            learner.is_deep
            and len(learner.groves(row_count)) > MAX_CONCURRENT_TREE_GROUPS
        )

    def _by_branches(
        self, forest: Forest, rows: DataFrame, key_columns: Sequence[str]
    ) -> NodeTable:
        values_expr = (
            f"CAST({double_array(self.encoding.features)} AS array<double>) AS values"
        )
        return fit_forest(
            rows.selectExpr(
                f"xxhash64({', '.join(key_columns)}) AS id", values_expr, "label"
            ),
            forest.trees,
            max_depth=forest.max_depth,
            features_per_split=forest.features_tried(self.encoding.width),
            seed=forest.seed,
        )

    def _by_mllib(
        self,
        learner: Learner,
        rows: DataFrame,
        shared_df: DataFrame | None,
        row_count: int,
        concurrent_fits: int,
    ) -> Model | NodeTable:
        weight, concurrent_fits = (
            (learner.positive_weight, concurrent_fits)
            if isinstance(learner, Boosted)
            else (1, 1)
        )
        if shared_df is None or _has_nonlinear_kernel(learner):
            projected_df = rows.selectExpr(
                *_get_key_columns(rows), "label", *map(quoted, self.encoding.columns)
            )
            partitioned_df = repartition_for_training(
                projected_df, _get_key_columns(rows), row_count, concurrent_fits
            )
            labelled_df = partitioned_df.select(
                _build_feature_vector(learner, self.encoding), "label"
            )
        else:
            labelled_df = shared_df.selectExpr(
                "features", f"{self.experiment.target} AS label"
            )
        train_df = labelled_df.select(
            "features",
            binary_label("label"),
            F.expr(f"if(label = 1, {literal(float(weight))}, 1D) AS weight"),
        )
        if isinstance(learner, Forest) and learner.is_deep:
            estimators = [
                subforest.estimator(row_count)
                for subforest in learner.groves(row_count)
            ]
            return NodeTable.grown(estimators, train_df)
        return learner.estimator(row_count).fit(train_df)


def _get_key_columns(rows: DataFrame) -> list[str]:
    # Include copy_no so that copies of an oversampled contract are spread across partitions.
    return [name for name in (CONTRACT_KEY, "copy_no") if name in rows.columns]


def _has_nonlinear_kernel(learner: Learner) -> bool:
    return isinstance(learner, SupportVector) and learner.kernel != "linear"


def _build_feature_vector(learner: Learner, encoding: FeatureEncoding) -> Column:
    if not _has_nonlinear_kernel(learner):
        return encoding.vector()
    return learner.features(
        encoding.features, HOT_LEVELS_COLUMN if encoding.is_sparse else None
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier with everything needed to score cleaned contracts.

    For a deep forest, ``fitted`` is a node table. ``record`` holds training metadata, such as
    run time and scores.
    """

    experiment: Experiment
    encoding: FeatureEncoding
    learner: Learner
    fitted: Model | NodeTable
    record: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def node_table(self) -> NodeTable:
        """The nodes of a tree model."""
        if isinstance(self.fitted, NodeTable):
            return self.fitted
        return NodeTable.of(SparkSession.active(), self.fitted)

    def encode(self, contracts: DataFrame) -> DataFrame:
        """Encode cleaned contracts, keeping rows with unseen categories or nulls."""
        return self.encoding.transform(contracts, fill_nulls=True)

    def score(self, contracts: DataFrame) -> DataFrame:
        """Score cleaned contracts by applying :meth:`encode` and then :meth:`predict`."""
        return self.predict(self.encode(contracts))

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``predicted`` along with ``p_stay`` and ``p_churn``, or ``margin`` for an SVM."""
        features_df = encoded_df.select(
            "*", _build_feature_vector(self.learner, self.encoding)
        )
        if isinstance(self.learner, SupportVector):
            score_column = "rawPrediction"
            threshold = 0
            score_exprs = ["_scores[1] AS margin"]
        else:
            score_column, threshold = "probability", 0.5
            score_exprs = ["_scores[0] AS p_stay", "_scores[1] AS p_churn"]
        if isinstance(self.fitted, NodeTable):
            probabilities_expr = (
                "array(1 - probabilities[0], probabilities[0]) AS _scores"
            )
            scored_df = self.fitted.with_probabilities(features_df).selectExpr(
                "*", probabilities_expr
            )
        else:
            scored_df = self.fitted.transform(features_df).withColumn(
                "_scores", vector_to_array(score_column)
            )
        prediction_expr = f"{flag(f'_scores[1] > {threshold}')} AS predicted"
        return scored_df.selectExpr(
            *map(quoted, encoded_df.columns), prediction_expr, *score_exprs
        )

    def importances(self) -> dict[str, float]:
        """Return a tree model's normalized impurity-based feature importances, largest first.

        Vocabulary levels are included only if the model uses them.
        """
        if isinstance(self.fitted, NodeTable):
            used_importances = dict(self.fitted.importances().collect())
        else:
            used_importances = {
                index: importance
                for index, importance in enumerate(self.fitted.featureImportances)
                if importance
            }
        importances = (
            dict.fromkeys(range(len(self.encoding.features)), 0.0) | used_importances
        )
        descriptions = self.encoding.describe(list(importances))
        sorted_indices = sorted(importances, key=lambda index: -importances[index])
        return {
            descriptions[index][0]: float(importances[index])
            for index in sorted_indices
        }

    def rules(self) -> list[str]:
        """Format a tree model as indented if-else lines, with thresholds on the encoded scale."""
        if isinstance(self.fitted, NodeTable):
            raise TypeError(
                "A deep forest is too large to print; query its node table instead."
            )
        feature_pattern = re.compile(r"feature (\d+)")
        debug_string = self.fitted.toDebugString
        descriptions = self.encoding.describe(
            sorted(set(map(int, feature_pattern.findall(debug_string))))
        )
        return feature_pattern.sub(
            lambda match: descriptions[int(match[1])][0], debug_string
        ).splitlines()[1:]


@dataclass(frozen=True)
class ModelStore:
    """Versioned store of churn models. Saving under an existing name creates a new current version.

    Versions are never moved, so a loaded model remains usable while a newer version is saved.
    """

    folder: Folder

    def names(self) -> list[str]:
        """Return the names of models with at least one committed version."""
        return [
            name
            for name in self.folder.names()
            if Releases(self.folder / name).versions()
        ]

    def save(self, name: str, model: ChurnModel) -> None:
        """Atomically save a model with its encoding, settings and training metadata."""

        def write_artifacts(staging_folder: Folder) -> None:
            if isinstance(model.fitted, NodeTable):
                model.fitted.save(staging_folder / "classifier")
            else:
                model.fitted.save((staging_folder / "classifier").path)
            model.encoding.save(staging_folder / "encoding")
            (staging_folder / "model.json").write_json(
                {
                    **describe(model.learner),
                    "experiment": asdict(model.experiment),
                    "classifier": type(model.fitted).__name__,
                    "record": dict(model.record),
                }
            )

        Releases(self.folder / name).commit(write_artifacts)

    def load(self, name: str) -> ChurnModel:
        """Load the latest version of a saved model."""
        if not (versions := Releases(self.folder / name).versions()):
            available_names = ", ".join(self.names()) or "none"
            raise LookupError(
                f"No model named {name!r} in {self.folder.path}. Stored: {available_names}."
            )
        version = versions[-1]
        metadata = (version / "model.json").read_json()
        if metadata["classifier"] == NodeTable.__name__:
            fitted = NodeTable.load(version / "classifier")
        else:
            model_class = getattr(classification, metadata["classifier"], PipelineModel)
            fitted = model_class.load((version / "classifier").path)
        return ChurnModel(
            Experiment(**metadata["experiment"]),
            FeatureEncoding.load(version / "encoding"),
            described(metadata["kind"], metadata["settings"]),
            fitted,
            metadata["record"],
        )
