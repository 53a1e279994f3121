"""Hyperparameter configurations for the supported churn classifiers."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import batched
from math import ceil, log2, sqrt
from typing import Any, Self

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import DecisionTreeClassifier

from coverlens.operators.ensembles import GBTClassifier, RandomForestClassifier
from coverlens.operators.fitting import UNLIMITED_DEPTH
from coverlens.operators.support_vectors import SupportVector
from coverlens.settings import SEED

# Maximum number of nodes per sub-forest fit, unless a single tree exceeds it.
NODES_PER_GROVE = 500_000

# MLlib adds the partition index to the seed, so sub-forest seeds must be far apart.
_SEED_STEP = 1_000_003


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees. ``positive_weight`` is the sample weight for churned contracts."""

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    positive_weight: float = 1.0
    min_leaf_rows: int = 1
    seed: int = SEED

    def estimator(self, rows: int) -> GBTClassifier:
        """Build the MLlib estimator with these settings."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            weightCol="weight",
            seed=self.seed,
        )


@dataclass(frozen=True)
class Forest:
    """A random forest. ``features_per_split`` is 'sqrt', 'log2', 'all', a count or a fraction."""

    trees: int = 400
    max_depth: int | None = 5
    features_per_split: str = "sqrt"
    seed: int = SEED

    @property
    def is_deep(self) -> bool:
        """Whether the forest could exceed the node limit for a single fit, given enough rows."""
        return self.trees * self._full_tree > NODES_PER_GROVE

    @property
    def _full_tree(self) -> int:
        return 2 ** (1 + (self.max_depth or UNLIMITED_DEPTH))

    def features_tried(self, width: int) -> int:
        """Return the feature subset size per split for ``width`` features, using MLlib's rules."""
        sqrt_width = sqrt(width)
        strategy = self.features_per_split.lower()
        subset_sizes = {
            "sqrt": sqrt_width,
            "log2": log2(width),
            "onethird": width / 3,
            "all": width,
        }
        subset_sizes["auto"] = sqrt_width if self.trees > 1 else width
        if strategy in subset_sizes:
            return max(1, ceil(subset_sizes[strategy]))
        subset_size = (
            min(int(strategy), width)
            if strategy.isdigit()
            else ceil(float(strategy) * width)
        )
        if not 1 <= subset_size <= width:
            raise ValueError(
                f"{strategy!r} is neither a count nor a share of the features."
            )
        return subset_size

    def groves(self, rows: int) -> list[Self]:
        """Split the forest into sub-forests within the node limit for the given row count."""
        max_trees = max(1, NODES_PER_GROVE // min(self._full_tree, 2 * rows))
        batch_size = ceil(self.trees / ceil(self.trees / max_trees))
        sizes = enumerate(map(len, batched(range(self.trees), batch_size)))
        return [
            replace(self, trees=size, seed=self.seed + index * _SEED_STEP)
            for index, size in sizes
        ]

    def estimator(self, rows: int) -> RandomForestClassifier:
        """Build the MLlib estimator with these settings."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth or UNLIMITED_DEPTH,
            featureSubsetStrategy=self.features_per_split,
            cacheNodeIds=self.is_deep,
            seed=self.seed,
        )


@dataclass(frozen=True)
class DecisionTreeLearner:
    """A single decision tree that splits on Gini impurity."""

    max_depth: int = 7
    min_leaf_rows: int = 1
    seed: int = SEED

    def estimator(self, rows: int) -> DecisionTreeClassifier:
        """Build the MLlib estimator with these settings."""
        return DecisionTreeClassifier(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            impurity="gini",
            seed=self.seed,
        )


@dataclass(frozen=True)
class CustomLearner:
    """A user-supplied MLlib classifier or pipeline, with ``params`` applied to its final stage.

    It must train on ``features`` and ``label`` and output a ``probability`` column.
    """

    classifier: Estimator | None = None
    params: Mapping[str, Any] = field(default_factory=dict)

    def estimator(self, rows: int) -> Estimator:
        """Return a copy of the classifier with ``params`` applied."""
        is_pipeline = isinstance(self.classifier, Pipeline)
        final_stage = (
            self.classifier.getStages()[-1] if is_pipeline else self.classifier
        )
        return self.classifier.copy(
            {final_stage.getParam(name): value for name, value in self.params.items()}
        )


type Learner = Boosted | Forest | DecisionTreeLearner | SupportVector | CustomLearner

LEARNERS = {
    "boosted": Boosted,
    "forest": Forest,
    "tree": DecisionTreeLearner,
    "svm": SupportVector,
}


def create_learner(kind: str, **settings) -> Learner:
    """Create a learner of the given kind, overriding its defaults with ``settings``."""
    if kind not in LEARNERS:
        raise ValueError(
            f"Unknown model kind {kind!r}; choose one of {tuple(LEARNERS)}."
        )
    return LEARNERS[kind](**settings)


def with_settings(learner: Learner, settings: Mapping[str, Any]) -> Learner:
    """Return a copy of the learner with the given settings overridden."""
    if isinstance(learner, CustomLearner):
        return replace(learner, params={**learner.params, **settings})
    return replace(learner, **settings)


def describe(learner: Learner) -> dict[str, Any]:
    """Serialize a learner to ``kind`` and ``settings``. ``kind`` is None for custom learners."""
    if isinstance(learner, CustomLearner):
        return {"kind": None, "settings": dict(learner.params)}
    kind = next(
        kind
        for kind, learner_class in LEARNERS.items()
        if isinstance(learner, learner_class)
    )
    return {"kind": kind, "settings": asdict(learner)}


def described(kind: str | None, settings: Mapping[str, Any]) -> Learner:
    """Deserialize a learner. A restored custom learner supports scoring but not refitting."""
    return create_learner(kind, **settings) if kind else CustomLearner(params=settings)
