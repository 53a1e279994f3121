"""MLlib tree ensembles that create the Python wrappers for their trees lazily.

When PySpark builds a model object, it reads every attribute that is not a plain property. For an
ensemble, this wraps every tree, which makes hundreds of JVM calls and can take longer than the
fit. These estimators fit identical models, but only wrap the trees when they are accessed.
"""

from pyspark.ml import classification


class _LazyTreesMixin:
    @property
    def trees(self) -> list:
        """The trees of the ensemble."""
        return super().trees


class GBTClassificationModel(_LazyTreesMixin, classification.GBTClassificationModel):
    """A fitted :class:`GBTClassifier`."""


class GBTClassifier(classification.GBTClassifier):
    """Gradient-boosted classification trees."""

    _create_model = GBTClassificationModel


class RandomForestClassificationModel(
    _LazyTreesMixin, classification.RandomForestClassificationModel
):
    """A fitted :class:`RandomForestClassifier`."""


class RandomForestClassifier(classification.RandomForestClassifier):
    """A random forest of classification trees."""

    _create_model = RandomForestClassificationModel
