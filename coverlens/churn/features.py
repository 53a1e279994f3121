"""Prepare model inputs from cleaned contracts: labels, train/test split, encoding and scaling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from coverlens.functions.insurance import terminated_for
from coverlens.functions.sql import assign, double_array, is_in, literal_array, quoted
from coverlens.operators.encoding import (
    FrequencyEncoder,
    OneHotEncoder,
    TooManyLevelsError,
)
from coverlens.operators.fitting import feature_vector, sparse_vector
from coverlens.operators.joins import lookup_join
from coverlens.operators.reshape import get_columns_by_type
from coverlens.operators.scaling import Scaler, StageScaler, load_scaler
from coverlens.operators.splitting import split_at_random, split_in_order
from coverlens.operators.vocabulary import HOT_LEVELS_COLUMN, Vocabulary
from coverlens.settings import DS_REASONS, SEED, TEST_SHARE, UNKNOWN_COUNTRY
from coverlens.sources.storage import Folder

CONTRACT_KEY = "contract_ref"
TARGETS = ("terminated", "ds_terminated")
CHURN_RATES = {"churn_rate": "terminated", "ds_churn_rate": "ds_terminated"}
COUNTRY_COLUMNS = ("nationality", "holder_country")
REGION_COLUMNS = ("nation_region", "holder_region")
SUBREGION_COLUMNS = ("nation_subregion", "holder_subregion")
RARE_LOCATION_FALLBACKS = dict.fromkeys(
    (*COUNTRY_COLUMNS, *REGION_COLUMNS, *SUBREGION_COLUMNS), UNKNOWN_COUNTRY
)
ENCODERS = {
    "frequency": FrequencyEncoder,
    "one_hot": OneHotEncoder,
    "sparse": Vocabulary,
}

# These columns define or leak the label and must never be used as features.
LEAKAGE_COLUMNS = (
    *TARGETS,
    "termination_reason",
    "notice_date",
    "active",
    "eff_end_date",
    "end_year",
    "end_month",
)

NUMERIC_FEATURES = (
    "expatriate",
    "additional_insurance",
    "gender_f",
    "gender_e",
    "paid",
    "policy_age",
    "insured_age",
    "apply_days",
    "start_year",
    "start_month",
    "premium_total",
    "claimed_total",
    "claims_total",
    "payout_days_total",
    "payout_ratio_total",
    "premium_active_year",
    "claimed_active_year",
    "claims_active_year",
    "payout_days_active_year",
    "payout_ratio_active_year",
)
FEATURES = ("product_code", "main_product_code", *COUNTRY_COLUMNS, *NUMERIC_FEATURES)

# One-hot encoding adds a column per level, so use low-cardinality columns to keep the table narrow.
ONE_HOT_CATEGORIES = ("main_product_code", *REGION_COLUMNS)

PRODUCT_ATTRIBUTES = (
    "product_category",
    "is_health",
    "group_code",
    "own_claims_handling",
    "own_premium_handling",
    "max_policy_duration",
    "max_renewal_duration",
    "max_renewals",
    "min_age",
    "max_age",
    "max_sign_age",
)

# Either a function that fits a scaler on the given training columns, such as ``Scaler.standard``,
# or an MLlib stage to wrap in a ``StageScaler``.
type Scaling = Callable[[DataFrame, Sequence[str]], Scaler] | Estimator | Transformer


@dataclass(frozen=True)
class Experiment:
    """Configuration of the target, features and train/test split.

    ``reasons`` defines the ``ds_terminated`` target. ``encoder`` selects the encoding for string
    features: 'frequency', 'one_hot' or 'sparse'. 'sparse' produces one-hot features without a
    column per level, and 'one_hot' falls back to it at high cardinality. ``split_by`` names a date
    column used to hold out the latest contracts; if unset, the split is random. If ``scale`` is
    false, features are left unscaled.
    """

    target: str = "terminated"
    reasons: Sequence[str] = DS_REASONS
    features: Sequence[str] = FEATURES
    encoder: str = "frequency"
    split_by: str | None = None
    test_share: float = TEST_SHARE
    seed: int = SEED
    scale: bool = True

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(
                f"Unknown target {self.target!r}; choose one of {TARGETS}."
            )
        if self.encoder not in ENCODERS:
            raise ValueError(
                f"Unknown encoder {self.encoder!r}; choose one of {tuple(ENCODERS)}."
            )
        if leaking_features := set(LEAKAGE_COLUMNS) & set(self.features):
            raise ValueError(
                f"{sorted(leaking_features)} define the label or give it away."
            )

    def labelled(self, contracts: DataFrame) -> DataFrame:
        """Add ``split`` and ``label`` to cleaned contracts. The result is materialized."""
        if self.split_by:
            split_df = split_in_order(
                contracts, [self.split_by, CONTRACT_KEY], self.test_share
            )
        else:
            split_df = split_at_random(
                contracts, [CONTRACT_KEY], self.test_share, self.seed
            )
        return self.with_label(split_df)

    def with_label(self, contracts: DataFrame) -> DataFrame:
        """Add the target to cleaned contracts as ``label``."""
        targets_df = assign(contracts, {"ds_terminated": terminated_for(self.reasons)})
        return targets_df.selectExpr("*", f"{self.target} AS label")


def fit_one_hot(
    contracts: DataFrame,
    columns: Sequence[str] = ONE_HOT_CATEGORIES,
    *,
    sparse: bool = False,
) -> OneHotEncoder | Vocabulary:
    """Fit a one-hot encoder, treating rare countries and regions as unknown.

    Levels become named columns, or vector indices if ``sparse`` is true or there are too many.
    """
    if sparse and columns:
        return Vocabulary.fit(contracts, columns, fold_into=RARE_LOCATION_FALLBACKS)
    try:
        return OneHotEncoder.fit(contracts, columns, fold_into=RARE_LOCATION_FALLBACKS)
    except TooManyLevelsError:
        return fit_one_hot(contracts, columns, sparse=True)


@dataclass(frozen=True)
class FeatureEncoding:
    """A categorical encoder followed by a scaler for all feature columns.

    :class:`Vocabulary` features have no columns of their own. They remain unscaled 0/1 values and
    come after the column features in the feature vector.
    """

    encoder: FrequencyEncoder | OneHotEncoder | Vocabulary
    scaler: Scaler | StageScaler

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        experiment: Experiment = Experiment(),
        *,
        scaling: Scaling = Scaler.min_max,
        levels_in: DataFrame | None = None,
    ) -> Self:
        """Fit the encoder and scaler on training data. The encoder uses ``levels_in`` if given."""
        features_df = train_df.selectExpr(*map(quoted, experiment.features))
        encoder_args = levels_in or features_df, get_columns_by_type(
            features_df, StringType
        )
        if experiment.encoder == "frequency":
            encoder = FrequencyEncoder.fit(*encoder_args)
        else:
            encoder = fit_one_hot(*encoder_args, sparse=experiment.encoder == "sparse")
        if not experiment.scale:
            scaling = Scaler.unscaled
        elif isinstance(scaling, Estimator | Transformer):
            scaling = partial(StageScaler.fit, scaling)
        encoded_df = encoder.transform(features_df).drop(HOT_LEVELS_COLUMN)
        return cls(encoder, scaling(encoded_df, encoded_df.columns))

    @property
    def is_sparse(self) -> bool:
        """Whether categories are encoded as sparse vector indices instead of columns."""
        return isinstance(self.encoder, Vocabulary)

    @property
    def features(self) -> tuple[str, ...]:
        """The encoded scalar feature columns, in feature vector order."""
        return tuple(self.scaler.columns)

    @property
    def columns(self) -> tuple[str, ...]:
        """All encoded columns required by the models."""
        return (*self.features, HOT_LEVELS_COLUMN) if self.is_sparse else self.features

    @property
    def width(self) -> int:
        """The total number of features."""
        return len(self.features) + (self.encoder.size if self.is_sparse else 0)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """Display names for :attr:`features`, preserving the case of category levels."""
        display_names = (
            self.encoder.exact_names()
            if isinstance(self.encoder, OneHotEncoder)
            else {}
        )
        return tuple(display_names.get(name, name) for name in self.features)

    def vector(self) -> Column:
        """Assemble the encoded columns into an MLlib ``features`` vector."""
        if not self.is_sparse:
            return feature_vector(self.features)
        offset = len(self.features)
        return sparse_vector(
            f"concat({literal_array(range(offset))}, transform({HOT_LEVELS_COLUMN}, place -> {offset} + place))",
            f"concat({double_array(self.features)}, array_repeat(1D, size({HOT_LEVELS_COLUMN})))",
            self.width,
        )

    def value(self, index: str, values: str) -> str:
        """Return SQL for the feature at ``index``, given the scalar feature array ``values``."""
        if not self.is_sparse:
            return f"{values}[{index}]"
        offset = len(self.features)
        return f"if({index} < {offset}, get({values}, {index}), {_one_hot_indicator(f'{index} - {offset}')})"

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add a ``feature`` column with the name for each row's ``feature_no``."""
        name_expr = f"get({literal_array(self.feature_names)}, feature_no)"
        if not self.is_sparse:
            return df.selectExpr("*", f"{name_expr} AS feature")
        joined_df = lookup_join(df, self._levels(), ["feature_no"])
        return joined_df.selectExpr(
            "* EXCEPT (feature)", f"coalesce({name_expr}, feature) AS feature"
        )

    def describe(self, indices: Sequence[int]) -> dict[int, tuple[str, str]]:
        """Map each given feature index to its name and SQL expression."""
        columns = enumerate(
            zip(self.feature_names, map(quoted, self.features), strict=True)
        )
        descriptions = {index: column for index, column in columns if index in indices}
        if self.is_sparse:
            levels = self._levels().filter(is_in("feature_no", indices)).collect()
            descriptions |= {
                index: (name, _one_hot_indicator(str(index - len(self.features))))
                for index, name in levels
            }
        return descriptions

    def _levels(self) -> DataFrame:
        index_expr = f"position + {len(self.features)} AS feature_no"
        return self.encoder.names().selectExpr(index_expr, "feature")

    def with_raw_values(
        self, contracts: DataFrame, *, fill_nulls: bool = False
    ) -> DataFrame:
        """Like :meth:`transform`, but also keep the unscaled features in a ``raw_values`` array."""
        raw_values_expr = f"{double_array(self.features)} AS raw_values"
        encoded_df = self.encoder.transform(contracts).selectExpr("*", raw_values_expr)
        return self.scaler.transform(encoded_df, fill_nulls=fill_nulls)

    def transform(
        self,
        contracts: DataFrame,
        *,
        drop_unseen: Sequence[str] = (),
        fill_nulls: bool = False,
    ) -> DataFrame:
        """Encode and scale the feature columns, keeping all other columns.

        ``drop_unseen`` applies only to frequency encoding; one-hot columns can represent any level.
        """
        if isinstance(self.encoder, FrequencyEncoder):
            encoded_df = self.encoder.transform(contracts, drop_unseen)
        else:
            encoded_df = self.encoder.transform(contracts)
        return self.scaler.transform(encoded_df, fill_nulls=fill_nulls)

    def restricted_to(self, features: Sequence[str]) -> Self:
        """Return a copy of this encoding that exposes only the given features to models."""
        columns_by_name = dict(zip(self.feature_names, self.features, strict=True))
        scaler = self.scaler.restricted_to(
            [columns_by_name[name] for name in features if name in columns_by_name]
        )
        if not self.is_sparse:
            return replace(self, scaler=scaler)
        levels = self.encoder.names().filter(is_in("feature", features)).collect()
        return type(self)(
            self.encoder.restricted_to(sorted(index for index, _ in levels)), scaler
        )

    def save(self, folder: Folder) -> None:
        """Save the encoding to a new folder."""
        (kind,) = (
            name
            for name, encoder_class in ENCODERS.items()
            if isinstance(self.encoder, encoder_class)
        )
        self.encoder.save(folder / kind)
        self.scaler.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved encoding."""
        (kind,) = (name for name in folder.names() if name in ENCODERS)
        return cls(ENCODERS[kind].load(folder / kind), load_scaler(folder))


def _one_hot_indicator(position: str) -> str:
    return f"double(array_contains({HOT_LEVELS_COLUMN}, {position}))"
