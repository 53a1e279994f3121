"""Categorical encoders that are fitted once and can be saved and applied to new data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import chain
from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import all_of, exprs, is_in, literal, quoted
from coverlens.functions.text import flag
from coverlens.operators.joins import (
    count_keys,
    lookup_join,
    materialize_for_size_check,
)
from coverlens.sources.storage import Folder
from coverlens.workspace import materialize

_SHARES_SCHEMA = "_column string, _level string, _share double"

# Query plans get slow above this many indicator columns. A ``Vocabulary`` has no such limit.
MAX_ONE_HOT_COLUMNS = 500
RARE_SHARE = 0.001


class TooManyLevelsError(ValueError):
    """Raised when there are too many levels to one-hot encode."""


def _count_levels(
    df: DataFrame, columns: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Count rows and sum ``sum_columns`` per column and level in one pass. Null is a level."""
    quoted_sum_columns = list(map(quoted, sum_columns))
    string_df = df.selectExpr(
        *quoted_sum_columns, *(f"string({quoted(n)}) AS {quoted(n)}" for n in columns)
    )
    unpivoted_df = string_df.unpivot(
        quoted_sum_columns, list(map(quoted, columns)), "_column", "_level"
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in quoted_sum_columns)
    return unpivoted_df.groupBy("_column", "_level").agg(
        *exprs("count(*) AS count", *sum_exprs)
    )


def collapse_rare_levels(
    df: DataFrame,
    columns: Sequence[str],
    sum_columns: Sequence[str],
    fold_into: Mapping[str, str],
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Return per-level totals, with rare levels mapped to ``fold_into`` in ``_encoded``.

    ``_encoded`` is null for the ``_base`` level.
    """
    level_counts = materialize(_count_levels(df, columns, sum_columns))
    column_stats = level_counts.groupBy("_column").agg(
        *exprs("min(_level) AS _base", "sum(count) AS _rows")
    )
    map_entries = ", ".join(map(literal, chain(*fold_into.items())))
    catch_all = f"CAST(map({map_entries}) AS map<string, string>)[_column]"
    is_rare = f"_level <> _base AND count < {rare_share}BD * _rows"
    encoded_expr = (
        f"nullif(coalesce(if({is_rare}, {catch_all}, NULL), _level), _base) AS _encoded"
    )
    return lookup_join(
        level_counts, materialize_for_size_check(column_stats), ["_column"]
    ).selectExpr("*", encoded_expr)


def level_totals(
    df: DataFrame,
    columns: Sequence[str],
    sum_columns: Sequence[str],
    fold_into: Mapping[str, str],
) -> DataFrame:
    """Return the ``count`` and sums for each ``feature`` that :class:`OneHotEncoder` would create.

    For each ``_column``, the base level and null values are grouped under a null feature.
    """
    return (
        collapse_rare_levels(df, columns, sum_columns, fold_into)
        .groupBy(*exprs("_column", "concat(_column, '_', _encoded) AS feature"))
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in map(quoted, ["count", *sum_columns])
                )
            )
        )
    )


@dataclass(frozen=True)
class FrequencyEncoder:
    """Encodes each categorical value as its relative frequency in the training data.

    The frequencies are kept in a DataFrame, so there is no limit on column cardinality.
    """

    columns: tuple[str, ...]
    shares: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the level frequencies of ``columns`` from the training data."""
        if not columns:
            return cls((), train_df.sparkSession.createDataFrame([], _SHARES_SCHEMA))
        share = F.col("count") / train_df.selectExpr("count(*)").scalar()
        shares_df = _count_levels(train_df, columns).select(
            "_column", "_level", share.alias("_share")
        )
        return cls(tuple(columns), materialize(shares_df))

    def transform(self, df: DataFrame, drop_unseen: Sequence[str] = ()) -> DataFrame:
        """Encode the columns, mapping unseen levels to 0.

        Rows with an unseen level in a ``drop_unseen`` column are dropped instead.
        """
        share_columns = {
            name: f"_share{index}" for index, name in enumerate(self.columns)
        }
        encoded_df = df
        for name, share_column in share_columns.items():
            lookup_df = self.shares.filter(f"_column = {literal(name)}").selectExpr(
                f"CAST(_level AS {df.schema[name].dataType.simpleString()}) AS {quoted(name)}",
                f"_share AS {share_column}",
            )
            key_counts = count_keys(df, [name])
            encoded_df = lookup_join(
                encoded_df, lookup_df, [name], match_nulls=True, key_counts=key_counts
            )
        is_seen = all_of(
            f"{share_columns[name]} IS NOT NULL"
            for name in drop_unseen
            if name in share_columns
        )
        return encoded_df.filter(is_seen).selectExpr(
            *(
                (
                    f"coalesce({share_columns[name]}, 0D) AS {quoted(name)}"
                    if name in share_columns
                    else quoted(name)
                )
                for name in df.columns
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the encoder to a new folder."""
        self.shares.write.parquet((folder / "shares").path)
        (folder / "columns.json").write_json(self.columns)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved encoder."""
        shares_df = folder.spark.read.schema(_SHARES_SCHEMA).parquet(
            (folder / "shares").path
        )
        return cls(tuple((folder / "columns.json").read_json()), shares_df)


@dataclass(frozen=True)
class Levels:
    """The fitted levels of one categorical column.

    ``base`` is the dropped reference level, and each level in ``encoded`` gets an indicator
    column. Any other value maps to ``catch_all``, if set.
    """

    base: str | None
    encoded: list[str]
    catch_all: str | None


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes a categorical column as 0/1 indicator columns named ``<column>_<level>``.

    The first level in sort order is dropped as redundant. Null is encoded as all zeros.
    """

    levels: Mapping[str, Levels]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        *,
        fold_into: Mapping[str, str] | None = None,
        rare_share: float = RARE_SHARE,
    ) -> Self:
        """Learn the levels of ``columns``.

        ``fold_into`` optionally maps a column to a catch-all level, which replaces levels with a
        frequency below ``rare_share``. These rare levels are never collected to the driver, so
        there can be any number of them.
        """
        fold_into = fold_into or {}
        level_counts = _count_levels(df, columns)
        column_stats = (
            level_counts.groupBy("_column")
            .agg(
                *exprs(
                    "min(_level) AS base",
                    "count(_level) AS levels",
                    "sum(count) AS rows",
                )
            )
            .collect()
        )
        min_count = ceil(
            Fraction(str(rare_share))
            * max((row.rows for row in column_stats), default=0)
        )
        retained_levels = level_counts.filter(
            f"_level IS NOT NULL AND (count >= {min_count} OR NOT {is_in('_column', fold_into)})"
        ).take(MAX_ONE_HOT_COLUMNS + 1)
        if len(retained_levels) > MAX_ONE_HOT_COLUMNS:
            raise TooManyLevelsError(
                f"More than {MAX_ONE_HOT_COLUMNS} levels; use a Vocabulary or a FrequencyEncoder."
            )

        levels = {name: Levels(None, [], None) for name in columns}
        for name, base, level_count, _ in column_stats:
            encoded = {
                level for column, level, _ in retained_levels if column == name
            } - {base}
            if len(encoded) < level_count - 1:
                encoded |= {fold_into[name]} - {base}
            catch_all = fold_into.get(name) if fold_into.get(name) in encoded else None
            levels[name] = Levels(base, sorted(encoded), catch_all)
        return cls(levels)

    @property
    def size(self) -> int:
        """The number of indicator columns."""
        return sum(len(levels.encoded) for levels in self.levels.values())

    def with_hot_names(self, df: DataFrame, names: Mapping[str, str]) -> DataFrame:
        """Add columns holding the name of each row's active indicator, or null if there is none.

        ``names`` maps each categorical column to its output column.
        """
        active_name_exprs = (
            f"concat({literal(f'{column}_')}, {self._encoded_level(column)}) AS {quoted(name)}"
            for column, name in names.items()
        )
        return df.selectExpr("*", *active_name_exprs)

    def indicators(self) -> dict[str, str]:
        """Return the SQL expression for each indicator column, keyed by name."""
        return {
            f"{column}_{level}": flag(
                f"{self._encoded_level(column) if level == levels.catch_all else quoted(column)}"
                f" = {literal(level)}"
            )
            for column, levels in self.levels.items()
            for level in levels.encoded
        }

    def exact_names(self) -> dict[str, str]:
        """Map each output column name to its original indicator name.

        Spark column names are case-insensitive, so names that differ only in case are
        disambiguated with trailing underscores.
        """
        names, used_names = {}, set()
        for name in self.indicators():
            unique_name = name
            while unique_name.lower() in used_names:
                unique_name += "_"
            used_names.add(unique_name.lower())
            names[unique_name] = name
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with their indicator columns."""
        passthrough_columns = [name for name in df.columns if name not in self.levels]
        indicators = self.indicators()
        indicator_columns = (
            F.expr(indicators[name]).alias(alias)
            for alias, name in self.exact_names().items()
        )
        return df.select(*map(quoted, passthrough_columns), *indicator_columns)

    def _encoded_level(self, column: str) -> str:
        levels = self.levels[column]
        value = f"string({quoted(column)})"
        return (
            f"CASE WHEN {is_in(value, levels.encoded)} THEN {value} "
            f"WHEN {value} <> {literal(levels.base)} THEN {literal(levels.catch_all)} END"
        )

    def save(self, folder: Folder) -> None:
        """Save the encoder to a new folder."""
        serialized = {column: asdict(levels) for column, levels in self.levels.items()}
        (folder / "levels.json").write_json(serialized)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved encoder."""
        serialized = (folder / "levels.json").read_json()
        return cls({column: Levels(**levels) for column, levels in serialized.items()})
