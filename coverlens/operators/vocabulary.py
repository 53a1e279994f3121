"""One-hot encoding for columns of any cardinality, with the levels kept in a distributed table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from coverlens.functions.sql import is_in, literal, literal_array, quoted
from coverlens.operators.encoding import RARE_SHARE, collapse_rare_levels
from coverlens.operators.joins import count_keys, lookup_join
from coverlens.operators.numbering import number_rows
from coverlens.sources.storage import Folder
from coverlens.workspace import materialize

# Output column that lists the indices of a row's active one-hot features.
HOT_LEVELS_COLUMN = "hot_levels"

_LEVELS_SCHEMA = "_column string, _level string, position int"


@dataclass(frozen=True)
class Vocabulary:
    """A zero-based index of the ``size`` binary features that a ``OneHotEncoder`` would produce.

    Encoded rows store only their active indices, so row size does not depend on cardinality. In
    ``levels``, a level without a feature has a null position. Values missing from ``levels`` map
    to their column's fallback position in ``catch_all``, if there is one.
    """

    columns: Sequence[str]
    levels: DataFrame
    size: int
    catch_all: Mapping[str, int | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        *,
        fold_into: Mapping[str, str] | None = None,
        rare_share: float = RARE_SHARE,
    ) -> Self:
        """Learn the levels of ``columns``. Takes the same options as ``OneHotEncoder.fit``."""
        fold_into = fold_into or {}
        collapsed_df = collapse_rare_levels(
            df, columns, (), fold_into, rare_share
        ).selectExpr(
            "_encoded IS NULL AS is_base",
            f"array_position({literal_array(columns)}, _column) AS column_no",
            "_column",
            "coalesce(_encoded, _base) AS _level",
        )
        collapsed_df = collapsed_df.filter("_level IS NOT NULL").distinct()
        numbered_df = number_rows(
            collapsed_df, ["is_base", "column_no", "_level"], "no", start=0
        ).rows
        position_expr = "int(if(is_base, NULL, no)) AS position"
        levels_df = materialize(
            numbered_df.selectExpr("_column", "_level", position_expr)
        )
        fallback_rows = levels_df.filter(
            is_in("_level", set(fold_into.values()))
        ).collect()
        catch_all = {
            name: position
            for name, level, position in fallback_rows
            if fold_into.get(name) == level
        }
        return cls(
            list(columns),
            levels_df,
            levels_df.filter("position IS NOT NULL").count(),
            catch_all,
        )

    def names(self) -> DataFrame:
        """Return the ``feature`` name for each ``position``, formatted as ``<column>_<level>``."""
        name_expr = "concat(_column, '_', _level) AS feature"
        return self.levels.filter("position IS NOT NULL").selectExpr(
            "position", name_expr
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with a sorted array of active feature indices."""
        position_cols = ", ".join(
            f"_position{index}" for index in range(len(self.columns))
        )
        indices_expr = (
            f"sort_array(array_compact(array({position_cols}))) AS {HOT_LEVELS_COLUMN}"
        )
        return (
            self._with_positions(df)
            .selectExpr(f"* EXCEPT ({position_cols})", indices_expr)
            .drop(*self.columns)
        )

    def with_hot_names(
        self, df: DataFrame, output_cols: Mapping[str, str]
    ) -> DataFrame:
        """Add the active feature's name, or null if none, for each column in ``output_cols``."""
        result_df = self._with_positions(df)
        for column, output_col in output_cols.items():
            position_col = f"_position{self.columns.index(column)}"
            result_df = lookup_join(
                result_df, self.names().toDF(position_col, output_col), [position_col]
            )
        return result_df.select(*map(quoted, [*df.columns, *output_cols.values()]))

    def _with_positions(self, df: DataFrame) -> DataFrame:
        indexed_df = df
        for index, name in enumerate(self.columns):
            level_expr = f"string({quoted(name)}) AS _level"
            lookup_df = self.levels.filter(f"_column = {literal(name)}").selectExpr(
                "_level", "position AS _place", "true AS _known"
            )
            position_expr = (
                "CASE WHEN _known THEN _place WHEN _level IS NOT NULL "
                f"THEN {literal(self.catch_all.get(name))} END AS _position{index}"
            )
            key_counts = count_keys(df.selectExpr(level_expr), ["_level"])
            indexed_df = lookup_join(
                indexed_df.selectExpr("*", level_expr),
                lookup_df,
                ["_level"],
                key_counts=key_counts,
            )
            indexed_df = indexed_df.selectExpr(
                "* EXCEPT (_level, _place, _known)", position_expr
            )
        return indexed_df

    def restricted_to(self, positions: Sequence[int]) -> Self:
        """Return a vocabulary of only these features, reindexed in the given order."""
        position_expr = f"int(nullif(array_position({literal_array([-1, *positions])}, position), 0) - 2)"
        new_positions = {old: new for new, old in enumerate(positions)}
        return replace(
            self,
            levels=self.levels.selectExpr(
                "_column", "_level", f"{position_expr} AS position"
            ),
            size=len(positions),
            catch_all={
                name: new_positions.get(old) for name, old in self.catch_all.items()
            },
        )

    def save(self, folder: Folder) -> None:
        """Save the vocabulary to a new folder."""
        self.levels.write.parquet((folder / "levels").path)
        metadata = {
            "columns": self.columns,
            "size": self.size,
            "catch_all": self.catch_all,
        }
        (folder / "vocabulary.json").write_json(metadata)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved vocabulary. The levels are read lazily from the folder."""
        levels_df = folder.spark.read.schema(_LEVELS_SCHEMA).parquet(
            (folder / "levels").path
        )
        return cls(levels=levels_df, **(folder / "vocabulary.json").read_json())
