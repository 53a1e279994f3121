"""Resampling to reduce class imbalance between majority label 0 and minority label 1.

Both methods resample one class to ``floor(n1 + (n0 - n1) / factor)`` rows. A factor of 1 therefore
balances the classes when oversampling, and removes nothing when undersampling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import floor
from typing import Self

from pyspark.sql import DataFrame

from coverlens.functions.sql import exprs, quoted
from coverlens.operators.numbering import number_rows, repeat_rows
from coverlens.operators.splitting import random_order
from coverlens.settings import SEED

METHODS = ("under", "over")


@dataclass(frozen=True)
class Resampler:
    """Resamples two classes from rows that are randomly ordered and numbered once, then reused."""

    shuffled: DataFrame
    class0_rows: int
    class1_rows: int
    seed: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], label: str = "label", seed: int = SEED
    ) -> Self:
        """Create a resampler from rows with a unique ``key`` and a ``label`` of 0 or 1."""
        shuffled_df, total_rows = number_rows(
            df, [label, *random_order(key, seed, "resample")], "_lot"
        )
        class1_rows = shuffled_df.filter(f"{quoted(label)} = 1").count()
        return cls(shuffled_df, total_rows - class1_rows, class1_rows, seed)

    def class_sizes(self, method: str, factor: float) -> tuple[int, int]:
        """Return the row counts of label 0 and label 1 after resampling."""
        if method not in METHODS or factor < 1:
            raise ValueError(
                f"Choose a method of {METHODS} and a factor of at least 1."
            )
        size_diff = self.class0_rows - self.class1_rows
        target_rows = floor(self.class1_rows + size_diff / Fraction(str(factor)))
        if method == "under":
            return min(target_rows, self.class0_rows), self.class1_rows
        return self.class0_rows, target_rows if self.class1_rows else 0

    def draw(self, method: str, factor: float) -> DataFrame:
        """Undersample ('under') or oversample ('over') the rows.

        'under' keeps label 1 and samples label 0 without replacement. 'over' keeps label 0,
        samples label 1 with replacement, and numbers the copies of each row in ``copy_no``.
        """
        class0_rows, class1_rows = self.class_sizes(method, factor)
        majority_df = self.shuffled.filter(f"_lot <= {class0_rows}")
        minority_df = self.shuffled.filter(f"_lot > {self.class0_rows}")
        if method == "under":
            return majority_df.union(minority_df).drop("_lot")

        offset_expr = (
            f"pmod(xxhash64('draw', {self.seed}L, id), {max(self.class1_rows, 1)}L)"
        )
        copy_counts_df = (
            self.shuffled.sparkSession.range(class1_rows)
            .groupBy(*exprs(f"{self.class0_rows + 1}L + {offset_expr} AS _lot"))
            .agg(*exprs("count(*) AS _copies"))
        )
        oversampled_df = repeat_rows(
            minority_df.join(copy_counts_df, "_lot"), "_copies"
        )
        return (
            majority_df.selectExpr("*", "1L AS copy_no")
            .unionByName(oversampled_df)
            .drop("_lot")
        )
