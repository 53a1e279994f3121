"""Exact order statistics for columns of any size.

Spark's exact ``percentile`` collects all distinct values of a column in one task. This module uses
value counts, range partitioning and running totals instead, so every step is distributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs, literal, over, quoted
from coverlens.operators.numbering import range_partition_and_sort
from coverlens.operators.reshape import melt, add_placeholder_rows
from coverlens.settings import SIZE_CLASSES

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5


def _build_distribution(
    df: DataFrame, columns: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each column's distinct values with their ``frequency`` and the count ``below`` them.

    Each row also has its column's non-missing count (``filled``) and ``mean``, and the sums of
    ``sum_cols``. Decimals are scaled by ``unit`` to whole numbers, such as cents, so that quartiles
    and outlier fences are exact.
    """
    unit_cases = " ".join(
        f"WHEN {literal(name)} THEN {10 ** getattr(df.schema[name].dataType, 'scale', 0)}D"
        for name in columns
    )
    counts_df = (
        melt(df, columns, keep=sum_cols)
        .groupBy("column_name", "value")
        .agg(
            *exprs(
                "count(*) AS frequency",
                *(f"sum({quoted(c)}) AS {quoted(c)}" for c in sum_cols),
            )
        )
    )
    sorted_df = (
        range_partition_and_sort(counts_df, ["column_name", "value"])
        .filter("NOT isnan(value)")
        .selectExpr("*", f"CASE column_name {unit_cases} END AS unit")
        .withColumn(
            "value", F.expr("if(unit = 1, double(value), rint(double(value) * unit))")
        )
    )

    partition_keys = ["column_name", "_range"]
    column_key = ["column_name"]
    partition_stats_df = (
        sorted_df.groupBy(*partition_keys)
        .agg(*exprs("sum(frequency) AS _rows", "sum(value * frequency) AS _sum"))
        .selectExpr(
            *partition_keys,
            f"sum(_rows) {over(column_key, '_range')} - _rows AS _before",
            f"sum(_rows) {over(column_key)} AS filled",
            f"sum(_sum) {over(column_key)} / sum(_rows) {over(column_key)} AS mean",
        )
    )
    # Safe to broadcast: the row count is at most the number of columns plus shuffle partitions.
    return sorted_df.join(F.broadcast(partition_stats_df), partition_keys).selectExpr(
        "*",
        f"_before + sum(frequency) {over(partition_keys, '_place')} - frequency AS below",
    )


def _quartile_exprs() -> list[str]:
    """Return SQL aggregates for the linearly interpolated quartiles of a distribution."""

    def quantile_expr(probability: float) -> str:
        position = f"({literal(probability)} * (filled - 1))"
        lower = f"max(value) FILTER (WHERE below <= floor({position}))"
        upper = f"max(value) FILTER (WHERE below <= ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return [
        f"{quantile_expr(probability)} AS {name}"
        for name, probability in QUARTILES.items()
    ]


def _unscale_exprs(*stat_cols: str) -> list[str]:
    return [f"{name} / unit AS {name}" for name in stat_cols]


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    summary_df = (
        add_placeholder_rows(_build_distribution(df, columns), columns)
        .groupBy("column_name")
        .agg(
            *exprs(
                "coalesce(max(filled), 0) AS filled",
                "max(unit) AS unit",
                "max(mean) AS mean",
                "sqrt(try_divide(sum(frequency * pow(value - mean, 2)), max(filled) - 1))"
                " AS deviation",
                "min(value) AS minimum",
                "max(value) AS maximum",
                *_quartile_exprs(),
            )
        )
    )
    stat_exprs = _unscale_exprs("mean", "deviation", "minimum", *QUARTILES, "maximum")
    return summary_df.selectExpr("column_name", "filled", *stat_exprs)


def box_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return box plot quartiles, whiskers and outlier counts for each non-empty column."""
    distribution_df = _build_distribution(df, columns)
    quartiles_df = distribution_df.groupBy("column_name").agg(
        *exprs(*_quartile_exprs())
    )
    iqr_margin = f"{literal(WHISKER_IQR_FACTOR)} * (q3 - q1)"
    lower_fence = f"q1 - {iqr_margin}"
    upper_fence = f"q3 + {iqr_margin}"
    # Safe to broadcast: one row of quartiles per column.
    box_stats_df = (
        distribution_df.join(F.broadcast(quartiles_df), "column_name")
        .groupBy("column_name", "unit", *QUARTILES)
        .agg(
            *exprs(
                f"min(value) FILTER (WHERE value >= {lower_fence}) AS low_whisker",
                f"max(value) FILTER (WHERE value <= {upper_fence}) AS high_whisker",
                f"sum(if(value < {lower_fence}, frequency, 0)) AS low_outliers",
                f"sum(if(value > {upper_fence}, frequency, 0)) AS high_outliers",
            )
        )
    )
    stat_exprs = _unscale_exprs(*QUARTILES, "low_whisker", "high_whisker")
    return box_stats_df.selectExpr(
        "column_name", *stat_exprs, "low_outliers", "high_outliers"
    )


def size_class(count_below: str, total_count: str) -> str:
    """Return SQL for the quartile bucket of a value above ``count_below`` of ``total_count`` rows.

    Upper bounds are inclusive. Bucketing by rank avoids interpolation and keeps equal values in
    the same bucket.
    """
    cases = " ".join(
        f"WHEN {count_below} <= {literal(probability)} * ({total_count} - 1) THEN {literal(name)}"
        for name, probability in zip(SIZE_CLASSES[:-1], QUARTILES.values(), strict=True)
    )
    return f"CASE {cases} ELSE {literal(SIZE_CLASSES[-1])} END"


def rates_by_quartile(
    df: DataFrame, columns: Sequence[str], rates: Mapping[str, str]
) -> DataFrame:
    """Return the min, max, row count and rates for each column and quartile bucket.

    ``rates`` maps each output name to the 0/1 column to average.
    """
    means = (
        f"sum({quoted(c)}) / sum(frequency) AS {quoted(name)}"
        for name, c in rates.items()
    )
    return (
        _build_distribution(df, columns, list(rates.values()))
        .groupBy(
            *exprs("column_name", f"{size_class('below', 'filled')} AS size_class")
        )
        .agg(
            *exprs(
                "min(value / unit) AS lowest",
                "max(value / unit) AS highest",
                "sum(frequency) AS rows",
                *means,
            )
        )
    )
