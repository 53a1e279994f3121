"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.functions.sql import (
    double_array,
    exprs,
    literal,
    literal_array,
    over,
    quoted,
)
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

_COLUMN_STATS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = "cell int, rows bigint, products double, " + ", ".join(
    f"{name}_{side} double" for side in "ab" for name in _COLUMN_STATS
)


def _pearson(x: str, y: str) -> str:
    """Build a Pearson aggregate that is null for a constant column, where ``corr`` would fail."""
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return _clamp_or_null(coefficient, has_variance)


def _clamp_or_null(coefficient: str, has_variance: str) -> str:
    return f"if({has_variance}, greatest(-1D, least(1D, {coefficient})), NULL)"


def correlate_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Correlate each column pair, flagging absolute values above ``threshold`` as ``strong``.

    Moments are computed per batch with matrix products, so only the moments are shuffled.
    """
    names = sorted(columns)
    left, right = zip(*combinations(names, 2), strict=True)
    numeric_df = df.selectExpr(*(f"double({quoted(name)})" for name in names))
    pair_window = over(["cell"])
    shift_exprs = (
        f"mean_{side} - sum(rows * mean_{side}) {pair_window} / sum(rows) {pair_window} AS shift_{side}"
        for side in "ab"
    )
    norm_a, norm_b = map(
        "sqrt(sum(squares_{0} + rows * pow(shift_{0}, 2)))".format, "ab"
    )
    coefficient = (
        f"try_divide(sum(products + rows * shift_a * shift_b), {norm_a} * {norm_b})"
    )
    has_variance = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    return (
        numeric_df.mapInArrow(_moments, _MOMENTS_SCHEMA)
        .selectExpr("*", *shift_exprs)
        .groupBy("cell")
        .agg(
            *exprs(
                "sum(rows) AS rows",
                f"{_clamp_or_null(coefficient, has_variance)} AS correlation",
            )
        )
        .join(
            df.sparkSession.range(len(left), numPartitions=1).toDF("cell"),
            "cell",
            "right",
        )
        .selectExpr(
            f"{literal_array(left)}[cell] AS column_a",
            f"{literal_array(right)}[cell] AS column_b",
            "coalesce(rows, 0) AS rows",
            "correlation",
            f"coalesce(abs(correlation) > {literal(threshold)}, false) AS strong",
        )
    )


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield centred moments per batch and column pair, using pairwise-complete rows."""
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        # Centre on the median: unlike the mean, it stays close to the data if pairwise deletion drops outliers.
        medians = np.ma.median(np.ma.array(values, mask=~is_valid), axis=1).filled(0)[
            :, None
        ]
        centred = np.where(is_valid, values - medians, 0)
        weights = is_valid.astype(float)
        counts = weights @ weights.T
        sums = centred @ weights.T
        means = sums / np.maximum(counts, 1)
        column_stats = [medians + means, centred**2 @ weights.T - sums * means] + [
            np.array(
                [
                    ufunc.reduce(values[:, mask], axis=1, initial=np.nan)
                    for mask in is_valid
                ]
            ).T
            for ufunc in (np.fmin, np.fmax)
        ]
        a, b = np.triu_indices(len(values), 1)
        stats = [
            counts.astype(np.int64),
            centred @ centred.T - sums * means.T,
            *column_stats,
        ]
        pair_stats = [stat[a, b] for stat in stats] + [
            stat[b, a] for stat in column_stats
        ]
        moments = pa.record_batch(
            [np.arange(len(a), dtype=np.int32), *pair_stats],
            names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(",")],
        )
        yield moments.filter(counts[a, b] > 0)


def correlate_with_targets(
    df: DataFrame, columns: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Return the ``correlation`` for every pair of ``feature`` column and ``target``."""
    exprs_by_target = {
        name: _pearson(f"nvl2({quoted(name)}, x, NULL)", quoted(name))
        for name in targets
    }
    return (
        df.selectExpr(
            *map(quoted, targets), f"posexplode({double_array(columns)}) AS (no, x)"
        )
        .filter("x IS NOT NULL")
        .groupBy("no")
        .agg(*exprs(f"{_target_array_expr(exprs_by_target)} AS results"))
        .selectExpr(f"{literal_array(columns)}[no] AS feature", "inline(results)")
    )


def correlate_levels(levels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Correlate each categorical level's 0/1 indicator with each target.

    No one-hot columns are built, so this works at any cardinality. ``levels`` comes from
    ``encoding.level_totals`` and includes the sums of the binary ``targets``.
    """
    column_window = over(["_column"])
    total_exprs = (
        f"double(sum({quoted(n)}) {column_window}) AS {quoted(f'all_{n}')}"
        for n in targets
    )

    def build_corr_expr(target: str) -> str:
        positives = quoted(target)
        total_positives = quoted(f"all_{target}")
        denominator = f"sqrt(count * (rows - count) * {total_positives} * (rows - {total_positives}))"
        return (
            f"try_divide(rows * {positives} - count * {total_positives}, {denominator})"
        )

    return (
        levels.selectExpr(
            "*", f"double(sum(count) {column_window}) AS rows", *total_exprs
        )
        .filter("feature IS NOT NULL")
        .selectExpr(
            "feature",
            f"inline({_target_array_expr({n: build_corr_expr(n) for n in targets})})",
        )
    )


def _target_array_expr(coefficients: dict[str, str]) -> str:
    structs = (
        f"struct({literal(name)} target, {expr} correlation)"
        for name, expr in coefficients.items()
    )
    return f"array({', '.join(structs)})"


def top_correlations(correlations: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` features per target, ranked by absolute correlation.

    Coefficients are compared to nine decimal places, with ties broken by feature name.
    """
    rank_window = over(["target"], "round(abs(correlation), 9) DESC, feature")
    return (
        correlations.filter("correlation IS NOT NULL")
        .selectExpr(
            "target",
            f"row_number() {rank_window} AS position",
            "feature",
            "correlation",
        )
        .filter(f"position <= {top_n}")
    )
