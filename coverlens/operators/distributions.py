"""Histograms and kernel density estimates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs, quoted
from coverlens.operators.joins import lookup_join, materialize_for_size_check
from coverlens.operators.reshape import melt

# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
KERNEL_CUTOFF = 39


def with_bins(
    long_df: DataFrame, num_bins: int, flag_columns: Sequence[str] = ()
) -> DataFrame:
    """Assign each non-null value in a long-format table to an equal-width bin (``bin_no``).

    The bins span ``low`` to ``high``, the column's min and max for each combination of
    ``flag_columns``. Bins include their lower edge, and the last also includes its upper edge.
    Integers and decimals are binned exactly. ``bin_no`` is null when all values are equal.
    """
    if dict(long_df.dtypes)["value"] in ("float", "double"):
        long_df = long_df.filter("NOT isnan(value)")
        bin_index = f"floor((value - low) * {num_bins} / (high - low))"
    else:
        bin_index = f"((value - low) * {num_bins}BD) div (high - low)"
    group_keys = ["column_name", *flag_columns]
    # Small enough to broadcast: one row per column and combination of flags.
    bounds = long_df.groupBy(*group_keys).agg(
        *exprs("min(value) AS low", "max(value) AS high")
    )
    return long_df.join(F.broadcast(bounds), group_keys).selectExpr(
        "*", f"if(low < high, int(least({bin_index} + 1, {num_bins})), NULL) AS bin_no"
    )


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    predicates: Mapping[str, str] | None = None,
    num_bins: int = 10,
) -> DataFrame:
    """Return the edges and row counts of every bin for each column with non-null values.

    ``predicates`` maps output column names to SQL conditions, whose matching rows are counted
    over the same bins. A constant column is binned over a range of width 1.
    """
    predicates = predicates or {"rows": "true"}
    flagged = df.selectExpr(
        *map(quoted, columns),
        *(f"{predicate} AS {quoted(name)}" for name, predicate in predicates.items()),
    )
    non_empty_bins = (
        with_bins(melt(flagged, columns, keep=list(predicates)), num_bins)
        .groupBy(
            *exprs(
                "column_name",
                "double(low) - if(low < high, 0D, 0.5D) AS low",
                "double(high) + if(low < high, 0D, 0.5D) AS high",
                f"coalesce(bin_no, {num_bins // 2 + 1}) AS filled_bin",
            )
        )
        .agg(
            *exprs(
                *(f"count_if({quoted(name)}) AS {quoted(name)}" for name in predicates)
            )
        )
    )
    count_exprs = (
        f"sum(if(bin_no = filled_bin, {quoted(n)}, 0)) AS {quoted(n)}"
        for n in predicates
    )
    return (
        non_empty_bins.selectExpr("*", f"explode(sequence(1, {num_bins})) AS bin_no")
        .groupBy(
            *exprs(
                "column_name",
                "bin_no",
                f"(low * ({num_bins} - bin_no + 1) + high * (bin_no - 1)) / {num_bins} AS lower_edge",
                f"(low * ({num_bins} - bin_no) + high * bin_no) / {num_bins} AS upper_edge",
            )
        )
        .agg(*exprs(*count_exprs))
    )


def kernel_density(
    df: DataFrame, column: str, group_by: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``column`` per group on a uniform grid over its range.

    The bandwidth follows Scott's rule, and each group needs at least two distinct values. Values
    are pre-aggregated into frequencies, then evaluated only at grid points within the kernel cutoff.
    """
    group_keys = list(map(quoted, group_by))
    value = f"nanvl(double({quoted(column)}), NULL)"
    value_counts = (
        df.filter(f"{quoted(column)} IS NOT NULL")
        .groupBy(*group_keys, quoted(column))
        .agg(*exprs("count(*) AS frequency"))
        .selectExpr(*group_keys, f"{value} AS value", "frequency")
    )
    grids = materialize_for_size_check(
        df.groupBy(*group_keys)
        .agg(
            *exprs(
                f"count({value}) AS n",
                f"min({value}) AS low",
                f"(max({value}) - min({value})) / {num_points - 1} AS step",
                f"stddev_samp({value}) * pow(count({value}), -0.2D) AS bandwidth",
            )
        )
        .filter("step > 0")
    )
    first_index = (
        f"greatest(floor((value - {KERNEL_CUTOFF} * bandwidth - low) / step), 0)"
    )
    last_index = f"least(ceil((value + {KERNEL_CUTOFF} * bandwidth - low) / step), {num_points - 1})"
    grid_columns = [*group_keys, "n", "low", "step", "bandwidth"]
    kernel_weights = (
        lookup_join(value_counts, grids, group_by, "inner", match_nulls=True)
        .selectExpr(
            "*", f"explode(sequence(int({first_index}), int({last_index}))) AS point_no"
        )
        .selectExpr(
            *grid_columns,
            "point_no",
            "frequency * exp(-pow((low + point_no * step - value) / bandwidth, 2) / 2) AS weight",
        )
    )
    zero_weights = grids.selectExpr(
        *grid_columns, f"explode(sequence(0, {num_points - 1}))", "0D"
    )
    return (
        kernel_weights.union(zero_weights)
        .groupBy(*group_keys, "point_no")
        .agg(
            *exprs(
                "max(low + point_no * step) AS amount",
                "max(bandwidth) AS bandwidth",
                "sum(weight) / max(n * bandwidth * sqrt(2 * pi())) AS density",
            )
        )
    )
