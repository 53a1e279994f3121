"""Data profiling: missing values, most frequent values and columns with wide ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from coverlens.functions.sql import exprs, literal, quoted
from coverlens.operators.distributions import with_bins
from coverlens.operators.numbering import top_ranked
from coverlens.operators.reshape import (
    union_by_name,
    get_columns_by_type,
    melt,
    add_placeholder_rows,
)
from coverlens.workspace import materialize


def profile_missing_values(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Count nulls and NaNs per column in one pass, and rank the ``top_n`` columns with the most.

    Columns whose missing percentage rounds to 0.0 are not ranked.
    """
    float_cols = get_columns_by_type(df, FloatType, DoubleType)

    def count_expr(name: str) -> str:
        value = f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        return f"struct(count({value}) AS filled, {literal(name)} AS column_name)"

    sorted_counts = f"sort_array(array({', '.join(map(count_expr, df.columns))}))"
    return (
        df.selectExpr("count(*) AS total_rows", f"{sorted_counts} AS tallies")
        .selectExpr("total_rows", "posexplode(tallies) AS (place, tally)")
        .selectExpr(
            "tally.column_name",
            "total_rows",
            "total_rows - tally.filled AS missing",
            "bround(try_divide(100 * missing, total_rows), 1) AS missing_percent",
            f"if(place < {top_n} AND missing_percent > 0, place + 1, NULL) AS worst_rank",
        )
    )


def compare_missing(
    df: DataFrame, nullable_col: str, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compare distributions of ``columns`` between rows with null and non-null ``nullable_col``.

    If the groups differ, values are not missing completely at random. Numeric columns are binned
    over each group's own range.
    """
    flag_col = f"{nullable_col}_missing"
    numeric_cols = [
        name for name in columns if name in get_columns_by_type(df, NumericType)
    ]
    string_exprs = [
        f"string({quoted(name)})" for name in columns if name not in numeric_cols
    ]
    name_cases = " ".join(
        f"WHEN grouping({quoted(c)}) = 0 THEN {literal(c)}" for c in columns
    )
    values_df = materialize(
        df.selectExpr("*", f"{quoted(nullable_col)} IS NULL AS {quoted(flag_col)}")
        .groupingSets([[flag_col, name] for name in columns], flag_col, *columns)
        .agg(*exprs(f"CASE {name_cases} END AS _column", "count(*) AS _rows"))
        .selectExpr(
            quoted(flag_col),
            "_column AS column_name",
            f"coalesce({', '.join([*string_exprs, 'string(NULL)'])}) AS level",
            f"coalesce({', '.join([*map(quoted, numeric_cols), 'tinyint(NULL)'])}) AS value",
            "_rows",
        )
    )
    binned_df = with_bins(
        values_df.filter("value IS NOT NULL"), bins, [flag_col]
    ).withColumn("level", F.expr("string(coalesce(bin_no, 1))"))
    counts_df = (
        union_by_name([values_df.filter("level IS NOT NULL"), binned_df])
        .groupBy(flag_col, "column_name", "level")
        .agg(*exprs("sum(_rows) AS rows"))
    )
    # Safe to broadcast: two totals per column.
    totals_df = counts_df.groupBy(flag_col, "column_name").agg(
        *exprs("sum(rows) AS total")
    )
    return counts_df.join(F.broadcast(totals_df), [flag_col, "column_name"]).selectExpr(
        "* EXCEPT (total)", "rows / total AS share"
    )


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, exact distinct count and mode of each string column in one pass."""
    columns = columns or get_columns_by_type(df, StringType)
    freq_df = (
        melt(df, columns)
        .groupBy("column_name", "value")
        .agg(*exprs("count(*) AS frequency"))
    )
    mode_expr = "min(struct(-frequency, value)) FILTER (WHERE value IS NOT NULL)"
    return (
        add_placeholder_rows(freq_df, columns)
        .groupBy("column_name")
        .agg(
            *exprs(
                "coalesce(sum(frequency), 0) AS filled",
                "count(value) AS distinct_values",
                f"({mode_expr}).value AS top_value",
                "coalesce(max(frequency), 0) AS top_count",
                "max(frequency) / sum(frequency) AS top_share",
            )
        )
    )


def rank_by_relative_range(
    df: DataFrame, columns: Sequence[str], top_n: int = 4
) -> DataFrame:
    """Return the ``top_n`` columns by range-to-mean ratio, a rough indicator of outliers."""

    def relative_range_expr(name: str) -> str:
        value = quoted(name)
        mean = f"try_divide(double(sum({value})), count({value}))"
        relative_range = (
            f"bround(try_divide(double(max({value}) - min({value})), {mean}), 1)"
        )
        return f"struct({literal(name)} AS column_name, {relative_range} AS spread)"

    ranges_df = (
        df.selectExpr(
            f"array({', '.join(map(relative_range_expr, columns))}) AS spreads"
        )
        .selectExpr("inline(spreads)")
        .filter("spread IS NOT NULL")
    )
    return top_ranked(ranges_df, [F.desc("spread"), "column_name"], top_n)
