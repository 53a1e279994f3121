"""Helpers for selecting columns and reshaping between wide and long formats."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from coverlens.functions.sql import literal_array, quoted


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is one of ``types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, dropping null values."""
    long_df = df.unpivot(
        list(map(quoted, keep)), list(map(quoted, columns)), "column_name", "value"
    )
    return long_df.filter("value IS NOT NULL")


def unpivot_measures(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Unpivot numeric non-key columns into ``measure`` and ``value`` rows, keeping nulls."""
    key_cols = [quoted(name) for name in df.columns if name in key]
    measure_cols = (
        quoted(name) for name in get_columns_by_type(df, NumericType) if name not in key
    )
    measures_df = df.selectExpr(
        *key_cols, *(f"double({name}) AS {name}" for name in measure_cols)
    )
    return measures_df.unpivot(key_cols, None, "measure", "value")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def add_placeholder_rows(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a placeholder row per column to a long table, so aggregations include empty columns."""
    single_row_df = long_df.sparkSession.range(1, numPartitions=1)
    placeholders_df = single_row_df.selectExpr(
        f"explode({literal_array(columns)}) AS column_name"
    )
    return union_by_name([long_df, placeholders_df])


def distinct_values(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct values across all of ``columns``, including null."""
    columns_sql = ", ".join(map(quoted, columns))
    return df.selectExpr(
        f"explode(array({columns_sql})) AS {quoted(output_col)}"
    ).distinct()
