"""Shared test helpers."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverlens.plans import sql
from coverlens.sources.schemas import RAW_SCHEMAS


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(
    schema: str, records: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating missing keys as nulls.

    Dates, timestamps and decimals may be passed as strings.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r, strict=True))
        for r in records
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in row_dicts)

    def coerce_value(value: Any, dtype: pa.DataType) -> Any:
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_date(dtype):
            return parse_date(value)
        if isinstance(value, str) and pa.types.is_timestamp(dtype):
            return pd.Timestamp(value, tz=dtype.tz)
        return value

    columns = {
        f.name: [coerce_value(record.get(f.name), f.type) for record in row_dicts]
        for f in arrow_schema
    }
    return pa.table(columns, schema=arrow_schema)


def make_df(spark: SparkSession, schema: str, records: Iterable[Any]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def make_raw_df(spark: SparkSession, table: str, records: Iterable[Any]) -> DataFrame:
    """Build a DataFrame with the schema of the given raw table."""
    return make_df(spark, RAW_SCHEMAS[table], records)


def write_source(folder: Path, **tables: Iterable[Any]) -> str:
    """Write the raw tables to ``folder`` as Parquet; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    sort_keys = [
        name for name in table.column_names if name not in float_columns
    ] + float_columns
    sorted_table = table.sort_by(
        [(name, "ascending") for name in sort_keys], null_placement="at_start"
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, using float columns as the last sort keys."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            pairs = zip(actual.column_names, actual_row, expected_row, strict=True)
            mismatches = {
                name: (a, b)
                for name, a, b in pairs
                if not _values_match(a, b, tolerance)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``source_dir``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB and return the result."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan of ``df``."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))
