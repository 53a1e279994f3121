"""Safe quoting of identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Scalar = str | int | float | bool | date | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a literal of the matching SQL type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark substitutes ${...} in SQL text.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def literal_array(values: Iterable[Scalar]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate for ``value``; false if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with ``AND``; true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the given columns are non-null."""
    return all_of(f"{quoted(name)} IS NOT NULL" for name in columns)


def double_array(columns: Iterable[str]) -> str:
    """Combine the given columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"


def over(
    partition_by: Iterable[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build a window clause partitioned by the given columns."""
    columns = ", ".join(map(quoted, partition_by))
    partition_clause = f"PARTITION BY {columns}" if columns else ""
    order_clause = f"ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns, for DataFrame methods that do not accept SQL."""
    return [F.expr(expression) for expression in expressions]


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply ``withColumns`` with SQL strings, replacing columns in place and appending new ones."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
