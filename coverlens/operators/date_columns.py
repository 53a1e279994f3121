"""Detection and parsing of date columns stored as strings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from coverlens.functions.dates import (
    DAY_FIRST,
    ISO_DAY,
    ISO_MONTH,
    parse_date,
    null_if_implausible,
)
from coverlens.functions.sql import assign, literal, quoted
from coverlens.operators.reshape import get_columns_by_type
from coverlens.settings import OPEN_END_DATE

DATE_NAME_FRAGMENTS = ("date", "Date", "until")
DATE_FORMATS = (ISO_DAY, DAY_FIRST, ISO_MONTH)


def coerce_by_name(
    df: DataFrame,
    fragments: Sequence[str] = DATE_NAME_FRAGMENTS,
    *,
    end_fragment: str = "end_date",
    open_end_date: date = OPEN_END_DATE,
) -> DataFrame:
    """Cast every column whose name contains one of ``fragments`` to a date.

    Malformed and implausible values become null. Null end dates are filled with ``open_end_date``.
    """
    temporal_columns = get_columns_by_type(
        df, DateType, TimestampType, TimestampNTZType
    )

    def build_date_expr(name: str) -> str:
        column = quoted(name)
        parsed = (
            f"date({column})"
            if name in temporal_columns
            else parse_date(f"string({column})", ISO_DAY)
        )
        fallback = open_end_date if end_fragment in name else None
        return f"coalesce({null_if_implausible(parsed)}, {literal(fallback)})"

    date_columns = [
        name for name in df.columns if any(fragment in name for fragment in fragments)
    ]
    return assign(df, {name: build_date_expr(name) for name in date_columns})


def detect_dates(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Detect which string columns contain dates by parsing all values in one pass.

    ``is_date`` is true only if a column has non-null values and all of them parse.
    """
    columns = columns or get_columns_by_type(df, StringType)

    def build_stats_expr(name: str) -> str:
        parsed = parse_date(quoted(name), *formats)
        return (
            f"struct({literal(name)} AS column_name, count({quoted(name)}) AS filled, "
            f"count({parsed}) AS parsed, min({parsed}) AS first_day, max({parsed}) AS last_day)"
        )

    return (
        df.selectExpr(f"array({', '.join(map(build_stats_expr, columns))}) AS tallies")
        .selectExpr("inline(tallies)")
        .selectExpr(
            "column_name",
            "filled",
            "parsed",
            "filled > 0 AND parsed = filled AS is_date",
            "if(is_date, first_day, NULL) AS earliest",
            "if(is_date, last_day, NULL) AS latest",
        )
    )


def convert_detected_dates(
    df: DataFrame, detection_results: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Convert only the columns that :func:`detect_dates` identified as dates."""
    date_columns = [
        row.column_name for row in detection_results.filter("is_date").collect()
    ]
    return assign(
        df, {name: parse_date(quoted(name), *formats) for name in date_columns}
    )
