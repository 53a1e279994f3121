"""Ages, calendar arithmetic and strict date parsing."""

from datetime import date

from coverlens.functions.sql import literal
from coverlens.functions.text import full_match

# Mean lengths of the Gregorian month and year, in days.
DAYS_PER_MONTH = 30.436875
DAYS_PER_YEAR = 365.2425

# The date range of a nanosecond timestamp. Dates outside it are sentinel values like 9999-12-31.
FIRST_PLAUSIBLE_DAY = date(1677, 9, 22)
LAST_PLAUSIBLE_DAY = date(2262, 4, 11)

ISO_DAY = "yyyy-MM-dd"
DAY_FIRST = "dd.MM.yyyy"
ISO_MONTH = "yyyy-MM"

# A strict regex for each format. Spark's parser alone would also accept signs and year zero.
_FORMAT_PATTERNS = {
    ISO_DAY: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    DAY_FIRST: "[0-9]{2}[.][0-9]{2}[.](?!0000)[0-9]{4}",
    ISO_MONTH: "(?!0000)[0-9]{4}-[0-9]{2}",
}


def completed_years(start: str, end: str) -> str:
    """Return the whole years between two dates.

    In non-leap years, a 29 February anniversary falls on the 28th.
    """
    years = f"(year({end}) - year({start}))"
    return f"({years} - int(add_months({start}, 12 * {years}) > {end}))"


def nearest_months(start: str, end: str) -> str:
    """Return the difference between two dates, rounded to the nearest mean-length month."""
    return f"int(rint(datediff({end}, {start}) / {literal(DAYS_PER_MONTH)}))"


def nearest_years(start: str, end: str) -> str:
    """Return the difference between two dates, rounded to the nearest mean-length year."""
    return f"int(rint(datediff({end}, {start}) / {literal(DAYS_PER_YEAR)}))"


def days_in_advance(start: str, end: str) -> str:
    """Return the days from ``start`` to ``end``, or 0 if ``start`` is later or either is null."""
    return f"greatest(datediff({end}, {start}), 0)"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def month_number(date_expr: str) -> str:
    """Return an index that increases by one with each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def calendar_months(start: str, end: str) -> str:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return f"({month_number(end)} - {month_number(start)})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def null_if_implausible(date_expr: str) -> str:
    """Replace sentinel dates far in the past or future with null."""
    min_date = literal(FIRST_PLAUSIBLE_DAY)
    max_date = literal(LAST_PLAUSIBLE_DAY)
    return f"if({date_expr} BETWEEN {min_date} AND {max_date}, {date_expr}, NULL)"


def cap_date(date_expr: str, cap: date) -> str:
    """Limit a date to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return f"if({date_expr} > {literal(cap)}, {literal(cap)}, {date_expr})"


def parse_date(text: str, *formats: str) -> str:
    """Parse ``text`` if it is a valid date exactly matching one of ``formats``, else return null."""
    branches = " ".join(
        f"WHEN octet_length({text}) = {len(fmt)} AND {full_match(text, _FORMAT_PATTERNS[fmt])} "
        f"THEN try_to_date({text}, {literal(fmt)})"
        for fmt in formats
    )
    # Most strings do not start with a digit, so short-circuit before evaluating any regex.
    return f"CASE WHEN {text} IS NULL OR {text} >= ':' THEN NULL {branches} END"
