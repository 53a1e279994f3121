"""Aggregates and ratios with defined results for empty input, and normal probabilities."""

from coverlens.functions.sql import literal

MONEY_TOTAL_TYPE = "decimal(28,2)"
_BILLION = 1_000_000_000

# Abramowitz and Stegun (1964), formula 26.2.17: approximates the normal tail to within 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (
    0.0,
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def money_total(amount: str) -> str:
    """Aggregate an amount into an exact sum, or 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL_TYPE})"


def deterministic_sum(value: str) -> str:
    """Aggregate doubles into a sum, to twelve decimal places, that is independent of row order."""
    return f"double(sum(CAST({value} AS decimal(38,12))))"


def split_cents(amount: str) -> tuple[str, str]:
    """Split an amount into two integers: billions of cents and the remaining cents.

    Spark sums integers several times faster than wide decimals, with no loss of precision. A
    single integer of cents could overflow.
    """
    cents = f"bigint({amount} * 100)"
    return f"({cents} div {_BILLION})", f"({cents} % {_BILLION})"


def join_cents(billions: str, cents: str) -> str:
    """Recombine the two parts from :func:`split_cents`, or their sums, into an amount."""
    return f"CAST((CAST({billions} AS decimal(19)) * {_BILLION} + {cents}) * 0.01 AS {MONEY_TOTAL_TYPE})"


def truncated_mean(total: str, count: str) -> str:
    """Return the mean of integers, truncated toward zero, or null if ``count`` is 0."""
    return f"int({total} div nullif({count}, 0))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning 0 if the denominator is 0 or either input is null."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def polynomial(x: str, coefficients: tuple[float, ...]) -> str:
    """Build a polynomial in ``x`` from coefficients in order of increasing degree."""
    terms = (
        f"{literal(coeff)} * pow({x}, {power})"
        for power, coeff in enumerate(coefficients)
    )
    return "(" + " + ".join(terms) + ")"


def normal_tail(z: str) -> str:
    """Return the probability that a standard normal variable exceeds ``abs(z)``."""
    t = f"1 / (1 + {literal(_TAIL_SCALE)} * abs({z}))"
    return (
        f"(exp(-pow({z}, 2) / 2) / sqrt(2 * pi()) * {polynomial(t, _TAIL_POLYNOMIAL)})"
    )


def normal_cdf(z: str) -> str:
    """Return the probability that a standard normal variable is at most ``z``."""
    return f"if({z} < 0, {normal_tail(z)}, 1 - {normal_tail(z)})"
