"""Exact integer arithmetic that keeps metrics independent of partitioning and float error."""


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def rounded_half(value: str) -> str:
    """Divide an integer by 2, rounding away from zero."""
    return f"(({value}) DIV 2 + ({value}) % 2)"


def rounded_ratio(
    numerator: str, denominator: str, digits: int = 0, factor: int = 1
) -> str:
    """Compute ``factor * numerator / denominator`` for integers, rounding half away from zero.

    Uses integer division because floats and Spark's decimal division both cause double rounding.
    The result is a bigint for ``digits=0`` and a double otherwise, or null if the denominator is 0.
    """
    scale = 10**digits
    doubled_numerator = f"CAST({numerator} AS DECIMAL(30, 0)) * {2 * factor * scale}"
    scaled_quotient = rounded_half(f"{doubled_numerator} DIV nullif({denominator}, 0)")
    return f"({scaled_quotient} / {scale}D)" if digits else scaled_quotient


def percentage(part: str, total: str, digits: int) -> str:
    """Return ``part`` as an exactly rounded percentage of ``total``."""
    return rounded_ratio(part, total, digits, factor=100)


def millions(amount: str, digits: int) -> str:
    """Convert an integer amount to millions with exact rounding."""
    return rounded_ratio(amount, "1000000", digits)


def floor_to(value: str, step: int) -> str:
    """Round an integer down to a multiple of ``step``."""
    return f"({value} - pmod({value}, {step}))"


def at_most_one_percent_above(value: str, base: str) -> str:
    """Check ``value <= 1.01 * base`` for integers, without decimals or overflow."""
    return f"{value} - {base} <= {floor_to(base, 100)} DIV 100"
