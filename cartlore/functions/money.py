"""Exact monetary arithmetic. Amounts remain unrounded decimals until they are displayed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_MONEY_TYPE = "decimal(38,6)"
DISPLAY_MONEY_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(5,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def line_revenue() -> Column:
    """Return an order line's revenue after discount, or null if any input is null.

    Multiplying by the decimal 0.01 keeps the result's scale at exactly six, which dividing by 100
    would not.
    """
    return F.expr("quantity * unit_price * (1 - discount_percent * 0.01BD)")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the value's type."""
    return F.coalesce(value, F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, half away from zero."""
    return F.round(amount, 2).cast(DISPLAY_MONEY_TYPE)


def divide_rounded(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide exact numeric values and round once to two decimal places. Return null if the denominator is zero.

    Spark rounds high-precision decimal division to six places, so rounding again can cause a double
    rounding error (0.014999 / 3 would become 0.01). Truncating the quotient to three places avoids this.
    """
    divisor = _to_column(denominator)
    scaled_numerator = _to_column(numerator).cast(EXACT_MONEY_TYPE) * 1000
    truncated_quotient = F.try_divide(
        scaled_numerator - F.try_mod(scaled_numerator, divisor), divisor
    )
    return round_to_cents(truncated_quotient * Decimal("0.001"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded once to two decimal places, or null if the denominator is zero."""
    return divide_rounded(_to_column(numerator) * 100, denominator)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded double, or null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
