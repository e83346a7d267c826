"""Strict parsing of input strings. Spark's casts are more permissive, accepting values like "2025-1" or "1e3"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}) *\z"

# Captures the sign, up to eight significant integer digits, and the three decimal places needed for rounding.
_PRICE_PATTERN = r"\A *([+-]?)0*([0-9]{1,8})(?:(\.[0-9]{1,3})[0-9]*)? *\z"


def parse_date(text: str) -> Column:
    """Parse a YYYY-MM-DD string column, ignoring leading and trailing spaces. Invalid dates become null."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 1).try_cast("date")


def parse_price(text: str) -> Column:
    """Parse a plain decimal string column and round to cents. Malformed or out-of-range values become null."""
    normalized = F.when(
        F.col(text).rlike(_PRICE_PATTERN),
        F.regexp_replace(text, _PRICE_PATTERN, "$1$2$3"),
    )
    return normalized.try_cast("decimal(10,2)")
