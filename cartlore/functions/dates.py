"""Date arithmetic and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(as_of: date | Column | None) -> Column:
    """Return ``as_of`` as a column, defaulting to the current date."""
    if isinstance(as_of, Column):
        return as_of
    return F.current_date() if as_of is None else F.lit(as_of.isoformat()).cast("date")


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def months_since(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months, e.g. 1 from 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_label(date_column: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date_column, "yyyy-MM")


def weekday_name(date_column: Column | str) -> Column:
    """Return the English weekday name, right-padded to nine characters ("Wednesday") so that reports align."""
    return F.rpad(F.date_format(date_column, "EEEE"), 9, " ")
