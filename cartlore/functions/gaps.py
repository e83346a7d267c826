"""Statistics on the gaps between orders, computed from additive aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_gap(gap_count: Column, total_days: Column) -> Column:
    """Return the mean gap in days, rounded half up, or null if there are no gaps."""
    return F.when(gap_count > 0, F.floor(total_days / gap_count + 0.5)).cast("int")


def gap_stddev(gap_count: Column, total_days: Column, sum_of_squares: Column) -> Column:
    """Return the sample standard deviation of the gaps, rounded half up, or null for fewer than two gaps.

    The variance is a single division of two integer values, so a standard deviation of half a day is
    computed exactly and rounds up. An incremental floating-point update could fall just below it.
    """
    count = gap_count.cast("double")
    total = total_days.cast("double")
    variance = (count * sum_of_squares - total * total) / (count * (count - 1))
    return F.when(gap_count > 1, F.floor(F.sqrt(variance) + 0.5)).cast("int")
