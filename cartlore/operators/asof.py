"""Forward as-of join: match each row to the next event for its key without a range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.operators import windows
from cartlore.operators.windows import SlicedWindow, descending


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    start_time: Column,
    row_id: str,
    event_time: str,
    event_id: str,
) -> DataFrame:
    """Add an ``event`` struct with the earliest event for the row's key at or after ``start_time``, or null.

    Null keys never match, and ties are broken by the lowest event id. A range join would compare
    every row of a hot key with every event for that key. Instead, both inputs are unioned and
    sorted by descending time, and each row takes the last non-null event in that order.
    """
    event_rows = events.dropna(subset=key).select(
        key,
        F.col(event_time).alias("_time"),
        F.lit(False).alias("_is_row"),
        F.col(event_id).alias("_id"),
        F.struct("*").alias("_event"),
    )
    probe_rows = df.withColumns(
        {"_time": start_time, "_is_row": F.lit(True), "_id": F.col(row_id)}
    )
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    return (
        SlicedWindow(
            timeline, [key], [descending("_time"), "_is_row", descending("_id")]
        )
        .with_columns(event=windows.last_non_null("_event"))
        .filter("_is_row")
        .select(*df.columns, "event")
    )
