"""Fill gaps in time series that are already aggregated to one row per day or month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlore.functions.money import coalesce_zero


def fill_calendar(
    df: DataFrame, period_col: str, unit: str = "day", groups: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing periods, from each group's first period to the last period in the table.

    The windows process one row per group and period, so their size does not depend on raw data volume.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    next_period = F.lead(period_col).over(
        Window.partitionBy(*groups).orderBy(period_col)
    )
    last_period = (
        F.max(period_col).over(Window.partitionBy()) if groups else F.col(period_col)
    )
    is_observed = F.col("_filled") == F.col(period_col)
    measure_cols = [name for name in df.columns if name not in (period_col, *groups)]
    return (
        df.withColumn(
            "_gap_end", F.coalesce((next_period - step).cast("date"), last_period)
        )
        .withColumn("_filled", F.explode(F.sequence(period_col, "_gap_end", step)))
        .select(
            *groups,
            F.col("_filled").alias(period_col),
            *(
                coalesce_zero(F.when(is_observed, F.col(name))).alias(name)
                for name in measure_cols
            ),
        )
    )
