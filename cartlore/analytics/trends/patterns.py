"""Seasonality, trend forecasting and anomaly detection for daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import filter_dated_orders, get_completed_order_lines
from cartlore.analytics.trends.series import daily_totals
from cartlore.functions.money import (
    round_to_cents,
    coalesce_zero,
    divide_rounded,
    safe_ratio,
)
from cartlore.operators.lineage import materialize
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

# Prevents floating-point error from flagging a z-score that is exactly on the threshold.
_Z_TOLERANCE = 1e-12


def _get_daily_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return (
        daily_totals(filter_dated_orders(orders), order_items)
        .select("order_date", "revenue")
        .dropna()
    )


def compute_seasonality_index(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute mean daily revenue per weekday (Monday is 1) and per month, relative to the overall mean."""
    season_window = Window.partitionBy("season_type")
    return (
        _get_daily_revenue(orders, order_items)
        .selectExpr(
            "stack(2, 'weekday', weekday(order_date) + 1, 'month', month(order_date)) AS (season_type, period)",
            "revenue",
        )
        .groupBy("season_type", "period")
        .agg(F.count("*").alias("day_count"), F.sum("revenue").alias("revenue"))
        .select(
            "season_type",
            "period",
            "day_count",
            divide_rounded("revenue", "day_count").alias("mean_daily_revenue"),
            safe_ratio(
                safe_ratio("revenue", "day_count"),
                safe_ratio(
                    F.sum("revenue").over(season_window),
                    F.sum("day_count").over(season_window),
                ),
            ).alias("seasonal_index"),
        )
    )


def forecast_sales(
    orders: DataFrame, order_items: DataFrame, horizon: int = 30
) -> DataFrame:
    """Forecast daily revenue for ``horizon`` days after the last sale, using least-squares linear regression."""
    return (
        _get_daily_revenue(orders, order_items)
        .selectExpr(
            "regr_slope(revenue, unix_date(order_date)) AS slope_per_day",
            "avg(unix_date(order_date)) AS mean_day",
            "avg(double(revenue)) AS mean_revenue",
            "max(order_date) AS last_day",
        )
        .dropna(subset="slope_per_day")
        .withColumn("days_ahead", F.expr(f"explode(sequence(1, {horizon}, 1))"))
        .selectExpr(
            "date_add(last_day, days_ahead) AS forecast_date",
            "days_ahead",
            "mean_revenue + slope_per_day * (unix_date(last_day) + days_ahead - mean_day) AS forecast_revenue",
            "slope_per_day",
        )
    )


def compute_category_daily_revenue(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute unrounded revenue per category and day with sales. Unpriced lines count as zero."""
    return (
        get_completed_order_lines(filter_dated_orders(orders), order_items)
        .groupBy("product_id", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
        .join(products, "product_id")
        .groupBy("category", "order_date")
        .agg(coalesce_zero(F.sum("revenue")).alias("revenue"))
    )


def find_category_revenue_anomalies(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    baseline_days: int = 30,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find days on which a category's revenue has an absolute z-score above ``z_threshold``.

    The baseline is the preceding ``baseline_days`` days, and days without sales count as zero. Gaps are
    zero-filled for at most ``baseline_days`` days, since the baseline is all zeros from then on.
    """
    sales = materialize(compute_category_daily_revenue(products, orders, order_items))
    date_range = sales.selectExpr(
        "struct(min(order_date) AS first, max(order_date) AS last)"
    ).scalar()
    category_window = Window.partitionBy("category").orderBy("order_date")
    padding_days = F.when(
        F.row_number().over(category_window) == 1, baseline_days
    ).otherwise(0)
    fill_end = F.least(
        F.date_sub(F.lead("order_date").over(category_window), 1),
        F.date_add("order_date", baseline_days),
    )
    baseline_window = (
        Window.partitionBy("category")
        .orderBy("sales_date")
        .rowsBetween(-baseline_days, -1)
    )
    diff_from_mean = safe_ratio(
        F.col("revenue") * baseline_days - F.col("baseline"), F.lit(baseline_days)
    )
    return (
        sales.withColumns(
            {"since": F.date_sub("order_date", padding_days), "until": fill_end}
        )
        .withColumn("sales_date", F.explode(F.sequence("since", "until")))
        .withColumn("revenue", F.expr("if(sales_date = order_date, revenue, 0)"))
        .withColumns(
            {
                "baseline": F.sum("revenue").over(baseline_window),
                "deviation": F.stddev("revenue").over(baseline_window),
            }
        )
        .withColumns(
            {"z_score": safe_ratio(diff_from_mean, "deviation"), "span": date_range}
        )
        .filter(
            f"sales_date BETWEEN date_add(span.first, {baseline_days}) AND span.last"
        )
        .filter(F.abs("z_score") > z_threshold + _Z_TOLERANCE)
        .select(
            "category",
            "sales_date",
            round_to_cents("revenue").alias("daily_revenue"),
            divide_rounded("baseline", F.lit(baseline_days)).alias("baseline_mean"),
            "z_score",
        )
    )


def seasonality_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean daily revenue for each weekday and month relative to the overall mean."""
    return compute_seasonality_index(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))


def sales_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue 30 days ahead from its linear trend."""
    return forecast_sales(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))


def category_revenue_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in each category's daily revenue against a trailing 30-day baseline."""
    return find_category_revenue_anomalies(
        *read_tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS)
    )
