"""Daily and monthly sales, with moving averages and growth.

Order lines are aggregated to at most one row per day before any window is applied, so window sizes
are bounded by the date range regardless of data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import filter_dated_orders, get_completed_order_totals
from cartlore.functions.dates import month_start, weekday_name
from cartlore.functions.money import round_to_cents, percent, divide_rounded
from cartlore.operators.calendar import fill_calendar
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS


def daily_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute unrounded totals for each day with sales. Orders with a null date form their own group."""
    return totals_by_day(get_completed_order_totals(orders, order_items))


def totals_by_day(sold: DataFrame) -> DataFrame:
    """Compute ``daily_totals`` from the output of ``get_completed_order_totals``."""
    return sold.groupBy("order_date").agg(
        F.count("*").alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced_lines").alias("priced_lines"),
    )


def daily_sales(totals: DataFrame) -> DataFrame:
    """Build the daily sales series from ``daily_totals``. ``avg_order_value`` is a mean per line, not per order."""
    return totals.select(
        "order_date",
        "orders_count",
        "unique_customers",
        round_to_cents("revenue").alias("daily_revenue"),
        divide_rounded("revenue", "priced_lines").alias("avg_order_value"),
    )


def add_daily_trend_metrics(
    daily_df: DataFrame,
    date_column: str = "order_date",
    short: int = 7,
    long: int = 30,
    lag: int = 7,
) -> DataFrame:
    """Add two moving averages, a month-to-date total and the lagged ``earlier_revenue`` to daily ``revenue``.

    Window sizes and the lag are measured in rows. Windows use unrounded revenue; only their results are rounded.
    """
    date_window = Window.orderBy(F.asc_nulls_last(date_column))

    def moving_average(window_size: int) -> Column:
        frame = date_window.rowsBetween(1 - window_size, 0)
        return divide_rounded(
            F.sum("revenue").over(frame), F.count("revenue").over(frame)
        )

    month_to_date = F.sum("revenue").over(
        Window.partitionBy(month_start(date_column)).orderBy(date_column)
    )
    return daily_df.select(
        "*",
        round_to_cents("revenue").alias("daily_revenue"),
        *(
            moving_average(window_size).alias(f"moving_avg_{window_size}day")
            for window_size in (short, long)
        ),
        round_to_cents(month_to_date).alias("month_running_total"),
        F.lag("revenue", lag).over(date_window).alias("earlier_revenue"),
    )


def _add_weekly_growth(trends: DataFrame, revenue_column: str) -> DataFrame:
    growth = percent(F.expr(f"{revenue_column} - earlier_revenue"), "earlier_revenue")
    return trends.withColumn("week_over_week_growth_pct", growth).drop(
        "revenue", "earlier_revenue"
    )


def sales_trends(
    orders: DataFrame,
    order_items: DataFrame,
    short: int = 7,
    long: int = 30,
    lag: int = 7,
) -> DataFrame:
    """Compute daily sales with moving averages, a month-to-date total and weekly growth, newest first.

    Windows count only days with sales, so gaps widen their date range; ``compute_calendar_sales_trends``
    counts calendar days. Growth compares rounded daily revenue with unrounded lagged revenue.
    """
    return trends_by_day(
        get_completed_order_totals(orders, order_items), short, long, lag
    )


def trends_by_day(
    sold: DataFrame, short: int = 7, long: int = 30, lag: int = 7
) -> DataFrame:
    """Compute ``sales_trends`` from the output of ``get_completed_order_totals``."""
    daily_df = totals_by_day(sold).select(
        "order_date",
        weekday_name("order_date").alias("day_of_week"),
        "orders_count",
        "unique_customers",
        "revenue",
    )
    trends = add_daily_trend_metrics(daily_df, "order_date", short, long, lag)
    return _add_weekly_growth(trends, "daily_revenue").orderBy(
        F.desc_nulls_first("order_date")
    )


def compute_calendar_sales_trends(
    orders: DataFrame,
    order_items: DataFrame,
    short: int = 7,
    long: int = 30,
    lag: int = 7,
) -> DataFrame:
    """Compute sales trends over calendar days, zero-filling days without sales."""
    daily_df = daily_totals(filter_dated_orders(orders), order_items).selectExpr(
        "order_date AS sales_date", "orders_count", "revenue"
    )
    trends = add_daily_trend_metrics(
        fill_calendar(daily_df, "sales_date"), "sales_date", short, long, lag
    )
    return _add_weekly_growth(trends, "revenue")


def compute_month_over_month_growth(
    orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute monthly revenue and growth. Growth is null if the previous calendar month had no sales."""
    month_window = Window.orderBy("sales_month")
    is_consecutive = F.add_months(F.lag("sales_month").over(month_window), 1) == F.col(
        "sales_month"
    )
    return (
        get_completed_order_totals(filter_dated_orders(orders), order_items)
        .groupBy(month_start("order_date").alias("sales_month"))
        .agg(F.count("*").alias("orders_count"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "previous", F.when(is_consecutive, F.lag("revenue").over(month_window))
        )
        .select(
            "sales_month",
            "orders_count",
            round_to_cents("revenue").alias("revenue"),
            round_to_cents("previous").alias("previous_revenue"),
            percent(F.expr("revenue - previous"), "previous").alias("growth_pct"),
        )
    )


def daily_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, customers and revenue for each day with a sale."""
    return daily_sales(daily_totals(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)))


def daily_trend_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report moving averages of daily revenue alongside the unrounded values used to compute growth."""
    daily_df = daily_totals(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))
    return add_daily_trend_metrics(daily_df.select("order_date", "revenue"))


def sales_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales with moving averages and weekly growth to separate trend from noise."""
    return sales_trends(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))


def sales_trends_calendar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales trends over calendar days, zero-filling days without sales."""
    return compute_calendar_sales_trends(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def month_over_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and month-over-month growth."""
    return compute_month_over_month_growth(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )
