"""Retention and value by cohort, with customers grouped by the month of their first completed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import completed, compute_order_totals, filter_purchases
from cartlore.functions.dates import month_start, months_since
from cartlore.functions.money import RATE_TYPE, round_to_cents, percent, divide_rounded
from cartlore.operators.calendar import fill_calendar
from cartlore.operators.joins import join_lookup
from cartlore.sources.readers import read_table, read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS


def _months_since_cohort() -> Column:
    return months_since("cohort_month", "activity_month").alias("months_since_cohort")


def _get_order_activity(orders: DataFrame) -> DataFrame:
    return (
        completed(orders)
        .filter("customer_id IS NOT NULL")
        .select(
            "order_id", "customer_id", month_start("order_date").alias("activity_month")
        )
    )


def assign_customer_cohorts(orders: DataFrame) -> DataFrame:
    """Return the cohort month of each customer with completed orders, or null if none of them has a date."""
    return (
        _get_order_activity(orders)
        .groupBy("customer_id")
        .agg(F.min("activity_month").alias("cohort_month"))
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Count customers per cohort in the output of ``assign_customer_cohorts``."""
    return (
        cohorts.dropna(subset="cohort_month")
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
    )


def get_cohort_activity(orders: DataFrame) -> DataFrame:
    """Enrich each completed order with its customer's cohort and the cohort age, for drill-down."""
    cohorts = assign_customer_cohorts(orders)
    return (
        join_lookup(
            _get_order_activity(orders), cohorts, "customer_id", spread_by="order_id"
        )
        # Safe to broadcast: one row per calendar month.
        .join(F.broadcast(cohort_sizes(cohorts)), "cohort_month", "left").select(
            "order_id",
            "customer_id",
            "cohort_month",
            "activity_month",
            _months_since_cohort(),
            "cohort_size",
        )
    )


def count_cohort_active_customers(activity: DataFrame) -> DataFrame:
    """Count distinct customers by cohort and cohort age from ``(customer_id, activity_month)`` rows.

    Each customer's set of months is bounded by the date range, and yields both the cohort and the
    distinct counts after a single shuffle. Activity with a null date has a null cohort age.
    """
    return (
        activity.groupBy("customer_id")
        .agg(
            F.min("activity_month").alias("cohort_month"),
            F.collect_set("activity_month").alias("months"),
            F.bool_or(F.isnull("activity_month")).alias("has_undated"),
        )
        .dropna(subset="cohort_month")
        .withColumn(
            "activity_month",
            F.expr("explode(if(has_undated, array_append(months, NULL), months))"),
        )
        .groupBy("cohort_month", _months_since_cohort())
        .agg(F.count("*").alias("active_customers"))
    )


def add_retention_rates(active_counts: DataFrame) -> DataFrame:
    """Add cohort sizes and retention rates to the output of ``count_cohort_active_customers``.

    The whole cohort is active in month 0, so its size is the maximum active count.
    """
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.select(
        "cohort_month",
        "months_since_cohort",
        cohort_size.alias("cohort_size"),
        "active_customers",
    ).withColumn(
        "retention_rate", percent("active_customers", "cohort_size").cast(RATE_TYPE)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute each cohort's retention rate by calendar months since acquisition.

    Months in which a cohort has no orders are omitted.
    """
    return add_retention_rates(
        count_cohort_active_customers(_get_order_activity(orders))
    ).orderBy("cohort_month", F.asc_nulls_last("months_since_cohort"))


def compute_cohort_value_curve(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute cumulative revenue per acquired customer by cohort age, to compare acquisition months."""
    monthly_totals = (
        filter_purchases(orders)
        .join(compute_order_totals(order_items), "order_id", "left")
        .groupBy("customer_id", month_start("order_date").alias("activity_month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("activity_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    running_window = Window.partitionBy("cohort_month").orderBy("activity_month")
    return (
        fill_calendar(
            monthly_totals, "activity_month", "month", groups=["cohort_month"]
        )
        .withColumns(
            {
                "cohort_size": F.first("customers").over(running_window),
                "total": F.sum("revenue").over(running_window),
            }
        )
        .select(
            "cohort_month",
            _months_since_cohort(),
            "cohort_size",
            round_to_cents("revenue").alias("revenue"),
            round_to_cents("total").alias("cumulative_revenue"),
            divide_rounded("total", "cohort_size").alias("value_per_customer"),
        )
    )


def customer_cohorts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-purchase month per customer id, for joining to other customer data."""
    return assign_customer_cohorts(read_table(spark, data_dir, ORDERS))


def cohort_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers acquired in each month."""
    return cohort_sizes(customer_cohorts_query(spark, data_dir))


def cohort_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed orders with their cohort and cohort age, for drilling into retention metrics."""
    return get_cohort_activity(read_table(spark, data_dir, ORDERS))


def cohort_active_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's active customers by months since acquisition."""
    return count_cohort_active_customers(
        _get_order_activity(read_table(spark, data_dir, ORDERS))
    )


def cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention rates for each acquisition cohort."""
    return cohort_retention(read_table(spark, data_dir, ORDERS))


def cohort_value_curve_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's cumulative revenue per customer by months since acquisition."""
    return compute_cohort_value_curve(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )
