"""Customer conversion from sign-up to first order, and from first to second order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import aggregate_purchase_days, filter_purchases
from cartlore.functions.dates import as_of_date, month_start
from cartlore.functions.money import RATE_TYPE, percent
from cartlore.periods import REPORT_DATE
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDERS


def compute_signup_conversion(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute conversion rate and days to first order by registration month and segment.

    An order dated before registration counts as zero days. The median is exact: its aggregation state
    holds one count per distinct duration, so it is bounded by the date range.
    """
    first_orders = (
        filter_purchases(orders)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"))
    )
    days_to_first_order = F.datediff("first_order", "registration_date")
    return (
        customers.dropna(subset="registration_date")
        .join(first_orders, "customer_id", "left")
        .withColumn(
            "wait", F.when(days_to_first_order < 0, 0).otherwise(days_to_first_order)
        )
        .groupBy(
            month_start("registration_date").alias("registration_month"),
            "customer_segment",
        )
        .agg(
            F.count("*").alias("registered_customers"),
            F.count("wait").alias("converted_customers"),
            F.count_if(F.col("wait") <= 30).alias("converted_within_30_days"),
            percent(F.count("wait"), F.count("*"))
            .cast(RATE_TYPE)
            .alias("conversion_rate"),
            F.median("wait").alias("median_days_to_first_order"),
        )
    )


def compute_repurchase_survival(
    customers: DataFrame, orders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days from first to second order, per segment.

    Buyers who have not reordered before ``as_of`` are right-censored at that date, so recently
    acquired customers do not bias the curve upwards.
    """
    cutoff = as_of_date(as_of)
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    second_order_date = F.when(F.col("orders") > 1, F.col("order_date")).otherwise(
        F.lead("order_date").over(customer_window)
    )
    survival_window = Window.partitionBy("customer_segment").orderBy("duration_days")
    at_risk_window = Window.partitionBy("customer_segment").orderBy(
        F.desc("duration_days")
    )
    return (
        aggregate_purchase_days(orders.filter(F.col("order_date") < cutoff))
        .withColumns(
            {
                "nth_day": F.row_number().over(customer_window),
                "second_order": second_order_date,
            }
        )
        .filter("nth_day = 1")
        .join(customers, "customer_id")
        .groupBy(
            "customer_segment",
            F.datediff(F.coalesce("second_order", cutoff), "order_date").alias(
                "duration_days"
            ),
        )
        .agg(F.count("*").alias("buyers"), F.count("second_order").alias("repurchased"))
        .select(
            "customer_segment",
            "duration_days",
            F.sum("buyers").over(at_risk_window).alias("at_risk"),
            "repurchased",
            F.expr("buyers - repurchased AS censored"),
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - repurchased / at_risk")).over(survival_window),
        )
    )


def signup_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sign-up conversion and time to first order by month and segment."""
    return compute_signup_conversion(*read_tables(spark, data_dir, CUSTOMERS, ORDERS))


def repurchase_survival_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report how long first-time buyers take to reorder, for scheduling follow-up offers."""
    return compute_repurchase_survival(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS), as_of
    )
