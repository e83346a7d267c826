"""Daily and monthly active customer counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import aggregate_purchase_days, filter_purchases
from cartlore.functions.dates import month_start
from cartlore.functions.sketches import distinct_sketch
from cartlore.operators.calendar import fill_calendar
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import new_scratch_path
from cartlore.sources.readers import read_table, read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDERS
from cartlore.sources.tables import Table


def compute_monthly_customer_flows(orders: DataFrame) -> DataFrame:
    """Count active, first-time, retained, reactivated and lapsed customers per month."""
    monthly_counts = (
        filter_purchases(orders)
        .select("customer_id", month_start("order_date").alias("activity_month"))
        .distinct()
        .withColumn(
            "previous",
            F.lag("activity_month").over(
                Window.partitionBy("customer_id").orderBy("activity_month")
            ),
        )
        .groupBy("activity_month")
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("count_if(previous IS NULL) AS first_time_customers"),
            F.expr(
                "count_if(add_months(previous, 1) = activity_month) AS retained_customers"
            ),
            F.expr(
                "count_if(add_months(previous, 1) < activity_month) AS reactivated_customers"
            ),
        )
    )
    prev_month_active = F.lag("active_customers", 1, 0).over(
        Window.orderBy("activity_month")
    )
    return fill_calendar(monthly_counts, "activity_month", "month").withColumn(
        "lapsed_customers", prev_month_active - F.col("retained_customers")
    )


def count_rolling_active_customers(
    orders: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct buyer counts over trailing N-day windows, for every calendar day.

    Each purchase starts an active interval that ends after N days or at the customer's next purchase,
    whichever comes first. A customer's intervals never overlap, so a running sum of starts minus ends
    gives the distinct count without exploding rows across every day of the window.
    """
    output_cols = {size: f"active_{size}day" for size in window_sizes}
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    intervals = (
        aggregate_purchase_days(orders)
        .withColumn(
            "days_to_next",
            F.least(
                F.datediff(next_order_date, "order_date"), F.lit(max(window_sizes))
            ),
        )
        .groupBy("order_date", "days_to_next")
        .agg(F.count("*").alias("customers"))
    )
    daily_deltas = (
        intervals.withColumn("span", F.explode(F.lit(list(output_cols))))
        .selectExpr(
            "span",
            "stack(2, order_date, customers, date_add(order_date, least(days_to_next, span)), -customers)"
            " AS (activity_date, change)",
        )
        .groupBy("activity_date")
        .agg(
            F.expr("count_if(change > 0) AS starts"),
            *(
                F.expr(f"sum(if(span = {size}, change, 0)) AS {name}")
                for size, name in output_cols.items()
            ),
        )
    )
    running_window = Window.orderBy("activity_date")
    last_order_date = F.max(F.when(F.col("starts") > 0, F.col("activity_date"))).over(
        Window.partitionBy()
    )
    return (
        fill_calendar(daily_deltas, "activity_date")
        .withColumn("last_day", last_order_date)
        .filter("activity_date <= last_day")
        .select(
            "activity_date",
            *(
                F.sum(name).over(running_window).alias(name)
                for name in output_cols.values()
            ),
        )
    )


def monthly_buyer_sketches(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count and a fixed-size HLL sketch of customer ids per country and month."""
    countries = customers.select("customer_id", "country")
    return (
        join_lookup(
            filter_purchases(orders), countries, "customer_id", spread_by="order_id"
        )
        .groupBy("country", month_start("order_date").alias("activity_month"))
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )


def estimate_active_customers(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Estimate distinct buyers over trailing N-month windows using only ``monthly_buyer_sketches`` output."""
    month_window = Window.partitionBy("country").orderBy(
        F.year("activity_month") * 12 + F.month("activity_month")
    )
    estimates = {
        f"approx_{size}month{'s' if size > 1 else ''}": F.hll_sketch_estimate(
            F.hll_union_agg("buyers").over(month_window.rangeBetween(1 - size, 0))
        )
        for size in window_sizes
    }
    return sketches.withColumns(estimates).drop("buyers")


def monthly_customer_flows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-time, retained, reactivated and lapsed customers per month."""
    return compute_monthly_customer_flows(read_table(spark, data_dir, ORDERS))


def rolling_active_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, weekly and monthly active customer counts for every day."""
    return count_rolling_active_customers(read_table(spark, data_dir, ORDERS))


def approx_active_customers_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per country and use them to estimate rolling active customers."""
    table = Table(
        spark, f"{output_dir or new_scratch_path(spark)}/monthly_buyer_sketches"
    )
    table.replace(
        monthly_buyer_sketches(*read_tables(spark, data_dir, CUSTOMERS, ORDERS))
    )
    return estimate_active_customers(table.read())
