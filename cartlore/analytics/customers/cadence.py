"""Customer purchase cadence and next-purchase prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import (
    completed,
    compute_customer_totals,
    filter_dated_orders,
    aggregate_purchase_days,
    filter_purchases,
    get_completed_order_totals,
)
from cartlore.functions.dates import as_of_date, month_start
from cartlore.functions.gaps import gap_stddev, mean_gap
from cartlore.functions.money import round_to_cents, coalesce_zero
from cartlore.operators import windows
from cartlore.operators.joins import join_lookup
from cartlore.operators.windows import SlicedWindow, descending
from cartlore.periods import REPORT_DATE
from cartlore.sources.readers import read_table, read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS

# Churn statuses, from longest to shortest inactivity.
OVERDUE = "Overdue - High Churn Risk"
DUE = "Due for Reorder"
ON_TRACK = "On Track"


def build_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's completed orders by date (nulls last) and add previous, next and first order dates."""
    completed_orders = (
        completed(orders)
        .filter("customer_id IS NOT NULL")
        .select("order_id", "customer_id", "order_date")
    )
    return SlicedWindow(
        completed_orders, ["customer_id"], ["order_date", "order_id"]
    ).with_columns(
        order_sequence_number=windows.row_number(),
        previous_order_date=windows.lag("order_date"),
        next_order_date=windows.lead("order_date"),
        first_order_date=windows.group_min("order_date"),
    )


def compute_purchase_intervals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each known customer's completed order sequence, with days since the previous purchase."""
    sequence = build_order_sequence(orders)
    customer_names = customers.select("customer_id", "customer_name")
    return join_lookup(
        sequence, customer_names, "customer_id", spread_by="order_id", keys_like=orders
    ).selectExpr(
        "order_id",
        "customer_id",
        "customer_name",
        "order_date",
        "order_sequence_number",
        "previous_order_date",
        "next_order_date",
        "datediff(order_date, previous_order_date) AS days_since_last_purchase",
        "first_order_date",
    )


def purchase_stats(orders: DataFrame) -> DataFrame:
    """Compute completed order count, first and last order dates, and gap mean and stddev per customer id.

    Same-day orders have a gap of zero, so the order count and the set of distinct dates are sufficient.
    That set is bounded by the date range and is partially aggregated in each task before the single
    shuffle. Also supports streaming DataFrames.
    """
    gap_count = F.col("dated_orders") - 1
    gap_sum = F.datediff("last_order_date", "first_order_date")
    gap_sum_squares = F.expr(
        "aggregate(transform(days, (day, i) -> bigint(datediff(day, days[greatest(i - 1, 0)]))),"
        " 0L, (total, gap) -> total + gap * gap)"
    )
    return (
        completed(orders)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count("order_date").alias("dated_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sort_array(F.collect_set("order_date")).alias("days"),
        )
        .select(
            "customer_id",
            "total_orders",
            mean_gap(gap_count, gap_sum).alias("avg_days_between_orders"),
            gap_stddev(gap_count, gap_sum, gap_sum_squares).alias(
                "stddev_days_between_orders"
            ),
            "first_order_date",
            "last_order_date",
        )
    )


def add_next_purchase_prediction(
    stats: DataFrame, as_of: date | Column | None = None
) -> DataFrame:
    """Add the predicted next order date and the churn status at ``as_of`` to ``purchase_stats`` output.

    A customer is due when the days since their last order exceed their mean gap, and overdue when they
    exceed the mean plus one standard deviation. The standard deviation is undefined with only two
    orders, so those customers are never overdue.
    """
    return (
        stats.withColumn(
            "days_since_last_order", F.datediff(as_of_date(as_of), "last_order_date")
        )
        .selectExpr(
            "*",
            "date_add(last_order_date, avg_days_between_orders) AS predicted_next_order_date",
            "days_since_last_order - avg_days_between_orders - stddev_days_between_orders AS days_overdue",
        )
        .withColumn(
            "customer_status",
            F.when(F.expr("days_overdue > 0"), OVERDUE)
            .when(F.expr("days_since_last_order > avg_days_between_orders"), DUE)
            .otherwise(ON_TRACK),
        )
    )


def next_purchase_prediction(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date | None = None,
    min_orders: int = 2,
) -> DataFrame:
    """Return each repeat customer's cadence, predicted next order and churn status, longest inactive first.

    ``as_of`` (today by default) is the reference date for measuring inactivity. It does not filter orders.
    """
    return (
        add_next_purchase_prediction(
            purchase_stats(orders).filter(F.col("total_orders") >= min_orders), as_of
        )
        .join(customers, "customer_id")
        .orderBy(F.desc_nulls_first("days_since_last_order"), "customer_id")
        .select(
            "customer_name",
            "total_orders",
            "avg_days_between_orders",
            "stddev_days_between_orders",
            "last_order_date",
            "predicted_next_order_date",
            "days_since_last_order",
            "customer_status",
        )
    )


def find_winback_targets(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return overdue customers to contact, ranked by lifetime value within each country."""
    targets = (
        add_next_purchase_prediction(purchase_stats(filter_purchases(orders)), as_of)
        .filter("days_overdue > 0")
        .join(
            compute_customer_totals(
                get_completed_order_totals(filter_dated_orders(orders), order_items)
            ),
            "customer_id",
            "left",
        )
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "email",
            "country",
            "days_overdue",
            coalesce_zero("revenue").alias("lifetime_value"),
        )
    )
    rank_window = SlicedWindow(
        targets, ["country"], [descending("lifetime_value"), "customer_id"]
    )
    return rank_window.with_columns(priority=windows.row_number()).withColumn(
        "lifetime_value", round_to_cents("lifetime_value")
    )


def _compute_gap_history(orders: DataFrame) -> DataFrame:
    """Return ``aggregate_purchase_days`` rows with the preceding gap and running totals of the customer's prior gaps."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("gap_days").cast("long")
    return (
        aggregate_purchase_days(orders)
        .withColumn(
            "gap_days",
            F.datediff("order_date", F.lag("order_date").over(customer_window)),
        )
        .withColumns(
            {
                "earlier_gaps": coalesce_zero(F.sum("orders").over(preceding_window))
                - 1,
                "earlier_days": coalesce_zero(F.sum(gap).over(preceding_window)),
                "earlier_squares": coalesce_zero(
                    F.sum(gap * gap).over(preceding_window)
                ),
            }
        )
    )


def find_purchase_gap_anomalies(orders: DataFrame) -> DataFrame:
    """Find orders whose gap exceeds the mean plus one standard deviation of the customer's prior gaps.

    Only the first order of a day can have a nonzero gap, so the check runs per day rather than per order.
    """
    gap_count = F.col("earlier_gaps")
    gap_sum = F.col("earlier_days")
    gap_sum_squares = F.col("earlier_squares")
    return (
        _compute_gap_history(orders)
        .select(
            F.col("first_order_id").alias("order_id"),
            "customer_id",
            "order_date",
            "gap_days",
            mean_gap(gap_count, gap_sum).alias("usual_gap_days"),
            gap_stddev(gap_count, gap_sum, gap_sum_squares).alias("gap_deviation_days"),
        )
        .filter("gap_days > usual_gap_days + gap_deviation_days")
    )


def backtest_next_purchase(orders: DataFrame) -> DataFrame:
    """Compute monthly errors of the "previous order plus mean gap" prediction, from each customer's third order on.

    The error is the actual date minus the predicted date. Subsequent same-day orders have a gap of
    zero, so their error is the negated mean gap. That mean rounds to zero once the gap count exceeds
    twice the days spanned. Orders beyond that point are collapsed into one weighted row, so the rows
    exploded per day are bounded by the date range regardless of order volume.
    """
    is_first_of_day = F.col("nth") == 0
    predicted_gap = mean_gap(
        F.col("earlier_gaps") + F.col("nth"),
        F.when(is_first_of_day, F.col("earlier_days")).otherwise(F.col("span")),
    )
    return (
        _compute_gap_history(orders)
        .withColumn("span", F.col("earlier_days") + coalesce_zero("gap_days"))
        .withColumn(
            "last_nth",
            F.expr("least(orders - 1, greatest(2 * span + 1 - earlier_gaps, 1))"),
        )
        .withColumn("nth", F.expr("explode(sequence(0L, last_nth))"))
        .select(
            month_start("order_date").alias("order_month"),
            (
                F.when(is_first_of_day, F.col("gap_days")).otherwise(0) - predicted_gap
            ).alias("error"),
            F.expr("if(nth = last_nth, orders - nth, 1) AS weight"),
        )
        .dropna(subset="error")
        .groupBy("order_month")
        .agg(
            F.expr("sum(weight) AS prediction_count"),
            F.expr("sum(error * weight) / sum(weight) AS mean_error_days"),
            F.expr(
                "sum(abs(error) * weight) / sum(weight) AS mean_absolute_error_days"
            ),
            F.expr("sum(if(abs(error) <= 7, weight, 0)) AS within_7_days"),
        )
    )


def order_sequence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number completed orders per customer id, as input to first-order and repeat-purchase analyses."""
    return build_order_sequence(read_table(spark, data_dir, ORDERS))


def purchase_intervals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each completed order with the days since the customer's previous order."""
    return compute_purchase_intervals(*read_tables(spark, data_dir, CUSTOMERS, ORDERS))


def purchase_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchase cadence per customer id, for joining to other customer data."""
    return purchase_stats(read_table(spark, data_dir, ORDERS))


def next_purchase_prediction_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict each repeat customer's next order, and flag those who are due or at risk of churn."""
    return next_purchase_prediction(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS), as_of
    )


def winback_targets_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank overdue customers by lifetime value within each country, for a win-back campaign."""
    return find_winback_targets(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS), as_of
    )


def purchase_gap_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed after an unusually long period of customer inactivity."""
    return find_purchase_gap_anomalies(read_table(spark, data_dir, ORDERS))


def next_purchase_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the next-purchase prediction on historical orders to measure its accuracy."""
    return backtest_next_purchase(read_table(spark, data_dir, ORDERS))
