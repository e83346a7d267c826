"""Order fulfilment lead time metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import filter_purchases
from cartlore.functions.dates import month_start
from cartlore.functions.money import RATE_TYPE, percent
from cartlore.operators.joins import join_lookup
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDERS


def compute_shipping_lead_times(
    customers: DataFrame, orders: DataFrame, target_days: int = 3
) -> DataFrame:
    """Compute order-to-ship lead times in days for known customers' completed orders, by country and month.

    Orders with a null ship date are ``unshipped``, and those shipped before their order date are
    ``misdated``. Both are counted but excluded from the percentiles and the on-time rate. Orders are
    pre-aggregated to a count per lead time, which makes exact percentiles cheap.
    """
    countries = customers.select("customer_id", "country")
    valid_days = F.when(F.col("days") >= 0, F.col("days"))

    def count_orders_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, orders, 0))")

    return (
        join_lookup(
            filter_purchases(orders), countries, "customer_id", spread_by="order_id"
        )
        .withColumns(
            {
                "order_month": month_start("order_date"),
                "days": F.datediff("ship_date", "order_date"),
            }
        )
        .groupBy("country", "order_month", "days")
        .agg(F.count("*").alias("orders"))
        .groupBy("country", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            count_orders_where("days IS NULL").alias("unshipped_orders"),
            count_orders_where("days < 0").alias("misdated_orders"),
            F.percentile(valid_days, 0.5, F.col("orders")).alias("median_days"),
            F.percentile(valid_days, 0.95, F.col("orders")).alias("p95_days"),
            percent(
                count_orders_where(f"days BETWEEN 0 AND {target_days}"),
                count_orders_where("days >= 0"),
            )
            .cast(RATE_TYPE)
            .alias("on_time_pct"),
        )
    )


def shipping_lead_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping lead times by country and month to identify fulfilment delays."""
    return compute_shipping_lead_times(*read_tables(spark, data_dir, CUSTOMERS, ORDERS))
