"""Reconcile revenue totals across the daily, customer, product and cube reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.money import line_revenue, coalesce_zero
from cartlore.functions.rules import first_match
from cartlore.operators.joins import flag_matched_keys
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import COMPLETED, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

# Each order item is assigned to the first bucket whose condition matches.
BUCKETS = {
    "no_order": "is_completed IS NULL",
    "not_completed": "NOT is_completed",
    "no_customer_no_product": "NOT has_customer AND NOT has_product",
    "no_customer": "NOT has_customer",
    "no_product": "NOT has_product",
    "in_all_reports": "true",
}


def reconcile_revenue(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Assign every order item to one of six buckets and return counts and unrounded revenue per bucket.

    Daily reports cover the last four buckets. Customer reports cover ``no_product`` and
    ``in_all_reports``, product reports ``no_customer`` and ``in_all_reports``, and the cube only the last.
    """
    order_flags_df = flag_matched_keys(
        orders, customers, "customer_id", "has_customer", spread_by="order_id"
    ).selectExpr(
        "order_id", "has_customer", f"order_status <=> '{COMPLETED}' AS is_completed"
    )
    measures = ("line_count", "unpriced_lines", "revenue")
    all_buckets_df = orders.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(BUCKETS))).alias("bucket")
    )
    return (
        flag_matched_keys(
            order_items,
            products,
            "product_id",
            "has_product",
            spread_by="order_item_id",
        )
        .withColumn("revenue", line_revenue())
        .groupBy("order_id", "has_product")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(revenue IS NULL) AS unpriced_lines"),
            F.expr("sum(revenue) AS revenue"),
        )
        .join(order_flags_df, "order_id", "left")
        .select(first_match(BUCKETS).alias("bucket"), *measures)
        .unionByName(all_buckets_df, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measures))
    )


def revenue_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all order items by reconciliation bucket to explain why revenue totals differ between reports."""
    return reconcile_revenue(
        *read_tables(spark, data_dir, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    )
