"""Customer profile table with one row per customer, for marketing and sales teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import get_completed_order_lines
from cartlore.functions.money import round_to_cents, coalesce_zero
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import new_scratch_path
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import (
    CANCELLED,
    COMPLETED,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNED,
)
from cartlore.sources.tables import Table


def customer_profile(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return order counts, lifetime value and favourite category for every customer, including non-buyers.

    The favourite is the category with the highest revenue; ties are broken by name, ascending.
    """
    status_by_col = {
        f"{status.lower()}_orders": status
        for status in (COMPLETED, RETURNED, CANCELLED)
    }
    completed_order_date = F.when(
        F.col("order_status") == COMPLETED, F.col("order_date")
    )
    order_stats = orders.groupBy("customer_id").agg(
        *(
            F.count_if(F.col("order_status") == status).alias(name)
            for name, status in status_by_col.items()
        ),
        F.min(completed_order_date).alias("first_order_date"),
        F.max(completed_order_date).alias("last_order_date"),
    )
    product_revenue = (
        get_completed_order_lines(orders.filter("customer_id IS NOT NULL"), order_items)
        .groupBy("customer_id", "product_id")
        .agg(coalesce_zero(F.sum("revenue")).alias("revenue"))
    )
    categories = products.select("product_id", "category")
    spending = (
        join_lookup(
            product_revenue,
            categories,
            "product_id",
            "left",
            spread_by="customer_id",
            keys_like=order_items,
        )
        .groupBy("customer_id", "category")
        .agg(F.sum("revenue").alias("revenue"), F.count("product_id").alias("products"))
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("products").alias("products"),
            F.expr(
                "min(struct(-revenue, category)) FILTER (WHERE category IS NOT NULL) AS best"
            ),
        )
    )
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(spending, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            "customer_segment",
            *(coalesce_zero(name).alias(name) for name in status_by_col),
            "first_order_date",
            "last_order_date",
            round_to_cents(coalesce_zero("revenue")).alias("lifetime_value"),
            coalesce_zero("products").alias("distinct_products"),
            F.col("best.category").alias("favourite_category"),
        )
    )


def customer_profile_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer profile table with one row per customer and return its contents."""
    table = Table(spark, f"{output_dir or new_scratch_path(spark)}/customer_profile")
    table.replace(
        customer_profile(
            *read_tables(spark, data_dir, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
        )
    )
    return table.read()
