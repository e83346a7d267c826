"""Shared joins and filters that define a sale for all reports.

Only orders whose status is exactly "Completed" are included. Returns are excluded, not subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.money import line_revenue
from cartlore.operators.joins import SkewProfile, join_lookup
from cartlore.operators.sizing import fits_broadcast
from cartlore.sources.schemas import COMPLETED


def completed(orders: DataFrame) -> DataFrame:
    """Filter to completed orders. The status match is case- and whitespace-sensitive."""
    return orders.filter(f"order_status = '{COMPLETED}'")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null ``order_date``."""
    return orders.filter("order_date IS NOT NULL")


def priced(order_items: DataFrame) -> DataFrame:
    """Filter to order lines with non-null revenue, using a predicate that can be pushed down to the scan."""
    return order_items.filter(
        "quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_percent IS NOT NULL"
    )


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Filter to completed orders with a non-null customer and date, whether or not they have order lines."""
    return filter_dated_orders(completed(orders)).filter("customer_id IS NOT NULL")


def aggregate_purchase_days(orders: DataFrame) -> DataFrame:
    """Aggregate purchases by customer and day into an ``orders`` count and ``first_order_id``.

    Each customer has at most one row per day regardless of order volume, so a window partitioned by
    customer avoids the skew it could hit on the raw orders.
    """
    return (
        filter_purchases(orders)
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders"), F.min("order_id").alias("first_order_id"))
    )


def compute_order_totals(order_items: DataFrame) -> DataFrame:
    """Aggregate order lines into unrounded ``revenue`` and a ``priced_lines`` count per order."""
    return (
        order_items.withColumn("revenue", line_revenue())
        .groupBy("order_id")
        .agg(
            F.sum("revenue").alias("revenue"), F.count("revenue").alias("priced_lines")
        )
    )


def get_completed_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Join completed orders to their totals, dropping orders with no lines.

    Lines are aggregated before the join to reduce the shuffle and avoid skew from very large orders.
    """
    return completed(orders).join(compute_order_totals(order_items), "order_id")


def compute_customer_totals(order_totals: DataFrame) -> DataFrame:
    """Aggregate ``get_completed_order_totals`` by customer into an order count, totals and last order date."""
    return (
        order_totals.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("priced_lines").alias("priced_lines"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def get_completed_order_lines(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame | None = None,
    customers: DataFrame | None = None,
    *,
    order_columns: Sequence[str] = ("customer_id", "order_date"),
) -> DataFrame:
    """Return the lines of completed orders with their ``order_columns`` and unrounded ``revenue``.

    If given, ``products`` and ``customers`` are inner-joined and should already be pruned to the
    required columns. The order join is the last shuffle, so each order's lines stay co-located for
    downstream distinct order counts. Whether it can be broadcast is estimated from ``order_columns``,
    which must include ``customer_id`` if ``customers`` is given.
    """
    # Null order ids never match. Salting them as a hot key would add a shuffle to the distinct order counts.
    lines = order_items.filter("order_id IS NOT NULL")
    skew_profile = SkewProfile(
        lines, ["order_id"], *([] if products is None else [["product_id"]])
    )
    headers = completed(orders).select("order_id", *order_columns)
    if products is not None:
        lines = join_lookup(
            lines,
            products,
            "product_id",
            spread_by="order_item_id",
            keys_like=skew_profile,
        )
    # If customers is too large to broadcast, join it to the orders, which have fewer rows than the lines.
    shuffle_customers = customers is not None and not fits_broadcast(customers)
    if shuffle_customers:
        headers = join_lookup(headers, customers, "customer_id", spread_by="order_id")
    lines = join_lookup(
        lines, headers, "order_id", spread_by="order_item_id", keys_like=skew_profile
    )
    if customers is not None and not shuffle_customers:
        lines = lines.join(customers, "customer_id")
    return lines.withColumn("revenue", line_revenue())
