"""Customer lifetime value (CLV) and order value metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import compute_customer_totals, get_completed_order_totals
from cartlore.functions.money import round_to_cents, divide_rounded
from cartlore.operators import windows
from cartlore.operators.joins import null_safe_join, join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.quantiles import compute_percentiles
from cartlore.operators.windows import SlicedWindow, descending
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS

_INPUT_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_segment")


def _join_customer_orders(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    order_totals = get_completed_order_totals(orders, order_items)
    return join_lookup(
        order_totals, customers, "customer_id", spread_by="order_id", keys_like=orders
    )


def order_revenue(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the unrounded revenue of each completed order with order lines and a matching customer."""
    return _join_customer_orders(
        customers.select(*_CUSTOMER_COLUMNS), orders, order_items
    ).select(
        "order_id",
        *_CUSTOMER_COLUMNS,
        "order_date",
        F.col("revenue").alias("order_revenue"),
    )


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return each buyer's completed order count and lifetime value, ranked by value descending.

    Ranking uses unrounded revenue. If all of a customer's order lines have a null price, quantity or
    discount, the lifetime value is null and ranks first.
    """
    return rank_by_value(customers, get_completed_order_totals(orders, order_items))


def rank_by_value(customers: DataFrame, sold: DataFrame) -> DataFrame:
    """``customer_lifetime_value`` from ``sold_orders``."""
    totals = (
        compute_customer_totals(sold)
        .join(customers, "customer_id")
        .select(*_CUSTOMER_COLUMNS, "total_orders", "revenue")
    )
    revenue_window = SlicedWindow(
        totals, [], [descending("revenue")], spread_ties_by="customer_id"
    )
    return (
        revenue_window.with_columns(clv_rank=windows.rank())
        .select(
            *_CUSTOMER_COLUMNS,
            "total_orders",
            round_to_cents("revenue").alias("lifetime_value"),
            "clv_rank",
        )
        .orderBy("clv_rank", "customer_id")
    )


def clv_running_total(order_revenues: DataFrame) -> DataFrame:
    """Add each customer's running CLV to the output of ``order_revenue``. Null order dates sort last."""
    customer_window = SlicedWindow(
        order_revenues, ["customer_id"], ["order_date", "order_id"]
    )
    return customer_window.with_columns(
        running_total_clv=windows.running_sum("order_revenue"),
        order_number=windows.row_number(),
        total_orders=windows.group_size(),
    )


def find_customers_above_average(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return customers whose lifetime value is strictly above the mean across all buyers."""
    totals = compute_customer_totals(
        get_completed_order_totals(orders, order_items)
    ).join(customers, "customer_id")
    totals = materialize(totals.select("customer_id", "customer_name", "revenue"))
    overall_totals = totals.selectExpr(
        "struct(sum(revenue) AS revenue, count(revenue) AS buyers)"
    ).scalar()
    return (
        totals.withColumn("overall", overall_totals)
        .filter("revenue * overall.buyers > overall.revenue")
        .select(
            "customer_id",
            "customer_name",
            round_to_cents("revenue").alias("lifetime_value"),
            divide_rounded("overall.revenue", "overall.buyers").alias("average_value"),
        )
    )


def find_orders_above_customer_average(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return orders whose revenue is strictly above the customer's average order value."""
    order_totals = get_completed_order_totals(orders, order_items).select(
        "order_id", "customer_id", "order_date", "revenue"
    )
    order_totals = materialize(order_totals.dropna(subset=["customer_id", "revenue"]))
    customer_stats = (
        order_totals.groupBy("customer_id")
        .agg(F.sum("revenue").alias("total"), F.count("*").alias("orders"))
        .filter("orders > 1")
        .join(customers, "customer_id", "left_semi")
        .withColumn("customer_average", divide_rounded("total", "orders"))
    )
    return (
        join_lookup(order_totals, customer_stats, "customer_id", spread_by="order_id")
        .filter("revenue * orders > total")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            round_to_cents("revenue").alias("order_revenue"),
            "customer_average",
        )
    )


def compute_order_value_percentiles(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute the exact mean, quartiles and 95th percentile of order value per country."""
    percentiles = {"p25": 25, "p50": 50, "p75": 75, "p95": 95}
    order_values = _join_customer_orders(
        customers.select("customer_id", "country"), orders, order_items
    )
    order_values = materialize(
        order_values.select("country", "revenue", "order_id").dropna(subset="revenue")
    )
    country_totals = order_values.groupBy("country").agg(
        F.sum("revenue").alias("total")
    )
    country_percentiles = compute_percentiles(
        order_values, ["country"], "revenue", "order_id", percentiles
    )
    return null_safe_join(country_percentiles, country_totals, ["country"]).select(
        "country",
        F.col("group_size").alias("order_count"),
        divide_rounded("total", "group_size").alias("mean_value"),
        *(round_to_cents(name).alias(name) for name in percentiles),
    )


def order_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each completed order of a known customer with its unrounded revenue."""
    return order_revenue(*read_tables(spark, data_dir, *_INPUT_TABLES))


def customer_lifetime_value_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total spend to identify the most valuable ones."""
    return customer_lifetime_value(*read_tables(spark, data_dir, *_INPUT_TABLES))


def clv_running_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's cumulative lifetime value after each order."""
    return clv_running_total(order_revenue_query(spark, data_dir))


def customers_above_average_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who have spent more than the average buyer."""
    return find_customers_above_average(*read_tables(spark, data_dir, *_INPUT_TABLES))


def orders_above_customer_average_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List the orders that exceed the customer's average order value."""
    return find_orders_above_customer_average(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )


def order_value_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact order value percentiles per country, e.g. to set a free-shipping threshold."""
    return compute_order_value_percentiles(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )
