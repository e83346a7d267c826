"""Product affinity: market basket analysis and category transitions between consecutive orders."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import filter_purchases, get_completed_order_lines
from cartlore.operators import windows
from cartlore.operators.baskets import Baskets
from cartlore.operators.components import connected_components
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.windows import SlicedWindow
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS


def _build_baskets(orders: DataFrame, order_items: DataFrame) -> Baskets:
    return Baskets(
        get_completed_order_lines(orders, order_items),
        "order_id",
        "product_id",
        sizes_like=order_items,
    )


def compute_market_basket_metrics(
    orders: DataFrame, order_items: DataFrame, min_orders: int = 1
) -> DataFrame:
    """Compute support, confidence and lift for product pairs that co-occur in at least ``min_orders`` orders.

    With the default threshold, the output grows quadratically with the size of the largest order.
    """
    baskets = _build_baskets(orders, order_items)
    return baskets.pairs(min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_orders",
        f"shared / {baskets.count} AS support",
        "shared / baskets_a AS confidence_a_to_b",
        "shared / baskets_b AS confidence_b_to_a",
        f"double(shared) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_product_sets(
    orders: DataFrame,
    order_items: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_orders: int = 5,
) -> DataFrame:
    """Find all frequent itemsets of two or more products, as candidates for bundles."""
    baskets = _build_baskets(orders, order_items)
    return baskets.frequent_sets(
        max(min_orders, ceil(min_support * baskets.count))
    ).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "baskets AS order_count",
        f"baskets / {baskets.count} AS support",
    )


def find_product_affinity_groups(
    orders: DataFrame, order_items: DataFrame, min_orders: int = 3, min_lift: int = 5
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Edges are pairs that meet ``min_orders`` and ``min_lift``. A group's ID is its smallest product ID.
    """
    edges = materialize(
        _build_baskets(orders, order_items)
        .pairs(min_orders, min_lift)
        .select("item_a", "item_b")
    )
    degrees = (
        edges.selectExpr("explode(array(item_a, item_b)) AS product_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("link_count"))
    )
    components = connected_components(edges, "item_a", "item_b").toDF(
        "product_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        join_lookup(components, group_sizes, "group_id", spread_by="product_id")
        .join(degrees, "product_id")
        .select("product_id", "link_count", "group_id", "group_size")
    )


def compute_category_transitions(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute category-to-category transition counts and rates across customers' consecutive orders.

    Orders without any categorised product are skipped. Categories are deduplicated within each order,
    so the number of order lines does not affect the result.
    """
    categories = products.select("product_id", "category").filter(
        "category IS NOT NULL"
    )
    order_categories = (
        get_completed_order_lines(filter_purchases(orders), order_items, categories)
        .groupBy("order_id", "customer_id", "order_date")
        .agg(F.collect_set("category").alias("categories"))
    )
    customer_window = SlicedWindow(
        order_categories, ["customer_id"], ["order_date", "order_id"]
    )
    from_category_orders = F.sum("first_of_step").over(
        Window.partitionBy("from_category")
    )
    return (
        customer_window.with_columns(following=windows.lead("categories"))
        .selectExpr(
            "customer_id", "categories", "posexplode(following) AS (index, to_category)"
        )
        .withColumn("from_category", F.explode("categories"))
        .groupBy("from_category", "to_category")
        .agg(
            F.expr("count(*) AS step_count"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
            F.expr("count_if(index = 0) AS first_of_step"),
        )
        .withColumn("follow_rate", F.col("step_count") / from_category_orders)
        .drop("first_of_step")
    )


def market_basket_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association metrics for every co-purchased product pair, for cross-selling."""
    return compute_market_basket_metrics(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def frequent_product_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of products that are often bought together, as candidates for bundles."""
    return find_frequent_product_sets(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def product_affinity_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with strong co-purchase affinity so they can be displayed and stocked together."""
    return find_product_affinity_groups(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def next_order_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category transitions between consecutive orders, for follow-up offers."""
    return compute_category_transitions(
        *read_tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS)
    )
