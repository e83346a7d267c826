"""Category hierarchy of arbitrary depth. Nodes unreachable from a root are excluded and reported separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import get_completed_order_lines
from cartlore.functions.money import round_to_cents, coalesce_zero
from cartlore.operators.forest import (
    MISSING,
    ROOT,
    PathAggregator,
    find_unrooted_nodes,
    resolve_roots,
)
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.tasks import bounded_tasks
from cartlore.sources.readers import read_table, read_tables
from cartlore.sources.schemas import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS


def _get_reachable_nodes(
    nodes: DataFrame, path_aggregator: PathAggregator
) -> DataFrame:
    return (
        resolve_roots(nodes, "category_id", "parent_category_id", path_aggregator)
        .filter(F.col("ending") == ROOT)
        .selectExpr(
            "node AS category_id", "top AS root_id", "int(depth) AS level", "trail"
        )
    )


def _get_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return each reachable node with its root-to-node path of ids in the ``trail`` column."""
    return _get_reachable_nodes(nodes, PathAggregator(F.array("category_id"), F.concat))


def build_category_paths(nodes: DataFrame, separator: str = " > ") -> DataFrame:
    """Return each reachable node with its level and name path. A null name makes its subtree's paths null."""
    name_aggregator = PathAggregator(
        F.col("category_name"),
        lambda prefix, suffix: F.concat(prefix, F.lit(separator), suffix),
    )
    paths = _get_reachable_nodes(nodes, name_aggregator).selectExpr(
        "category_id", "trail AS full_path", "level"
    )
    return nodes.join(paths, "category_id")


def category_tree(nodes: DataFrame, separator: str = " > ") -> DataFrame:
    """Return the category tree as an indented outline, sorted by full path."""
    return (
        build_category_paths(nodes, separator)
        .selectExpr(
            "category_id",
            "concat(repeat('  ', level - 1), category_name) AS indented_category_name",
            "full_path",
            "level",
        )
        .orderBy(F.asc_nulls_last("full_path"), "category_id")
    )


def get_category_ancestors(nodes: DataFrame) -> DataFrame:
    """Build a closure table pairing each node with itself and its ancestors, for filtering by subtree."""
    parents = nodes.selectExpr(
        "parent_category_id AS category_id", "true AS is_parent"
    ).distinct()
    return (
        _get_ancestor_paths(nodes)
        .join(parents, "category_id", "left")
        .selectExpr("*", "posexplode(reverse(trail)) AS (distance, ancestor_id)")
        .selectExpr(
            "ancestor_id",
            "category_id AS descendant_id",
            "distance",
            "is_parent IS NULL AS descendant_is_leaf",
        )
    )


def find_unreachable_categories(nodes: DataFrame) -> DataFrame:
    """Return the nodes unreachable from a root, each with the cycle or missing parent responsible."""
    reason = (
        F.when(F.col("ending") == MISSING, "missing_parent")
        .when(F.col("on_cycle"), "in_cycle")
        .otherwise("below_cycle")
    )
    causes = find_unrooted_nodes(nodes, "category_id", "parent_category_id").select(
        F.col("node").alias("category_id"),
        reason.alias("reason"),
        F.col("cause").alias("cause_id"),
    )
    return nodes.select("category_id", "parent_category_id").join(causes, "category_id")


def _map_products_to_nodes(products: DataFrame, tree: DataFrame) -> DataFrame:
    """Map each product to the root matching its category, or to a descendant matching its subcategory.

    Duplicate names resolve to the lowest id. Products whose category matches no root are dropped.
    """
    roots = materialize(
        tree.filter("level = 1")
        .groupBy(F.col("category_name").alias("category"))
        .agg(F.min("category_id").alias("root_id"))
    )
    branches = (
        join_lookup(tree.filter("level > 1"), roots, "root_id", spread_by="category_id")
        .groupBy("category", F.col("category_name").alias("subcategory"))
        .agg(F.min("category_id").alias("branch_id"))
    )
    mapped = join_lookup(
        products,
        materialize(branches),
        ["category", "subcategory"],
        "left",
        spread_by="product_id",
    )
    mapped = join_lookup(
        mapped, roots, "category", spread_by="product_id", keys_like=products
    )
    return mapped.select(
        "product_id", F.coalesce("branch_id", "root_id").alias("category_id")
    )


def _aggregate_subtrees(
    nodes: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    ancestor_paths = _get_ancestor_paths(nodes)
    named_nodes = materialize(ancestor_paths.drop("trail").join(nodes, "category_id"))
    product_nodes = materialize(_map_products_to_nodes(products, named_nodes))
    sales = materialize(
        get_completed_order_lines(orders, order_items, product_nodes)
        .groupBy("order_id", "category_id")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    path_lookup = ancestor_paths.select("category_id", "trail")
    sum_exprs = [F.sum(name).alias(name) for name in ("products", "units", "revenue")]
    totals = (
        sales.unionByName(
            product_nodes.withColumn("products", F.lit(1)), allowMissingColumns=True
        )
        .groupBy("category_id")
        .agg(*sum_exprs)
        .join(path_lookup, "category_id")
        .withColumn("category_id", F.explode("trail"))
        .groupBy("category_id")
        .agg(*sum_exprs)
    )
    order_counts = (
        join_lookup(sales, path_lookup, "category_id", spread_by="order_id")
        .withColumn("category_id", F.explode("trail"))
        .groupBy("category_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        ancestor_paths.join(totals, "category_id", "left")
        .join(order_counts, "category_id", "left")
        .select(
            "category_id",
            "level",
            coalesce_zero("products").alias("product_count"),
            coalesce_zero("orders").alias("total_orders"),
            coalesce_zero("units").alias("total_units_sold"),
            round_to_cents(coalesce_zero("revenue")).alias("total_revenue"),
        )
    )


def compute_category_performance(
    nodes: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute product count, distinct orders, units and revenue for each node's subtree.

    Additive measures are pre-aggregated per node, then rolled up to its ancestors. Order counts are
    not additive, since an order can span several branches, so distinct ids are counted per ancestor.
    """
    with bounded_tasks(nodes, products, orders, order_items) as compute:
        return compute(_aggregate_subtrees(nodes, products, orders, order_items))


def category_paths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable category's parent, path and level, e.g. for breadcrumbs."""
    return build_category_paths(read_table(spark, data_dir, CATEGORIES))


def category_tree_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category tree as an indented outline with full paths."""
    return category_tree(read_table(spark, data_dir, CATEGORIES))


def category_ancestors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category closure table so that reports can filter by subtree."""
    return get_category_ancestors(read_table(spark, data_dir, CATEGORIES))


def unreachable_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories unreachable from a root, with the broken parent reference to fix."""
    return find_unreachable_categories(read_table(spark, data_dir, CATEGORIES))


def category_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the category hierarchy to get subtree totals for each node."""
    return compute_category_performance(
        *read_tables(spark, data_dir, CATEGORIES, PRODUCTS, ORDERS, ORDER_ITEMS)
    )
