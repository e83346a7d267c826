"""Product revenue, profitability and rankings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import get_completed_order_lines
from cartlore.functions.money import (
    RATE_TYPE,
    round_to_cents,
    percent,
    divide_rounded,
    safe_ratio,
)
from cartlore.operators import windows
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.tasks import bounded_tasks
from cartlore.operators.windows import SlicedWindow, descending
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

# Labels for product revenue relative to the category median. Revenue equal to the median counts as below.
ABOVE_MEDIAN = "Above Median"
BELOW_MEDIAN = "Below Median"

_INPUT_TABLES = (PRODUCTS, ORDERS, ORDER_ITEMS)
_REVENUE_COLUMNS = ("product_id", "category", "total_revenue")


def _aggregate_product_totals(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    return (
        order_lines.groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("times_ordered"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("revenue").alias("total_revenue"),
            F.expr("sum(CAST(discount_percent AS decimal(12,2))) AS discount_sum"),
            F.count("discount_percent").alias("discount_count"),
        )
        .join(products, "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            "subcategory",
            "times_ordered",
            "total_units_sold",
            "total_revenue",
            round_to_cents(F.expr("total_units_sold * cost_price")).alias("total_cost"),
            divide_rounded("discount_sum", "discount_count")
            .cast(RATE_TYPE)
            .alias("avg_discount_rate"),
        )
    )


def compute_product_sales(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute order count, units, unrounded revenue, cost and average discount for each sold product.

    Cost uses the current cost price. Order lines are aggregated by product ID before joining
    ``products``, so best sellers do not skew the join. Large inputs are aggregated eagerly, so pass
    only the required ``columns`` to avoid computing the rest.
    """
    with bounded_tasks(products, orders, order_items) as compute:
        # Join inside the block, because the task count determines which orders are too large for one task.
        order_lines = get_completed_order_lines(orders, order_items, order_columns=())
        return compute(
            _aggregate_product_totals(products, order_lines).select(*columns)
        )


def _add_profit_and_margin(sales: DataFrame) -> DataFrame:
    """Add profit and margin based on unrounded revenue, then round revenue to cents."""
    profit = F.expr("total_revenue - total_cost")
    return sales.withColumns(
        {
            "gross_profit": round_to_cents(profit),
            "profit_margin_pct": percent(profit, "total_revenue"),
            "total_revenue": round_to_cents("total_revenue"),
        }
    )


def compute_product_margins(sales: DataFrame) -> DataFrame:
    """Compute profit, margin and revenue per order from the output of ``compute_product_sales``."""
    product_metrics = sales.withColumn(
        "revenue_per_order", divide_rounded("total_revenue", "times_ordered")
    )
    return _add_profit_and_margin(product_metrics).select(
        "product_id",
        "times_ordered",
        "total_units_sold",
        "total_revenue",
        "total_cost",
        "avg_discount_rate",
        "gross_profit",
        "profit_margin_pct",
        "revenue_per_order",
    )


def _compute_category_medians(ranked: DataFrame) -> DataFrame:
    """Compute each category's exact median revenue from existing ranks to avoid another sort.

    Null revenues rank first, and tied products share the rank of the first tied row. The revenue at
    a given position is therefore the minimum among products with a rank up to that position.
    """

    def get_revenue_at(position: str) -> Column:
        return F.expr(
            f"min(total_revenue) FILTER (WHERE category_rank <= products - priced + {position})"
        )

    middle_sum = get_revenue_at("(priced + 1) DIV 2") + get_revenue_at(
        "priced DIV 2 + 1"
    )
    # Reduce the precision first so that halving can add a decimal place without rounding.
    median = middle_sum.cast("decimal(36,6)") * F.expr("0.5BD")
    return ranked.groupBy("category").agg(median.alias("category_median_revenue"))


def add_product_rankings(sales: DataFrame) -> DataFrame:
    """Add category and overall revenue ranks and the category median to ``compute_product_sales`` output."""
    sort_keys = [descending("total_revenue")]
    category_ranked = SlicedWindow(
        sales, ["category"], sort_keys, spread_ties_by="product_id"
    ).with_columns(
        category_rank=windows.rank(),
        products=windows.group_size(),
        priced=windows.group_size("total_revenue"),
    )
    overall_window = SlicedWindow(
        category_ranked.drop("products", "priced"),
        [],
        sort_keys,
        spread_ties_by="product_id",
    )
    rank_overall = partial(overall_window.with_columns, revenue_rank=windows.rank())
    compute_medians = partial(materialize, _compute_category_medians(category_ranked))
    ranked, medians = run_concurrently(
        sales.sparkSession, [rank_overall, compute_medians]
    )
    return join_lookup(
        ranked, medians, "category", spread_by="product_id", null_matches=True
    )


def product_performance(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Report product revenue, profit, ranks and category median comparison, sorted by revenue rank.

    Unsold products are excluded from both the output and the median. Zero revenue gives a null margin.
    """
    # Join the name columns after ranking to keep them out of both window sorts.
    name_columns = ("product_name", "subcategory")
    sales = compute_product_sales(
        products,
        orders,
        order_items,
        [*_REVENUE_COLUMNS, "total_units_sold", "total_cost"],
    )
    performance_label = F.when(
        F.expr("total_revenue > category_median_revenue"), ABOVE_MEDIAN
    ).otherwise(BELOW_MEDIAN)
    enriched = add_product_rankings(sales).join(
        products.select("product_id", *name_columns), "product_id"
    )
    ranked = enriched.orderBy("revenue_rank", "product_id")
    return _add_profit_and_margin(
        ranked.withColumn("performance_vs_category", performance_label)
    ).select(
        "product_name",
        "category",
        "subcategory",
        "total_units_sold",
        "total_revenue",
        "gross_profit",
        "profit_margin_pct",
        "revenue_rank",
        "category_rank",
        round_to_cents("category_median_revenue").alias("category_median_revenue"),
        "performance_vs_category",
    )


def compare_adjacent_product_revenue(sales: DataFrame) -> DataFrame:
    """Return each product's revenue with that of the previous and next ranked products in its category."""
    revenues = sales.select("product_id", "category", "total_revenue")
    return SlicedWindow(
        revenues, ["category"], [descending("total_revenue"), "product_id"]
    ).with_columns(
        category_position=windows.row_number(),
        prev_product_revenue=windows.lag("total_revenue"),
        next_product_revenue=windows.lead("total_revenue"),
    )


def rank_products_by_units(sales: DataFrame) -> DataFrame:
    """Compute each product's dense rank by units sold within its category."""
    units = sales.select("product_id", "category", "total_units_sold")
    category_window = SlicedWindow(
        units,
        ["category"],
        [descending("total_units_sold")],
        spread_ties_by="product_id",
    )
    return category_window.with_columns(units_rank=windows.dense_rank())


def compute_product_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Compute the cumulative revenue share (Pareto curve) of products with positive revenue."""
    revenues = sales.select("product_id", "total_revenue").filter("total_revenue > 0")
    return (
        SlicedWindow(revenues, [], [descending("total_revenue"), "product_id"])
        .with_columns(
            position=windows.row_number(),
            products=windows.group_size(),
            so_far=windows.running_sum("total_revenue"),
            overall=windows.group_sum("total_revenue"),
        )
        .select(
            "product_id",
            round_to_cents("total_revenue").alias("total_revenue"),
            "position",
            safe_ratio("position", "products").alias("product_share"),
            safe_ratio("total_revenue", "overall").alias("revenue_share"),
            safe_ratio("so_far", "overall").alias("cumulative_revenue_share"),
        )
    )


def product_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sold product's orders, units, unrounded revenue and cost."""
    return compute_product_sales(*read_tables(spark, data_dir, *_INPUT_TABLES))


def product_margins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sold product's unit economics to identify unprofitable products."""
    return compute_product_margins(product_sales_query(spark, data_dir))


def product_rankings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue ranks and category median by product ID, for joining to other product data."""
    sales = compute_product_sales(
        *read_tables(spark, data_dir, *_INPUT_TABLES), _REVENUE_COLUMNS
    )
    return add_product_rankings(sales)


def product_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, show their profit, and compare each with its category's median."""
    return product_performance(*read_tables(spark, data_dir, *_INPUT_TABLES))


def product_revenue_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue with the previous and next ranked products in its category."""
    return compare_adjacent_product_revenue(
        compute_product_sales(
            *read_tables(spark, data_dir, *_INPUT_TABLES), _REVENUE_COLUMNS
        )
    )


def product_units_dense_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products of each category by units sold, without gaps after ties."""
    sales = compute_product_sales(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        ["product_id", "category", "total_units_sold"],
    )
    return rank_products_by_units(sales)


def product_revenue_concentration_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report cumulative revenue share to show how concentrated revenue is among the top products."""
    return compute_product_revenue_concentration(
        compute_product_sales(
            *read_tables(spark, data_dir, *_INPUT_TABLES), _REVENUE_COLUMNS
        )
    )
