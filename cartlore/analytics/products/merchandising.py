"""Best seller, discount and return metrics for pricing and assortment decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import (
    filter_dated_orders,
    priced,
    get_completed_order_lines,
)
from cartlore.functions.dates import month_start
from cartlore.functions.money import (
    EXACT_MONEY_TYPE,
    RATE_TYPE,
    round_to_cents,
    line_revenue,
    coalesce_zero,
    percent,
    safe_ratio,
)
from cartlore.operators.joins import null_safe_join, join_lookup
from cartlore.operators.tasks import bounded_tasks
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

_INPUT_TABLES = (PRODUCTS, ORDERS, ORDER_ITEMS)

# Number of intermediate groups used to combine per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def get_top_products_by_market(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by revenue per country and month, with their revenue share.

    Spark applies the row number limit within each task before the shuffle, so only each task's top
    rows are shuffled for the final ranking, even in a large market.
    """
    market_keys = ["country", "order_month"]
    countries = customers.select("customer_id", "country")
    revenues = (
        get_completed_order_lines(
            filter_dated_orders(orders), order_items, customers=countries
        )
        .groupBy(
            "country", month_start("order_date").alias("order_month"), "product_id"
        )
        .agg(coalesce_zero(F.sum("revenue")).alias("revenue"))
        .join(products.select("product_id"), "product_id")
    )
    market_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = revenues.withColumn(
        "position", F.row_number().over(market_window)
    ).filter(F.col("position") <= top_n)
    market_totals = revenues.groupBy(*market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    return (
        null_safe_join(top_products, market_totals, market_keys)
        .join(products, "product_id")
        .select(
            *market_keys,
            "position",
            "product_id",
            "product_name",
            round_to_cents("revenue").alias("revenue"),
            safe_ratio("revenue", "market_revenue").alias("market_share"),
        )
    )


def compute_product_return_rates(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute returns, cancellations and lost revenue per product, which other reports exclude.

    The return rate is returned orders as a percentage of delivered (completed or returned) orders.
    """
    statuses = (COMPLETED, RETURNED, CANCELLED)
    closed_orders = orders.filter(F.col("order_status").isin(*statuses)).select(
        "order_id", "order_status"
    )
    status_conditions = {
        status.lower(): F.col("order_status") == status for status in statuses
    }
    product_metrics = (
        join_lookup(order_items, closed_orders, "order_id", spread_by="order_item_id")
        .groupBy("product_id", "order_id", "order_status")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(condition).alias(f"{name}_orders")
                for name, condition in status_conditions.items()
            ),
            *(
                round_to_cents(
                    coalesce_zero(
                        F.sum(F.when(status_conditions[name], F.col("revenue")))
                    )
                ).alias(f"{name}_revenue")
                for name in ("returned", "cancelled")
            ),
        )
    )
    return_rate = percent(
        "returned_orders", F.expr("completed_orders + returned_orders")
    ).cast(RATE_TYPE)
    product_rates = (
        products.select("product_id", "category")
        .join(product_metrics, "product_id")
        .withColumn("return_rate", return_rate)
    )
    with bounded_tasks(products, orders, order_items) as compute:
        return compute(product_rates)


def compute_discount_margins(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute the discount amount and profit margin per category and discount level.

    Only order lines with non-null revenue and cost are included, so both totals cover the same sales.
    """
    profit = F.expr("revenue - cost")
    return (
        get_completed_order_lines(orders, priced(order_items))
        .groupBy("product_id", "discount_percent")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("sum(quantity * unit_price) AS undiscounted"),
        )
        .join(products.filter("cost_price IS NOT NULL"), "product_id")
        .groupBy("category", "discount_percent")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "units", "revenue", "undiscounted")
            ),
            F.expr("sum(units * cost_price) AS cost"),
        )
        .select(
            "category",
            "discount_percent",
            "line_count",
            "units",
            round_to_cents("revenue").alias("revenue"),
            round_to_cents(F.expr("undiscounted - revenue")).alias("discount_given"),
            round_to_cents(profit).alias("gross_profit"),
            percent(profit, "revenue").alias("profit_margin_pct"),
        )
    )


def estimate_best_sellers(
    orders: DataFrame, order_items: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find products on at least ``min_share`` of completed order lines using a frequent-items sketch.

    The count error is under 5% of the threshold (``min_share * total_lines``). The filter uses 90% of
    that threshold to avoid false negatives. The aggregation shuffles sketches, not per-product rows.
    """
    max_items_tracked = int(80 / min_share)
    top_k = int(2 / min_share)
    return (
        get_completed_order_lines(orders, order_items.filter("product_id IS NOT NULL"))
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"
            ),
            F.expr("count(*) AS lines"),
        )
        # The sketch merge cannot handle empty input, so group by a constant to get no rows in that case.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(lines) AS total_lines"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_lines")
        .toDF("product_id", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") >= 0.9 * min_share * F.col("total_lines"))
    )


def estimate_line_revenue_percentiles(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 of line revenue per category, with at most 0.1% rank error.

    The sketch stores doubles, which lose no precision for line revenue below one billion.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    # Larger outliers can lose precision as doubles, so restore the exact maximum where an estimate matches it.
    corrected_estimates = F.expr(
        "transform(estimates, each -> if(double(each) = double(largest), largest, each))"
    )
    return (
        get_completed_order_lines(
            orders, priced(order_items), products.select("product_id", "category")
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx("revenue", list(percentiles.values()), 1000).alias(
                "estimates"
            ),
            F.max("revenue").alias("largest"),
        )
        .withColumn("estimates", corrected_estimates)
        .selectExpr(
            "category",
            "line_count",
            *(
                f"CAST(estimates[{index}] AS {EXACT_MONEY_TYPE}) AS {name}"
                for index, name in enumerate(percentiles)
            ),
        )
    )


def top_products_by_market_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each country and month."""
    return get_top_products_by_market(
        *read_tables(spark, data_dir, CUSTOMERS, *_INPUT_TABLES)
    )


def product_return_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's returns, cancellations and resulting lost revenue."""
    return compute_product_return_rates(*read_tables(spark, data_dir, *_INPUT_TABLES))


def discount_margins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discount amount and profit margin per category and discount level."""
    return compute_discount_margins(*read_tables(spark, data_dir, *_INPUT_TABLES))


def approx_best_sellers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on a large share of order lines, without exact per-product counts."""
    return estimate_best_sellers(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))


def approx_line_revenue_percentiles_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate the median and upper percentiles of line revenue per category in one pass."""
    return estimate_line_revenue_percentiles(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )
