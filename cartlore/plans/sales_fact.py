"""Sales fact table of completed order lines with their customer, product, revenue and cost, partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import completed, get_completed_order_lines
from cartlore.functions.dates import month_label, month_start
from cartlore.functions.money import EXACT_MONEY_TYPE, DISPLAY_MONEY_TYPE, line_revenue
from cartlore.operators.joins import null_safe_join
from cartlore.operators.lineage import materialize, new_scratch_path, scratch_scope
from cartlore.operators.messages import near_keys
from cartlore.operators.sizing import get_shuffle_partitions
from cartlore.operators.tasks import bounded_tasks
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartlore.sources.tables import Table


def _join_dimensions(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Join order lines to their dimensions, products first to keep order and customer columns out of that join."""
    product_costs = products.select("product_id", "category", "cost_price")
    return get_completed_order_lines(
        orders,
        order_items,
        product_costs,
        customers.select("customer_id", "country", "customer_segment"),
    )


def _select_fact_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_item_id",
        "order_id",
        "order_date",
        month_label("order_date").alias("order_month"),
        "customer_id",
        "country",
        "customer_segment",
        "product_id",
        "category",
        "quantity",
        line_revenue().cast(EXACT_MONEY_TYPE).alias("line_revenue"),
        F.expr("quantity * cost_price").cast(DISPLAY_MONEY_TYPE).alias("line_cost"),
    )


def sales_fact(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    by_month: bool = False,
) -> DataFrame:
    """Return one row per completed order line with a matching product and customer. Revenue and cost are unrounded.

    ``by_month`` repartitions for writing. Amounts are wider than their inputs, so they are computed after the shuffle.
    """
    lines = _join_dimensions(customers, products, orders, order_items)
    return _select_fact_columns(
        _repartition_by_month(lines, orders) if by_month else lines
    )


def filter_orders_by_months(
    orders: DataFrame, months: Sequence[str | None]
) -> DataFrame:
    """Filter orders to the given YYYY-MM months, using date ranges for predicate pushdown. None matches null dates."""
    month_starts = (
        f"DATE '{date.fromisoformat(f'{month}-01')}'"
        for month in months
        if month is not None
    )
    predicates = [
        f"(order_date >= {start} AND order_date < add_months({start}, 1))"
        for start in month_starts
    ]
    return orders.filter(
        " OR ".join([*predicates, "order_date IS NULL" if None in months else "false"])
    )


def _repartition_by_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocate partitions to each month in proportion to its order count. AQE splits any skewed by a large order.

    An order's lines stay co-located so that their repeated values compress well in the shuffle and the output files.
    """
    month = month_start("order_date").alias("month")
    num_tasks_expr = f"ceil({get_shuffle_partitions(lines.sparkSession)} * count / sum(count) OVER ()) AS tasks"
    tasks_per_month = orders.groupBy(month).count().selectExpr("month", num_tasks_expr)
    tasks_per_month = tasks_per_month.selectExpr(
        "*", "sum(tasks) OVER (ORDER BY month) AS last_task"
    )
    salted_lines = null_safe_join(
        lines.select("*", month), F.broadcast(tasks_per_month), ["month"], "left"
    )
    salted_lines = salted_lines.select(
        *lines.columns, F.expr("last_task - pmod(xxhash64(order_id), tasks) AS task")
    )
    return salted_lines.hint("rebalance", "task").drop("task")


def write_sales_fact(
    table: Table,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    months: Sequence[str | None] | None = None,
) -> None:
    """Write ``sales_fact`` partitioned by month, overwriting the whole table or only the given YYYY-MM partitions.

    For a partition overwrite, orders are filtered by date and lines are pruned by order id range before any join.
    """
    orders = completed(orders)
    with bounded_tasks(customers, products, orders, order_items):
        if months is None:
            fact_df = sales_fact(
                customers, products, orders, order_items, by_month=True
            )
            table.replace(fact_df, partition_by="order_month")
            return
        with scratch_scope(orders.sparkSession):
            orders = materialize(filter_orders_by_months(orders, months))
            fact_df = sales_fact(
                customers,
                products,
                orders,
                near_keys(order_items, orders, "order_id"),
                by_month=True,
            )
            table.replace_partitions(fact_df, months)


def write_sales_fact_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str | None] | None = None,
) -> DataFrame:
    """Publish completed order lines as a denormalized table for analysts, in full or only for the given months."""
    table = Table(spark, f"{output_dir or new_scratch_path(spark)}/sales_fact")
    write_sales_fact(
        table,
        *read_tables(spark, data_dir, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS),
        months,
    )
    return table.read()
