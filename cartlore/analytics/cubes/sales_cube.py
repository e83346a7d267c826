"""Sales by category, country and month, with subtotals.

A naive cube with two distinct counts expands every order line into 24 rows. This module first
pre-aggregates the lines into additive measures at the finest grain, then expands only those cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import get_completed_order_lines
from cartlore.functions.dates import month_label, month_start
from cartlore.functions.money import round_to_cents, coalesce_zero, divide_rounded
from cartlore.functions.sketches import distinct_sketch
from cartlore.operators.tasks import bounded_tasks
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

_INPUT_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Subtotal label per dimension. A null in the source data gets the same label, but a grouping flag of 0.
SUBTOTAL_LABELS = {
    "category": "ALL CATEGORIES",
    "country": "ALL COUNTRIES",
    "order_month": "ALL MONTHS",
}
_DIMENSIONS = tuple(SUBTOTAL_LABELS)
_GROUPING_FLAGS = ("category_grouping", "country_grouping", "month_grouping")


def _lines(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    countries: DataFrame | None = None,
) -> DataFrame:
    categories = products.select("product_id", "category")
    lines = get_completed_order_lines(
        orders.filter("customer_id IS NOT NULL"), order_items, categories, countries
    )
    return lines.withColumn("order_month", month_start("order_date"))


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _first_row_flag(partition_cols: list[str], order_cols: list[str]) -> Column:
    """Return 1 for the first row of each group and 0 otherwise, so summing the flag counts the groups."""
    return (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        == 1
    ).cast("int")


def _aggregate_additive_cells(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate to the finest grain, with a separate additive distinct count for each rollup level.

    An order has one country and month, and a customer has one country, so their counts are additive
    across those dimensions. For the other dimensions, each is counted only in its first cell.
    The window partitions that select that cell hold at most one row per category and month. Countries
    are joined at that point to reuse the shuffle by customer that those windows already require.
    """
    measures = ("units", "revenue", "priced_lines")
    customer_col = "customer_id"
    category_col = "category"
    month_col = "order_month"
    return (
        lines.groupBy("order_id", customer_col, category_col, month_col)
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.count("revenue").alias("priced_lines"),
        )
        .withColumn(
            "orders_any_category", _first_row_flag(["order_id"], [category_col])
        )
        .groupBy(customer_col, category_col, month_col)
        .agg(F.count("*").alias("orders"), *_sums("orders_any_category", *measures))
        .join(customers.select(customer_col, "country"), customer_col)
        .withColumn(
            "customers_any_cell",
            _first_row_flag([customer_col], [category_col, month_col]),
        )
        .withColumn(
            "customers_any_month",
            _first_row_flag([customer_col, category_col], [month_col]),
        )
        .withColumn(
            "customers_any_category",
            _first_row_flag([customer_col, month_col], [category_col]),
        )
        .groupBy(*_DIMENSIONS)
        .agg(
            F.count("*").alias("customers"),
            *_sums(
                "customers_any_cell", "customers_any_month", "customers_any_category"
            ),
            *_sums("orders", "orders_any_category", *measures),
        )
    )


def _add_placeholder_cell(cells: DataFrame) -> DataFrame:
    """Add a placeholder cell so the report has a grand total row, which Spark omits for empty input."""
    placeholder = cells.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(False).alias("occurs")
    )
    return cells.withColumn("occurs", F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )


def _compute_exact_cells(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    with bounded_tasks(customers, products, orders, order_items) as compute:
        return _add_placeholder_cell(
            compute(
                _aggregate_additive_cells(
                    _lines(products, orders, order_items), customers
                )
            )
        )


def _build_report(grouping_sets: GroupedData, **measures: Column) -> DataFrame:
    flags = (
        F.grouping(name).cast("int").alias(flag)
        for name, flag in zip(_DIMENSIONS, _GROUPING_FLAGS)
    )
    return (
        grouping_sets.agg(
            *(measure.alias(name) for name, measure in measures.items()),
            *flags,
            F.max("occurs").alias("occurs"),
        )
        .filter(f"occurs OR {' + '.join(_GROUPING_FLAGS)} = {len(_GROUPING_FLAGS)}")
        .withColumn("order_month", month_label("order_month"))
        .fillna(SUBTOTAL_LABELS)
        .drop("occurs")
    )


def _build_exact_report(grouping_sets: GroupedData) -> DataFrame:
    is_all_categories = F.grouping("category") == 1
    is_all_months = F.grouping("order_month") == 1
    order_count = F.when(is_all_categories, F.sum("orders_any_category")).otherwise(
        F.sum("orders")
    )
    customer_count = (
        F.when(is_all_categories & is_all_months, F.sum("customers_any_cell"))
        .when(is_all_categories, F.sum("customers_any_category"))
        .when(is_all_months, F.sum("customers_any_month"))
        .otherwise(F.sum("customers"))
    )
    return _build_report(
        grouping_sets,
        total_orders=coalesce_zero(order_count),
        unique_customers=coalesce_zero(customer_count),
        total_units_sold=F.sum("units"),
        total_revenue=round_to_cents(F.sum("revenue")),
        avg_order_value=divide_rounded(F.sum("revenue"), F.sum("priced_lines")),
    )


def sales_cube(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build the exact sales cube over category, country and month, with detail rows before totals.

    ``avg_order_value`` is a mean per line, not per order.
    """
    cells = _compute_exact_cells(customers, products, orders, order_items)
    report = _build_exact_report(cells.cube(*_DIMENSIONS))
    return report.orderBy(*_GROUPING_FLAGS, *report.drop(*_GROUPING_FLAGS).columns)


def build_sales_rollup(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build a rollup of the cube's measures by category, then country, then month."""
    cells = _compute_exact_cells(customers, products, orders, order_items)
    return _build_exact_report(cells.rollup(*_DIMENSIONS))


def build_approx_sales_cube(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build a cheaper cube for dashboards, with exact revenue and approximate order and customer counts.

    After the joins, only the finest-grain HLL sketches are shuffled.
    """
    cells = (
        _lines(
            products, orders, order_items, customers.select("customer_id", "country")
        )
        .groupBy(*_DIMENSIONS)
        .agg(
            distinct_sketch("order_id").alias("orders"),
            distinct_sketch("customer_id").alias("customers"),
            *_sums("revenue"),
        )
    )
    return _build_report(
        _add_placeholder_cell(cells).cube(*_DIMENSIONS),
        approx_orders=F.hll_sketch_estimate(F.hll_union_agg("orders")),
        approx_customers=F.hll_sketch_estimate(F.hll_union_agg("customers")),
        total_revenue=round_to_cents(F.sum("revenue")),
    )


def sales_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by category, country and month, with every subtotal in one table."""
    return sales_cube(*read_tables(spark, data_dir, *_INPUT_TABLES))


def sales_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales as a drill-down from category to country to month."""
    return build_sales_rollup(*read_tables(spark, data_dir, *_INPUT_TABLES))


def approx_sales_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales cube with approximate distinct counts, as a cheaper option for dashboards."""
    return build_approx_sales_cube(*read_tables(spark, data_dir, *_INPUT_TABLES))
