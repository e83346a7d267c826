"""Price realisation and year-on-year revenue bridge analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import (
    filter_dated_orders,
    priced,
    get_completed_order_lines,
)
from cartlore.functions.dates import as_of_date, month_start
from cartlore.functions.money import (
    round_to_cents,
    coalesce_zero,
    percent,
    divide_rounded,
)
from cartlore.periods import REPORT_DATE
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

_INPUT_TABLES = (PRODUCTS, ORDERS, ORDER_ITEMS)


def compute_price_realisation(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute the price waterfall from sales at current list prices to revenue, per category and month.

    ``price_gap`` is the revenue lost by charging a price other than the list price, and
    ``discount_given`` is the revenue lost to discounts on the charged price. Only order lines with
    non-null revenue and list price are included.
    """
    list_prices = products.selectExpr(
        "product_id", "category", "unit_price AS list_price"
    ).dropna(subset="list_price")
    return (
        get_completed_order_lines(filter_dated_orders(orders), priced(order_items))
        .groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr("sum(quantity * unit_price) AS charged"),
            F.expr("sum(revenue) AS revenue"),
        )
        .join(list_prices, "product_id")
        .groupBy("category", "order_month")
        .agg(
            F.expr("sum(units * list_price) AS list_value"),
            F.expr("sum(charged) AS charged"),
            F.expr("sum(revenue) AS revenue"),
        )
        .select(
            "category",
            "order_month",
            round_to_cents("list_value").alias("list_value"),
            round_to_cents(F.expr("list_value - charged")).alias("price_gap"),
            round_to_cents(F.expr("charged - revenue")).alias("discount_given"),
            round_to_cents("revenue").alias("revenue"),
            percent("revenue", "list_value").alias("realisation_pct"),
        )
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, value)))


def compute_revenue_bridge(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compare each category's revenue in the 12 months before ``as_of`` with the prior 12 months.

    For products with units sold in both periods, ``volume_effect`` is the change in units valued at the
    prior period's average price, rounded to cents, and ``price_effect`` is the remaining revenue change.
    The change for all other products (new or discontinued) is the ``assortment_effect``.
    """
    end_date = as_of_date(as_of)
    order_date = F.col("order_date")
    is_current_period = order_date >= F.add_months(end_date, -12)
    product_totals = (
        get_completed_order_lines(
            orders.filter(
                (order_date >= F.add_months(end_date, -24)) & (order_date < end_date)
            ),
            priced(order_items),
        )
        .groupBy("product_id")
        .agg(
            _sum_where(~is_current_period, F.col("quantity")).alias("earlier_units"),
            _sum_where(~is_current_period, F.col("revenue")).alias("earlier"),
            _sum_where(is_current_period, F.col("quantity")).alias("recent_units"),
            _sum_where(is_current_period, F.col("revenue")).alias("recent"),
        )
    )
    sold_in_both_periods = F.expr("earlier_units > 0 AND recent_units > 0")
    revenue_change = F.expr("recent - earlier")
    volume_effect = divide_rounded(
        F.expr("(recent_units - earlier_units) * earlier"), "earlier_units"
    )
    return (
        product_totals.join(products, "product_id")
        .groupBy("category")
        .agg(
            round_to_cents(F.sum("earlier")).alias("previous_revenue"),
            round_to_cents(_sum_where(sold_in_both_periods, volume_effect)).alias(
                "volume_effect"
            ),
            round_to_cents(
                _sum_where(sold_in_both_periods, revenue_change - volume_effect)
            ).alias("price_effect"),
            round_to_cents(_sum_where(~sold_in_both_periods, revenue_change)).alias(
                "assortment_effect"
            ),
            round_to_cents(F.sum("recent")).alias("revenue"),
        )
    )


def price_realisation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of list price realised per category and month to identify revenue leakage."""
    return compute_price_realisation(*read_tables(spark, data_dir, *_INPUT_TABLES))


def revenue_bridge_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Break down each category's year-on-year revenue change into volume, price and assortment effects."""
    return compute_revenue_bridge(*read_tables(spark, data_dir, *_INPUT_TABLES), as_of)
