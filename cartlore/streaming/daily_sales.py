"""Incrementally update daily sales metrics from the order line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlore.analytics.sales import get_completed_order_totals
from cartlore.analytics.trends.series import daily_sales
from cartlore.functions.money import EXACT_MONEY_TYPE
from cartlore.operators.joins import null_safe_join
from cartlore.operators.lineage import materialize
from cartlore.operators.messages import near_days, near_keys, filter_new_rows
from cartlore.sources.readers import read_stream, read_table
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS
from cartlore.streaming.job import BatchWriter, StreamJob

_VISIT_KEY = ("order_date", "customer_id")


def _find_new_visits(sales: DataFrame, counted_visits: DataFrame) -> DataFrame:
    """Return the batch's distinct (order date, customer) pairs that have not been counted yet."""
    visits = sales.select(*_VISIT_KEY).dropna(subset="customer_id").distinct()
    candidates = near_keys(
        near_days(counted_visits, sales, "order_date"), sales, "customer_id"
    )
    return null_safe_join(
        visits,
        null_safe_join(candidates, visits, _VISIT_KEY, "left_semi"),
        _VISIT_KEY,
        "left_anti",
    )


class DailySales(StreamJob):
    """Accumulates daily revenue, counting each order once and each customer once per day."""

    name = "live_daily_sales"

    def __init__(self, orders: DataFrame, output_dir: str | None = None):
        super().__init__(orders.sparkSession, output_dir)
        self._orders = orders
        self.days = self.table(
            "daily_totals",
            f"order_date date, orders_count bigint, unique_customers bigint, revenue {EXACT_MONEY_TYPE},"
            " priced_lines bigint",
            "order_date",
        )
        self._visits = self.table(
            "counted_visits", "order_date date, customer_id bigint", *_VISIT_KEY
        )
        self._counted = self.table("counted_orders", "order_id bigint", "order_id")

    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        sales = get_completed_order_totals(
            near_keys(self._orders, batch_df, "order_id"), batch_df
        )
        sales = materialize(
            sales.select("order_id", *_VISIT_KEY, "revenue", "priced_lines")
        )
        new_orders = filter_new_rows(sales, self._counted.read(), "order_id")
        new_visits = materialize(_find_new_visits(sales, self._visits.read()))
        deltas = [
            sales.select("order_date", "revenue", "priced_lines"),
            new_orders.selectExpr(
                "order_date", "1 AS orders_count", "0 AS unique_customers"
            ),
            new_visits.selectExpr("order_date", "1 AS unique_customers"),
        ]
        writer.add_up(self.days, ["order_date"], *deltas)
        writer.append(self._visits, new_visits)
        writer.append(self._counted, new_orders.select("order_id"))

    def result(self) -> DataFrame:
        return daily_sales(self.days.read())


def stream_daily_sales_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the order lines into a daily sales table with exact distinct counts."""
    job = DailySales(read_table(spark, data_dir, ORDERS), output_dir)
    return job.run(read_stream(spark, data_dir, ORDER_ITEMS), every=every)
