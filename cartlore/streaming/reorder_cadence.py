"""Incrementally update each repeat customer's next-order prediction and churn status from the order stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlore.analytics.customers.cadence import (
    purchase_stats,
    add_next_purchase_prediction,
)
from cartlore.analytics.sales import filter_purchases
from cartlore.periods import REPORT_DATE
from cartlore.sources.readers import read_stream
from cartlore.sources.schemas import ORDERS
from cartlore.streaming.job import BatchWriter, StreamJob


class ReorderCadence(StreamJob):
    """Tracks each customer's order count and distinct order dates in the state store, so arrival order is irrelevant.

    Churn status depends on the as-of date, so it is computed at read time.
    """

    name = "reorder_cadence"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        as_of: date | None = None,
    ):
        super().__init__(spark, output_dir)
        self._as_of = as_of
        self.customers = self.table(
            "purchase_stats",
            "customer_id bigint, total_orders bigint, avg_days_between_orders int,"
            " stddev_days_between_orders int, first_order_date date, last_order_date date",
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        return purchase_stats(filter_purchases(orders)).filter("total_orders >= 2")

    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        # Spark commits state only when the batch is consumed, so a replay with nothing to write still needs an action.
        if writer.is_due(self.customers):
            writer.upsert(self.customers, batch_df, "customer_id")
        else:
            batch_df.count()

    def result(self) -> DataFrame:
        return add_next_purchase_prediction(self.customers.read(), self._as_of).drop(
            "first_order_date", "days_since_last_order", "days_overdue"
        )


def stream_reorder_cadence_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
    every: str | None = None,
) -> DataFrame:
    """Stream orders into a table of each repeat customer's reorder cadence, predicted next order and churn status."""
    return ReorderCadence(spark, output_dir, as_of).run(
        read_stream(spark, data_dir, ORDERS), every=every
    )
