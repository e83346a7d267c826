"""Incrementally update the cohort retention matrix from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.cohorts.retention import (
    count_cohort_active_customers,
    add_retention_rates,
)
from cartlore.analytics.sales import filter_purchases
from cartlore.functions.dates import month_start
from cartlore.operators.lineage import materialize
from cartlore.sources.readers import read_stream
from cartlore.sources.schemas import ORDERS
from cartlore.streaming.job import BatchWriter, StreamJob


class CohortRetention(StreamJob):
    """Updates the matrix by retracting the previous counts of each batch's customers and adding their new ones.

    This reassigns all of a customer's activity when a late order predates their cohort. Spark's state store
    tracks each customer's active months, so a batch only processes the customers it contains.
    """

    name = "live_cohort_retention"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = "cohort_month date, months_since_cohort int, active_customers bigint"
        self.cells = self.table("retention", schema, "cohort_month")

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Aggregate purchases by customer and month.

        The rollup row (null ``month``) lists all of a customer's active ``months``. On the other rows,
        ``is_new`` flags a month first seen in this batch.
        """
        return (
            filter_purchases(orders)
            .select(
                "customer_id",
                month_start("order_date").alias("active"),
                F.current_timestamp().alias("batch_time"),
            )
            .withColumn("month", F.expr("explode(array(active, NULL))"))
            .groupBy("customer_id", "month")
            .agg(
                F.collect_set("active").alias("months"),
                F.expr("min(batch_time) = max(batch_time) AS is_new"),
            )
        )

    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        active_months = materialize(
            batch_df.select("*", F.explode("months").alias("activity_month"))
            .groupBy("customer_id", "activity_month")
            .agg(F.expr("bool_or(is_new AND month IS NOT NULL) AS is_new"))
        )
        retractions = count_cohort_active_customers(
            active_months.filter("NOT is_new")
        ).withColumn("active_customers", -F.col("active_customers"))
        writer.add_up(
            self.cells,
            ["cohort_month", "months_since_cohort"],
            count_cohort_active_customers(active_months),
            retractions,
        )

    def result(self) -> DataFrame:
        return add_retention_rates(self.cells.read().filter("active_customers > 0"))


def stream_cohort_retention_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream orders into a retention matrix. Late orders can move a customer to an earlier cohort."""
    return CohortRetention(spark, output_dir).run(
        read_stream(spark, data_dir, ORDERS), every=every
    )
