"""Aggregate streaming order lines into demand per category, over 24-hour windows that slide every six hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.money import (
    EXACT_MONEY_TYPE,
    round_to_cents,
    line_revenue,
    coalesce_zero,
)
from cartlore.operators.joins import join_lookup
from cartlore.sources.readers import read_stream, read_table
from cartlore.sources.schemas import ORDER_ITEM_FEED, PRODUCTS
from cartlore.streaming.job import BatchWriter, StreamJob, deduplicate_batch

WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"


class CategoryDemand(StreamJob):
    """Aggregates demand over event-time windows on ``sent_at``. Windows accept late data indefinitely."""

    name = "category_demand"

    def __init__(self, products: DataFrame, output_dir: str | None = None):
        super().__init__(products.sparkSession, output_dir)
        self._categories = products.select("product_id", "category")
        self.demand = self.table(
            "demand",
            "day date, window_start timestamp_ntz, window_end timestamp_ntz, category string,"
            f" line_count bigint, units bigint, revenue {EXACT_MONEY_TYPE}",
            "day",
        )
        self._seen = self.table("seen_messages", "message_id bigint", "message_id")

    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        messages = deduplicate_batch(batch_df, self._seen.read())
        deltas = (
            join_lookup(
                messages, self._categories, "product_id", spread_by="message_id"
            )
            .withColumn("revenue", coalesce_zero(line_revenue()))
            .withColumn("window", F.window("sent_at", WINDOW_LENGTH, WINDOW_STEP))
            .selectExpr(
                # Parquet predicate pushdown supports dates, but not timestamps without a time zone.
                "date(window.start) AS day",
                "window.start AS window_start",
                "window.end AS window_end",
                "category",
                "1 AS line_count",
                "coalesce(quantity, 0) AS units",
                "revenue",
            )
        )
        writer.add_up(
            self.demand, ["day", "window_start", "window_end", "category"], deltas
        )
        writer.append(self._seen, messages.select("message_id"))

    def result(self) -> DataFrame:
        return (
            self.demand.read()
            .withColumn("revenue", round_to_cents("revenue"))
            .drop("day")
        )


def stream_category_demand_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the order line feed into a table of demand per category over sliding 24-hour windows."""
    job = CategoryDemand(read_table(spark, data_dir, PRODUCTS), output_dir)
    return job.run(read_stream(spark, data_dir, ORDER_ITEM_FEED), every=every)
