"""Maintain the latest version of each order, handling late and duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.operators.messages import filter_by_keys
from cartlore.sources.readers import read_stream
from cartlore.sources.schemas import ORDER_FEED, ORDERS
from cartlore.streaming.job import BatchWriter, StreamJob, deduplicate_batch


class OrderState(StreamJob):
    """Upserts each order's latest version by ``sent_at``, breaking ties by highest message id.

    Messages with a null order id are quarantined in ``set_aside``.
    """

    name = "order_state"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.current = self.table(
            "current_orders",
            f"{ORDERS.schema.toDDL()}, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz,"
            " version_count bigint, message_id bigint",
            "order_id",
        )
        self.set_aside = self.table("set_aside", ORDER_FEED.schema)
        self._seen = self.table("seen_messages", "message_id bigint", "message_id")

    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        messages = deduplicate_batch(batch_df, self._seen.read())
        updates = messages.dropna(subset="order_id").selectExpr(
            *ORDERS.columns,
            "sent_at AS first_sent_at",
            "sent_at AS last_sent_at",
            "1L AS version_count",
            "message_id",
        )
        merged_df = (
            updates.unionByName(
                filter_by_keys(self.current.read(), updates, "order_id")
            )
            .groupBy("order_id")
            .agg(
                F.max(
                    F.struct("last_sent_at", "message_id", *ORDERS.columns[1:])
                ).alias("latest"),
                F.min("first_sent_at").alias("first_sent_at"),
                F.sum("version_count").alias("version_count"),
            )
            .select("*", "latest.*")
        )
        writer.upsert(self.current, merged_df.select(*updates.columns), "order_id")
        writer.append(self.set_aside, messages.filter("order_id IS NULL"))
        writer.append(self._seen, messages.select("message_id"))

    def result(self) -> DataFrame:
        return self.current.read().drop("message_id")


def stream_order_state_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the order feed into a table of each order's current version."""
    return OrderState(spark, output_dir).run(
        read_stream(spark, data_dir, ORDER_FEED), every=every
    )
