"""Join incoming order lines to order messages within an event-time tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.money import EXACT_MONEY_TYPE, line_revenue
from cartlore.operators.asof import with_next_event
from cartlore.operators.lineage import materialize
from cartlore.operators.messages import deduplicate_messages, filter_by_keys
from cartlore.sources.readers import read_stream
from cartlore.sources.schemas import ORDER_FEED, ORDER_ITEM_FEED
from cartlore.streaming.job import BatchWriter, StreamJob

TOLERANCE = "INTERVAL 1 HOUR"

_ENVELOPE_COLUMNS = ("message_id", "sent_at", "order_id")
_ORDER_COLUMNS = (*_ENVELOPE_COLUMNS, "customer_id", "order_status")
_LINE_COLUMNS = (*_ENVELOPE_COLUMNS, "line_revenue")


class OrderLineMatch(StreamJob):
    """Matches each line to its order's earliest message sent within an hour before or after it, if any.

    A line is written immediately, matched or not, and updated when a better match arrives. Spark's
    stream-stream outer join would require a watermark and drop late data.

    The message tables are append-only and sorted by order id, so a batch reads only its own orders' messages.
    It never reads the result table, and redelivery is idempotent because it upserts the same match.
    """

    name = "order_line_match"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        envelope_ddl = "message_id bigint, sent_at timestamp_ntz, order_id bigint"
        order_ddl = "customer_id bigint, order_status string"
        self.lines = self.table(
            "lines",
            f"{envelope_ddl}, line_revenue {EXACT_MONEY_TYPE}, order_message_id bigint, {order_ddl}",
        )
        self._line_messages = self.table(
            "line_messages",
            f"{envelope_ddl}, line_revenue {EXACT_MONEY_TYPE}",
            "order_id",
        )
        self._order_messages = self.table(
            "order_messages", f"{envelope_ddl}, {order_ddl}", "order_id"
        )

    def prepare(self, order_feed: DataFrame, item_feed: DataFrame) -> DataFrame:
        orders = order_feed.select(*_ORDER_COLUMNS, F.lit(False).alias("is_line"))
        lines = item_feed.select(
            *_ENVELOPE_COLUMNS,
            line_revenue().cast(EXACT_MONEY_TYPE).alias("line_revenue"),
            F.lit(True).alias("is_line"),
        )
        return orders.unionByName(lines, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        messages = materialize(batch_df.dropDuplicates(["is_line", "message_id"]))
        new_lines = messages.filter("is_line").select(*_LINE_COLUMNS)
        new_orders = messages.filter("NOT is_line").select(*_ORDER_COLUMNS)
        existing_lines = filter_by_keys(
            self._line_messages.read(), new_orders, "order_id", "message_id"
        )
        lines = deduplicate_messages(new_lines.unionByName(existing_lines))
        orders = new_orders.unionByName(
            filter_by_keys(
                self._order_messages.read(), messages, "order_id", "message_id"
            )
        )

        lower_bound = F.expr(f"sent_at - {TOLERANCE}")
        joined_df = (
            with_next_event(
                lines,
                orders,
                "order_id",
                lower_bound,
                "message_id",
                "sent_at",
                "message_id",
            )
            .withColumn(
                "event",
                F.expr(f"if(event.sent_at <= sent_at + {TOLERANCE}, event, NULL)"),
            )
            .selectExpr(
                *_LINE_COLUMNS,
                "event.message_id AS order_message_id",
                "event.customer_id",
                "event.order_status",
            )
        )
        writer.upsert(self.lines, joined_df, "message_id")
        writer.append(self._line_messages, new_lines.dropna(subset="order_id"))
        writer.append(self._order_messages, new_orders.dropna(subset="order_id"))

    def result(self) -> DataFrame:
        match_columns = ("order_message_id", "customer_id", "order_status")
        return self.lines.read().selectExpr(
            "message_id AS line_message_id", "order_id", *match_columns, "line_revenue"
        )


def stream_order_line_match_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream both feeds into a table of order lines left-joined to their order messages."""
    feeds = (
        read_stream(spark, data_dir, spec) for spec in (ORDER_FEED, ORDER_ITEM_FEED)
    )
    return OrderLineMatch(spark, output_dir).run(*feeds, every=every)
