"""Validate incoming order lines against the product catalogue and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlore.functions.money import EXACT_MONEY_TYPE, line_revenue
from cartlore.functions.rules import first_match
from cartlore.operators.joins import flag_matched_keys
from cartlore.sources.readers import read_stream, read_table
from cartlore.sources.schemas import ORDER_ITEM_FEED, PRODUCTS
from cartlore.streaming.job import BatchWriter, StreamJob, deduplicate_batch

# The first matching rule determines the quarantine reason.
QUARANTINE_RULES = {
    "null_key": "order_item_id IS NULL",
    "unknown_product": "product_id IS NOT NULL AND NOT has_product",
    "unpriced": "quantity IS NULL OR unit_price IS NULL OR discount_percent IS NULL",
    "bad_discount": "discount_percent NOT BETWEEN 0 AND 100",
}


class LineValidation(StreamJob):
    """Writes each message exactly once, to ``accepted`` with its revenue or to ``quarantine`` with a reason."""

    name = "line_validation"

    def __init__(self, products: DataFrame, output_dir: str | None = None):
        super().__init__(products.sparkSession, output_dir)
        self._products = products
        message_ddl = ORDER_ITEM_FEED.schema.toDDL()
        self.accepted = self.table(
            "accepted_lines",
            f"{message_ddl}, line_revenue {EXACT_MONEY_TYPE}",
            "message_id",
        )
        self.quarantine = self.table(
            "quarantine", f"{message_ddl}, reason string", "message_id"
        )

    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        messages = deduplicate_batch(batch_df, self.result())
        flagged_df = flag_matched_keys(
            messages,
            self._products,
            "product_id",
            "has_product",
            spread_by="message_id",
        )
        flagged_df = flagged_df.select(
            *ORDER_ITEM_FEED.columns, first_match(QUARANTINE_RULES).alias("reason")
        )
        valid_df = flagged_df.filter("reason IS NULL").drop("reason")
        writer.append(
            self.accepted,
            valid_df.withColumn("line_revenue", line_revenue().cast(EXACT_MONEY_TYPE)),
        )
        writer.append(self.quarantine, flagged_df.filter("reason IS NOT NULL"))

    def result(self) -> DataFrame:
        return (
            self.accepted.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .selectExpr(
                "message_id",
                "coalesce(reason, 'accepted') AS outcome",
                "order_item_id",
                "order_id",
                "product_id",
                "line_revenue",
            )
        )


def stream_line_validation_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the order line feed into a table of accepted lines and a quarantine table."""
    job = LineValidation(read_table(spark, data_dir, PRODUCTS), output_dir)
    return job.run(read_stream(spark, data_dir, ORDER_ITEM_FEED), every=every)
