"""SCD Type 2 order history: every order version with its validity period, for point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.operators import windows
from cartlore.operators.lineage import materialize, new_scratch_path
from cartlore.operators.messages import deduplicate_messages, filter_by_keys
from cartlore.operators.windows import SlicedWindow
from cartlore.plans.admission import IS_LOADED, validate_order_versions
from cartlore.sources.readers import fingerprint_tables, read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_FEED, ORDERS
from cartlore.sources.tables import Table

_INPUTS = (ORDERS, ORDER_FEED, CUSTOMERS)
_STATE_COLUMNS = ORDERS.columns[1:]


def order_history(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each order's stored row, followed by one version for each valid message that changed it.

    Ties on ``sent_at`` are broken by the highest message id. A stored row has a null ``valid_from``, and the
    current version a null ``valid_to``. Only orders with messages are sorted, using sliced windows to handle skew.
    """
    feed_versions = materialize(
        messages.groupBy("order_id", F.col("sent_at").alias("valid_from")).agg(
            F.max_by(F.struct(*_STATE_COLUMNS), "message_id").alias("state")
        )
    )
    stored = orders.select("order_id", F.struct(*_STATE_COLUMNS).alias("state"))
    versions = filter_by_keys(stored, feed_versions, "order_id").unionByName(
        feed_versions, allowMissingColumns=True
    )

    window_keys = ["order_id"], ["is_sent", "valid_from"]
    versions = versions.withColumn("is_sent", F.isnotnull("valid_from"))
    with_previous_state = SlicedWindow(versions, *window_keys).with_columns(
        earlier=windows.lag("state")
    )
    changes_window = SlicedWindow(
        with_previous_state.filter("NOT state <=> earlier").drop("earlier"),
        *window_keys,
    )
    unchanged_orders = stored.join(
        feed_versions.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        changes_window.with_columns(
            version_number=windows.row_number(), valid_to=windows.lead("valid_from")
        )
        .unionByName(
            unchanged_orders.withColumn("version_number", F.lit(1)),
            allowMissingColumns=True,
        )
        .select("order_id", "version_number", "state.*", "valid_from", "valid_to")
    )


def orders_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the orders at ``as_of``, inclusive, interpreted in the same time zone as ``sent_at``."""
    as_of_sql = f"TIMESTAMP_NTZ '{as_of}'"
    is_valid = f"(valid_from IS NULL OR valid_from <= {as_of_sql}) AND (valid_to IS NULL OR valid_to > {as_of_sql})"
    return history.filter(is_valid).select(*ORDERS.columns)


def write_order_history_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every order version with its validity period, and write rejected messages to a separate table."""
    base_dir = output_dir or new_scratch_path(spark)
    history = Table(spark, f"{base_dir}/order_history")
    rejects = Table(spark, f"{base_dir}/order_history_rejects")

    def build_history() -> DataFrame:
        orders, feed, customers = read_tables(spark, data_dir, *_INPUTS)
        validation_results = materialize(
            validate_order_versions(deduplicate_messages(feed), customers)
        )
        rejects.replace(
            validation_results.filter(f"NOT {IS_LOADED}").selectExpr(
                *ORDER_FEED.columns, "outcome AS reason"
            )
        )
        return order_history(orders, validation_results.filter(IS_LOADED))

    history.renew(fingerprint_tables(spark, data_dir, *_INPUTS), build_history)
    return history.read()
