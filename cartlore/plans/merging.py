"""Upsert new orders, returns, cancellations and corrections into the order table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.lineage import materialize, scratch_scope
from cartlore.operators.messages import (
    deduplicate_messages,
    get_latest_versions,
    filter_by_keys,
    filter_new_rows,
)
from cartlore.plans.admission import IS_LOADED, validate_order_versions
from cartlore.plans.store import Store, open_store
from cartlore.sources.readers import conform_schema, read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_FEED, ORDERS
from cartlore.sources.tables import Table

# Names of the store's logs of rejected and accepted merge messages.
REJECTS = "order_merge_rejects"
VERSIONS = "order_merge_versions"


def _log_new_messages(log: Table, messages: DataFrame) -> None:
    log.append(
        filter_new_rows(messages, log.read(), "message_id")
        if log.exists()
        else messages
    )


def merge_order_feed(store: Store, feed: DataFrame) -> None:
    """Atomically upsert the latest valid version of each order in the feed, including its null values.

    Only those orders are written. Versions from earlier merges are also compared, so a late-arriving version
    never overwrites a newer one. Invalid messages go to the store's ``REJECTS`` log with a reason.
    """
    with scratch_scope(store.spark):
        messages = deduplicate_messages(conform_schema(feed, ORDER_FEED))
        validation_results = materialize(
            validate_order_versions(messages, store.read(CUSTOMERS.name))
        )
        accepted = validation_results.filter(IS_LOADED).select(*ORDER_FEED.columns)
        rejected = validation_results.filter(f"NOT {IS_LOADED}").selectExpr(
            *ORDER_FEED.columns, "outcome AS reason"
        )
        messages_by_log = {store.log(VERSIONS): accepted, store.log(REJECTS): rejected}
        run_concurrently(
            store.spark,
            (
                partial(_log_new_messages, log, df)
                for log, df in messages_by_log.items()
            ),
        )
        versions = filter_by_keys(
            store.log(VERSIONS).read(), accepted, ORDERS.key, spread_by="message_id"
        )
        store.table(ORDERS.name).upsert(
            get_latest_versions(versions, ORDERS.key), [ORDERS.key]
        )


def with_merge_actions(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Label each row "inserted", "updated" or "unchanged" relative to a previous snapshot of its table."""
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == F.struct(*after.columns), "unchanged")
        .otherwise("updated")
    )
    previous_rows = before.select(key, F.struct(*after.columns).alias("earlier"))
    return after.join(previous_rows, key, "left").select(
        *after.columns, action.alias("action")
    )


def merge_order_feed_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the order feed into a stored copy of the orders, and return each order with its merge action."""
    orders, feed = read_tables(spark, data_dir, ORDERS, ORDER_FEED)
    store = open_store(spark, data_dir, output_dir, CUSTOMERS, ORDERS)
    merge_order_feed(store, feed)
    return with_merge_actions(store.read(ORDERS.name), orders, ORDERS.key)
