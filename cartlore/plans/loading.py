"""Insert incoming messages into a store idempotently, quarantining the rejected ones.

A load first commits its validation results, including newly assigned ids, to the table's write-ahead log,
and only then appends the accepted rows. A restart completes that append from the log, and later loads skip
messages that are already logged, so ids are stable and no row is inserted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.operators.lineage import materialize
from cartlore.operators.messages import deduplicate_messages, filter_new_rows
from cartlore.plans import admission
from cartlore.plans.admission import IS_LOADED
from cartlore.plans.store import Store, open_store
from cartlore.sources.readers import conform_schema, create_dataframe, read_table
from cartlore.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    NEW_CATEGORIES,
    NEW_CUSTOMERS,
    NEW_PRODUCTS,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TableSpec,
)

Messages = DataFrame | Iterable[Sequence | Mapping]


def _append_logged_rows(store: Store, target_spec: TableSpec) -> None:
    table = store.table(target_spec.name)
    log = store.log(target_spec.name)
    last_applied_load = table.mark("loads", 0)
    last_logged_load = log.mark("loads", 0)
    if last_applied_load < last_logged_load:
        pending_rows = log.read().filter(
            f"load_number > {last_applied_load} AND {IS_LOADED}"
        )
        table.append(
            pending_rows.select(*target_spec.columns), {"loads": last_logged_load}
        )


def _load_feed(
    store: Store,
    messages: Messages,
    feed_spec: TableSpec,
    validate: Callable[..., DataFrame],
    target_spec: TableSpec,
    *parent_specs: TableSpec,
) -> DataFrame:
    _append_logged_rows(store, target_spec)
    log = store.log(target_spec.name)
    if not isinstance(messages, DataFrame):
        messages = create_dataframe(store.spark, messages, feed_spec)
    new_messages = deduplicate_messages(conform_schema(messages, feed_spec))
    if log.exists():
        new_messages = materialize(
            filter_new_rows(new_messages, log.read(), "message_id")
        )
    columns = ["message_id", "outcome", *target_spec.columns]
    if not log.exists() or not new_messages.isEmpty():
        load_number = log.mark("loads", 0) + 1
        stored_tables = (store.read(spec.name) for spec in (target_spec, *parent_specs))
        validation_results = validate(
            new_messages.withColumn("received", F.struct("*")), *stored_tables
        ).selectExpr(
            *columns,
            f"if({IS_LOADED}, NULL, received) AS received",
            f"{load_number} AS load_number",
        )
        log.append(validation_results, {"loads": load_number})
        _append_logged_rows(store, target_spec)
    return log.read().select(*columns)


def rejected_messages(store: Store, table_name: str) -> DataFrame:
    """Return a table's rejected messages exactly as received, each with its rejection reason."""
    return (
        store.log(table_name)
        .read()
        .filter(f"NOT {IS_LOADED}")
        .selectExpr("received.*", "outcome AS reason")
    )


def load_customers(store: Store, messages: Messages) -> DataFrame:
    """Insert new customers with generated ids. Like every load, return the outcome of all messages so far."""
    return _load_feed(
        store, messages, NEW_CUSTOMERS, admission.judge_customers, CUSTOMERS
    )


def load_products(store: Store, messages: Messages) -> DataFrame:
    """Insert new products with generated ids, converting their prices to exact decimals."""
    return _load_feed(store, messages, NEW_PRODUCTS, admission.judge_products, PRODUCTS)


def load_categories(store: Store, messages: Messages) -> DataFrame:
    """Insert categories, rejecting any subtree whose parent is neither stored nor accepted in this load."""
    return _load_feed(
        store, messages, NEW_CATEGORIES, admission.judge_categories, CATEGORIES
    )


def load_orders(store: Store, messages: Messages) -> DataFrame:
    """Insert new orders for existing customers or guests. Existing orders are never updated."""
    return _load_feed(
        store, messages, ORDER_FEED, admission.judge_orders, ORDERS, CUSTOMERS
    )


def load_order_items(store: Store, messages: Messages) -> DataFrame:
    """Insert new order lines that reference existing orders and products. Load their orders first."""
    return _load_feed(
        store,
        messages,
        ORDER_ITEM_FEED,
        admission.judge_order_items,
        ORDER_ITEMS,
        ORDERS,
        PRODUCTS,
    )


def load_customers_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming customers into the store with generated ids, and return each message's outcome."""
    store = open_store(spark, data_dir, output_dir, CUSTOMERS)
    return load_customers(store, read_table(spark, data_dir, NEW_CUSTOMERS))


def load_products_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming products into the store with generated ids, and return each message's outcome."""
    store = open_store(spark, data_dir, output_dir, PRODUCTS)
    return load_products(store, read_table(spark, data_dir, NEW_PRODUCTS))


def load_categories_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming categories into the store, and return each message's outcome."""
    store = open_store(spark, data_dir, output_dir, CATEGORIES)
    return load_categories(store, read_table(spark, data_dir, NEW_CATEGORIES))


def load_orders_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming orders into the store, and return each message's outcome."""
    store = open_store(spark, data_dir, output_dir, CUSTOMERS, ORDERS)
    return load_orders(store, read_table(spark, data_dir, ORDER_FEED))


def load_order_items_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming orders and then their lines, and return the outcome of each line message."""
    store = open_store(
        spark, data_dir, output_dir, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS
    )
    load_orders(store, read_table(spark, data_dir, ORDER_FEED))
    return load_order_items(store, read_table(spark, data_dir, ORDER_ITEM_FEED))
