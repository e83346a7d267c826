"""A ledger of daily restatements of monthly revenue caused by new, late, returned and corrected orders and lines.

Revenue is not fully recomputed for every day. Messages are deduplicated to the latest version per id and day, and
only the affected lines and orders are tracked across daily closes, so window size is bounded by the number of days.
A null ``close_date`` marks the stored rows, before any message is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import compute_order_totals
from cartlore.functions.dates import month_start
from cartlore.functions.money import EXACT_MONEY_TYPE, line_revenue, coalesce_zero
from cartlore.operators.joins import null_safe_join
from cartlore.operators.lineage import materialize, new_scratch_path
from cartlore.operators.messages import filter_by_keys
from cartlore.sources.readers import fingerprint_tables, read_tables
from cartlore.sources.schemas import (
    COMPLETED,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
)
from cartlore.sources.tables import Table

_INPUTS = (ORDERS, ORDER_ITEMS, ORDER_FEED, ORDER_ITEM_FEED)


def _get_end_of_day_states(feed: DataFrame, key: str, state: Column) -> DataFrame:
    """Return the latest ``state`` of each key for each day on which it has a message."""
    by_day = feed.dropna(subset=key).groupBy(
        key, F.col("sent_at").cast("date").alias("close_date")
    )
    return by_day.agg(F.max_by(state, F.struct("sent_at", "message_id")).alias("state"))


def _build_ledger_entries(states: DataFrame, key: str) -> DataFrame:
    """For each dated ``state``, post its ``amount`` to its ``account`` and reverse the previous state's posting."""
    previous_state = F.lag("state").over(Window.partitionBy(key).orderBy("close_date"))
    entries = "stack(2, state.account, state.amount, earlier.account, -earlier.amount) AS (account, amount)"
    return (
        states.withColumn("earlier", previous_state)
        .dropna(subset="close_date")
        .selectExpr(key, "close_date", entries)
    )


def _compute_line_deltas(order_items: DataFrame, item_feed: DataFrame) -> DataFrame:
    """Return the ``amount`` deltas that each day's line messages apply to each order's total."""
    state = F.struct(F.col("order_id").alias("account"), line_revenue().alias("amount"))
    baseline = filter_by_keys(order_items, item_feed, "order_item_id").select(
        "order_item_id", state.alias("state")
    )
    states = _get_end_of_day_states(item_feed, "order_item_id", state).unionByName(
        baseline, allowMissingColumns=True
    )
    return (
        _build_ledger_entries(states, "order_item_id")
        .dropna()
        .selectExpr("account AS order_id", "close_date", "amount")
    )


def revenue_restatements(
    orders: DataFrame,
    order_items: DataFrame,
    order_feed: DataFrame,
    item_feed: DataFrame,
) -> DataFrame:
    """Return one row per close date and sales month in which any order's revenue contribution changed.

    Only completed orders contribute, adding their lines' exact revenue to the month of the order date. Moving an
    order to another month therefore decreases one month and increases the other. Undated orders have a null month.
    """
    header = F.struct(
        month_start("order_date").alias("month"),
        (F.col("order_status") == COMPLETED).alias("counts"),
    )
    headers = orders.select("order_id", header.alias("state"))
    order_totals = compute_order_totals(order_items).select(
        "order_id", F.col("revenue").alias("amount")
    )
    baseline = materialize(headers.join(order_totals, "order_id", "full"))
    updates = _get_end_of_day_states(order_feed, "order_id", header)
    events = materialize(
        updates.unionByName(
            _compute_line_deltas(order_items, item_feed), allowMissingColumns=True
        )
    )

    order_window = Window.partitionBy("order_id").orderBy("close_date")
    latest_state = F.last("state", True).over(order_window)
    running_total = F.sum("amount").over(order_window)
    contribution = F.struct(
        latest_state["month"].alias("account"),
        F.when(latest_state["counts"], running_total).alias("amount"),
    )
    states = (
        events.unionByName(
            filter_by_keys(baseline, events, "order_id"), allowMissingColumns=True
        )
        .groupBy("order_id", "close_date")
        .agg(F.max("state").alias("state"), F.sum("amount").alias("amount"))
        .select("order_id", "close_date", contribution.alias("state"))
    )
    daily_deltas = (
        _build_ledger_entries(states, "order_id")
        .groupBy("order_id", "close_date", F.col("account").alias("sales_month"))
        .agg(F.sum("amount").alias("change"))
        .filter("change != 0")
        .groupBy("close_date", "sales_month")
        .agg(
            F.expr("count(*) AS changed_orders"),
            F.expr("sum(greatest(change, 0)) AS revenue_added"),
            F.expr("sum(greatest(-change, 0)) AS revenue_removed"),
        )
    )
    by_month = baseline.filter("state.counts").groupBy(
        F.col("state.month").alias("sales_month")
    )
    ledger = null_safe_join(
        daily_deltas,
        by_month.agg(F.sum("amount").alias("opening")),
        ["sales_month"],
        "left",
    )
    net_change = F.col("revenue_added") - F.col("revenue_removed")
    revenue = coalesce_zero("opening") + F.sum(net_change).over(
        Window.partitionBy("sales_month").orderBy("close_date")
    )
    return ledger.select(
        "close_date",
        "sales_month",
        "changed_orders",
        (revenue - net_change).cast(EXACT_MONEY_TYPE).alias("previous_revenue"),
        "revenue_added",
        "revenue_removed",
        revenue.cast(EXACT_MONEY_TYPE).alias("revenue"),
    )


def revenue_restatements_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger of daily changes to each month's reported revenue."""
    ledger = Table(
        spark, f"{output_dir or new_scratch_path(spark)}/revenue_restatements"
    )
    source_version = fingerprint_tables(spark, data_dir, *_INPUTS)
    ledger.renew(
        source_version,
        lambda: revenue_restatements(*read_tables(spark, data_dir, *_INPUTS)),
    )
    return ledger.read()
