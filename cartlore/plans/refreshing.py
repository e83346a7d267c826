"""Incrementally refresh summary tables from the order and order line feeds, updating only the affected keys.

Each summary has a baseline: its exact aggregates over the source tables, plus narrow sorted tables of each line's
and order's contribution. A refresh looks up the affected orders there, subtracts their old contributions and adds
their new ones. It does not scan the source tables, and reads no more for a very large order or a high-volume day
than for any other. Because it always starts from the baseline, it is idempotent and can be rerun with the same or
extended feeds. When the source tables change, the baseline and the summary are rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import completed, compute_customer_totals
from cartlore.analytics.trends.series import totals_by_day
from cartlore.functions.money import round_to_cents, line_revenue, coalesce_zero
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.joins import null_safe_join, join_lookup
from cartlore.operators.lineage import materialize, new_scratch_path, scratch_scope
from cartlore.operators.messages import (
    get_latest_versions,
    near_days,
    near_keys,
    filter_by_keys,
)
from cartlore.sources.readers import fingerprint_tables, read_tables
from cartlore.sources.schemas import (
    CUSTOMERS,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
)
from cartlore.sources.tables import Table

_INPUTS = (ORDERS, ORDER_ITEMS, ORDER_FEED, ORDER_ITEM_FEED)
_ORDER_HEADER_COLUMNS = ("customer_id", "order_date", "order_status")
_LINE_TOTAL_COLUMNS = ("lines", "priced_lines", "revenue")
_VISIT_KEY = ["order_date", "customer_id"]


@dataclass(frozen=True)
class FeedChanges:
    """Source orders and order lines, plus all later messages. The latest version of an id replaces its row.

    Attributes:
        edition: version identifier of the source tables, which must change whenever they do.
    """

    orders: DataFrame
    order_items: DataFrame
    order_feed: DataFrame
    item_feed: DataFrame
    edition: str


def _select_line_revenue(lines: DataFrame) -> DataFrame:
    return lines.select("order_item_id", "order_id", line_revenue().alias("revenue"))


def _sum_by_order(lines: DataFrame) -> DataFrame:
    agg_exprs = F.count("*"), F.count("revenue"), F.sum("revenue")
    return (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(*agg_exprs)
        .toDF("order_id", *_LINE_TOTAL_COLUMNS)
    )


def _filter_sold_orders(orders: DataFrame) -> DataFrame:
    return completed(orders).filter("lines > 0")


def _compute_deltas(after: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """Return the per-key delta (``after`` minus ``before``) of every non-key column."""
    measures = [name for name in before.columns if name not in keys]
    signed_rows = after.unionByName(
        before.withColumns({name: -F.col(name) for name in measures})
    )
    return signed_rows.groupBy(*keys).agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in measures)
    )


class _IncrementalRefresh:
    """A single incremental refresh of a summary table."""

    def __init__(self, table: Table, changes: FeedChanges):
        self._table = table
        self._changes = changes
        self._spark = changes.orders.sparkSession
        lines = _select_line_revenue(changes.order_items)
        # The full outer join keeps orphaned lines, because their order may still arrive in the feed.
        orders = changes.orders.select("order_id", *_ORDER_HEADER_COLUMNS).join(
            _sum_by_order(lines), "order_id", "full"
        )
        baselines = ("lines", lines, "order_item_id"), ("orders", orders, "order_id")
        self._lines, self._orders = run_concurrently(
            self._spark, (partial(self.baseline, *args) for args in baselines)
        )
        self.stored_sales = _filter_sold_orders(self._orders)

    def baseline(self, name: str, df: DataFrame, *sort_keys: str) -> DataFrame:
        """Write ``df`` as a sorted baseline table, once per version of the source tables, and read it back."""
        baseline_table = Table(
            self._spark, f"{self._table.path}_baseline/{name}", sort_by=sort_keys
        )
        baseline_table.renew(
            self._changes.edition, partial(df.repartitionByRange, *sort_keys)
        )
        return baseline_table.read()

    def touched_orders(self) -> tuple[DataFrame, DataFrame]:
        """Return the before and after states of orders that appear in the feeds or that gained or lost a line."""
        order_feed = self._changes.order_feed
        item_feed = self._changes.item_feed.dropna(subset="order_item_id")
        old_lines = filter_by_keys(self._lines, item_feed, "order_item_id")
        new_lines = _select_line_revenue(
            get_latest_versions(item_feed, "order_item_id")
        )
        # Superseded versions also mark an order as affected, because an earlier refresh may have applied them.
        feed_order_ids = (
            order_feed.select("order_id").union(item_feed.select("order_id")).dropna()
        )
        new_totals = _sum_by_order(new_lines).unionByName(
            feed_order_ids, allowMissingColumns=True
        )
        deltas = materialize(
            _compute_deltas(new_totals, _sum_by_order(old_lines), ["order_id"])
        )
        before = materialize(filter_by_keys(self._orders, deltas, "order_id"))
        after = (
            deltas.unionByName(
                before.withColumn("version", F.lit(0)), allowMissingColumns=True
            )
            .unionByName(
                get_latest_versions(order_feed, "order_id").withColumn(
                    "version", F.lit(1)
                ),
                True,
            )
            .groupBy("order_id")
            .agg(
                F.max_by(F.struct(*_ORDER_HEADER_COLUMNS), "version").alias("header"),
                *map(F.sum, _LINE_TOTAL_COLUMNS),
            )
            .toDF("order_id", "header", *_LINE_TOTAL_COLUMNS)
        )
        return before, materialize(
            after.select("order_id", "header.*", *_LINE_TOTAL_COLUMNS)
        )

    def publish(
        self,
        aggregate: Callable[[DataFrame], DataFrame],
        format_output: Callable[[DataFrame], DataFrame],
        delete_condition: str,
        compute_deltas: Callable[[DataFrame, DataFrame], DataFrame],
        prune_baseline: Callable[[DataFrame, DataFrame, str], DataFrame],
    ) -> None:
        """Build the summary from the source tables if needed, then upsert the keys affected by the feeds.

        Args:
            aggregate: aggregates completed orders by the summary's key, which must be the first output column.
            format_output: builds the output rows from the current totals and a ``baseline`` struct of the originals.
            delete_condition: SQL predicate for output rows to delete from the table.
            compute_deltas: computes the change in the totals from the affected sales after and before the feeds.
            prune_baseline: skips baseline rows outside the affected key ranges.
        """
        key, *measures = aggregate(self.stored_sales).columns
        baseline = self.baseline(
            "totals", aggregate(self.stored_sales), key
        ).withColumn("baseline", F.struct("*"))
        self._table.renew(self._changes.edition, partial(format_output, baseline))

        before, after = self.touched_orders()
        affected_keys = before.select(key).union(
            self._changes.order_feed.dropna(subset="order_id").select(key)
        )
        deltas = compute_deltas(
            _filter_sold_orders(after), _filter_sold_orders(before)
        ).unionByName(affected_keys, allowMissingColumns=True)
        deltas = materialize(
            deltas.groupBy(key).agg(
                *(coalesce_zero(F.sum(name)).alias(name) for name in measures)
            )
        )
        baseline_totals = prune_baseline(baseline, deltas, key).select(key, "baseline")
        totals = join_lookup(
            deltas, baseline_totals, key, "left", spread_by=key, null_matches=True
        )
        totals = totals.withColumns(
            {name: F.col(name) + coalesce_zero(f"baseline.{name}") for name in measures}
        )
        self._table.upsert(
            format_output(materialize(totals)),
            [key],
            remove_when=F.expr(delete_condition),
        )


def _visits(sold: DataFrame) -> DataFrame:
    return (
        sold.dropna(subset="customer_id")
        .groupBy(*_VISIT_KEY)
        .agg(F.count("*").alias("orders"))
    )


def _compute_daily_deltas(
    stored_visits: DataFrame, after: DataFrame, before: DataFrame
) -> DataFrame:
    """Return deltas of the daily totals. The distinct customer delta depends on a customer's other orders that day."""
    visit_deltas = materialize(
        _compute_deltas(_visits(after), _visits(before), _VISIT_KEY).filter(
            "orders != 0"
        )
    )
    pruned_visits = near_keys(
        near_days(stored_visits, visit_deltas, "order_date"),
        visit_deltas,
        "customer_id",
    )
    matched_visits = null_safe_join(
        pruned_visits, visit_deltas, _VISIT_KEY, "left_semi"
    ).withColumnRenamed("orders", "stored")
    customer_count_deltas = null_safe_join(
        visit_deltas, matched_visits, _VISIT_KEY, "left"
    ).selectExpr(
        "order_date",
        "int(coalesce(stored, 0) + orders > 0) - int(stored IS NOT NULL) AS unique_customers",
    )
    additive_deltas = _compute_deltas(
        totals_by_day(after), totals_by_day(before), ["order_date"]
    ).drop("unique_customers")
    return additive_deltas.unionByName(customer_count_deltas, allowMissingColumns=True)


def refresh_daily_sales(table: Table, changes: FeedChanges) -> None:
    """Upsert or delete the affected days of a daily sales table, building it first if needed."""

    def format_output(daily_totals: DataFrame) -> DataFrame:
        revenue = round_to_cents(F.expr("if(priced_lines > 0, revenue, NULL)"))
        return daily_totals.select(
            "order_date",
            "orders_count",
            "unique_customers",
            revenue.alias("daily_revenue"),
        )

    with scratch_scope(changes.orders.sparkSession):
        refresh = _IncrementalRefresh(table, changes)
        visits = refresh.baseline("visits", _visits(refresh.stored_sales), *_VISIT_KEY)
        refresh.publish(
            totals_by_day,
            format_output,
            "orders_count = 0",
            partial(_compute_daily_deltas, visits),
            near_days,
        )


def _sum_by_customer(sold: DataFrame) -> DataFrame:
    return compute_customer_totals(sold).drop("last_order_date")


def _compute_customer_deltas(after: DataFrame, before: DataFrame) -> DataFrame:
    return _compute_deltas(
        _sum_by_customer(after), _sum_by_customer(before), ["customer_id"]
    )


def _compute_customer_values(known: DataFrame, sums: DataFrame) -> DataFrame:
    return sums.join(near_keys(known, sums, "customer_id"), "customer_id").select(
        "customer_id",
        coalesce_zero("baseline.total_orders").alias("previous_orders"),
        round_to_cents("baseline.revenue").alias("previous_value"),
        "total_orders",
        round_to_cents(F.expr("if(priced_lines > 0, revenue, NULL)")).alias(
            "lifetime_value"
        ),
    )


def refresh_customer_value(
    table: Table, customers: DataFrame, changes: FeedChanges
) -> None:
    """Update the affected customers of a lifetime value table, building it first if needed.

    The ``previous_`` columns hold each customer's totals from before the feeds. ``changes.edition`` must also
    change whenever the customer table does.
    """
    with scratch_scope(changes.orders.sparkSession):
        refresh = _IncrementalRefresh(table, changes)
        customer_ids = refresh.baseline(
            "customers", customers.select("customer_id"), "customer_id"
        )
        delete_condition = "previous_orders + total_orders = 0"
        refresh.publish(
            _sum_by_customer,
            partial(_compute_customer_values, customer_ids),
            delete_condition,
            _compute_customer_deltas,
            near_keys,
        )


def refresh_daily_sales_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored daily sales for the days affected by late-arriving orders, lines and returns."""
    table = Table(spark, f"{output_dir or new_scratch_path(spark)}/daily_sales")
    source_version = fingerprint_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    refresh_daily_sales(
        table, FeedChanges(*read_tables(spark, data_dir, *_INPUTS), source_version)
    )
    return table.read()


def refresh_customer_value_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored lifetime values of the customers affected by the feeds."""
    table = Table(spark, f"{output_dir or new_scratch_path(spark)}/customer_value")
    customers, *sales_inputs = read_tables(spark, data_dir, CUSTOMERS, *_INPUTS)
    source_version = fingerprint_tables(spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS)
    refresh_customer_value(table, customers, FeedChanges(*sales_inputs, source_version))
    return table.read()
