"""Resumable end-to-end pipeline from input files to published reports."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.lineage import scratch_scope
from cartlore.operators.tasks import bounded_tasks
from cartlore.periods import REPORT_DATE_AFTER_LOAD
from cartlore.plans import loading
from cartlore.plans.layout import ClusteredTables
from cartlore.plans.reports import REPORTS, publish_reports
from cartlore.plans.store import Store, open_store
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import FEEDS, STORED_TABLES


def load_all_feeds(store: Store, data_dir: str) -> None:
    """Load all five feeds, parent tables before child tables. Independent loads run concurrently."""
    feeds = read_tables(store.spark, data_dir, *FEEDS)
    customers, products, categories, orders, order_items = feeds
    stored_dfs = [store.read(spec.name) for spec in STORED_TABLES]

    def load_customers_then_orders() -> None:
        loading.load_customers(store, customers)
        loading.load_orders(store, orders)

    def load_sales_tables() -> None:
        run_concurrently(
            store.spark,
            [
                load_customers_then_orders,
                partial(loading.load_products, store, products),
            ],
        )
        loading.load_order_items(store, order_items)

    with scratch_scope(store.spark), bounded_tasks(*stored_dfs, *feeds):
        run_concurrently(
            store.spark,
            [load_sales_tables, partial(loading.load_categories, store, categories)],
        )


def build_store_and_reports_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE_AFTER_LOAD,
) -> DataFrame:
    """Create the tables, load the feeds, write the clustered tables and publish the reports from them.

    A rerun skips completed steps, loads any new messages and refreshes the reports. Returns the row
    count of every table and report, and the number of rejected messages per table.
    """
    store = open_store(spark, data_dir, output_dir, *STORED_TABLES)
    load_all_feeds(store, data_dir)
    tables = {spec: store.read(spec.name) for spec in STORED_TABLES}
    source_version = ".".join(
        str(store.table(spec.name).version()) for spec in STORED_TABLES
    )
    clustered = ClusteredTables(spark, store.folder)
    clustered.write(tables, source_version)
    publish_reports(
        spark, tables | clustered.whole_tables(), store.folder, as_of, source_version
    )

    def summarize(
        name: str, kind: str, df: DataFrame, rejected_df: DataFrame | None = None
    ) -> DataFrame:
        rejected_count = (
            F.lit(None).cast("long")
            if rejected_df is None
            else rejected_df.selectExpr("count(*)").scalar()
        )
        summary_df = df.selectExpr(
            f"'{name}' AS name", f"'{kind}' AS kind", "count(*) AS row_count"
        )
        return summary_df.withColumn("rejected_messages", rejected_count)

    summaries = [
        summarize(spec.name, "table", df, loading.rejected_messages(store, spec.name))
        for spec, df in tables.items()
    ]
    summaries += [
        summarize(report.name, "report", report.table(spark, store.folder).read())
        for report in REPORTS
    ]
    return reduce(DataFrame.union, summaries)
