"""Publish the eight standard reports, resuming where an earlier run stopped."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cartlore.analytics.catalogue.tree import category_tree
from cartlore.analytics.cohorts.retention import cohort_retention
from cartlore.analytics.cubes.sales_cube import sales_cube
from cartlore.analytics.customers.cadence import next_purchase_prediction
from cartlore.analytics.customers.rfm import rfm_segmentation, segment_buyers
from cartlore.analytics.customers.value import customer_lifetime_value, rank_by_value
from cartlore.analytics.products.performance import product_performance
from cartlore.analytics.sales import get_completed_order_totals
from cartlore.analytics.trends.series import sales_trends, trends_by_day
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.lineage import materialize, new_scratch_path, scratch_scope
from cartlore.operators.tasks import bounded_tasks
from cartlore.periods import REPORT_DATE
from cartlore.sources.readers import fingerprint_tables, read_tables
from cartlore.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORED_TABLES,
    TableSpec,
)
from cartlore.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """An analysis, its input tables, and the column whose sum serves as a control total.

    Attributes:
        from_sold: the same analysis, taking the output of ``get_completed_order_totals`` instead of orders and lines.
    """

    analysis: Callable[..., DataFrame]
    inputs: tuple[TableSpec, ...]
    control_column: str
    takes_date: bool = False
    from_sold: Callable[..., DataFrame] | None = None

    @property
    def name(self) -> str:
        return self.analysis.__name__

    def table(self, spark: SparkSession, output_dir: str) -> Table:
        return Table(spark, f"{output_dir}/reports/{self.name}")

    def compute(
        self,
        tables: Mapping[TableSpec, DataFrame],
        order_totals: DataFrame | None,
        as_of: date,
    ) -> DataFrame:
        date_args = [as_of] if self.takes_date else []
        if order_totals is None or self.from_sold is None:
            return self.analysis(*(tables[spec] for spec in self.inputs), *date_args)
        return self.from_sold(
            *(
                tables[spec]
                for spec in self.inputs
                if spec not in (ORDERS, ORDER_ITEMS)
            ),
            order_totals,
            *date_args,
        )


REPORTS = (
    Report(
        customer_lifetime_value,
        (CUSTOMERS, ORDERS, ORDER_ITEMS),
        "total_orders",
        from_sold=rank_by_value,
    ),
    Report(cohort_retention, (ORDERS,), "active_customers"),
    Report(product_performance, (PRODUCTS, ORDERS, ORDER_ITEMS), "total_units_sold"),
    Report(
        rfm_segmentation,
        (CUSTOMERS, ORDERS, ORDER_ITEMS),
        "total_orders",
        True,
        from_sold=segment_buyers,
    ),
    Report(
        sales_trends, (ORDERS, ORDER_ITEMS), "orders_count", from_sold=trends_by_day
    ),
    Report(category_tree, (CATEGORIES,), "level"),
    Report(
        next_purchase_prediction, (CUSTOMERS, ORDERS), "total_orders", takes_date=True
    ),
    Report(sales_cube, (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS), "total_orders"),
)


def publish_reports(
    spark: SparkSession,
    tables: Mapping[TableSpec, DataFrame],
    output_dir: str,
    as_of: date,
    source_version: str,
    reports: Sequence[Report] = REPORTS,
) -> None:
    """Write each report that has not yet been published for this ``as_of`` date and source version.

    Aggregating lines by order is the largest shuffle in several reports, so it is computed once and shared.
    """
    report_version = f"{as_of} {source_version}"
    pending = [
        report
        for report in reports
        if report.table(spark, output_dir).mark("made_from") != report_version
    ]

    def publish_report(report: Report, order_totals: DataFrame | None) -> None:
        table = report.table(spark, output_dir)
        table.renew(
            report_version, partial(report.compute, tables, order_totals, as_of)
        )
        logger.info("%s is plain Parquet in %s", report.name, table.folders()[0])

    with scratch_scope(spark), bounded_tasks(*tables.values()):
        share_totals = sum(report.from_sold is not None for report in pending) > 1
        order_totals = (
            materialize(
                get_completed_order_totals(tables[ORDERS], tables[ORDER_ITEMS]).drop(
                    "ship_date"
                )
            )
            if share_totals
            else None
        )
        run_concurrently(
            spark, (partial(publish_report, report, order_totals) for report in reports)
        )


def get_report_folders(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Return each published report's current directory, which any tool can read as plain Parquet."""
    return {
        report.name: path
        for report in REPORTS
        for path in report.table(spark, output_dir).folders()
    }


def register_reports(spark: SparkSession, output_dir: str) -> None:
    """Register the current snapshot of each published report as a temp view named after the report."""
    for name, path in get_report_folders(spark, output_dir).items():
        spark.read.parquet(path).createOrReplaceTempView(name)


def run_all_reports_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish all eight reports under ``reports/<name>``, and return their row counts and control totals.

    A report is skipped if already published for the same date from files with the same names, sizes and timestamps.
    """
    output_dir = output_dir or new_scratch_path(spark)
    tables = dict(zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)))
    publish_reports(
        spark,
        tables,
        output_dir,
        as_of,
        fingerprint_tables(spark, data_dir, *STORED_TABLES),
    )
    summaries = (
        report.table(spark, output_dir)
        .read()
        .selectExpr(
            f"'{report.name}' AS report",
            "count(*) AS row_count",
            f"coalesce(sum({report.control_column}), 0) AS control_total",
        )
        for report in REPORTS
    )
    return reduce(DataFrame.union, summaries)
