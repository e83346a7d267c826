"""Build reports from sorted table copies, either unfiltered or scoped to a period, segment or category.

Order items have no order date, segment or category column, and orders have no segment column, so two additional
copies are denormalized with those columns and sorted by them. A scope then becomes a predicate that is pushed
down to the Parquet reader on every large table, skipping non-matching files and pages.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.money import DISPLAY_MONEY_TYPE
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.joins import SkewProfile, join_lookup
from cartlore.operators.lineage import new_scratch_path
from cartlore.operators.tasks import bounded_tasks
from cartlore.periods import LAST_QUARTER, REPORT_DATE
from cartlore.plans.layout import ACCESS_PATHS, ClusteredTables
from cartlore.plans.reports import REPORTS, Report, publish_reports
from cartlore.sources.readers import fingerprint_tables, read_tables
from cartlore.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TableSpec,
)
from cartlore.sources.tables import Table

# The reports that are published for each scope.
SCOPE_REPORTS = {
    "all": tuple(report.name for report in REPORTS if CATEGORIES not in report.inputs),
    "period": ("sales_trends", "sales_cube"),
    "segment": ("customer_lifetime_value", "next_purchase_prediction"),
    "category": ("product_performance",),
}

# A report has at most one of these columns; its sum serves as a second control total.
_MONEY_COLUMNS = ("lifetime_value", "total_revenue", "total_spent", "daily_revenue")

# Sort keys of the two denormalized copies. Equal values of a column are contiguous within the preceding keys.
_SCOPE_KEYS = {
    ORDERS: ("customer_segment", "customer_id", "order_id"),
    ORDER_ITEMS: (
        "customer_segment",
        "category",
        "order_date",
        "order_id",
        "order_item_id",
    ),
}

Tables = dict[TableSpec, DataFrame]


class ReportLayout:
    """Sorted copies of the four main tables under one directory, with filtered reads for each scope."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._clustered = ClusteredTables(spark, base_dir)
        self._by_scope = {
            spec: Table(
                spark, f"{base_dir}/clustered/{spec.name}_by_scope", sort_by=sort_keys
            )
            for spec, sort_keys in _SCOPE_KEYS.items()
        }

    def write(self, tables: Mapping[TableSpec, DataFrame], fingerprint: str) -> None:
        """Write the sorted copies, skipping any already built from inputs with this fingerprint."""
        steps = (
            partial(write, tables, fingerprint)
            for write in (self._clustered.write, self._write_scope_copies)
        )
        with bounded_tasks(*tables.values()):
            run_concurrently(self._spark, steps)

    def whole_shop(self) -> Tables:
        return self._clustered.whole_tables()

    def period(self, start_date: date, end_date: date) -> Tables:
        """Return the tables with orders and order items filtered to an inclusive order date range."""
        items_df = self._within(
            ORDER_ITEMS, F.col("order_date").between(start_date, end_date)
        )
        return self.whole_shop() | {
            ORDERS: self._clustered.orders_between(start_date, end_date),
            ORDER_ITEMS: items_df,
        }

    def segment(self, name: str) -> Tables:
        """Return the tables with customers, orders and order items filtered to one customer segment."""
        sales = {
            spec: self._within(spec, F.col("customer_segment") == name)
            for spec in (ORDERS, ORDER_ITEMS)
        }
        return (
            self.whole_shop()
            | sales
            | {CUSTOMERS: self._clustered.lookup(CUSTOMERS, customer_segment=name)}
        )

    def category(self, name: str) -> Tables:
        """Return the tables with products and order items filtered to one category."""
        items_df = self._within(ORDER_ITEMS, F.col("category") == name)
        return self.whole_shop() | {
            PRODUCTS: self._clustered.lookup(PRODUCTS, category=name),
            ORDER_ITEMS: items_df,
        }

    def _within(self, spec: TableSpec, predicate: Column) -> DataFrame:
        return self._by_scope[spec].read().filter(predicate).select(*spec.columns)

    def _write_scope_copies(
        self, tables: Mapping[TableSpec, DataFrame], fingerprint: str
    ) -> None:
        def denormalize_orders() -> DataFrame:
            segments_df = tables[CUSTOMERS].select("customer_id", "customer_segment")
            enriched_df = join_lookup(
                tables[ORDERS], segments_df, "customer_id", "left", spread_by="order_id"
            )
            return enriched_df.repartitionByRange(*_SCOPE_KEYS[ORDERS])

        def denormalize_order_items() -> DataFrame:
            skew_profile = SkewProfile(
                tables[ORDER_ITEMS], ["order_id"], ["product_id"]
            )
            left_join = partial(
                join_lookup,
                how="left",
                spread_by="order_item_id",
                keys_like=skew_profile,
            )
            orders_df = (
                self._by_scope[ORDERS]
                .read()
                .select("order_id", "order_date", "customer_segment")
            )
            categories_df = tables[PRODUCTS].select("product_id", "category")
            enriched_df = left_join(
                left_join(tables[ORDER_ITEMS], orders_df, "order_id"),
                categories_df,
                "product_id",
            )
            return enriched_df.repartitionByRange(*_SCOPE_KEYS[ORDER_ITEMS])

        self._by_scope[ORDERS].renew(fingerprint, denormalize_orders)
        self._by_scope[ORDER_ITEMS].renew(fingerprint, denormalize_order_items)


def _compute_control_totals(
    scope: str, report: Report, report_df: DataFrame
) -> DataFrame:
    money_expr = next(
        (name for name in _MONEY_COLUMNS if name in report_df.columns), "0"
    )
    return report_df.selectExpr(
        f"'{scope}' AS scope",
        f"'{report.name}' AS report",
        "count(*) AS row_count",
        f"coalesce(sum({report.control_column}), 0) AS control_total",
        f"CAST(coalesce(sum({money_expr}), 0) AS {DISPLAY_MONEY_TYPE}) AS money_total",
    )


def reports_from_layout_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
    period: tuple[date, date] = LAST_QUARTER,
    segment: str = "Premium",
    category: str = "Garden",
) -> DataFrame:
    """Write the sorted copies, then publish unfiltered reports and reports for a period, segment and category.

    Writes reports to ``<scope>/reports/<name>`` and returns their row counts and control totals. The layout is
    reused while the input files are unchanged, so requesting another scope computes only that scope's reports.
    """
    base_dir = output_dir or new_scratch_path(spark)
    fingerprint = fingerprint_tables(spark, data_dir, *ACCESS_PATHS)
    layout = ReportLayout(spark, base_dir)
    layout.write(
        dict(zip(ACCESS_PATHS, read_tables(spark, data_dir, *ACCESS_PATHS))),
        fingerprint,
    )
    scopes = {
        "all": (layout.whole_shop,),
        "period": (layout.period, *period),
        "segment": (layout.segment, segment),
        "category": (layout.category, category),
    }

    def publish_scope(scope: str) -> DataFrame:
        get_tables, *scope_args = scopes[scope]
        target = f"{base_dir}/{scope}"
        reports = [report for report in REPORTS if report.name in SCOPE_REPORTS[scope]]
        publish_reports(
            spark,
            get_tables(*scope_args),
            target,
            as_of,
            f"{fingerprint} {scope_args}",
            reports,
        )
        totals = (
            _compute_control_totals(scope, report, report.table(spark, target).read())
            for report in reports
        )
        return reduce(DataFrame.union, totals)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(publish_scope, scope) for scope in scopes)),
    )
