"""Monthly point-in-time snapshots of each buyer's lifetime value, rank and churn status.

Orders are read once for all months and aggregated to one row per customer and day, so even the largest
account is bounded by the number of days. Running sums over those rows give the metrics for every snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.customers.cadence import add_next_purchase_prediction
from cartlore.analytics.sales import compute_order_totals, filter_purchases
from cartlore.functions.dates import as_of_date, month_start
from cartlore.functions.gaps import gap_stddev, mean_gap
from cartlore.functions.money import round_to_cents, coalesce_zero
from cartlore.operators import windows
from cartlore.operators.lineage import new_scratch_path
from cartlore.operators.windows import SlicedWindow, descending
from cartlore.periods import REPORT_DATE
from cartlore.sources.readers import fingerprint_tables, read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from cartlore.sources.tables import Table

_INPUTS = (CUSTOMERS, ORDERS, ORDER_ITEMS)


def customer_snapshots(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, end_date: date
) -> DataFrame:
    """Return one row per buyer and month start, from after their first order through ``end_date``.

    Each snapshot includes only completed orders dated before it, with or without order lines. Customers are
    ranked by unrounded lifetime value, and those with a single order have a null status.
    """
    last_snapshot = as_of_date(end_date.replace(day=1))
    window = Window.partitionBy("customer_id").orderBy("order_date")
    gap_days = F.datediff("order_date", F.lag("order_date").over(window)).cast("long")
    gap_count = F.sum("orders").over(window) - 1
    span_days = F.datediff("order_date", F.min("order_date").over(window))
    snapshots_df = (
        filter_purchases(orders)
        .filter(F.col("order_date") < last_snapshot)
        .join(compute_order_totals(order_items), "order_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            coalesce_zero(F.sum("revenue")).alias("revenue"),
        )
        .join(customers.select("customer_id"), "customer_id")
        .withColumn("squared_gap", coalesce_zero(gap_days * gap_days))
        .select(
            "customer_id",
            (gap_count + 1).alias("total_orders"),
            F.sum("revenue").over(window).alias("value"),
            F.col("order_date").alias("last_order_date"),
            mean_gap(gap_count, span_days).alias("avg_days_between_orders"),
            gap_stddev(gap_count, span_days, F.sum("squared_gap").over(window)).alias(
                "stddev_days_between_orders"
            ),
            # Each day's metrics are valid from the next month start until the customer's next order date.
            F.add_months(month_start("order_date"), 1).alias("since"),
            F.coalesce(
                month_start(F.lead("order_date").over(window)), last_snapshot
            ).alias("until"),
        )
        .filter("since <= until")
        .withColumn(
            "snapshot_date", F.expr("explode(sequence(since, until, INTERVAL 1 MONTH))")
        )
    )
    metrics_df = add_next_purchase_prediction(
        snapshots_df, F.col("snapshot_date")
    ).selectExpr(
        "customer_id",
        "snapshot_date",
        "total_orders",
        "value",
        "days_since_last_order",
        "if(total_orders > 1, customer_status, NULL) AS customer_status",
    )
    rank_window = SlicedWindow(
        metrics_df,
        ["snapshot_date"],
        [descending("value")],
        spread_ties_by="customer_id",
    )
    return rank_window.with_columns(clv_rank=windows.rank()).select(
        "customer_id",
        "snapshot_date",
        "total_orders",
        round_to_cents("value").alias("lifetime_value"),
        "clv_rank",
        "days_since_last_order",
        "customer_status",
    )


def backfill_customer_snapshots_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish monthly snapshots of each buyer's value, rank and status, partitioned by snapshot date."""
    table = Table(spark, f"{output_dir or new_scratch_path(spark)}/customer_snapshots")
    source_version = f"{as_of} {fingerprint_tables(spark, data_dir, *_INPUTS)}"
    table.renew(
        source_version,
        lambda: customer_snapshots(*read_tables(spark, data_dir, *_INPUTS), as_of),
        "snapshot_date",
    )
    return table.read()
