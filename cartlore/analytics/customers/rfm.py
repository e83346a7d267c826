"""Recency, frequency and monetary (RFM) customer segmentation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import (
    compute_customer_totals,
    filter_dated_orders,
    filter_purchases,
    get_completed_order_totals,
)
from cartlore.functions.dates import as_of_date
from cartlore.functions.money import round_to_cents, coalesce_zero
from cartlore.functions.rules import first_match
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.lineage import materialize
from cartlore.operators.quantiles import with_ntiles
from cartlore.operators.slicing import SortKey
from cartlore.operators.windows import descending
from cartlore.periods import PREVIOUS_REPORT_DATE, REPORT_DATE
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS

_INPUT_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
_SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")

# Inclusive recency, frequency and monetary score ranges per segment. The first match takes precedence.
SEGMENTS = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "Loyal Customers": ((3, 5), (3, 5), (3, 5)),
    "New Customers": ((4, 5), (1, 2), (1, 5)),
    "At Risk": ((1, 2), (3, 5), (3, 5)),
    "Lost Customers": ((1, 2), (1, 2), (1, 5)),
    "Big Spenders": ((1, 5), (1, 5), (4, 5)),
    "Potential Loyalists": ((1, 5), (1, 5), (1, 5)),
}
NON_BUYER_SEGMENT = "Not Yet Buying"


def compute_rfm_metrics(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compute recency, frequency and unrounded spend for each customer with a completed order.

    ``as_of`` (default: today) is the reference date for recency. It does not filter orders.
    """
    return _aggregate_rfm_metrics(
        customers, get_completed_order_totals(orders, order_items), as_of
    )


def _aggregate_rfm_metrics(
    customers: DataFrame, sold: DataFrame, as_of: date | None
) -> DataFrame:
    return (
        compute_customer_totals(sold)
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "customer_segment",
            "last_order_date",
            F.datediff(as_of_date(as_of), "last_order_date").alias(
                "days_since_last_order"
            ),
            "total_orders",
            F.col("revenue").alias("total_spent"),
        )
    )


def _score_materialized_metrics(metrics: DataFrame, best_is_high: bool) -> DataFrame:
    sort_keys = (
        SortKey("days_since_last_order"),
        descending("total_orders"),
        descending("total_spent"),
    )
    scored = with_ntiles(
        metrics, 5, "customer_id", dict(zip(_SCORE_COLUMNS, sort_keys))
    )
    return (
        scored.withColumns({name: 6 - F.col(name) for name in _SCORE_COLUMNS})
        if best_is_high
        else scored
    )


def add_rfm_scores(metrics: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Add exact quintile scores to the output of ``compute_rfm_metrics``, breaking ties by customer ID.

    The best quintile scores 1, or 5 with ``best_is_high``. Null spend is treated as the highest, and
    null recency as the least recent.
    """
    return _score_materialized_metrics(materialize(metrics), best_is_high)


def add_rfm_segments(scores: DataFrame) -> DataFrame:
    """Add ``rfm_total_score`` and ``rfm_segment``. Segment labels assume 5 is the best score."""

    def build_predicate(ranges: tuple[tuple[int, int], ...]) -> str:
        return " AND ".join(
            f"{name} BETWEEN {low} AND {high}"
            for name, (low, high) in zip(_SCORE_COLUMNS, ranges)
        )

    segment = first_match(
        {name: build_predicate(ranges) for name, ranges in SEGMENTS.items()}
    )
    return scores.withColumns(
        {"rfm_total_score": F.expr(" + ".join(_SCORE_COLUMNS)), "rfm_segment": segment}
    )


def rfm_segmentation(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
    best_is_high: bool = False,
) -> DataFrame:
    """Build the RFM report with customer names, sorted by total score descending.

    By default the best quintile scores 1 while the segment labels assume 5 is best, so "Champions" are
    the least recent, least frequent and lowest-spending customers. Pass ``best_is_high=True`` to
    align the scores with the labels.
    """
    return segment_buyers(
        customers, get_completed_order_totals(orders, order_items), as_of, best_is_high
    )


def segment_buyers(
    customers: DataFrame,
    sold: DataFrame,
    as_of: date | None,
    best_is_high: bool = False,
) -> DataFrame:
    """Build the ``rfm_segmentation`` report from the output of ``get_completed_order_totals``."""
    return (
        add_rfm_segments(
            add_rfm_scores(_aggregate_rfm_metrics(customers, sold, as_of), best_is_high)
        )
        .orderBy(
            F.desc("rfm_total_score"), F.desc_nulls_first("total_spent"), "customer_id"
        )
        .select(
            "customer_name",
            F.col("customer_segment").alias("original_segment"),
            F.col("rfm_segment").alias("rfm_calculated_segment"),
            "total_orders",
            round_to_cents("total_spent").alias("total_spent"),
            "days_since_last_order",
            *_SCORE_COLUMNS,
            "rfm_total_score",
        )
    )


def compute_rfm_best_is_high(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compute RFM segments by customer ID with 5 as the best score, matching the segment labels."""
    metrics = compute_rfm_metrics(customers, orders, order_items, as_of).drop(
        "customer_name", "customer_segment"
    )
    return add_rfm_segments(add_rfm_scores(metrics, best_is_high=True)).select(
        "customer_id",
        "total_orders",
        "last_order_date",
        "days_since_last_order",
        round_to_cents("total_spent").alias("total_spent"),
        *_SCORE_COLUMNS,
        "rfm_total_score",
        "rfm_segment",
    )


def _rfm_metrics_before(cutoff_date: date) -> Column:
    """Aggregate a customer's completed orders before ``cutoff_date`` into a struct of RFM metrics."""
    is_before_cutoff = F.col("order_date") < as_of_date(cutoff_date)
    return F.struct(
        F.datediff(
            as_of_date(cutoff_date),
            F.max(F.when(is_before_cutoff, F.col("order_date"))),
        ).alias("days_since_last_order"),
        F.count_if(is_before_cutoff).alias("total_orders"),
        coalesce_zero(F.sum(F.when(is_before_cutoff, F.col("revenue")))).alias(
            "total_spent"
        ),
    )


def compute_rfm_segment_migration(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Count customers per segment transition between two snapshot dates, with 5 as the best score.

    Each snapshot uses only orders before its date. Both are aggregated in one pass over the order lines.
    """
    snapshot_dates = {"from_segment": from_date, "to_segment": to_date}
    snapshot_metrics = materialize(
        get_completed_order_totals(
            filter_purchases(orders).filter(F.col("order_date") < as_of_date(to_date)),
            order_items,
        )
        .groupBy("customer_id")
        .agg(
            *(
                _rfm_metrics_before(cutoff_date).alias(name)
                for name, cutoff_date in snapshot_dates.items()
            )
        )
        .join(customers, "customer_id", "left_semi")
    )

    def compute_segments(name: str) -> DataFrame:
        metrics = snapshot_metrics.select("customer_id", f"{name}.*").filter(
            "total_orders > 0"
        )
        segmented = add_rfm_segments(
            _score_materialized_metrics(metrics, best_is_high=True)
        )
        return segmented.select("customer_id", F.col("rfm_segment").alias(name))

    from_segments, to_segments = run_concurrently(
        orders.sparkSession,
        (partial(compute_segments, name) for name in snapshot_dates),
    )
    return (
        to_segments.join(from_segments, "customer_id", "left")
        .fillna({"from_segment": NON_BUYER_SEGMENT})
        .groupBy(*snapshot_dates)
        .agg(F.count("*").alias("customer_count"))
    )


def compute_dated_rfm_metrics(
    orders: DataFrame, order_items: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute non-null RFM metrics from dated orders only, with spend rounded to cents."""
    return compute_customer_totals(
        get_completed_order_totals(filter_dated_orders(orders), order_items)
    ).select(
        "customer_id",
        F.datediff(as_of_date(as_of), "last_order_date").alias("days_since_last_order"),
        "total_orders",
        round_to_cents(coalesce_zero("revenue")).alias("total_spent"),
    )


def estimate_rfm_scores(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Score customers from 1 to 5 (best) using approximate quintiles with at most 0.05% rank error.

    No sort is required, and customers with equal metrics always get equal scores.
    """
    metrics = compute_dated_rfm_metrics(orders, order_items, as_of)
    metrics = materialize(metrics.join(customers, "customer_id", "left_semi"))
    metric_exprs = (
        F.negative("days_since_last_order"),
        F.col("total_orders"),
        F.col("total_spent").cast("double"),
    )
    quintiles = metrics.agg(
        *(
            F.percentile_approx(metric, [0.2, 0.4, 0.6, 0.8], 2000)
            for metric in metric_exprs
        )
    ).first()
    scores = {
        name: sum(
            ((metric > boundary).cast("int") for boundary in boundaries or ()),
            start=F.lit(1),
        )
        for name, metric, boundaries in zip(_SCORE_COLUMNS, metric_exprs, quintiles)
    }
    return metrics.withColumns(scores)


def rfm_metrics_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each buyer's recency, frequency and spend as input for custom scoring."""
    return compute_rfm_metrics(*read_tables(spark, data_dir, *_INPUT_TABLES), as_of)


def rfm_scores_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the RFM report's scores and segment by customer ID, for joining to other customer data."""
    metrics = rfm_metrics_query(spark, data_dir, as_of).drop(
        "customer_name", "customer_segment"
    )
    return add_rfm_segments(add_rfm_scores(metrics)).select(
        "customer_id", *_SCORE_COLUMNS, "rfm_total_score", "rfm_segment"
    )


def rfm_segmentation_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Assign buyers to seven RFM segments for marketing, with 1 as the best score."""
    return rfm_segmentation(*read_tables(spark, data_dir, *_INPUT_TABLES), as_of)


def rfm_best_is_high_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Assign buyers to seven RFM segments with 5 as the best score, matching the segment labels."""
    return compute_rfm_best_is_high(
        *read_tables(spark, data_dir, *_INPUT_TABLES), as_of
    )


def rfm_segment_migration_query(
    spark: SparkSession,
    data_dir: str,
    since: date = PREVIOUS_REPORT_DATE,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Count transitions between RFM segments to track whether the customer base is improving."""
    return compute_rfm_segment_migration(
        *read_tables(spark, data_dir, *_INPUT_TABLES), since, as_of
    )


def approx_rfm_scores_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score buyers using approximate quintiles, which is cheaper and gives tied values the same score."""
    return estimate_rfm_scores(*read_tables(spark, data_dir, *_INPUT_TABLES), as_of)
