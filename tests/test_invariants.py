"""Reports derived from the same sales data must reconcile to the same totals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cartlore.analytics.cubes.sales_cube import sales_cube_query
from cartlore.analytics.customers.rfm import rfm_metrics_query, rfm_scores_query
from cartlore.analytics.customers.value import order_revenue_query
from cartlore.analytics.products.performance import product_sales_query
from cartlore.analytics.products.pricing import revenue_bridge_query
from cartlore.analytics.trends.series import daily_trend_windows_query
from cartlore.quality.reconciliation import revenue_reconciliation_query
from tests.comparison import collect_tuples


@pytest.fixture(scope="module")
def revenue_of_bucket(spark, awkward_dir) -> dict[str, Decimal]:
    return dict(
        collect_tuples(
            revenue_reconciliation_query(spark, awkward_dir).select("bucket", "revenue")
        )
    )


@pytest.mark.parametrize(
    ("query", "column", "further_buckets"),
    [
        (
            daily_trend_windows_query,
            "revenue",
            ["no_customer_no_product", "no_customer", "no_product"],
        ),
        (order_revenue_query, "order_revenue", ["no_product"]),
        (rfm_metrics_query, "total_spent", ["no_product"]),
        (product_sales_query, "total_revenue", ["no_customer"]),
    ],
)
def test_report_total_matches_reconciliation(
    spark, awkward_dir, revenue_of_bucket, query, column, further_buckets
):
    expected = sum(
        revenue_of_bucket[bucket] for bucket in ["in_all_reports", *further_buckets]
    )
    assert query(spark, awkward_dir).agg(F.sum(column)).first()[0] == expected


def test_last_cube_row_matches_reconciled_grand_total(
    spark, awkward_dir, revenue_of_bucket
):
    grand_total = sales_cube_query(spark, awkward_dir).collect()[-1]
    assert grand_total.total_revenue == revenue_of_bucket["in_all_reports"].quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def test_quintile_sizes_differ_by_at_most_one_customer(spark, awkward_dir):
    scores = rfm_scores_query(spark, awkward_dir).toPandas()
    for column in ("recency_score", "frequency_score", "monetary_score"):
        sizes = scores[column].value_counts()
        assert sorted(sizes.index) == [1, 2, 3, 4, 5] and sizes.max() - sizes.min() <= 1


def test_revenue_bridge_effects_sum_to_year_over_year_change(spark, awkward_dir):
    """The five amounts are rounded independently, so the residual can be up to two cents."""
    residual = (
        "revenue - previous_revenue - volume_effect - price_effect - assortment_effect"
    )
    assert revenue_bridge_query(spark, awkward_dir).selectExpr(
        f"max(abs({residual}))"
    ).first()[0] <= Decimal("0.02")
