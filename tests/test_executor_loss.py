"""Results must not change when shuffle output is lost and Spark has to recompute it."""

from __future__ import annotations

import pytest

from cartlore.analytics.customers.value import clv_running_total_query
from cartlore.analytics.products.performance import product_performance_query
from cartlore.plans.loading import load_customers_query
from cartlore.plans.sales_fact import write_sales_fact_query
from cartlore.sql import load_statement
from cartlore.streaming.order_line_match import stream_order_line_match_query
from tests.comparison import assert_matches_sql
from tests.stops import losing_shuffles


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("clv_running_total", clv_running_total_query),
        ("product_performance", product_performance_query),
        ("customer_load_outcomes", load_customers_query),
        ("sales_fact", write_sales_fact_query),
        ("order_line_matches", stream_order_line_match_query),
    ],
)
def test_range_partitioning_and_salting_are_correct_under_stage_retries(
    spark, awkward_dir, name, query
):
    with losing_shuffles(spark):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, load_statement(name))
