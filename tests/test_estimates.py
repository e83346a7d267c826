"""Approximate reports must match the exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from cartlore.analytics.cohorts.active_customers import approx_active_customers_query
from cartlore.analytics.cubes.sales_cube import approx_sales_cube_query
from cartlore.analytics.customers.rfm import approx_rfm_scores_query
from cartlore.analytics.products.merchandising import (
    approx_best_sellers_query,
    approx_line_revenue_percentiles_query,
)
from cartlore.sql import load_statement
from tests.comparison import run_sql, collect_tuples

SOLD_LINES_SQL = """(
    SELECT *, quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01 AS amount
    FROM order_items JOIN shop_orders USING (order_id) WHERE order_status = 'Completed'
)"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(count_pairs: list[tuple[int, int]]) -> None:
    relative_errors = [
        abs(estimate - exact) / exact
        for estimate, exact in count_pairs
        if abs(estimate - exact) > 2
    ]
    assert max(relative_errors, default=0) <= 0.15
    assert sum(error > 0.05 for error in relative_errors) <= 0.01 * len(count_pairs)


def test_cube_has_exact_cells_and_revenue_with_counts_within_tolerance(spark, data_dir):
    approx = sorted(
        (repr((row[:3], row[5:])), *row[3:5])
        for row in collect_tuples(approx_sales_cube_query(spark, data_dir))
    )
    cube = run_sql(data_dir, load_statement("sales_cube"))
    exact = sorted((repr((row[:3], (row[6], *row[8:]))), *row[3:5]) for row in cube)
    assert [row[0] for row in approx] == [row[0] for row in exact]
    assert_close_counts(
        [
            pair
            for approx_row, exact_row in zip(approx, exact)
            for pair in zip(approx_row[1:], exact_row[1:])
        ]
    )


def test_rolling_active_customer_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """WITH placed AS (
               SELECT country, date_trunc('month', order_date)::DATE AS period, customer_id
               FROM shop_orders JOIN customers USING (customer_id) WHERE order_status = 'Completed'
           )
           SELECT a.country, a.period, count(*) FILTER (b.period = a.period),
                  count(DISTINCT customer_id) FILTER (b.period = a.period),
                  count(DISTINCT customer_id) FILTER (b.period > a.period - INTERVAL 3 MONTH),
                  count(DISTINCT customer_id) FILTER (b.period > a.period - INTERVAL 12 MONTH)
           FROM (SELECT DISTINCT country, period FROM placed) a
           JOIN placed b ON a.country IS NOT DISTINCT FROM b.country AND b.period <= a.period
           GROUP BY ALL""",
    )
    approx = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_active_customers_query(spark, data_dir))
    }
    assert approx.keys() == {row[:3] for row in exact}
    assert_close_counts(
        [pair for row in exact for pair in zip(approx[row[:3]], row[3:])]
    )


def test_best_sellers_have_no_false_negatives(spark, data_dir):
    line_counts = dict(
        run_sql(
            data_dir,
            f"SELECT product_id, count(*) FROM {SOLD_LINES_SQL} WHERE product_id IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(line_counts.values())
    approx = collect_tuples(approx_best_sellers_query(spark, data_dir))
    assert {row[0] for row in approx} >= {
        product for product, count in line_counts.items() if count >= 0.005 * total
    }
    for product, estimate, total_lines in approx:
        assert total_lines == total
        assert line_counts[product] >= 0.004 * total
        assert abs(estimate - line_counts[product]) <= 0.001 * total


def test_line_revenue_percentiles_are_within_rank_tolerance(spark, data_dir):
    amounts = dict(
        run_sql(
            data_dir,
            f"""SELECT category, list(amount ORDER BY amount) FROM {SOLD_LINES_SQL} JOIN products USING (product_id)
                WHERE amount IS NOT NULL GROUP BY ALL""",
        )
    )
    approx = collect_tuples(approx_line_revenue_percentiles_query(spark, data_dir))
    assert {row[0]: row[1] for row in approx} == {
        category: len(values) for category, values in amounts.items()
    }
    for category, count, *estimates in approx:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(amounts[category], estimate) / count <= quantile + 0.005
            assert bisect_right(amounts[category], estimate) / count >= quantile - 0.005


def test_rfm_scores_follow_quintiles_and_ties_get_same_score(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT customer_id, DATE '2025-01-01' - max(order_date), count(DISTINCT order_id),
                   round(coalesce(sum(amount), 0), 2)
            FROM {SOLD_LINES_SQL} JOIN customers USING (customer_id) WHERE order_date IS NOT NULL GROUP BY customer_id""",
    )
    approx = collect_tuples(approx_rfm_scores_query(spark, data_dir))
    assert sorted(row[:4] for row in approx) == sorted(exact)
    for metric_index, sign in ((1, -1), (2, 1), (3, 1)):
        signed_values = sorted(sign * row[metric_index] for row in approx)
        value_score_pairs = sorted(
            {(sign * row[metric_index], row[metric_index + 3]) for row in approx}
        )
        assert len(value_score_pairs) == len(set(signed_values))
        assert [score for _, score in value_score_pairs] == sorted(
            score for _, score in value_score_pairs
        )
        for value, score in value_score_pairs:
            assert (
                bisect_left(signed_values, value) / len(signed_values)
                <= score / 5 + 0.01
            )
            assert (
                bisect_right(signed_values, value) / len(signed_values)
                >= (score - 1) / 5 - 0.01
            )
