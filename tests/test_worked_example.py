"""Check the eight standard reports, and several others, against hand-calculated results on small datasets.

This catches logic errors that the Spark code and the SQL statements might share.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from cartlore.analytics.catalogue.tree import (
    category_performance_query,
    category_tree_query,
)
from cartlore.analytics.cohorts.conversion import repurchase_survival_query
from cartlore.analytics.cohorts.retention import cohort_retention_query
from cartlore.analytics.cubes.sales_cube import sales_cube_query
from cartlore.analytics.customers.cadence import (
    next_purchase_backtest_query,
    next_purchase_prediction,
    next_purchase_prediction_query,
)
from cartlore.analytics.customers.rfm import (
    rfm_best_is_high_query,
    add_rfm_segments,
    rfm_segmentation_query,
)
from cartlore.analytics.customers.value import customer_lifetime_value_query
from cartlore.analytics.products.affinity import market_basket_query
from cartlore.analytics.products.performance import product_performance_query
from cartlore.analytics.products.pricing import revenue_bridge_query
from cartlore.analytics.trends.patterns import category_revenue_anomalies_query
from cartlore.analytics.trends.series import sales_trends_query
from cartlore.plans.loading import load_categories_query
from cartlore.quality.duplicates import duplicate_orders_query
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDERS
from cartlore.streaming.order_line_match import stream_order_line_match_query
from tests.comparison import assert_same_rows, collect_tuples
from tests.shops import write_shop

AS_OF = date(2024, 6, 1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    customers = [
        ("Ada", "US"),
        ("Ben", "UK"),
        ("Cy", "US"),
        ("Di", None),
        ("Ed", "UK"),
        ("Flo", "US"),
    ]
    products = [("Lamp", "Home", "100", "60"), ("Rug", "Home", "50", "20")]
    products += [("Pen", "Office", "2.01", "1"), ("Desk", "Office", "300", "200")]
    orders = [
        (1, "2024-01-31"),
        (1, "2024-02-01"),
        (1, "2024-02-05"),
        (2, "2024-01-10"),
    ]
    orders += [
        (2, "2024-03-10"),
        (3, "2024-02-29"),
        (3, "2024-02-29"),
        (4, "2023-12-15"),
    ]
    orders += [
        (4, "2024-05-20"),
        (5, "2024-03-11"),
        (6, "2024-01-05"),
        (5, "2024-01-06"),
    ]
    statuses = {11: "Cancelled", 12: "Returned"}
    # (order_id, product_id, quantity, discount_percent). Order 9 has no lines.
    lines = [
        (1, 1, 2, 10),
        (1, 2, 1, 0),
        (2, 1, 1, 0),
        (3, 2, 2, 0),
        (4, 1, 1, 0),
        (5, 2, 1, 0),
    ]
    lines += [
        (6, 2, 1, 0),
        (7, 1, 1, 0),
        (8, 3, 1, 50),
        (10, 2, 1, 20),
        (11, 4, 1, 0),
        (12, 4, 1, 0),
    ]
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        customers=[
            (key, name, None, None, country, "Basic")
            for key, (name, country) in enumerate(customers, 1)
        ],
        products=[
            (key, name, category, None, Decimal(price), Decimal(cost))
            for key, (name, category, price, cost) in enumerate(products, 1)
        ],
        shop_orders=[
            (
                key,
                customer_id,
                date.fromisoformat(order_date),
                None,
                statuses.get(key, "Completed"),
            )
            for key, (customer_id, order_date) in enumerate(orders, 1)
        ],
        order_items=[
            (
                key,
                order_id,
                product_id,
                quantity,
                Decimal(products[product_id - 1][2]),
                Decimal(discount),
            )
            for key, (order_id, product_id, quantity, discount) in enumerate(lines, 1)
        ],
        category_hierarchy=[
            (1, "Home", None),
            (2, "Light", 1),
            (3, "Reading", 2),
            (4, "Office", None),
            (5, "LoopA", 6),
            (6, "LoopB", 5),
        ],
    )


def format_rows(df) -> list[str]:
    return [
        "|".join("" if value is None else str(value) for value in row)
        for row in df.collect()
    ]


def test_lifetime_value_ranks_ties_equally_and_rounds_half_up(spark, shop):
    assert format_rows(customer_lifetime_value_query(spark, shop)) == [
        "1|Ada|Basic|3|430.00|1",
        "2|Ben|Basic|2|150.00|2",
        "3|Cy|Basic|2|150.00|2",
        "5|Ed|Basic|1|40.00|4",
        "4|Di|Basic|1|1.01|5",
    ]


def test_retention_counts_calendar_months_and_orders_without_lines(spark, shop):
    assert format_rows(cohort_retention_query(spark, shop)) == [
        "2023-12-01|0|1|1|100.00",
        "2023-12-01|5|1|1|100.00",
        "2024-01-01|0|2|2|100.00",
        "2024-01-01|1|2|1|50.00",
        "2024-01-01|2|2|1|50.00",
        "2024-02-01|0|1|1|100.00",
        "2024-03-01|0|1|1|100.00",
    ]


def test_product_at_category_median_is_classified_below_median(spark, shop):
    assert format_rows(product_performance_query(spark, shop)) == [
        "Lamp|Home||5|480.00|180.00|37.50|1|1|385.00|Above Median",
        "Rug|Home||6|290.00|170.00|58.62|2|2|385.00|Below Median",
        "Pen|Office||1|1.01|0.01|0.50|3|1|1.01|Below Median",
    ]


def test_rfm_gives_best_customers_lowest_scores_by_default(spark, shop):
    assert format_rows(rfm_segmentation_query(spark, shop, AS_OF)) == [
        "Di|Basic|Champions|1|1.01|169|5|4|5|14",
        "Ed|Basic|At Risk|1|40.00|82|1|5|4|10",
        "Cy|Basic|Loyal Customers|2|150.00|93|3|3|3|9",
        "Ada|Basic|New Customers|3|430.00|117|4|1|1|6",
        "Ben|Basic|Lost Customers|2|150.00|83|2|2|2|6",
    ]


def test_rfm_can_give_best_customers_highest_scores(spark, shop):
    segments = (
        rfm_best_is_high_query(spark, shop, AS_OF)
        .orderBy("customer_id")
        .select("rfm_segment")
    )
    assert format_rows(segments) == [
        "At Risk",
        "Champions",
        "Loyal Customers",
        "Lost Customers",
        "New Customers",
    ]


def test_every_rfm_score_combination_maps_to_one_segment(spark):
    scores = spark.createDataFrame(
        product(range(1, 6), repeat=3),
        "recency_score int, frequency_score int, monetary_score int",
    )
    assert Counter(format_rows(add_rfm_segments(scores).select("rfm_segment"))) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New Customers": 20,
        "At Risk": 18,
        "Lost Customers": 20,
        "Big Spenders": 4,
        "Potential Loyalists": 36,
    }


def test_sales_growth_uses_unrounded_prior_revenue(spark, shop):
    daily_rows = format_rows(sales_trends_query(spark, shop))
    assert len(daily_rows) == 8
    assert daily_rows[0] == "2024-03-11|Monday   |1|1|40.00|110.00|96.38|90.00|3880.10"
    assert all(row.endswith("|") for row in daily_rows[1:])


def test_category_tree_excludes_cycles(spark, shop):
    assert format_rows(category_tree_query(spark, shop)) == [
        "1|Home|Home|1",
        "2|  Light|Home > Light|2",
        "3|    Reading|Home > Light > Reading|3",
        "4|Office|Office|1",
    ]


def test_customer_with_only_two_orders_is_never_overdue(spark, shop):
    assert format_rows(next_purchase_prediction_query(spark, shop, AS_OF)) == [
        "Ada|3|3|2|2024-02-05|2024-02-08|117|Overdue - High Churn Risk",
        "Cy|2|0||2024-02-29|2024-02-29|93|Due for Reorder",
        "Ben|2|60||2024-03-10|2024-05-09|83|Due for Reorder",
        "Di|2|157||2024-05-20|2024-10-24|12|On Track",
    ]


def test_as_of_date_does_not_filter_orders_and_defaults_to_today(spark, shop):
    backdated_row = next_purchase_prediction_query(
        spark, shop, date(2024, 2, 1)
    ).first()
    default_row = next_purchase_prediction(
        *read_tables(spark, shop, CUSTOMERS, ORDERS)
    ).first()
    assert (backdated_row.total_orders, backdated_row.days_since_last_order) == (3, -4)
    assert (
        abs(
            default_row.days_since_last_order
            - (date.today() - default_row.last_order_date).days
        )
        <= 1
    )


def test_cube_grouping_flags_distinguish_null_country_from_total(spark, shop):
    cells = format_rows(sales_cube_query(spark, shop))
    assert len(cells) == 27
    assert (
        cells[-1] == "ALL CATEGORIES|ALL COUNTRIES|ALL MONTHS|9|5|12|771.01|77.10|1|1|1"
    )
    assert "ALL CATEGORIES|ALL COUNTRIES|ALL MONTHS|1|1|1|1.01|1.01|1|0|1" in cells


def test_duplicate_orders_are_detected_regardless_of_line_order(spark, tmp_path):
    products_by_order = {1: [7, 8], 2: [8, 7], 3: [7, 8, 8], 4: [7, 8]}
    lines = [
        (order_id, product_id)
        for order_id, product_ids in products_by_order.items()
        for product_id in product_ids
    ]
    data_dir = write_shop(
        tmp_path,
        shop_orders=[
            (order_id, 2 if order_id == 4 else 1, AS_OF, None, "Completed")
            for order_id in products_by_order
        ],
        order_items=[
            (key, *line, 1, Decimal(5), Decimal(0)) for key, line in enumerate(lines)
        ],
    )
    duplicates = duplicate_orders_query(spark, data_dir)
    assert sorted(format_rows(duplicates)) == [
        "2|1|1|2024-06-01|10.00|True",
        "3|1|1|2024-06-01|15.00|False",
    ]


def test_revenue_bridge_splits_growth_into_volume_price_and_assortment(spark, tmp_path):
    """Lamps go from 2 units at 10 to 3 at 12, rugs (revenue 5) are discontinued, and pens (revenue 7) are launched."""
    lines = [(2023, 1, 2, 10), (2024, 1, 3, 12), (2023, 2, 1, 5), (2024, 3, 1, 7)]
    data_dir = write_shop(
        tmp_path,
        products=[(key, None, "Home", None, None, None) for key in (1, 2, 3)],
        shop_orders=[
            (year, None, date(year, 1, 1), None, "Completed") for year in (2023, 2024)
        ],
        order_items=[
            (key, *line, Decimal(price), Decimal(0))
            for key, (*line, price) in enumerate(lines)
        ],
    )
    assert format_rows(revenue_bridge_query(spark, data_dir)) == [
        "Home|25.00|10.00|6.00|2.00|43.00"
    ]


def test_market_basket_computes_support_confidence_and_lift(spark, shop):
    assert_same_rows(
        collect_tuples(market_basket_query(spark, shop)),
        [(1, 2, 1, 1 / 9, 1 / 4, 1 / 5, 9 / 20)],
    )


def test_category_performance_counts_distinct_orders_per_subtree(spark, tmp_path):
    categories = [
        ("Home", "Reading"),
        ("Home", "Light"),
        ("Home", "Office"),
        ("Light", None),
        ("Office", None),
    ]
    nodes = [
        (1, "Home", None),
        (2, "Light", 1),
        (3, "Reading", 2),
        (4, "Office", None),
        (5, "Light", 3),
    ]
    data_dir = write_shop(
        tmp_path,
        category_hierarchy=nodes,
        products=[
            (key, None, *category_pair, None, None)
            for key, category_pair in enumerate(categories)
        ],
        shop_orders=[(key, None, None, None, "Completed") for key in (0, 1)],
        order_items=[
            (key, key // 2, key, 10**key, Decimal(1), Decimal(50)) for key in range(4)
        ],
    )
    assert sorted(format_rows(category_performance_query(spark, data_dir))) == [
        "1|1|3|2|111|55.50",
        "2|2|2|1|11|5.50",
        "3|3|1|1|1|0.50",
        "4|1|1|0|0|0.00",
        "5|4|0|0|0|0.00",
    ]


def test_survival_decreases_on_repurchase_but_not_on_censoring(spark, shop):
    steps = [
        (0, 5, 1, 0, 0.8),
        (1, 4, 1, 0, 0.6),
        (60, 3, 1, 0, 0.4),
        (157, 2, 1, 0, 0.2),
        (296, 1, 0, 1, 0.2),
    ]
    assert_same_rows(
        collect_tuples(repurchase_survival_query(spark, shop)),
        [("Basic", *step) for step in steps],
    )


def test_backtest_rounds_mean_interval_up_and_uses_only_prior_orders(spark, tmp_path):
    """Order intervals are 10, 1, 14 and 15 days. The last three are predicted as 10, 6 and 8 (errors -9, 8 and 7)."""
    days = [date(2024, 1, 1) + timedelta(offset) for offset in (0, 10, 11, 25, 40)]
    data_dir = write_shop(
        tmp_path,
        shop_orders=[(key, 1, day, None, "Completed") for key, day in enumerate(days)],
    )
    assert sorted(format_rows(next_purchase_backtest_query(spark, data_dir))) == [
        "2024-01-01|2|-0.5|8.5|0",
        "2024-02-01|1|7.0|7.0|1",
    ]


def test_anomalies_include_zero_sales_day_but_not_spike_after_zero_variance(
    spark, tmp_path
):
    """Daily Tea revenue alternates between 90 and 110, then drops to 0. Salt is constant at 5, then spikes to 500."""
    sales = [(day, 0, 90 + day % 2 * 20) for day in range(30)]
    sales += [(day, 1, 500 if day == 30 else 5) for day in range(31)]
    data_dir = write_shop(
        tmp_path,
        products=[
            (key, None, name, None, None, None)
            for key, name in enumerate(["Tea", "Salt"])
        ],
        shop_orders=[
            (day, None, date(2024, 1, 1 + day), None, "Completed") for day in range(31)
        ],
        order_items=[
            (key, *sale, Decimal(1), Decimal(0)) for key, sale in enumerate(sales)
        ],
    )
    expected = ("Tea", date(2024, 1, 31), 0, 100, -100 / (30 * 10**2 / 29) ** 0.5)
    assert_same_rows(
        collect_tuples(category_revenue_anomalies_query(spark, data_dir)), [expected]
    )


def test_category_load_cascades_rejection_to_descendants_but_allows_cycles(
    spark, tmp_path
):
    cases = [
        ((3, "child first", 2), "loaded"),
        ((2, None, 1), "loaded"),
        ((2, "second claim", None), "duplicate_key"),
        ((1, "stored already", None), "duplicate_key"),
        ((None, "x" * 101, 1), "null_key"),
        ((4, "x" * 101, 1), "too_long"),
        ((5, "below the overlong one", 4), "unknown_parent"),
        ((6, "further below", 5), "unknown_parent"),
        ((7, "round", 8), "loaded"),
        ((8, "and round", 7), "loaded"),
    ]
    messages = [(message_id, *node) for message_id, (node, _) in enumerate(cases)]
    data_dir = write_shop(
        tmp_path, category_hierarchy=[(1, "Home", None)], new_categories=messages * 2
    )
    expected = [
        (message_id, outcome, *node) for message_id, (node, outcome) in enumerate(cases)
    ]
    assert_same_rows(collect_tuples(load_categories_query(spark, data_dir)), expected)


def test_line_matches_earliest_order_message_within_one_hour_before_or_after(
    spark, tmp_path
):
    def event_time(minutes: float) -> datetime:
        return datetime(2025, 1, 1, 12) + timedelta(minutes=minutes)

    lines = [(-60.01, 1), (-60, 1), (60, 1), (60.01, 1), (0, None)]
    data_dir = write_shop(
        tmp_path,
        order_feed=[
            (key, event_time(minutes), 1, key, None, None, None)
            for key, minutes in ((7, 30), (9, 0), (8, 0))
        ],
        order_item_feed=[
            (key, event_time(minutes), 1, order_id, 1, 1, None, None)
            for key, (minutes, order_id) in enumerate(lines)
        ],
    )
    matches = stream_order_line_match_query(spark, data_dir).orderBy("line_message_id")
    assert [row.order_message_id for row in matches.collect()] == [None, 8, 8, 7, None]
