"""Test that building the wide sales fact table does not shuffle unnecessary columns."""

from __future__ import annotations

import pytest

from cartlore.plans.sales_fact import sales_fact
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.comparison import assert_same_rows, explain_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def find_line_shuffles(df) -> list[str]:
    return [
        node
        for node in explain_plan(df).split("\n\n")
        if ") Exchange" in node and "order_item_id#" in node
    ]


def test_order_item_shuffles_exclude_customer_and_amount_columns(spark, awkward_dir):
    shuffles = find_line_shuffles(
        sales_fact(
            *read_tables(spark, awkward_dir, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
        )
    )
    assert shuffles and not any(
        "country#" in node or "revenue#" in node for node in shuffles
    )


def test_amounts_and_order_month_are_computed_after_rebalance(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    rebalanced_df = sales_fact(*tables, by_month=True)
    (rebalance_node,) = (
        node for node in find_line_shuffles(rebalanced_df) if "REBALANCE" in node
    )
    assert not any(
        name in rebalance_node for name in ("revenue#", "line_cost#", "order_month#")
    )
    assert_same_rows(collect_tuples(rebalanced_df), collect_tuples(sales_fact(*tables)))
