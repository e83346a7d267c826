"""Tests for the physical plan properties that the reports rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from cartlore.analytics.sales import get_completed_order_totals
from cartlore.plans.layout import write_bucketed
from cartlore.plans.reports import REPORTS
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS
from tests.comparison import assert_same_rows, explain_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of intermediate results written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_stays_distributed_prunes_columns_and_pushes_down_filters(
    spark, small_dir, written_plans, report
):
    result_df = report.analysis(*read_tables(spark, small_dir, *report.inputs))
    plan_nodes = "\n\n".join([*written_plans, explain_plan(result_df)]).split("\n\n")
    for node in plan_nodes:
        assert not re.search("Python|Pandas|Cartesian|NestedLoop", node)
        if "SinglePartition" in node:
            assert not re.search(r"\b(customer|product|order|category)_id#", node)
        if "ReadSchema" in node:
            assert not re.search("email|registration_date|ship_date", node)
    if ORDERS in report.inputs:
        scans = [node for node in plan_nodes if "shop_orders.parquet" in node]
        assert scans and all(
            "EqualTo(order_status,Completed)" in scan for scan in scans
        )


def test_bucketed_orders_and_items_join_without_shuffle(spark, small_dir, tmp_path):
    source_dfs = read_tables(spark, small_dir, ORDERS, ORDER_ITEMS)
    table_names = ["bucketed_orders", "bucketed_lines"]
    bucketed_totals_df = get_completed_order_totals(
        *(
            write_bucketed(df, name, tmp_path / name, 4)
            for df, name in zip(source_dfs, table_names)
        )
    )
    assert "Exchange" in explain_plan(
        get_completed_order_totals(*source_dfs)
    ) and "Exchange" not in explain_plan(bucketed_totals_df)
    assert_same_rows(
        collect_tuples(bucketed_totals_df),
        collect_tuples(get_completed_order_totals(*source_dfs)),
    )
