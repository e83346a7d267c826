"""Task count must scale with input size to keep tasks small, even if the session configures few partitions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartlore.analytics.catalogue.tree import category_performance_query
from cartlore.analytics.cubes import sales_cube
from cartlore.analytics.products import performance
from cartlore.analytics.products.merchandising import product_return_rates_query
from cartlore.analytics.sales import completed, get_completed_order_lines
from cartlore.models import customer_outlook
from cartlore.models.seasonal_forecast import seasonal_sales_forecast_query
from cartlore.operators import slicing, tasks
from cartlore.operators.sizing import (
    estimate_size_bytes,
    get_advisory_partition_bytes,
    get_max_partition_bytes,
    get_shuffle_partitions,
)
from cartlore.operators.tasks import bounded_tasks
from cartlore.plans.full_build import build_store_and_reports_query
from cartlore.plans.reports import run_all_reports_query
from cartlore.plans.sales_fact import write_sales_fact_query
from cartlore.plans.scoped_reports import reports_from_layout_query
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.comparison import (
    assert_same_rows,
    largest_task_input,
    explain_plan,
    session_settings,
    collect_tuples,
)
from tests.shops import write_long_history_shop

LINE_COUNT = 12_000
SINGLE_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
QUERIES = [
    performance.product_margins_query,
    performance.product_sales_query,
    reports_from_layout_query,
    build_store_and_reports_query,
    sales_cube.sales_cube_query,
    sales_cube.sales_rollup_query,
    run_all_reports_query,
    product_return_rates_query,
    category_performance_query,
    seasonal_sales_forecast_query,
    customer_outlook.future_value_prediction_query,
    write_sales_fact_query,
    customer_outlook.churn_probability_query,
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    roots = [(0, "Garden", None), (1, "Office", None)]
    products = [
        (product_id, None, roots[product_id % 2][1], None, None, None)
        for product_id in range(20)
    ]
    return write_long_history_shop(
        tmp_path_factory.mktemp("shop"),
        LINE_COUNT,
        category_hierarchy=roots,
        products=products,
    )


def write_skewed_shop(data_dir, order_id: int | None) -> str:
    """Write a skewed shop dataset in which 40% of order lines have the given order ID."""
    price = Decimal(10)
    lines = [
        (i, order_id if i % 5 < 2 else i, i % 19, 1 + i % 3, price, price)
        for i in range(LINE_COUNT)
    ]
    return write_long_history_shop(data_dir, LINE_COUNT, order_items=lines)


def make_df_of_gigabytes(spark, size_gib: int):
    """Return a DataFrame of the given size in GiB. It is used only for size estimates and is never evaluated."""
    return spark.range(size_gib << 27)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_large_input_is_split_into_small_tasks_with_same_result(
    spark, shop_dir, monkeypatch, query
):
    baseline, actual = [], []
    with session_settings(spark, SINGLE_PARTITION_SETTINGS):
        assert (
            largest_task_input(
                spark, lambda: baseline.extend(collect_tuples(query(spark, shop_dir)))
            )
            >= LINE_COUNT
        )
        # The full build validates each table's key separately, so every table must exceed the size threshold.
        monkeypatch.setattr(
            tasks,
            "_TASK_BYTES",
            (16 if query is build_store_and_reports_query else 32) << 10,
        )
        monkeypatch.setattr(slicing, "_MIN_SLICE_BYTES", 64 << 10)
        monkeypatch.setattr(slicing, "_MIN_SLICE_ROWS", 1000)
        assert (
            largest_task_input(
                spark, lambda: actual.extend(collect_tuples(query(spark, shop_dir)))
            )
            < 0.6 * LINE_COUNT
        )
    assert baseline
    assert_same_rows(actual, baseline)


def test_product_sales_skips_salting_when_order_ids_fit_broadcast_threshold(
    spark, tmp_path_factory
):
    data_dir = write_skewed_shop(tmp_path_factory.mktemp("lopsided"), order_id=0)
    products, orders, lines = read_tables(
        spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS
    )
    broadcast_threshold = estimate_size_bytes(completed(orders).select("order_id"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        assert "_salt" not in explain_plan(
            performance.compute_product_sales(products, orders, lines)
        )


@pytest.mark.usefixtures("as_if_large")
def test_null_order_id_is_not_treated_as_skewed_key(spark, tmp_path):
    lines = get_completed_order_lines(
        *read_tables(
            spark, write_skewed_shop(tmp_path, order_id=None), ORDERS, ORDER_ITEMS
        )
    )
    assert "_salt" not in explain_plan(lines)
    assert lines.count() == LINE_COUNT * 3 // 5


@pytest.mark.parametrize("adaptive", [True, False])
def test_shuffle_partitions_scale_with_input_size(spark, adaptive):
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        for size_gib in (1, 6):
            with bounded_tasks(
                make_df_of_gigabytes(spark, size_gib).join(
                    make_df_of_gigabytes(spark, size_gib), "id"
                )
            ):
                assert get_shuffle_partitions(spark) == 512 * size_gib
                assert (
                    get_advisory_partition_bytes(spark),
                    get_max_partition_bytes(spark),
                ) == (8 << 20, 16 << 20)


def test_session_settings_for_smaller_tasks_are_preserved(spark):
    settings = {
        "spark.sql.shuffle.partitions": 4000,
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, settings), bounded_tasks(
        make_df_of_gigabytes(spark, 1)
    ):
        assert (get_shuffle_partitions(spark), get_max_partition_bytes(spark)) == (
            4000,
            1 << 20,
        )


def test_bounded_tasks_is_noop_for_small_or_unknown_size_inputs(spark):
    original_conf = spark.conf.getAll
    df = spark.range(10)
    with bounded_tasks(
        df, spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    ) as compute:
        assert spark.conf.getAll == original_conf and compute(df) is df


def test_settings_are_restored_after_overlapping_contexts_and_errors(spark):
    original_conf = spark.conf.getAll
    first_context = bounded_tasks(make_df_of_gigabytes(spark, 1))
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), bounded_tasks(
        make_df_of_gigabytes(spark, 2)
    ):
        first_context.__exit__(None, None, None)
        assert get_shuffle_partitions(spark) == 512
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
