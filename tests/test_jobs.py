"""Tests for the jobs that write tables: output correctness, failure recovery and idempotency."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from cartlore.analytics.customers.profile import customer_profile_query
from cartlore.plans import layout, loading
from cartlore.plans.customer_snapshots import backfill_customer_snapshots_query
from cartlore.plans.full_build import build_store_and_reports_query
from cartlore.plans.merging import REJECTS, merge_order_feed, merge_order_feed_query
from cartlore.plans.order_history import orders_as_of, write_order_history_query
from cartlore.plans.refreshing import (
    refresh_customer_value_query,
    refresh_daily_sales_query,
)
from cartlore.plans.reports import REPORTS, get_report_folders, run_all_reports_query
from cartlore.plans.restatements import revenue_restatements_query
from cartlore.plans.sales_fact import filter_orders_by_months, write_sales_fact_query
from cartlore.plans.scoped_reports import reports_from_layout_query
from cartlore.plans.store import (
    PrimaryKeyError,
    Store,
    create_store_tables_query,
    open_store,
)
from cartlore.sources.readers import create_dataframe, read_table
from cartlore.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORED_TABLES,
)
from cartlore.sources.tables import Table
from cartlore.sql import load_statement
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    count_scanned_rows,
    run_sql,
    session_settings,
    collect_tuples,
    measure_row_metrics,
)
from tests.shops import write_long_history_shop, write_rows, write_shop
from tests.stops import stopped_at


def list_manifests(folder: Path) -> set[Path]:
    return set(folder.rglob("_manifests/*.json"))


def test_store_creation_matches_input_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        create_store_tables_query(spark, awkward_dir, tmp_path)
    Store(spark, tmp_path).register_views()
    for spec in STORED_TABLES:
        assert_matches_sql(
            spark.table(spec.name), awkward_dir, f"SELECT * FROM {spec.name}"
        )


@pytest.mark.parametrize("keys", [[1, None], [1, 2, 1]])
def test_primary_key_violation_does_not_create_table(spark, tmp_path, keys):
    store = Store(spark, tmp_path)
    with pytest.raises(PrimaryKeyError):
        store.create(
            ORDERS, create_dataframe(spark, [{"order_id": key} for key in keys], ORDERS)
        )
    assert not store.table(ORDERS.name).exists()


def test_incremental_load_continues_id_sequence_and_skips_processed_messages(
    spark, empty_dir, tmp_path
):
    # Synthetic sign-ups; the second has an intentionally invalid date.
    first_batch = [
        (7, "Ada", None, " 2025-01-05", None, None),
        (8, "Ben", None, "2025-02-30", None, None),
    ]
    store = open_store(spark, empty_dir, tmp_path, CUSTOMERS)
    with stopped_at(lambda table: table.path.endswith("tables/customers")):
        loading.load_customers(store, first_batch)
    loading.load_customers(
        store, [*first_batch, {"message_id": 3, "customer_name": "Cy"}]
    )

    stored_df = store.read("customers").select(
        "customer_id", "customer_name", "registration_date"
    )
    assert sorted(collect_tuples(stored_df)) == [
        (1, "Ada", date(2025, 1, 5)),
        (2, "Cy", None),
    ]
    assert collect_tuples(loading.rejected_messages(store, "customers")) == [
        (*first_batch[1], "bad_date")
    ]


def test_empty_reports_are_still_published(spark, empty_dir):
    expected = [
        (report.name, int(report.name == "sales_cube"), 0) for report in REPORTS
    ]
    assert_same_rows(collect_tuples(run_all_reports_query(spark, empty_dir)), expected)


def test_clustered_lookups_match_rows_in_few_files(spark, medium_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 8, "spark.sql.adaptive.enabled": False}
    ):
        layout.write_clustered_tables_query(spark, medium_dir, tmp_path)
    clustered = layout.ClusteredTables(spark, tmp_path)
    lookups = {
        "order_items WHERE product_id = 266": clustered.lookup(
            ORDER_ITEMS, product_id=266
        ),
        "shop_orders WHERE customer_id IS NULL": clustered.lookup(
            ORDERS, customer_id=None
        ),
        "products WHERE category = 'Crafts'": clustered.lookup(
            PRODUCTS, category="Crafts"
        ),
        "shop_orders WHERE order_date BETWEEN '2024-03-01' AND '2024-03-07'": clustered.orders_between(
            date(2024, 3, 1), date(2024, 3, 7)
        ),
    }
    for sql, result_df in lookups.items():
        assert_matches_sql(result_df, medium_dir, f"FROM {sql}")
        assert "PushedFilters" in explain_plan(result_df)
        assert len(result_df.inputFiles()) == 8
        assert 1 <= result_df.selectExpr("input_file_name()").distinct().count() <= 2
    with pytest.raises(ValueError, match="ship_date"):
        clustered.lookup(ORDERS, ship_date=None)


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_fingerprint(*rows):
        return layout.fingerprint(spark.createDataFrame(list(rows), "a int, b int"))

    assert (
        compute_fingerprint((1, None), (2, 3))
        == compute_fingerprint((2, 3), (1, None))
        != compute_fingerprint((None, 1), (2, 3))
    )


def test_sales_fact_overwrites_and_prunes_month_partitions(spark, tmp_path):
    def write_input(name: str, price: int) -> str:
        return write_shop(
            tmp_path / name,
            customers=[(1, None, None, None, None, None)],
            products=[(1, None, None, None, None, None)],
            shop_orders=[
                (month, 1, date(2024, month, 1), None, "Completed") for month in (1, 2)
            ],
            order_items=[
                (month, month, 1, 1, Decimal(price), Decimal(0)) for month in (1, 2)
            ],
        )

    write_sales_fact_query(spark, write_input("before", 10), tmp_path)
    for _ in range(2):
        fact_df = write_sales_fact_query(
            spark, write_input("after", 20), tmp_path, months=["2024-02"]
        )
    assert sorted(collect_tuples(fact_df.select("order_month", "line_revenue"))) == [
        ("2024-01", 10),
        ("2024-02", 20),
    ]
    scans = [
        line
        for line in explain_plan(fact_df.filter("order_month = '2024-01'")).splitlines()
        if "PartitionFilters" in line
    ]
    assert scans and all("= 2024-01" in scan for scan in scans)


def test_rerun_overwrites_profile_table(spark, small_dir, awkward_dir, tmp_path):
    customer_profile_query(spark, small_dir, tmp_path)
    assert_matches_sql(
        customer_profile_query(spark, awkward_dir, tmp_path),
        awkward_dir,
        load_statement("customer_profile"),
    )


def test_order_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    store = Store(spark, tmp_path)
    with stopped_at(
        lambda table: table.path.endswith("shop_orders") and table.exists()
    ):
        merge_order_feed_query(spark, awkward_dir, tmp_path)
    assert_matches_sql(store.read("shop_orders"), awkward_dir, "FROM shop_orders")

    for _ in range(2):
        merged_df = merge_order_feed_query(spark, awkward_dir, tmp_path)
        assert_matches_sql(merged_df, awkward_dir, load_statement("merged_orders"))
    outcomes = run_sql(awkward_dir, load_statement("order_load_outcomes"))
    expected_rejects = [
        row[:2] for row in outcomes if row[1] not in ("loaded", "duplicate_key")
    ]
    assert_same_rows(
        collect_tuples(store.log(REJECTS).read().select("message_id", "reason")),
        expected_rejects,
    )


def test_late_arriving_version_does_not_overwrite_newer_version(
    spark, empty_dir, tmp_path
):
    store = open_store(spark, empty_dir, tmp_path, CUSTOMERS, ORDERS)
    updates = [
        (5, "Returned", "Returned"),
        (3, "Completed", "Returned"),
        (9, None, None),
    ]
    for message_id, (day, status, expected) in enumerate(updates):
        message = {
            "message_id": message_id,
            "sent_at": datetime(2025, 1, day),
            "order_id": 1,
            "order_status": status,
        }
        merge_order_feed(store, create_dataframe(spark, [message], ORDER_FEED))
        assert collect_tuples(
            store.read(ORDERS.name).select("order_id", "order_status")
        ) == [(1, expected)]


@pytest.mark.parametrize(
    ("refresh", "name"),
    [
        (refresh_daily_sales_query, "daily_sales"),
        (refresh_customer_value_query, "customer_value"),
    ],
)
def test_refresh_recovers_from_interruption_and_handles_growing_feeds(
    spark, awkward_dir, tmp_path, refresh, name
):
    tables = {
        path.stem: run_sql(awkward_dir, f"FROM {path.stem}")
        for path in Path(awkward_dir).iterdir()
    }
    for feed in ("order_feed", "order_item_feed"):
        tables[feed] = tables[feed][:150]
    with stopped_at(Table.exists):
        refresh(spark, awkward_dir, tmp_path)
    for data_dir in (
        write_shop(tmp_path / "earlier", **tables),
        awkward_dir,
        awkward_dir,
    ):
        assert_matches_sql(
            refresh(spark, data_dir, tmp_path),
            data_dir,
            load_statement(f"refreshed_{name}"),
        )


def test_refresh_writes_only_affected_days(spark, small_dir, tmp_path):
    refresh_daily_sales_query(spark, small_dir, tmp_path)
    initial_count, changed_count = (
        spark.read.parquet(folder).count()
        for folder in Table(spark, tmp_path / "daily_sales").folders()
    )
    assert 0 < changed_count < initial_count / 5


def write_overwritable_shop(folder: Path, item_count: int) -> str:
    """Write a dataset whose single order items part file is overwritten on each call. Order 3 is only in the feed."""
    if not folder.exists():
        orders = [(key, 1, date(2024, 1, key), None, "Completed") for key in (1, 2, 3)]
        tables = {
            CUSTOMERS: [(1, *[None] * 5)],
            PRODUCTS: [(1, *[None] * 5)],
            CATEGORIES: [],
            ORDER_ITEM_FEED: [],
        }
        for spec, rows in (
            tables
            | {ORDERS: orders[:2], ORDER_FEED: [(1, datetime(2025, 1, 1), *orders[2])]}
        ).items():
            write_rows(folder / f"{spec.name}.parquet", spec, rows)
    rows = [
        (key, key, 1, 1, Decimal(10), Decimal(0)) for key in range(1, item_count + 1)
    ]
    write_rows(folder / "order_items.parquet/part-0.parquet", ORDER_ITEMS, rows)
    return str(folder)


@pytest.mark.parametrize(
    ("refresh", "name"),
    [
        (refresh_daily_sales_query, "daily_sales"),
        (refresh_customer_value_query, "customer_value"),
    ],
)
def test_refresh_reflects_source_table_changes(spark, tmp_path, refresh, name):
    for item_count in (1, 3):
        data_dir = write_overwritable_shop(tmp_path / "input", item_count)
        assert_matches_sql(
            refresh(spark, data_dir, tmp_path),
            data_dir,
            load_statement(f"refreshed_{name}"),
        )


def test_reports_reflect_overwritten_input_and_are_readable_as_plain_parquet(
    spark, tmp_path
):
    for item_count in (1, 2):
        summary_df = run_all_reports_query(
            spark, write_overwritable_shop(tmp_path / "input", item_count), tmp_path
        )
        assert ("product_performance", 1, item_count) in collect_tuples(summary_df)
    Store(spark, tmp_path).register_views()
    assert collect_tuples(
        spark.sql("SELECT lifetime_value FROM customer_lifetime_value")
    ) == [(20,)]
    assert (
        len(
            run_sql(
                tmp_path,
                f"FROM '{get_report_folders(spark, tmp_path)['sales_trends']}/*.parquet'",
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("refresh", "name"),
    [
        (refresh_daily_sales_query, "daily_sales"),
        (refresh_customer_value_query, "customer_value"),
    ],
)
def test_refresh_avoids_full_scan_with_scattered_late_updates(
    spark, tmp_path, refresh, name
):
    sent_at = datetime(2025, 1, 1)
    late_keys = range(7, 400_000, 20_000)
    data_dir = write_long_history_shop(
        tmp_path / "input",
        400_000,
        order_feed=[
            (key, sent_at, key, key // 4, None, None, "Returned")
            for key in late_keys[::2]
        ],
        order_item_feed=[
            (key, sent_at, key, key, 1, 5, Decimal(10), Decimal(0))
            for key in late_keys[1::2]
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert_matches_sql(
            refresh(spark, data_dir, tmp_path),
            data_dir,
            load_statement(f"refreshed_{name}"),
        )
        metrics = measure_row_metrics(spark, lambda: refresh(spark, data_dir, tmp_path))
    assert metrics.read < 80_000 and metrics.written < 200


def test_month_overwrite_avoids_full_scan(spark, tmp_path):
    data_dir = write_long_history_shop(tmp_path / "input", 200_000)
    march_df = filter_orders_by_months(read_table(spark, data_dir, ORDERS), ["2022-03"])
    assert (
        "GreaterThanOrEqual(order_date,2022-03-01), LessThan(order_date,2022-04-01)"
        in explain_plan(march_df)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        full_metrics = measure_row_metrics(
            spark, lambda: write_sales_fact_query(spark, data_dir, tmp_path)
        )
        month_metrics = measure_row_metrics(
            spark,
            lambda: write_sales_fact_query(
                spark, data_dir, tmp_path, ["2022-03", None]
            ),
        )
    assert month_metrics.read < full_metrics.read / 8
    assert Table(spark, tmp_path / "sales_fact").read().count() == 200_000


def test_order_history_supports_point_in_time_queries_and_is_idempotent(
    spark, tmp_path
):
    noon = datetime(2025, 1, 5, 12)
    hour = timedelta(hours=1)
    updates = [
        (noon, "Completed"),
        (noon + hour, "Cancelled"),
        (noon + hour, "Returned"),
        (noon + 2 * hour, "x" * 21),
    ]
    feed = [
        (key, sent_at, 1, None, None, None, status)
        for key, (sent_at, status) in enumerate(updates)
    ]
    data_dir = write_shop(
        tmp_path / "input",
        shop_orders=[(1, None, None, None, "Completed")],
        order_feed=[*feed, *feed, (9, noon, 2, None, None, None, None)],
    )
    for _ in range(2):
        history_df = write_order_history_query(spark, data_dir, tmp_path)

    def get_statuses_as_of(timestamp: datetime) -> dict:
        return dict(
            collect_tuples(
                orders_as_of(history_df, timestamp).select("order_id", "order_status")
            )
        )

    assert history_df.count() == 3 and len(list_manifests(tmp_path)) == 2
    assert [get_statuses_as_of(noon + offset * hour) for offset in (-1, 0, 1)] == [
        {1: "Completed"},
        {1: "Completed", 2: None},
        {1: "Returned", 2: None},
    ]
    assert collect_tuples(Table(spark, tmp_path / "order_history_rejects").read()) == [
        (*feed[3], "too_long")
    ]


def test_restatements_record_late_item_date_change_and_return(spark, tmp_path):
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    sent_times = [datetime(2025, 1, day, 23, 59) for day in (1, 2, 3)]
    data_dir = write_shop(
        tmp_path / "input",
        shop_orders=[(key, None, may, None, "Completed") for key in (1, 2)],
        order_items=[(key, key, 1, key, Decimal(100), Decimal(0)) for key in (1, 2)],
        order_item_feed=[(1, sent_times[0], 3, 1, 1, 1, Decimal(10), Decimal(50))],
        order_feed=[
            (1, sent_times[1], 1, None, june, None, "Completed"),
            (2, sent_times[2], 2, None, may, None, "Returned"),
        ],
    )
    for _ in range(2):
        ledger_df = revenue_restatements_query(spark, data_dir, tmp_path)
    assert sorted(collect_tuples(ledger_df)) == [
        (sent_times[0].date(), may, 1, 300, 5, 0, 305),
        (sent_times[1].date(), may, 1, 305, 0, 105, 200),
        (sent_times[1].date(), june, 1, 0, 105, 0, 105),
        (sent_times[2].date(), may, 1, 200, 0, 200, 0),
    ]


def test_snapshot_backfill_recovers_respects_end_date_and_prunes_partitions(
    spark, small_dir, tmp_path
):
    with stopped_at(lambda table: True):
        backfill_customer_snapshots_query(spark, small_dir, tmp_path, date(2023, 3, 15))
    snapshots_df = backfill_customer_snapshots_query(
        spark, small_dir, tmp_path, date(2023, 3, 15)
    )
    assert_matches_sql(
        snapshots_df,
        small_dir,
        load_statement("customer_snapshots").replace("2025-01-01", "2023-03-01"),
    )
    february_df = snapshots_df.filter("snapshot_date = DATE '2023-02-01'")
    assert count_scanned_rows(february_df) == february_df.count() > 0
