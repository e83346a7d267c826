"""Tables must round-trip through every file format, and malformed text input must raise an error."""

from __future__ import annotations

from datetime import date

import pytest

from cartlore.sources.formats import FORMATS, export
from cartlore.sources.readers import SchemaError, read_table
from cartlore.sources.schemas import CUSTOMERS, ORDER_FEED, ORDER_ITEM_FEED, ORDERS
from cartlore.sql import load_statement
from cartlore.streaming.order_state import stream_order_state_query
from tests.comparison import assert_matches_sql, collect_tuples

HEADER = ",".join(ORDERS.columns)


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize(
    "spec", [CUSTOMERS, ORDER_ITEM_FEED], ids=lambda spec: spec.name
)
def test_edge_case_values_round_trip(spark, awkward_dir, tmp_path, spec, file_format):
    export(
        read_table(spark, awkward_dir, spec),
        tmp_path / f"{spec.name}.{file_format}",
        file_format,
    )
    assert_matches_sql(
        read_table(spark, tmp_path, spec), awkward_dir, f"FROM {spec.name}"
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_stream_can_start_with_empty_source_directory(
    spark, awkward_dir, tmp_path, file_format
):
    feed_dir = tmp_path / f"order_feed.{file_format}"
    feed_dir.mkdir()
    assert stream_order_state_query(spark, tmp_path, tmp_path).isEmpty()

    export(
        read_table(spark, awkward_dir, ORDER_FEED), tmp_path / "prepared", file_format
    )
    for file in (tmp_path / "prepared").glob("part-*"):
        (feed_dir / file.name).hardlink_to(file)
    state_df = stream_order_state_query(spark, tmp_path, tmp_path)
    assert_matches_sql(state_df, awkward_dir, load_statement("current_order_state"))


def test_csv_resolves_columns_by_name_and_distinguishes_empty_string_from_null(
    spark, tmp_path
):
    lines = [
        "order_status,note,order_id,ship_date,order_date,customer_id",
        '"",x,1,,2025-01-05,7',
        ",y,2,,,",
    ]
    (tmp_path / "shop_orders.csv").write_text("\n".join(lines))
    expected = [(1, 7, date(2025, 1, 5), None, ""), (2, None, None, None, None)]
    assert collect_tuples(read_table(spark, tmp_path, ORDERS)) == expected


def test_missing_table_or_csv_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        read_table(spark, tmp_path, ORDERS)
    (tmp_path / "shop_orders.csv").write_text(HEADER.replace("ship_date", "shipped"))
    with pytest.raises(SchemaError, match="ship_date"):
        read_table(spark, tmp_path, ORDERS)


# Both files are deliberately corrupted with a synthetic value.
@pytest.mark.parametrize(
    ("file_format", "text"),
    [("csv", f"{HEADER}\nfirst,,,,"), ("json", '{"order_id": "first"}')],
)
def test_malformed_value_fails_job(spark, tmp_path, file_format, text):
    (tmp_path / f"shop_orders.{file_format}").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table(spark, tmp_path, ORDERS).collect()
