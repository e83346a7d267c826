"""Streaming queries must produce the same result regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random
from shutil import copytree, ignore_patterns

import pytest

from cartlore.sources.readers import read_stream
from cartlore.sources.schemas import (
    FEEDS,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
    STORED_TABLES,
)
from cartlore.sql import load_statement
from cartlore.streaming.category_demand import stream_category_demand_query
from cartlore.streaming.cohort_retention import stream_cohort_retention_query
from cartlore.streaming.daily_sales import stream_daily_sales_query
from cartlore.streaming.line_validation import stream_line_validation_query
from cartlore.streaming.order_line_match import stream_order_line_match_query
from cartlore.streaming.order_state import OrderState, stream_order_state_query
from cartlore.streaming.reorder_cadence import stream_reorder_cadence_query
from tests.comparison import assert_matches_sql, session_settings
from tests.shops import make_edge_case_shop, write_rows

# SQL statement name -> (streaming job, streaming sources, last table committed in each micro-batch).
STREAMS = {
    "current_order_state": (stream_order_state_query, [ORDER_FEED], "seen_messages"),
    "line_validation_outcomes": (
        stream_line_validation_query,
        [ORDER_ITEM_FEED],
        "quarantine",
    ),
    "current_daily_sales": (stream_daily_sales_query, [ORDER_ITEMS], "counted_orders"),
    "dated_cohort_retention": (stream_cohort_retention_query, [ORDERS], "retention"),
    "current_reorder_cadence": (
        stream_reorder_cadence_query,
        [ORDERS],
        "purchase_stats",
    ),
    "order_line_matches": (
        stream_order_line_match_query,
        [ORDER_FEED, ORDER_ITEM_FEED],
        "order_messages",
    ),
    "moving_category_demand": (
        stream_category_demand_query,
        [ORDER_ITEM_FEED],
        "seen_messages",
    ),
}


def write_input_batch(data_dir: Path, streaming_specs: list, batch_index: int) -> str:
    """Write a random third of each streaming source as a new file. Static tables are written in full with batch 0."""
    shop = make_edge_case_shop(seed=2)
    for spec in (*STORED_TABLES, *FEEDS):
        rows = shop[spec.name]
        path = data_dir / f"{spec.name}.parquet"
        if spec in streaming_specs:
            write_rows(
                path / f"part-{batch_index}.parquet",
                spec,
                Random(0).sample(rows, len(rows))[batch_index::3],
            )
        elif batch_index == 0:
            write_rows(path, spec, rows)
    return str(data_dir)


def test_running_stream_ingests_new_files_and_quarantines_null_keys(spark, tmp_path):
    data_dir = write_input_batch(tmp_path / "input", [ORDER_FEED], 0)
    job = OrderState(spark, tmp_path)
    query = job.start(read_stream(spark, data_dir, ORDER_FEED), every="1 second")
    try:
        query.processAllAvailable()
        staging_dir = Path(write_input_batch(tmp_path / "prepared", [ORDER_FEED], 1))
        new_file = "order_feed.parquet/part-1.parquet"
        Path(data_dir, new_file).hardlink_to(staging_dir / new_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), data_dir, load_statement("current_order_state"))
    assert_matches_sql(
        job.set_aside.read(),
        data_dir,
        "SELECT DISTINCT * FROM order_feed WHERE order_id IS NULL",
    )


@pytest.mark.parametrize("name", ["order_line_matches", "moving_category_demand"])
def test_dst_transition_in_session_time_zone_does_not_affect_results(
    spark, awkward_dir, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(
            STREAMS[name][0](spark, awkward_dir), awkward_dir, load_statement(name)
        )


def test_missing_checkpoint_fails_stream_instead_of_skipping_input(spark, tmp_path):
    stream_daily_sales_query(
        spark,
        write_input_batch(tmp_path / "input", [ORDER_ITEMS], 0),
        tmp_path / "first",
    )
    copytree(
        tmp_path / "first", tmp_path / "copy", ignore=ignore_patterns("_checkpoint")
    )
    data_dir = write_input_batch(tmp_path / "input", [ORDER_ITEMS], 1)
    for _ in range(2):
        with pytest.raises(Exception, match="restore the checkpoint"):
            stream_daily_sales_query(spark, data_dir, tmp_path / "copy")
