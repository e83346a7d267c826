"""Compare salted joins, range-pruned lookups and the as-of join with their unoptimized equivalents."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from cartlore.operators.asof import with_next_event
from cartlore.operators.joins import SkewProfile, null_safe_join, join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.messages import near_keys, filter_new_rows
from tests.comparison import (
    assert_same_rows,
    largest_task_share,
    explain_plan,
    session_settings,
    collect_tuples,
    measure_row_metrics,
)


@pytest.fixture(scope="module")
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7L WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return materialize(spark.range(9000).selectExpr(key_expr, "id"))


@pytest.fixture(scope="module")
def lookup(spark):
    return materialize(
        spark.range(-1, 400).selectExpr("nullif(id, -1) AS key", "id * 2 AS payload")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = join_lookup(facts, lookup, "key", how, spread_by="id")
    null_safe_df = join_lookup(
        facts, lookup, "key", how, spread_by="id", null_matches=True
    )
    assert "_salt" in explain_plan(salted_df)
    assert_same_rows(
        collect_tuples(salted_df), collect_tuples(facts.join(lookup, "key", how))
    )
    assert_same_rows(
        collect_tuples(null_safe_df),
        collect_tuples(null_safe_join(facts, lookup, ["key"], how)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_are_distributed_across_tasks(spark, facts, lookup):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    ):
        assert largest_task_share(facts.join(lookup, "key", "left")) > 0.33
        assert (
            largest_task_share(
                join_lookup(facts, lookup, "key", "left", spread_by="id")
            )
            < 0.08
        )


def test_skew_profile_finds_hot_values_for_all_keys_in_one_scan(spark, facts):
    profile = SkewProfile(facts, ["key"], ["id"])
    shares_per_key = []
    assert (
        measure_row_metrics(
            spark,
            lambda: shares_per_key.extend(map(profile.hot_shares, (["key"], ["id"]))),
        ).read
        == 9000
    )
    assert [len(hot_shares) for hot_shares in shares_per_key] == [2, 0]


def test_small_lookup_is_broadcast_without_salting(facts, lookup):
    plan = explain_plan(join_lookup(facts, lookup, "key", spread_by="id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_lookup_is_prefiltered_by_keys_of_small_fact_table(spark, facts, how):
    large_lookup_df = materialize(
        spark.range(-1, 300_000, 2).selectExpr(
            "nullif(id, -1) AS key", "xxhash64(id) AS payload"
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = join_lookup(facts, large_lookup_df, "key", how, spread_by="id")
        null_safe_df = join_lookup(
            facts, large_lookup_df, "key", how, spread_by="id", null_matches=True
        )
        assert "BroadcastHashJoin LeftSemi" in explain_plan(joined_df)
        assert_same_rows(
            collect_tuples(joined_df),
            collect_tuples(facts.join(large_lookup_df, "key", how)),
        )
        assert_same_rows(
            collect_tuples(null_safe_df),
            collect_tuples(null_safe_join(facts, large_lookup_df, ["key"], how)),
        )


@pytest.mark.usefixtures("as_if_large")
def test_outlier_key_does_not_trigger_full_scan(spark):
    stored_df = materialize(spark.range(100_000))
    batch_df = spark.range(99_990, 100_010).union(spark.range(5, 6))
    pruned_df = near_keys(stored_df, batch_df, "id")
    assert pruned_df.count() == 11
    assert "GreaterThanOrEqual(id,99990)" in explain_plan(pruned_df)
    assert sorted(collect_tuples(filter_new_rows(batch_df, stored_df, "id"))) == [
        (key,) for key in range(100_000, 100_010)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sparse_and_outlier_keys_get_separate_ranges(spark):
    batch_df = (
        spark.range(0, 100_000, 2000)
        .union(spark.range(99_000, 100_000))
        .union(spark.range(2**50, 2**50 + 1))
    )
    assert near_keys(materialize(spark.range(100_000)), batch_df, "id").count() == 1050


@pytest.mark.usefixtures("as_if_large")
def test_range_pruning_handles_int64_bounds_and_empty_batch(spark):
    boundary_df = materialize(
        spark.createDataFrame([(-(2**63),), (0,), (2**63 - 1,)], "id long")
    )
    assert near_keys(boundary_df, boundary_df, "id").count() == 3
    assert near_keys(boundary_df, boundary_df.limit(0), "id").count() == 0


def test_asof_join_matches_first_event_at_or_after_row_time(spark):
    rng = Random(0)

    def generate_events(count: int) -> list[tuple]:
        times = [
            datetime(2025, 3, 9) + timedelta(minutes=rng.randrange(300))
            for _ in range(count)
        ]
        return [
            (rng.choice([1, 1, 1, 2, 3, None]), time, event_id)
            for event_id, time in enumerate(times)
        ]

    rows = generate_events(900)
    events = generate_events(200)
    input_dfs = [
        spark.createDataFrame(records, "key long, time timestamp_ntz, id long")
        for records in (rows, events)
    ]
    matched_df = with_next_event(*input_dfs, "key", F.col("time"), "id", "time", "id")
    expected = {
        row_id: min(
            (event for event in events if key and event[0] == key and event[1] >= time),
            default=None,
        )
        for key, time, row_id in rows
    }
    assert dict(collect_tuples(matched_df.select("id", "event"))) == expected
