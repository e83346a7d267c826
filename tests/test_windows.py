"""Sliced windows, ntiles and percentiles must match Spark's single-task built-ins and avoid task skew."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlore.operators import windows
from cartlore.operators.lineage import materialize
from cartlore.operators.quantiles import compute_percentiles, with_ntiles
from cartlore.operators.slicing import SortKey
from cartlore.operators.windows import SlicedWindow, descending
from tests.comparison import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    session_settings,
    collect_tuples,
    measure_row_metrics,
)


@pytest.fixture(scope="module", autouse=True)
def several_slices(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a third of the rows have a null group key, and half of the values are null or 7."""
    return materialize(
        spark.range(-3000, 3000).selectExpr(
            "id",
            "CASE pmod(id, 3) WHEN 0 THEN NULL WHEN 1 THEN 'large' ELSE string(pmod(hash(id), 200)) END AS team",
            "CAST(CASE pmod(hash(id, 1), 4) WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE hash(id, 2) % 500 / 4 END"
            " AS decimal(38,6)) AS value",
        )
    )


def largest_sorted_share(windowed_df) -> float:
    """Return the largest fraction of rows sorted by a single task. Each sort task writes one file."""
    row_counts = [pq.read_metadata(file).num_rows for file in windowed_df.inputFiles()]
    return max(row_counts) / sum(row_counts)


def native_sort_order(key: SortKey):
    return (
        F.desc_nulls_first(key.column)
        if key.descending
        else F.asc_nulls_last(key.column)
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("key", [SortKey("value"), descending("value")])
def test_sliced_window_functions_match_native_window(rows, groups, key):
    window = Window.partitionBy(*groups).orderBy(native_sort_order(key), "id")
    group_window = Window.partitionBy(*groups)
    function_pairs = [
        (windows.row_number(), F.row_number().over(window)),
        (windows.running_sum("value"), F.sum("value").over(window)),
        (windows.last_non_null("value"), F.last("value", True).over(window)),
        (windows.lag("value"), F.lag("value").over(window)),
        (windows.lead("value"), F.lead("value").over(window)),
        (windows.group_size(), F.count("*").over(group_window)),
        (windows.group_sum("value"), F.sum("value").over(group_window)),
        (windows.group_min("value"), F.min("value").over(group_window)),
    ]
    sliced_window = SlicedWindow(rows, groups, [key, "id"])
    actual = sliced_window.with_columns(
        **{f"f{index}": function for index, (function, _) in enumerate(function_pairs)}
    )
    assert_same_rows(
        collect_tuples(actual),
        collect_tuples(rows.select("*", *(native for _, native in function_pairs))),
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("width", [1, 4, 37])
def test_ranks_are_exact_for_any_number_of_slices(spark, rows, groups, width):
    window = Window.partitionBy(*groups).orderBy(F.desc_nulls_first("value"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": width}):
        sliced_window = SlicedWindow(
            rows, groups, [descending("value")], spread_ties_by="id"
        )
        actual = collect_tuples(
            sliced_window.with_columns(
                rank=windows.rank(), dense_rank=windows.dense_rank()
            )
        )
    assert_same_rows(
        actual,
        collect_tuples(
            rows.select("*", F.rank().over(window), F.dense_rank().over(window))
        ),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a"]), st.sampled_from([None, 0, 1, 2])),
        min_size=4,
        max_size=24,
    )
)
def test_ranks_are_exact_across_very_small_slices(spark, records):
    records_with_ids = [(*record, row_id) for row_id, record in enumerate(records)]
    df = spark.createDataFrame(
        records_with_ids, "team string, value int, id int"
    ).coalesce(1)
    window = Window.partitionBy("team").orderBy(F.asc_nulls_last("value"))
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 9}
    ):
        sliced_window = SlicedWindow(df, ["team"], ["value"], spread_ties_by="id")
        actual = collect_tuples(
            sliced_window.with_columns(
                rank=windows.rank(), dense_rank=windows.dense_rank()
            )
        )
    assert_same_rows(
        actual,
        collect_tuples(
            df.select("*", F.rank().over(window), F.dense_rank().over(window))
        ),
    )


def test_skewed_groups_and_values_are_distributed_across_tasks(spark, rows):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    ):
        numbered_df = SlicedWindow(rows, ["team"], ["value", "id"]).with_columns(
            place=windows.row_number()
        )
        ranked_df = SlicedWindow(rows, [], ["value"], spread_ties_by="id").with_columns(
            place=windows.rank()
        )
        assert largest_sorted_share(numbered_df) < 0.12
        assert largest_sorted_share(ranked_df) < 0.12


def test_window_shuffles_once_and_ntiles_shuffle_few_rows(spark, rows):
    window = SlicedWindow(rows, ["team"], ["value", "id"])
    assert (
        measure_row_metrics(
            spark, lambda: window.with_columns(place=windows.row_number())
        ).shuffled
        < 1.1 * 6000
    )
    large_df = materialize(spark.range(100_000).selectExpr("id", "hash(id) AS value"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 32}):
        ntile_metrics = measure_row_metrics(
            spark, lambda: with_ntiles(large_df, 5, "id", {"tile": SortKey("value")})
        )
    assert ntile_metrics.shuffled < 20_000 and ntile_metrics.written == 0


def test_strings_are_ranked_in_descending_order(rows):
    actual = SlicedWindow(
        rows, [], [descending("team")], spread_ties_by="id"
    ).with_columns(place=windows.rank())
    expected = rows.select(
        "*", F.rank().over(Window.orderBy(F.desc_nulls_first("team")))
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


@pytest.mark.parametrize("size", [0, 1, 3, 5, 7, 64, 5999])
def test_ntiles_match_native_ntile(rows, size):
    subset_df = rows.filter(F.col("id") < size - 3000)
    sort_keys = {"rising": SortKey("value"), "falling": descending("value")}
    ntile_columns = (
        F.ntile(5).over(Window.orderBy(native_sort_order(key), "id"))
        for key in sort_keys.values()
    )
    expected = subset_df.select("*", *ntile_columns)
    assert_same_rows(
        collect_tuples(with_ntiles(subset_df, 5, "id", sort_keys)),
        collect_tuples(expected),
    )


def test_percentiles_match_native_percentile(rows):
    percentiles = {f"p{percentage}": percentage for percentage in (0, 25, 50, 95, 100)}
    actual = compute_percentiles(rows, ["team"], "value", "id", percentiles)
    expected = (
        rows.dropna(subset="value")
        .groupBy("team")
        .agg(
            F.count("*"),
            *(
                F.percentile("value", percentage / 100)
                for percentage in percentiles.values()
            ),
        )
    )
    assert_same_rows(
        collect_tuples(
            actual.withColumns(
                {name: F.col(name).cast("double") for name in percentiles}
            )
        ),
        collect_tuples(expected),
    )


def test_median_preserves_decimal_precision(spark):
    values = [
        (1, Decimal("1000000000000000.000001")),
        (2, Decimal("1000000000000000.000002")),
    ]
    df = spark.createDataFrame(values, "id long, value decimal(38,6)")
    assert compute_percentiles(
        df, [], "value", "id", {"median": 50}
    ).first().median == Decimal("1000000000000000.0000015")
