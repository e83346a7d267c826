"""Exact percentiles and ntiles, without sorting a large group in a single task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlore.functions.money import EXACT_MONEY_TYPE
from cartlore.operators import windows
from cartlore.operators.slicing import SortKey, with_slice_ids
from cartlore.operators.windows import SlicedWindow

# Normalized sort key. It contains no nulls and always compares ascending, regardless of sort direction.
_SORT_KEY_SCHEMA = f"missing int, amount {EXACT_MONEY_TYPE}, id bigint"
_SORT_KEY_FIELDS = ("missing", "amount", "id")


def compute_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute interpolated percentiles of each group's non-null values as exact decimals.

    Spark's ``percentile`` collects a group's values in one task and returns a floating-point result. This
    numbers the rows with a sliced window and interpolates from the one or two rows around each percentile.

    Args:
        id_col: column used to break ties between equal values.
        percentiles: output column names mapped to integer percentages, such as ``{"median": 50}``.

    Returns:
        One row per group with a non-null value: the group columns, ``group_size`` and the percentile columns.
    """
    # The 1-based position of each percentile, scaled by 100 to keep it an integer.
    positions = {
        name: f"((group_size - 1) * {percentage} + 100)"
        for name, percentage in percentiles.items()
    }
    adjacent_positions = [
        f"{position} DIV 100 + {offset}"
        for position in positions.values()
        for offset in (0, 1)
    ]

    def interpolate(scaled_position: str) -> Column:
        weight_in_percent = F.expr(
            f"greatest(100 - abs(position * 100 - {scaled_position}), 0)"
        )
        weighted_sum = F.sum(
            F.col(value_col).cast(EXACT_MONEY_TYPE) * weight_in_percent
        )
        # Reduce the precision first so the product can gain two decimal places without rounding.
        return weighted_sum.cast("decimal(33,6)") * F.expr("0.01BD")

    values_df = df.select(*group_cols, value_col, id_col).dropna(subset=value_col)
    return (
        SlicedWindow(values_df, group_cols, [value_col, id_col])
        .with_columns(position=windows.row_number(), group_size=windows.group_size())
        .filter(f"position IN ({', '.join(adjacent_positions)})")
        .groupBy(*group_cols, "group_size")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )


def _build_sort_key(key: SortKey, id_col: str) -> Column:
    sign = "-" if key.descending else ""
    return F.struct(
        F.expr(f"{sign}int({key.column} IS NULL) AS missing"),
        F.expr(
            f"{sign}CAST(coalesce({key.column}, 0) AS {EXACT_MONEY_TYPE}) AS amount"
        ),
        F.expr(f"bigint({id_col}) AS id"),
    )


def _find_ntile_boundaries(
    stacked_df: DataFrame, num_tiles: int, num_orderings: int
) -> list[tuple[int, str]]:
    """Return (ordering index, JSON sort key) for the start of every tile after the first, in each ordering.

    Per-slice row counts identify the slices that contain a boundary, and only those slices are sorted.
    """
    sort_keys = [SortKey(name) for name in ("which", *_SORT_KEY_FIELDS)]
    sliced_df, num_slices = with_slice_ids(stacked_df, sort_keys)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    offsets = [
        0,
        *accumulate(slice_sizes.get(slice_id, 0) for slice_id in range(num_slices)),
    ]
    num_rows = offsets[-1] // num_orderings
    tile_ends = {
        i * (num_rows // num_tiles) + min(num_rows % num_tiles, i)
        for i in range(1, num_tiles)
    } - {num_rows}
    positions = [
        index * num_rows + end for index in range(num_orderings) for end in tile_ends
    ]
    slice_ids = [bisect_right(offsets, pos) - 1 for pos in positions]
    addresses = [
        f"{slice_id}:{pos - offsets[slice_id] + 1}"
        for slice_id, pos in zip(slice_ids, positions)
    ]
    slice_window = Window.partitionBy("_slice").orderBy(
        *(key.ordering() for key in sort_keys)
    )
    return (
        sliced_df.filter(F.col("_slice").isin(slice_ids))
        .withColumn(
            "address", F.concat_ws(":", "_slice", F.row_number().over(slice_window))
        )
        .filter(F.col("address").isin(addresses))
        .select("which", F.to_json(F.struct(*_SORT_KEY_FIELDS)))
        .collect()
    )


def with_ntiles(
    df: DataFrame, num_tiles: int, id_col: str, sort_keys: Mapping[str, SortKey]
) -> DataFrame:
    """Add a global ``ntile(num_tiles)`` for several numeric columns at once.

    Ties are broken by ascending ``id_col``, and remainder rows go to the earliest tiles, one each. Only the
    tile boundaries are collected. Rows are then assigned by comparing against them, which needs no shuffle.

    Args:
        df: a stored or materialized table.
        sort_keys: output column names mapped to their sort keys.
    """
    key_cols = [_build_sort_key(key, id_col) for key in sort_keys.values()]
    stacked_df = df.select(
        F.posexplode(F.array(*key_cols)).alias("which", "place")
    ).select("which", "place.*")
    tile_cols = [F.lit(1)] * len(key_cols)
    for index, boundary in _find_ntile_boundaries(stacked_df, num_tiles, len(key_cols)):
        tile_cols[index] += (
            key_cols[index] >= F.from_json(F.lit(boundary), _SORT_KEY_SCHEMA)
        ).cast("int")
    return df.withColumns(dict(zip(sort_keys, tile_cols)))
