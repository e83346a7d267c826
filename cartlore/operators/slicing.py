"""Split a sort order into similarly sized ranges (slices), using boundaries that are sampled once and then fixed.

Spark's range partitioner resamples its boundaries for every job, and a row's partition is known only after a shuffle.
Here the slice id is a column expression, so rows can be counted, filtered or repartitioned by it deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartlore.operators.sizing import (
    estimate_size_bytes,
    is_aqe_coalesce_enabled,
    get_shuffle_partitions,
)

# With AQE coalescing enabled, slices are sized to reach at least one of these minimums.
_MIN_SLICE_ROWS = 100_000
_MIN_SLICE_BYTES = 8 << 20

_SAMPLED_ROWS_PER_SLICE = 100
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction. Null sorts as the largest value."""

    column: str
    descending: bool = False

    def ordering(self) -> Column:
        return (
            F.desc_nulls_first(self.column)
            if self.descending
            else F.asc_nulls_last(self.column)
        )


def with_slice_ids(
    df: DataFrame, sort_keys: Sequence[SortKey]
) -> tuple[DataFrame, int]:
    """Add a ``_slice`` id that is non-decreasing in sort order, and return the result with the slice count.

    The slice count is capped at the number of shuffle partitions, and only the boundaries are collected. The input
    is counted and sampled to find them, so it should be stored or cached.
    """
    keys_df = df.select(*dict.fromkeys(key.column for key in sort_keys))
    count = df.count()
    boundaries = _sample_slice_boundaries(
        keys_df, sort_keys, _slice_count(df, count), count
    )
    if not boundaries:
        return df.withColumn("_slice", F.lit(0)), 1
    at_or_after = "true"
    for key in reversed(sort_keys):
        lower, upper = (
            (key.column, f"_cut.{key.column}")
            if key.descending
            else (f"_cut.{key.column}", key.column)
        )
        at_or_after = f"if({lower} <=> {upper}, {at_or_after}, coalesce({lower} < {upper}, {upper} IS NULL))"
    # Binary search for the number of boundaries at or before each row.
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(boundaries).bit_length()))
    )
    should_advance = f"exists(array(get(_cuts, _at + _step - 1)), _cut -> _cut IS NOT NULL AND {at_or_after})"
    slice_id = F.expr(
        f"aggregate(array({steps}), 0, (_at, _step) -> if({should_advance}, _at + _step, _at))"
    )
    boundaries_col = F.from_json(
        F.lit(f"[{', '.join(boundaries)}]"), ArrayType(keys_df.schema), _JSON_OPTIONS
    )
    return (
        df.withColumn("_cuts", boundaries_col)
        .withColumn("_slice", slice_id)
        .drop("_cuts"),
        len(boundaries) + 1,
    )


def _slice_count(df: DataFrame, count: int) -> int:
    max_slices = min(get_shuffle_partitions(df.sparkSession), count)
    if not is_aqe_coalesce_enabled(df.sparkSession):
        return max_slices
    return min(
        max_slices,
        ceil(
            max(
                count / _MIN_SLICE_ROWS,
                estimate_size_bytes(df.select("*")) / _MIN_SLICE_BYTES,
            )
        ),
    )


def _sample_slice_boundaries(
    keys_df: DataFrame, sort_keys: Sequence[SortKey], num_slices: int, count: int
) -> list[str]:
    """Return the start key of every slice after the first as JSON, using a sample small enough for one task."""
    if num_slices <= 1:
        return []
    window = Window.orderBy(*(key.ordering() for key in sort_keys))
    sample_df = keys_df.sample(
        min(_SAMPLED_ROWS_PER_SLICE * num_slices / count, 1.0), seed=0
    )
    tiled_df = sample_df.select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("key"),
        F.ntile(num_slices).over(window).alias("tile"),
        F.row_number().over(window).alias("place"),
    )
    return [
        key
        for _, key in sorted(
            tiled_df.filter("tile > 1")
            .groupBy("tile")
            .agg(F.min_by("key", "place"))
            .collect()
        )
    ]
