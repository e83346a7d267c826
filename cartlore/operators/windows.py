"""Exact window functions over groups too large for one task, up to the whole table.

Spark's ``Window`` sorts each group in a single task. Here the rows are range-partitioned once into
similarly sized slices, which splits large groups, and the window is evaluated per slice. State from other
slices (the carry), such as the preceding row count, is then joined in from a table with one or two rows
per slice. Slice boundaries affect task balance but never the results.

Null sorts as the largest value throughout: last when ascending and first when descending.

    SlicedWindow(orders, ["customer_id"], ["order_date", "order_id"]).with_columns(
        order_number=row_number(), cumulative_revenue=running_sum("revenue")
    )
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlore.functions.money import coalesce_zero
from cartlore.operators.joins import null_safe_join
from cartlore.operators.lineage import cached, materialize
from cartlore.operators.slicing import SortKey, with_slice_ids

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def descending(column: str) -> SortKey:
    """Return a descending sort key with nulls first."""
    return SortKey(column, descending=True)


@dataclass(frozen=True)
class WindowFunction:
    """A window function evaluated in three phases. The last two may use a row's ``_position`` in its slice.

    Attributes:
        local: computes the result within one slice, given a window over the group's rows in that slice.
        carry: computes the cross-slice state, given the local result and a window over the group's slices. It
            aggregates each slice's rows, optionally using their sort ``_key``, and windows those aggregates.
        finish: combines the local result with the carry, which is null for groups that fit in one slice.
    """

    local: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, Column], Column]


def _count_preceding_rows(window: WindowSpec) -> Column:
    return coalesce_zero(
        F.sum(F.count("*")).over(window.rowsBetween(*_PRECEDING_FRAME))
    )


def _ties_with_previous_slice(window: WindowSpec) -> Column:
    """Check whether a slice's first sort key equals the previous slice's last sort key."""
    return F.equal_null(
        F.min_by("_key", "_position"), F.lag(F.max_by("_key", "_position")).over(window)
    )


def _add_offset(local: Column, offset: Column) -> Column:
    return local + coalesce_zero(offset)


def _as_bigint(rank_expr: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: rank_expr.over(window).cast("long")


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return WindowFunction(
        _as_bigint(F.row_number()),
        lambda _, window: _count_preceding_rows(window),
        _add_offset,
    )


def rank() -> WindowFunction:
    """Return the rank within the group, with gaps after ties."""

    def carry(local: Column, window: WindowSpec) -> Column:
        offset = _count_preceding_rows(window)
        is_tied = _ties_with_previous_slice(window)
        max_local_rank = F.max(local)
        last_new_rank = F.when((max_local_rank > 1) | ~is_tied, offset + max_local_rank)
        tied_rank = F.when(
            is_tied, F.max(last_new_rank).over(window.rowsBetween(*_PRECEDING_FRAME))
        )
        return F.struct(offset.alias("offset"), tied_rank.alias("tied_rank"))

    def finish(local: Column, carry_col: Column) -> Column:
        return F.coalesce(
            F.when(local == 1, carry_col["tied_rank"]),
            _add_offset(local, carry_col["offset"]),
        )

    return WindowFunction(_as_bigint(F.rank()), carry, finish)


def dense_rank() -> WindowFunction:
    """Return the rank within the group, without gaps after ties."""

    def carry(local: Column, window: WindowSpec) -> Column:
        boundary_ties = F.count_if(_ties_with_previous_slice(window)).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        return (
            F.sum(F.max(local)).over(window.rowsBetween(*_PRECEDING_FRAME))
            - boundary_ties
        )

    return WindowFunction(_as_bigint(F.dense_rank()), carry, _add_offset)


def running_sum(column: str) -> WindowFunction:
    """Return the cumulative sum including the current row, or null before the first non-null value."""
    return WindowFunction(
        local=lambda window: F.sum(column).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        carry=lambda _, window: F.sum(F.sum(column)).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=lambda local, preceding_sum: F.coalesce(
            _add_offset(local, preceding_sum), preceding_sum
        ),
    )


def last_non_null(column: str) -> WindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowFunction(
        local=lambda window: F.last(column, True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        carry=lambda local, window: F.last(F.max_by(local, "_position"), True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=F.coalesce,
    )


def lag(column: str) -> WindowFunction:
    """Return the previous row's value, or null for the first row in the group."""
    return WindowFunction(
        local=F.lag(column).over,
        carry=lambda _, window: F.lag(F.max_by(column, "_position")).over(window),
        finish=lambda local, prev_value: F.when(
            F.expr("_position = 1"), prev_value
        ).otherwise(local),
    )


def lead(column: str) -> WindowFunction:
    """Return the next row's value, or null for the last row in the group."""
    return WindowFunction(
        local=F.lead(column).over,
        carry=lambda _, window: F.lead(F.min_by(column, "_position")).over(window),
        finish=lambda local, next_value: F.when(
            F.expr("_position = _last_position"), next_value
        ).otherwise(local),
    )


def _group_aggregate(
    aggregate: Column, combine: Callable[[Column], Column]
) -> WindowFunction:
    return WindowFunction(
        local=lambda window: aggregate.over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        carry=lambda _, window: combine(aggregate).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        finish=lambda local, combined: F.coalesce(combined, local),
    )


def group_size(column: str = "*") -> WindowFunction:
    """Return the group's row count, or its non-null count for the given column."""
    return _group_aggregate(F.count(column), F.sum)


def group_sum(column: str) -> WindowFunction:
    """Return the sum over the whole group."""
    return _group_aggregate(F.sum(column), F.sum)


def group_min(column: str) -> WindowFunction:
    """Return the minimum over the whole group."""
    return _group_aggregate(F.min(column), F.min)


class SlicedWindow:
    """A partitioned, ordered window over a DataFrame that splits large groups into slices.

    Args:
        order_by: must be unique within a group, unless only ranks and group aggregates are computed.
        spread_ties_by: for ranks and group aggregates, a column that varies among tied rows. It lets
            a heavily skewed sort value be spread across several slices.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str | SortKey],
        spread_ties_by: str | None = None,
    ):
        self._rows = df
        self._groups = list(partition_by)
        self._order = [
            SortKey(key) if isinstance(key, str) else key for key in order_by
        ]
        self._tie_breakers = [spread_ties_by] if spread_ties_by else []

    def with_columns(self, **functions: WindowFunction) -> DataFrame:
        """Return the DataFrame with a column added for each named window function."""
        slice_order = [
            *map(SortKey, self._groups),
            *self._order,
            *map(SortKey, self._tie_breakers),
        ]
        with cached(self._rows) as df:
            sliced_df, num_slices = with_slice_ids(df, slice_order)
            windowed_df = materialize(
                self._window_each_slice(sliced_df, num_slices, functions)
            )
        results = {name: F.col(f"_local_{name}") for name in functions}
        if num_slices > 1:
            # Safe to broadcast: each boundary splits at most one group, giving fewer than two carry rows per slice.
            carry_df = F.broadcast(self._carries(windowed_df, functions))
            for name, function in functions.items():
                final_col = function.finish(results[name], F.col(f"_carry_{name}"))
                results[name] = final_col.cast(
                    windowed_df.schema[f"_local_{name}"].dataType
                )
            windowed_df = null_safe_join(
                windowed_df, carry_df, ["_slice", *self._groups], "left"
            )
        return windowed_df.select(
            *self._rows.columns,
            *(result.alias(name) for name, result in results.items()),
        )

    def _window_each_slice(
        self, df: DataFrame, num_slices: int, functions: Mapping[str, WindowFunction]
    ) -> DataFrame:
        ordering = [key.ordering() for key in self._order]
        window = Window.partitionBy("_slice", *self._groups).orderBy(*ordering)
        local_cols = {
            f"_local_{name}": function.local(window)
            for name, function in functions.items()
        }
        # Partition by slice id, since the window's default hash partitioning would give some tasks several slices.
        return df.repartitionById(num_slices, "_slice").withColumns(
            {"_position": F.row_number().over(window), **local_cols}
        )

    def _carries(
        self, windowed_df: DataFrame, functions: Mapping[str, WindowFunction]
    ) -> DataFrame:
        """Return one carry row per group and slice, for groups that span multiple slices."""
        window = Window.partitionBy(*self._groups).orderBy("_slice")
        carry_cols = (
            function.carry(F.col(f"_local_{name}"), window).alias(f"_carry_{name}")
            for name, function in functions.items()
        )
        slice_count = F.count("_slice").over(window.rowsBetween(*_UNBOUNDED_FRAME))
        return (
            windowed_df.withColumn(
                "_key", F.struct(*(key.column for key in self._order))
            )
            .groupBy(*self._groups, "_slice")
            .agg(
                F.count("*").alias("_last_position"),
                slice_count.alias("_slice_count"),
                *carry_cols,
            )
            .filter("_slice_count > 1")
        )
