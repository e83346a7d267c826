"""Resolve the roots of a parent-child hierarchy by pointer jumping.

Each iteration joins a node to its furthest known ancestor and appends that ancestor's path, at least
doubling the distance covered. A chain of a million nodes takes at most twenty iterations rather
than a million, there is no depth limit, and cycles need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, release
from cartlore.operators.sizing import fits_broadcast

ROOT, MISSING, CYCLE = "root", "missing", "cycle"

# When the nodes can be broadcast, extra hops need no shuffle and reduce the number of iterations.
_HOPS_WHEN_BROADCAST = 3


@dataclass(frozen=True)
class PathAggregator:
    """An aggregation over a node's ancestor path, such as concatenating names.

    Attributes:
        start: the initial value for a single node.
        combine: an associative function that merges the values of an ancestor and a descendant path segment.
    """

    start: Column
    combine: Callable[[Column, Column], Column]


def resolve_roots(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    aggregator: PathAggregator | None = None,
) -> DataFrame:
    """Resolve each node to its topmost ancestor. Node ids must be unique integers.

    Returns:
        One row per ``node``. Its ``ending`` is ``ROOT`` (a null parent), ``MISSING`` (a dangling parent
        reference, whose id is in ``above``) or ``CYCLE``. Except for cycles, ``top`` is the topmost
        ancestor, and ``depth`` and the aggregated ``trail`` cover the path from there to the node.
    """
    # A path is marked as a cycle until it reaches a root or a missing parent.
    state = nodes.select(
        F.col(id_col).alias("node"),
        F.col(id_col).alias("top"),
        F.col(parent_col).alias("above"),
        F.lit(1).cast("long").alias("depth"),
        F.when(F.col(parent_col).isNull(), ROOT).otherwise(CYCLE).alias("ending"),
        *([aggregator.start.alias("trail")] if aggregator else []),
    )
    search_depth = 1
    while True:
        state, growth_factor = _jump_pointers(state, aggregator)
        search_depth *= growth_factor
        unresolved_count, max_resolved_depth = state.selectExpr(
            f"count_if(ending = '{CYCLE}')",
            f"max(depth + int(ending = '{MISSING}')) FILTER (WHERE ending != '{CYCLE}')",
        ).first()
        # Any longer acyclic path would contain a resolved path of length exactly search_depth.
        if not unresolved_count or max_resolved_depth != search_depth:
            return state


def _jump_pointers(
    state: DataFrame, aggregator: PathAggregator | None
) -> tuple[DataFrame, int]:
    """Extend all unresolved paths, release the old state, and return the new state and path growth factor."""
    ancestors = state.select(
        F.col("node").alias("target"), F.struct("*").alias("upper")
    )
    hops = _HOPS_WHEN_BROADCAST if fits_broadcast(ancestors) else 1
    next_state = state
    for _ in range(hops):
        next_state = _extend_paths(next_state, ancestors, aggregator)
    next_state = materialize(next_state)
    release(state)
    return next_state, 1 + hops


def _extend_paths(
    state: DataFrame, ancestors: DataFrame, aggregator: PathAggregator | None
) -> DataFrame:
    """Extend each unresolved path with the path of its next ancestor."""
    descendants = state.withColumn(
        "target", F.expr(f"if(ending = '{CYCLE}', above, NULL)")
    )
    joined = join_lookup(descendants, ancestors, "target", "left", spread_by="node")
    columns = [
        F.col("node"),
        F.expr("coalesce(upper.top, top) AS top"),
        F.expr("if(upper IS NULL, above, upper.above) AS above"),
        F.expr("depth + coalesce(upper.depth, 0) AS depth"),
        F.expr(
            f"if(target IS NULL, ending, coalesce(upper.ending, '{MISSING}')) AS ending"
        ),
    ]
    if aggregator:
        combined = aggregator.combine(F.col("upper.trail"), F.col("trail"))
        columns.append(
            F.when(F.isnull("upper"), F.col("trail")).otherwise(combined).alias("trail")
        )
    return joined.select(*columns)


def find_unrooted_nodes(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Find nodes with no path to a root and report the cause.

    Returns:
        ``node``, its ``ending``, whether it is itself ``on_cycle``, and the ``cause``: the missing
        parent id, or the smallest id on the cycle.
    """
    min_id_aggregator = PathAggregator(F.col(id_col), F.least)
    paths = resolve_roots(nodes, id_col, parent_col, min_id_aggregator)
    orphans = paths.filter(F.col("ending") == MISSING).selectExpr(
        "node", "ending", "false AS on_cycle", "above AS cause"
    )
    state = paths.filter(F.col("ending") == CYCLE)
    while True:
        ancestor_min_ids = state.selectExpr("node AS above", "trail AS cause")
        jump_targets = state.selectExpr("above AS node", "true AS on_cycle").distinct()
        classified = materialize(
            join_lookup(state, ancestor_min_ids, "above", spread_by="node").join(
                jump_targets, "node", "left"
            )
        )
        # The jump targets are exactly the cycle nodes once jumping only permutes them. Each cycle's
        # minimum id is known once every path segment has the same minimum as the next.
        converged = classified.filter("on_cycle").selectExpr(
            "count(*) = count(DISTINCT above) AND count_if(trail != cause) = 0"
        )
        if converged.first()[0]:
            cyclic = classified.fillna({"on_cycle": False}).select(*orphans.columns)
            return orphans.unionByName(cyclic)
        release(classified)
        state, _ = _jump_pointers(state, min_id_aggregator)
