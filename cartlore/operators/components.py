"""Connected components of an undirected graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.forest import resolve_roots
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, release, scratch_scope


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` of a materialized edge list with the smallest id in its ``component``.

    Each node takes its smallest neighbour as its parent if that id is lower than its own, and each
    resulting tree is contracted to a single node. Every node merges within two iterations, so the
    iteration count is logarithmic even when the graph is one long chain.
    """
    edges = edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b"))
    roots, remaining_edges = _contract_graph(edges)
    labels = roots.select("node", F.col("top").alias("component"))
    if remaining_edges.isEmpty():
        release(remaining_edges)
        return labels
    with scratch_scope(edges.sparkSession) as materialize_result:
        root_labels = connected_components(remaining_edges, "a", "b").withColumnRenamed(
            "component", "top"
        )
        labels = materialize_result(
            _relabel_nodes(labels, "component", root_labels, "node", labels).select(
                "node", "component"
            )
        )
    release(roots, remaining_edges)
    return labels


def _contract_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the tree root (``top``) of each ``node`` and the edges that remain between trees."""
    parent_links = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr("min(neighbour) FILTER (WHERE neighbour < node) AS parent"))
    )
    roots = resolve_roots(parent_links, "node", "parent")
    release(parent_links)
    hashed_edges = edges.withColumn("edge", F.xxhash64("a", "b"))
    contracted = _relabel_nodes(
        _relabel_nodes(hashed_edges, "a", roots, "edge", edges),
        "b",
        roots,
        "edge",
        edges,
    )
    remaining_edges = (
        contracted.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return roots, materialize(remaining_edges)


def _relabel_nodes(
    df: DataFrame, node_col: str, roots: DataFrame, spread_by: str, keys_like: DataFrame
) -> DataFrame:
    """Replace each id in ``node_col`` with its root, leaving unmatched ids unchanged."""
    lookup = roots.select(F.col("node").alias(node_col), "top")
    joined = join_lookup(
        df, lookup, node_col, "left", spread_by=spread_by, keys_like=keys_like
    )
    return joined.withColumn(node_col, F.coalesce("top", node_col)).drop("top")
