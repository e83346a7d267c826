"""An exact Jaccard self-join of shingle sets using vertical partitioning (based on Rong et al., 2017).

The global n-gram order is partitioned into fragments, which splits every set into segments. A pair's overlap is
computed independently in each fragment, from just the two segments, and the partial overlaps are summed per pair.

Only candidate pairs are verified. Matching sets share one of their rarest shingles, so both appear in that
shingle's bucket (prefix filtering). Size, position and parity filters prune most other pairs with no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlore.llm.shingles import PARITY_WORDS, SEGMENTS
from cartlore.operators.components import connected_components
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, release

_POSTING_COLUMNS = ("node", "size", "reach", "typicality")

# Large buckets are salted into tiles of about this many members, each compared in a separate task.
_TILE_MEMBERS = 256

# Growth factor for the number of pivots per bucket in each successive round.
_PIVOT_GROWTH = 64


class SetJoin:
    """Jaccard similarity self-join over distinct, non-empty sets.

    Args:
        sets: the materialized output of ``build_segmented_sets``.
        threshold: the minimum Jaccard similarity (intersection over union) for two sets to match.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._sets = sets
        self._numerator = threshold.numerator
        self._denominator = threshold.denominator

    def links(self) -> DataFrame:
        """Return one row per matching pair, with ``pivot``, ``node``, ``overlap`` and ``combined_size``."""
        postings = self._prefix_postings()
        buckets = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        members = join_lookup(postings, buckets, "shingle", spread_by="node")
        all_pivots = members.withColumns(
            {"component": F.col("node"), "is_pivot": F.lit(True)}
        )
        candidates = self._candidates(materialize(all_pivots), by_parity=True)
        return self._verified(candidates.select("pivot", "node", "combined_size"))

    def components(self) -> DataFrame:
        """Label each ``node`` with the smallest node in its connected ``component``, omitting that node itself.

        A large cluster of near-duplicates has quadratically many edges, but few are needed to connect it. Each round
        therefore compares a bucket's members only with selected pivots, skips pairs in the same component, and then
        drops the pivots. A bucket is resolved once its remaining members share a component, so no connection is missed.
        The first pivot is the member most similar to the others, which alone resolves nearly all buckets.
        """
        postings = self._prefix_postings().withColumn("component", F.col("node"))
        labels = postings.select("node", "component").limit(0)
        target_pivots = 0
        while not (
            members := materialize(_find_unresolved_buckets(postings, target_pivots))
        ).isEmpty():
            matches = self._verified(
                self._candidates(members, by_parity=target_pivots > 0)
            )
            component_edges = materialize(
                matches.select("pivot_component", "component")
            )
            if not component_edges.isEmpty():
                labels = _merge_components(labels, component_edges)
            remaining = members.filter("NOT is_pivot AND NOT last_round").select(
                "shingle", *_POSTING_COLUMNS
            )
            if remaining.isEmpty():
                break
            relabelled = remaining.join(labels, "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            )
            release(postings)
            postings = materialize(relabelled)
            release(members)
            target_pivots = _PIVOT_GROWTH * max(target_pivots, 1)
        return labels

    def _suffices(self, overlap: str, combined_size: str) -> str:
        return f"{self._denominator + self._numerator} * ({overlap}) >= {self._numerator} * ({combined_size})"

    def _prefix_postings(self) -> DataFrame:
        """Build postings for each set's prefix: enough of its rarest shingles to overlap any matching set's prefix.

        A pair's overlap is bounded by the number of shingles from their first common one onward. ``reach`` is the
        largest set size that can match given that bound. ``typicality`` is the fraction of the set found in other sets.
        """
        postings = self._sets.select(
            "node", "size", F.explode(F.flatten("segments")).alias("shingle")
        )
        shared_shingles = materialize(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("sets"))
            .filter("sets > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("sets"), F.desc("shingle")
        )
        unbounded_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefixes = materialize(
            join_lookup(postings, shared_shingles, "shingle", spread_by="node")
            .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
            .filter(f"{self._denominator} * rest >= {self._numerator} * size")
            .withColumn(
                "typicality", F.max("rest").over(unbounded_window) / F.col("size")
            )
            .withColumn(
                "reach",
                F.expr(
                    f"{self._denominator} * rest DIV {self._numerator} + rest - size"
                ),
            )
            .select("shingle", *_POSTING_COLUMNS)
        )
        release(shared_shingles)
        return prefixes

    def _candidates(self, members: DataFrame, by_parity: bool) -> DataFrame:
        """Return the distinct (``pivot``, ``node``) pairs that share a bucket and pass all pruning filters."""
        conditions = [
            "one.component != other.component",
            "(NOT other.is_pivot OR one.node < other.node)",
            "one.size <= other.reach AND other.size <= one.reach",
        ]
        if by_parity:
            members = members.join(self._sets.select("node", "parity"), "node")
            hamming = " + ".join(
                f"bit_count(one.parity[{i}] ^ other.parity[{i}])"
                for i in range(PARITY_WORDS)
            )
            conditions.append(
                self._suffices(
                    f"(one.size + other.size - ({hamming})) DIV 2",
                    "one.size + other.size",
                )
            )
        num_tiles = F.ceil(F.col("members") / _TILE_MEMBERS)
        pivots = members.filter("is_pivot").withColumn(
            "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )
        salted_members = members.withColumn(
            "tile", F.pmod(F.xxhash64("node", "shingle"), num_tiles)
        )
        return (
            pivots.alias("one")
            .join(salted_members.alias("other"), ["shingle", "tile"])
            .filter(" AND ".join(conditions))
            .selectExpr(
                "one.node AS pivot",
                "one.component AS pivot_component",
                "other.node",
                "other.component",
                "one.size + other.size AS combined_size",
            )
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's partial overlaps and keep the pairs that meet the threshold."""
        segments = self._sets.select(
            "node", F.posexplode("segments").alias("fragment", "segment")
        )
        pivot_segments = segments.toDF("pivot", "fragment", "pivot_segment")
        exploded = materialize(candidates).withColumn(
            "fragment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))
        )
        with_pivot_segments = join_lookup(
            exploded, pivot_segments, ["pivot", "fragment"], spread_by="node"
        )
        return (
            join_lookup(
                with_pivot_segments,
                segments,
                ["node", "fragment"],
                spread_by="pivot",
                keys_like=exploded,
            )
            .withColumn(
                "partial_overlap", F.size(F.array_intersect("pivot_segment", "segment"))
            )
            .groupBy(*candidates.columns)
            .agg(F.sum("partial_overlap").alias("overlap"))
            .filter(self._suffices("overlap", "combined_size"))
        )


def _merge_components(labels: DataFrame, component_edges: DataFrame) -> DataFrame:
    """Update the labels with new edges, traversing only the graph of the components that those edges connect."""
    merged = connected_components(
        component_edges, "pivot_component", "component"
    ).filter("node != component")
    joined = join_lookup(
        labels,
        merged.toDF("component", "merged"),
        "component",
        "left",
        spread_by="node",
    )
    updated = materialize(
        joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        ).union(merged)
    )
    release(labels, component_edges)
    return updated


def _find_unresolved_buckets(postings: DataFrame, target_pivots: int) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging this round's pivots.

    Pivots are the member with the highest ``typicality`` and a sample of about ``target_pivots`` members outside the
    bucket's largest component (``strays``). Sampling uses the same node hash in every bucket to limit distinct pairs.
    If all such members are pivots, this is the bucket's ``last_round``. Members that fail the size bounds against
    every other are dropped immediately, which empties buckets caused by boilerplate in otherwise different documents.
    """
    bound_aggs = F.min("size").alias("size"), F.max("reach").alias("reach")
    buckets = (
        postings.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("typicality", "node")).alias("best"),
            *bound_aggs,
        )
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("members"),
            (F.sum("n") - F.max("n")).alias("strays"),
            F.max(F.struct("n", "component"))["component"].alias("largest"),
            F.max("best")["node"].alias("leader"),
            F.struct(*bound_aggs).alias("easiest"),
        )
        .filter("strays > 0")
    )
    is_sampled = f"pmod(xxhash64(node), {2**30}) / {2**30}D * strays < {target_pivots}"
    members = join_lookup(postings, buckets, "shingle", spread_by="node")
    return members.filter("size <= easiest.reach AND easiest.size <= reach").selectExpr(
        *postings.columns,
        "members",
        f"node = leader OR (component != largest AND {is_sampled}) AS is_pivot",
        f"strays <= {target_pivots} OR members = 2 AS last_round",
    )
