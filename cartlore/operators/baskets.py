"""Compute exact item co-occurrence counts for baskets of any size.

Each basket is stored as one row with a sorted item array. Large baskets are hash-partitioned into
multiple such blocks, so row and task sizes do not grow with basket size.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.sizing import get_shuffle_partitions

# Approximate number of items sampled per full block when estimating basket sizes.
_SAMPLES_PER_BLOCK = 16

# Maximum number of baskets a bitmask can represent.
_MASK_BITS = 63


def _estimate_block_counts(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Estimate ``blocks`` for baskets that need more than one. Estimates affect partitioning, not results."""
    sample_modulus = max(block_size // _SAMPLES_PER_BLOCK, 1)
    # Sample by hash so that duplicates within a basket do not raise an item's sampling probability.
    sample = basket_items.filter(
        F.pmod(F.xxhash64("basket", "item"), sample_modulus) == 0
    )
    num_blocks = F.ceil(F.count_distinct("item") * sample_modulus / block_size)
    return sample.groupBy("basket").agg(num_blocks.alias("blocks")).filter("blocks > 1")


def _collect_blocks(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket", "blocks", "block").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.select("basket", "blocks", "block", F.explode("items").alias("item"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("items", "posexplode(items) AS (index, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, index + 2, size(items))) AS item_b"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs across different blocks of a basket, using one join key per block pair."""

    def replicate_blocks(
        side: str, other_side: str, other_blocks_expr: str
    ) -> DataFrame:
        # Block pairs are small in bytes but expensive to expand, so partitions must not be coalesced.
        return (
            blocks.withColumn(other_side, F.expr(f"explode({other_blocks_expr})"))
            .selectExpr(
                "basket", f"block AS {side}", other_side, f"items AS {side}_items"
            )
            .filter("low < high")
            .repartition(
                get_shuffle_partitions(blocks.sparkSession), "basket", "low", "high"
            )
        )

    return (
        replicate_blocks("low", "high", "sequence(block, blocks - 1)")
        .join(
            replicate_blocks("high", "low", "sequence(0, block)").hint("merge"),
            ["basket", "low", "high"],
        )
        .selectExpr("explode(low_items) AS one", "high_items")
        .selectExpr("one", "explode(high_items) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


class Baskets:
    """Basket contents for market basket analysis. Items are deduplicated within each basket.

    Args:
        block_size: target number of a basket's items per row.
        sizes_like: a stored table with the same large baskets, sampled instead of ``df`` when
            ``df`` is itself the result of a join.

    Attributes:
        count: the number of non-empty baskets.
    """

    def __init__(
        self,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        block_size: int = 1024,
        sizes_like: DataFrame | None = None,
    ):
        def select_basket_items(source: DataFrame) -> DataFrame:
            return source.selectExpr(
                f"{basket_col} AS basket", f"{item_col} AS item"
            ).dropna()

        sample_source = select_basket_items(df if sizes_like is None else sizes_like)
        block_counts = materialize(_estimate_block_counts(sample_source, block_size))
        basket_items = (
            join_lookup(
                select_basket_items(df),
                block_counts,
                "basket",
                "left",
                spread_by="item",
                keys_like=sample_source,
            )
            .fillna({"blocks": 1})
            .withColumn("block", F.expr("pmod(xxhash64(item), blocks)"))
        )
        self._blocks = materialize(_collect_blocks(basket_items))
        small_count, self._large_count = self._blocks.selectExpr(
            "count_if(blocks = 1)", "count(DISTINCT if(blocks > 1, basket, NULL))"
        ).first()
        self.count = small_count + self._large_count

    def pairs(self, min_shared: int = 1, min_lift: int = 0) -> DataFrame:
        """Return the pairs ``item_a < item_b`` that meet the support and lift thresholds.

        The thresholds prune most of the work for large baskets without changing the result. An item must
        appear in at least ``min_shared`` baskets, and in at most ``1 / min_lift`` of all baskets.
        A qualifying pair must also occur outside the ``min_shared - 1`` largest baskets, so those
        baskets need not be expanded and only add to the counts of pairs found elsewhere.

        Returns:
            ``item_a``, ``item_b``, the number of ``shared`` baskets, ``baskets_a``, ``baskets_b``.
        """
        basket_bit = self._bit_for_each_largest(min_shared - 1)
        item_stats = materialize(
            _explode_blocks(self._blocks)
            .groupBy("item")
            .agg(F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("giants"))
            .filter(f"baskets >= {min_shared} AND baskets * {min_lift} <= {self.count}")
        )
        occurrences = self._expand(self._blocks.filter(basket_bit == 0), item_stats)
        pairs = occurrences.groupBy("item_a", "item_b").agg(
            F.count("*").alias("shared")
        )
        for side, other_side in (("a", "b"), ("b", "a")):
            pairs = join_lookup(
                pairs,
                item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns)),
                f"item_{side}",
                spread_by=f"item_{other_side}",
                keys_like=_explode_blocks(self._blocks).withColumnRenamed(
                    "item", f"item_{side}"
                ),
            )
        # Multiply as decimals to avoid bigint overflow.
        lift_condition = (
            f"shared * {self.count}BD >= baskets_a * {min_lift}BD * baskets_b"
            if min_lift
            else "true"
        )
        return (
            pairs.withColumn(
                "shared", F.expr("shared + bit_count(giants_a & giants_b)")
            )
            .filter(f"shared >= {min_shared} AND {lift_condition}")
            .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
        )

    def _bit_for_each_largest(self, max_baskets: int) -> Column:
        """Return a column with a distinct bit for each of the largest multi-block baskets, and zero otherwise."""
        sizes = self._blocks.filter("blocks > 1").select("basket", "blocks").distinct()
        largest = sizes.orderBy(F.desc("blocks"), "basket").take(
            min(max_baskets, self._large_count, _MASK_BITS)
        )
        bits = (
            F.when(F.col("basket") == row.basket, 1 << index)
            for index, row in enumerate(largest)
        )
        return F.coalesce(*bits, F.lit(0)).cast("long")

    def _expand(self, blocks: DataFrame, eligible_items: DataFrame) -> DataFrame:
        """Return one row per basket and item pair, first filtering large baskets to eligible items."""
        if not self._large_count:
            return _pairs_within_blocks(blocks)
        basket_items = _explode_blocks(blocks.filter("blocks > 1"))
        large_baskets = _collect_blocks(
            join_lookup(
                basket_items, eligible_items, "item", "left_semi", spread_by="basket"
            )
        )
        return _pairs_within_blocks(
            blocks.filter("blocks = 1").unionByName(large_baskets)
        ).unionByName(_pairs_across_blocks(large_baskets))

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return all itemsets of two or more ``items`` (ascending) found in at least ``min_support`` ``baskets``.

        Each iteration extends only the frequent itemsets by one item. A row represents all baskets
        that contain an itemset and share the same suffix of frequent items (``rest``), so row size
        is bounded by the number of frequent items. All aggregations can spill to disk, whereas an
        FP-tree would have to fit in memory.
        """
        explode_suffix = "posexplode(rest) AS (index, item)"
        next_suffix = "slice(rest, index + 2, size(rest)) AS rest"
        prefixes = (
            materialize(self._frequent_contents(min_support))
            .selectExpr("*", explode_suffix)
            .selectExpr("array(item) AS items", next_suffix, "baskets")
        )
        levels = []
        for size in count(2):
            candidates = prefixes.selectExpr("*", explode_suffix).withColumn(
                "items", F.expr("array_append(items, item)")
            )
            support_counts = candidates.groupBy("items").agg(
                F.sum("baskets").alias("baskets")
            )
            levels.append(
                materialize(support_counts.filter(F.col("baskets") >= min_support))
            )
            # Apriori property: a frequent itemset at the next level needs size + 1 frequent subsets at this level.
            if levels[-1].count() <= size:
                return reduce(DataFrame.unionByName, levels)
            prefixes = materialize(
                join_lookup(
                    candidates, levels[-1], "items", "left_semi", spread_by="rest"
                )
                .selectExpr("items", next_suffix, "baskets")
                .filter("size(rest) > 0")
                .groupBy("items", "rest")
                .agg(F.sum("baskets").alias("baskets"))
            )

    def _frequent_contents(self, min_support: int) -> DataFrame:
        """Drop infrequent items and count baskets per remaining array (``rest``) of two or more items."""
        basket_items = _explode_blocks(self._blocks)
        frequent_items = materialize(
            basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
        )
        return (
            join_lookup(
                basket_items, frequent_items, "item", "left_semi", spread_by="basket"
            )
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .filter("size(rest) > 1")
            .groupBy("rest")
            .agg(F.count("*").alias("baskets"))
        )
