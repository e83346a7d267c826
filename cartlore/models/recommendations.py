"""Recommend products that a customer has not bought yet.

Two products are related if customers buy them consecutively, in the same order or the next.
Counting only adjacent purchases is linear in the number of order lines, regardless of order or
customer size. A candidate's score is the maximum of its relation strength to any purchased product
(divided by the customer's number of distinct products) and its popularity score.

The top-N search is exact, with no minimum relation strength. A customer's top N must rank near the top of either
a product's relations or the popularity list, so only a prefix of each list is read. Popular products alone can
fill all N positions, so relations that score below all of them are pruned during candidate generation.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import filter_purchases, get_completed_order_lines
from cartlore.functions.dates import as_of_date
from cartlore.operators import windows
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.joins import SkewProfile, join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.tasks import bounded_tasks
from cartlore.operators.windows import SlicedWindow, descending
from cartlore.periods import HOLDOUT_START
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS

# Smoothing term added to the denominator of relation strength (pair count / the product's total pair count).
_DAMPING = 10

# Weight of the popularity prior relative to a relation of the same strength.
_PRIOR_WEIGHT = 1.0

# Number of ranks per page when joining ranked lists to customers.
_PAGE_RANKS = 64

# A customer's products are hashed into blocks, with one block per this many order lines.
_BLOCK_LINES = 256


def _block_id_expr(product_col: str) -> str:
    return f"pmod(xxhash64({product_col}), blocks) AS block"


def _build_purchase_sequences(order_lines: DataFrame) -> DataFrame:
    """Return each order line with the customer's next product (``following``) and number of ``blocks``."""
    order_cols = ["order_date", "order_id", "order_item_id"]
    return (
        SlicedWindow(
            order_lines.select("customer_id", *order_cols, "product_id"),
            ["customer_id"],
            order_cols,
        )
        .with_columns(following=windows.lead("product_id"), lines=windows.group_size())
        .selectExpr(
            "customer_id",
            "product_id",
            "following",
            f"ceil(lines / {_BLOCK_LINES}) AS blocks",
        )
    )


def _collect_purchased_products(sequences: DataFrame) -> DataFrame:
    """Collect the distinct purchased ``products`` per customer and ``block``."""
    return materialize(
        sequences.selectExpr("*", _block_id_expr("product_id"))
        .groupBy("customer_id", "blocks", "block")
        .agg(F.collect_set("product_id").alias("products"))
    )


def _rank_related_products(sequences: DataFrame) -> DataFrame:
    """Return the ``strength`` and ``rank`` of every ``candidate`` bought directly before or after each product."""
    pair_counts = (
        sequences.filter("following != product_id")
        .groupBy(
            F.least("product_id", "following").alias("low"),
            F.greatest("product_id", "following").alias("high"),
        )
        .count()
        .selectExpr(
            "stack(2, low, high, high, low) AS (product_id, candidate)", "count"
        )
    )
    return _rank_candidates(
        pair_counts, ["product_id"], f"count / (total + {_DAMPING})"
    )


def _rank_by_popularity(holdings: DataFrame) -> DataFrame:
    """Return each purchased product as a ``candidate``, with its ``strength`` and ``rank`` by distinct buyers."""
    buyer_counts = (
        holdings.selectExpr("explode(products) AS candidate")
        .groupBy("candidate")
        .count()
    )
    return materialize(
        _rank_candidates(buyer_counts, [], f"{_PRIOR_WEIGHT}D * count / total")
    )


def _rank_candidates(
    counts: DataFrame, partition_cols: list[str], strength_expr: str
) -> DataFrame:
    return (
        SlicedWindow(counts, partition_cols, [descending("count"), "candidate"])
        .with_columns(rank=windows.row_number(), total=windows.group_sum("count"))
        .selectExpr(
            *partition_cols,
            "rank",
            "candidate",
            f"{strength_expr} AS strength",
            f"(rank - 1) DIV {_PAGE_RANKS} AS page",
        )
    )


def _build_customer_profiles(
    holdings: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Compute each customer's distinct product count (``owned``), search ``depth`` and score threshold (``bar``).

    ``depth`` is a popularity rank deep enough to include ``count`` products the customer has not bought.
    ``bar`` is the strength at that rank, a lower bound on the scores of their recommendations.
    """
    top_products = F.lit(
        [row.candidate for row in popularity.filter("page = 0").collect()]
    )
    customer_stats = materialize(
        holdings.withColumn("leaders", F.array_intersect("products", top_products))
        .groupBy("customer_id", "blocks")
        .agg(
            F.expr("sum(size(products)) AS owned"),
            F.expr("sum(size(leaders)) AS leaders"),
        )
        .withColumn(
            "depth",
            F.expr(f"if(leaders + {count} <= {_PAGE_RANKS}, leaders, owned) + {count}"),
        )
    )
    thresholds = popularity.selectExpr("bigint(rank) AS depth", "strength AS bar")
    profiles = join_lookup(
        customer_stats.drop("leaders"),
        thresholds,
        "depth",
        "left",
        spread_by="customer_id",
    )
    return materialize(profiles.fillna({"bar": 0.0}))


def _generate_candidates(
    holdings: DataFrame, relations: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Score enough top-ranked candidates that ``count`` remain after excluding already purchased products."""
    explode_products = "explode(products) AS product_id"
    last_page = f"(owned + {count} - 1) DIV {_PAGE_RANKS}"
    profiles = _build_customer_profiles(holdings, popularity, count)

    purchases = join_lookup(
        holdings.drop("blocks"), profiles, "customer_id", spread_by="block"
    )
    purchases = purchases.selectExpr(*profiles.columns, explode_products)
    end_pages = materialize(
        relations.filter("page > 0")
        .groupBy("product_id")
        .agg(F.max("page").alias("end_page"))
    )
    join_keys = holdings.selectExpr(explode_products, "0L AS page")
    skew_profile = SkewProfile(join_keys, ["product_id"], ["product_id", "page"])
    skew_join = partial(join_lookup, spread_by="customer_id", keys_like=skew_profile)
    extra_pages = skew_join(
        purchases.filter(f"{last_page} > 0"), end_pages, "product_id"
    )
    extra_pages = extra_pages.selectExpr(
        *purchases.columns,
        f"explode(sequence(1L, least({last_page}, end_page))) AS page",
    )
    pages = purchases.selectExpr("*", "0L AS page").unionByName(extra_pages)
    # Weaker relations cannot meet any customer's score threshold. The margin allows for floating-point error.
    min_strength = (
        profiles.selectExpr("min(bar * owned) * (1 - 1e-9)").first()[0] or 0.0
    )
    related = (
        skew_join(
            pages,
            relations.filter(F.col("strength") >= min_strength),
            ["product_id", "page"],
        )
        .filter(f"rank <= owned + {count} AND strength / owned >= bar")
        .withColumn("score", F.expr("strength / owned"))
    )

    pages = profiles.selectExpr(
        "*", f"explode(sequence(0L, (depth - 1) DIV {_PAGE_RANKS})) AS page"
    )
    popular = join_lookup(
        pages,
        popularity.withColumnRenamed("strength", "score"),
        "page",
        spread_by="customer_id",
    )
    columns = (
        "customer_id",
        _block_id_expr("candidate"),
        "candidate AS product_id",
        "score",
    )
    return related.selectExpr(*columns).unionByName(
        popular.filter("rank <= depth").selectExpr(*columns)
    )


def _top_n_per_group(scored: DataFrame, group_cols: list[str], count: int) -> DataFrame:
    score_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("score"), "product_id"
    )
    return scored.withColumn("position", F.row_number().over(score_window)).filter(
        F.col("position") <= count
    )


def product_recommendations(
    orders: DataFrame, order_items: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` unpurchased products for each customer with a purchase before the cutoff."""
    prior_orders = filter_purchases(orders).filter(
        F.col("order_date") < as_of_date(cutoff)
    )
    with bounded_tasks(orders, order_items) as compute:
        sequences = _build_purchase_sequences(
            get_completed_order_lines(
                prior_orders, order_items.filter("product_id IS NOT NULL")
            )
        )
        holdings = _collect_purchased_products(sequences)
        steps = [
            partial(_rank_related_products, sequences),
            partial(_rank_by_popularity, holdings),
        ]
        relations, popularity = run_concurrently(orders.sparkSession, steps)

        # The join, aggregation and per-block ranking share one shuffle. Only each block's top N are shuffled again.
        block_keys = ["customer_id", "block"]
        scored = (
            _generate_candidates(holdings, relations, popularity, count)
            .join(holdings.hint("merge"), block_keys)
            .filter("NOT array_contains(products, product_id)")
            .groupBy(*block_keys, "product_id")
            .agg(F.max("score").alias("score"))
        )
        recommendations = _top_n_per_group(
            _top_n_per_group(scored, block_keys, count), ["customer_id"], count
        )
        return compute(recommendations.select("customer_id", "position", "product_id"))


def product_recommendations_query(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten products that each buyer has not bought yet and is likely to buy next."""
    return product_recommendations(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS), cutoff
    )
