"""Check pair and itemset counts against brute force, using a block size small enough that most baskets are tiled."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from cartlore.operators.baskets import Baskets
from tests.comparison import collect_tuples


def make_baskets(spark, transactions: list[list[int]], **options) -> Baskets:
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in [*items, *items[:1], None]
    ]
    return Baskets(
        spark.createDataFrame(rows, "cart long, article long"),
        "cart",
        "article",
        **options,
    )


@pytest.mark.parametrize(("min_shared", "min_lift"), [(1, 0), (3, 0), (3, 5)])
def test_tiling_and_pruning_preserve_all_qualifying_pairs(spark, min_shared, min_lift):
    rng = Random(0)
    transactions = [
        sorted(rng.sample(range(60), size))
        for size in [60, 45, 20, *rng.choices(range(1, 7), k=150)]
    ]
    item_counts = Counter(item for items in transactions for item in items)
    pair_counts = Counter(
        pair for items in transactions for pair in combinations(items, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
        and count * len(transactions) >= min_lift * item_counts[a] * item_counts[b]
    ]
    assert expected
    assert sorted(
        collect_tuples(
            make_baskets(spark, transactions, block_size=4).pairs(min_shared, min_lift)
        )
    ) == sorted(expected)


def test_min_support_prunes_large_baskets_before_pair_expansion(spark):
    """Expanding either large basket would generate over a billion pairs."""
    all_items = list(range(50_000))
    baskets = make_baskets(
        spark, [all_items, all_items, [1, 2], [3, 4], [3, 4], [5, 60_000]]
    )
    assert sorted(collect_tuples(baskets.pairs(min_shared=3))) == [
        (1, 2, 3, 3, 3),
        (3, 4, 4, 4, 4),
    ]


def test_frequent_itemsets_have_no_size_limit(spark):
    rng = Random(0)
    transactions = [
        sorted(rng.sample(range(14), rng.randrange(1, 7))) for _ in range(200)
    ]
    transactions += [list(range(4, 10))] * 4
    counts = Counter(
        itemset
        for items in transactions
        for size in range(2, 7)
        for itemset in combinations(items, size)
    )
    actual = {
        tuple(items): count
        for items, count in collect_tuples(
            make_baskets(spark, transactions).frequent_sets(4)
        )
    }
    assert actual == {itemset: count for itemset, count in counts.items() if count >= 4}
