"""Compare the pruned recommendation search with brute-force scoring of every customer-product pair."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from random import Random

import pytest

from cartlore.models.recommendations import product_recommendations
from cartlore.periods import HOLDOUT_START
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS
from tests.comparison import assert_same_rows, collect_tuples, measure_row_metrics
from tests.shops import write_shop

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def histories() -> list[list[int]]:
    """Return each customer's purchase sequence: short ones, long ones, and one covering all but three products."""
    rng, products = Random(1), range(400)
    weights = [1 / (product + 1) for product in products]
    sizes = [*range(1, 20), *[50] * 200, 150, 300, 900]
    return [
        *(rng.choices(products, weights, k=size) for size in sizes),
        list(products[3:]),
    ]


def recommend(spark, folder, histories: list[list[int]], top_k: int) -> list[tuple]:
    orders = [
        (customer, customer, date(2024, 1, 1), None, "Completed")
        for customer in range(len(histories))
    ]
    purchases = [
        (customer, product)
        for customer, products in enumerate(histories)
        for product in products
    ]
    items = [
        (item_id, *purchase, 1, None, None)
        for item_id, purchase in enumerate(purchases)
    ]
    tables = read_tables(
        spark,
        write_shop(folder, shop_orders=orders, order_items=items),
        ORDERS,
        ORDER_ITEMS,
    )
    return collect_tuples(product_recommendations(*tables, HOLDOUT_START, top_k))


def reference_recommendations(histories: list[list[int]], top_k: int) -> list[tuple]:
    buyer_counts = Counter()
    cooccurrences = defaultdict(Counter)
    for products in histories:
        buyer_counts.update(set(products))
        for left, right in pairwise(products):
            if left != right:
                cooccurrences[left][right] += 1
                cooccurrences[right][left] += 1
    popularity = {
        product: count / buyer_counts.total() for product, count in buyer_counts.items()
    }
    recommendations = []
    for customer, purchased in enumerate(map(set, histories)):
        scores = dict(popularity)
        for product in purchased:
            smoothed_total = cooccurrences[product].total() + 10
            for right, pair_count in cooccurrences[product].items():
                scores[right] = max(
                    scores[right], pair_count / smoothed_total / len(purchased)
                )
        ranked = sorted(
            (-score, product)
            for product, score in scores.items()
            if product not in purchased
        )
        recommendations += [
            (customer, position, product)
            for position, (_, product) in enumerate(ranked[:top_k], 1)
        ]
    return recommendations


def test_low_scoring_candidates_are_pruned_before_shuffle(spark, tmp_path, histories):
    rows = []
    metrics = measure_row_metrics(
        spark, lambda: rows.extend(recommend(spark, tmp_path, histories, 10))
    )
    assert_same_rows(rows, reference_recommendations(histories, 10))
    assert metrics.shuffled < 10 * sum(map(len, histories))


@pytest.mark.parametrize("count", [1, 70])
def test_pruned_search_matches_brute_force_for_any_top_k(
    spark, tmp_path, histories, count
):
    assert_same_rows(
        recommend(spark, tmp_path, histories, count),
        reference_recommendations(histories, count),
    )
