"""Test that the models outperform simple baselines on a holdout quarter without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlore.models.additive_effects import AdditiveModel
from cartlore.models.clusters import customer_clusters_query
from cartlore.models.customer_outlook import (
    churn_probability,
    churn_probability_query,
    future_value_prediction,
    future_value_prediction_query,
)
from cartlore.models.profit_attribution import FACTORS, profit_driver_attribution_query
from cartlore.models.recommendations import (
    product_recommendations,
    product_recommendations_query,
)
from cartlore.models.seasonal_forecast import (
    seasonal_sales_forecast,
    seasonal_sales_forecast_query,
)
from cartlore.operators.lineage import materialize
from cartlore.periods import HOLDOUT_DAYS, HOLDOUT_START
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.shops import write_shop

SOLD_LINES_SQL = "FROM order_items JOIN shop_orders USING (order_id) WHERE order_status = 'Completed'"
QUERIES = [
    customer_clusters_query,
    churn_probability_query,
    future_value_prediction_query,
    product_recommendations_query,
    seasonal_sales_forecast_query,
    profit_driver_attribution_query,
]


def roc_auc(labels, scores) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def purchases_by_customer(data_dir: str, date_condition: str) -> dict[int, set[int]]:
    purchases = defaultdict(set)
    for customer, product in run_sql(
        data_dir,
        f"SELECT customer_id, product_id {SOLD_LINES_SQL} AND order_date {date_condition}",
    ):
        if customer is not None and product is not None:
            purchases[customer].add(product)
    return dict(purchases)


def recommendations_by_customer(spark, data_dir: str) -> dict[int, list[int]]:
    recommended = defaultdict(list)
    for customer, position, product in sorted(
        collect_tuples(product_recommendations_query(spark, data_dir))
    ):
        recommended[customer].append(product)
        assert position == len(recommended[customer])
    return recommended


def test_clusters_are_compact_and_numbered_by_spend(spark, medium_dir):
    clusters = customer_clusters_query(spark, medium_dir).toPandas()
    features = np.log1p(
        clusters[["days_since_last_order", "total_orders", "total_spent"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters.cluster_id).mean()
    distances = ((features.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(clusters)), clusters.cluster_id - 1]

    assert list(centroids.index) == [1, 2, 3, 4, 5, 6, 7]
    assert centroids.total_spent.idxmax() == 1 and centroids.total_spent.idxmin() == 7
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.3 * (features.values**2).sum()


def test_churn_model_beats_recency_and_base_rate_baselines(spark, medium_dir):
    predictions = churn_probability_query(spark, medium_dir).toPandas()
    ground_truth = run_sql(
        medium_dir,
        f"""SELECT customer_id,
                   DATE '{HOLDOUT_START}' - max(order_date) FILTER (order_date < '{HOLDOUT_START}') AS days,
                   NOT bool_or(order_date BETWEEN '{HOLDOUT_START}' AND '2024-12-31')
            FROM shop_orders JOIN customers USING (customer_id) WHERE order_status = 'Completed'
            GROUP BY customer_id HAVING days IS NOT NULL""",
    )
    recency_days = predictions.customer_id.map(
        {customer: days for customer, days, _ in ground_truth}
    )

    assert dict(zip(predictions.customer_id, predictions.churned)) == {
        customer: churned for customer, _, churned in ground_truth
    }
    assert roc_auc(predictions.churned, predictions.churn_probability) > roc_auc(
        predictions.churned, recency_days
    )
    assert (
        (predictions.churn_probability - predictions.churned) ** 2
    ).mean() < predictions.churned.var(ddof=0)


def test_value_model_is_calibrated_and_beats_mean_baseline(spark, medium_dir):
    predictions = future_value_prediction_query(spark, medium_dir).toPandas()
    ground_truth = run_sql(
        medium_dir,
        f"""SELECT customer_id,
                   round(coalesce(sum(quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01)
                   FILTER (order_date BETWEEN '{HOLDOUT_START}' AND '2024-12-31'), 0), 2)
            {SOLD_LINES_SQL} AND customer_id IN (SELECT customer_id FROM customers)
            GROUP BY customer_id HAVING min(order_date) < '{HOLDOUT_START}'""",
    )
    actual = predictions.actual_revenue.astype(float)

    assert dict(zip(predictions.customer_id, predictions.actual_revenue)) == dict(
        ground_truth
    )
    assert 0.5 < predictions.predicted_revenue.sum() / actual.sum() < 1.5
    assert (predictions.predicted_revenue - actual).abs().mean() < (
        actual - actual.mean()
    ).abs().mean()


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    train_purchases = purchases_by_customer(medium_dir, f"< '{HOLDOUT_START}'")
    holdout_purchases = purchases_by_customer(medium_dir, f">= '{HOLDOUT_START}'")
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = recommendations_by_customer(spark, medium_dir)

    hits = baseline_hits = 0
    for customer in train_purchases.keys() & holdout_purchases.keys():
        hits += not holdout_purchases[customer].isdisjoint(recommended[customer])
        purchased = train_purchases[customer]
        eligible = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ]
        baseline_hits += not holdout_purchases[customer].isdisjoint(eligible[:10])
    assert hits > 1.1 * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_dir):
    train_purchases = purchases_by_customer(awkward_dir, f"< '{HOLDOUT_START}'")
    catalogue = set().union(*train_purchases.values())
    recommended = recommendations_by_customer(spark, awkward_dir)

    assert recommended.keys() <= train_purchases.keys()
    for customer, purchased in train_purchases.items():
        assert set(recommended[customer]) <= catalogue - purchased
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == min(10, len(catalogue - purchased))
        )


def test_seasonal_forecast_beats_linear_trend_baseline(spark, medium_dir):
    forecast = seasonal_sales_forecast_query(spark, medium_dir).toPandas()
    totals = (
        forecast.astype({"actual_revenue": float})
        .groupby("forecast_date")
        .sum(numeric_only=True)
    )
    history = run_sql(
        medium_dir,
        f"""SELECT order_date - DATE '{HOLDOUT_START}',
                   coalesce(sum(quantity * unit_price * (1 - discount_percent / 100)), 0)::DOUBLE
            {SOLD_LINES_SQL} AND product_id IN (SELECT product_id FROM products) AND order_date < '{HOLDOUT_START}'
            GROUP BY ALL""",
    )
    linear_trend = np.polyval(np.polyfit(*zip(*history), 1), np.arange(HOLDOUT_DAYS))

    assert len(forecast) == forecast.category.nunique(dropna=False) * HOLDOUT_DAYS
    assert (totals.forecast_revenue - totals.actual_revenue).abs().mean() < (
        linear_trend - totals.actual_revenue
    ).abs().mean()


@pytest.mark.parametrize(
    ("model", "inputs", "outcome"),
    [
        (churn_probability, (CUSTOMERS, ORDERS, ORDER_ITEMS), "churned"),
        (future_value_prediction, (CUSTOMERS, ORDERS, ORDER_ITEMS), "actual_revenue"),
        (seasonal_sales_forecast, (PRODUCTS, ORDERS, ORDER_ITEMS), "actual_revenue"),
        (product_recommendations, (ORDERS, ORDER_ITEMS), "position"),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, small_dir, model, inputs, outcome
):
    tables = dict(zip(inputs, read_tables(spark, small_dir, *inputs)))
    predictions_with_holdout = collect_tuples(
        model(*tables.values(), HOLDOUT_START).drop(outcome)
    )
    tables[ORDERS] = tables[ORDERS].where(F.col("order_date") < HOLDOUT_START)
    assert_same_rows(
        collect_tuples(model(*tables.values(), HOLDOUT_START).drop(outcome)),
        predictions_with_holdout,
    )


@pytest.mark.parametrize(
    "history", ["one quarter", "a rush in spring", "a rush just before the cutoff"]
)
def test_churn_and_value_models_stay_accurate_on_short_and_spiky_histories(
    spark, large_dir, history
):
    customers_df, orders_df, order_items_df = read_tables(
        spark, large_dir, CUSTOMERS, ORDERS, ORDER_ITEMS
    )
    orders_df = orders_df.where("pmod(hash(customer_id), 3) = 0")
    if history == "one quarter":
        orders_df = orders_df.where("order_date >= '2024-07-01'")
    else:
        spike_date = "2024-05-15" if "spring" in history else "2024-09-20"
        orders_df = orders_df.withColumn(
            "order_date",
            F.expr(f"if(pmod(hash(order_id), 3) = 0, DATE '{spike_date}', order_date)"),
        )
    train_df = orders_df.where(
        f"order_status = 'Completed' AND order_date < '{HOLDOUT_START}'"
    )
    recency_df = train_df.groupBy("customer_id").agg(
        (-F.unix_date(F.max("order_date"))).alias("silence")
    )
    churn_predictions = (
        churn_probability(customers_df, orders_df, order_items_df, HOLDOUT_START)
        .join(recency_df, "customer_id")
        .toPandas()
    )
    value_predictions = future_value_prediction(
        customers_df, orders_df, order_items_df, HOLDOUT_START
    ).toPandas()
    actual = value_predictions.actual_revenue.astype(float)

    assert len(value_predictions) >= 1000
    recency_auc = roc_auc(churn_predictions.churned, churn_predictions.silence)
    assert (
        roc_auc(churn_predictions.churned, churn_predictions.churn_probability) + 0.03
        >= recency_auc
    )
    assert (
        (churn_predictions.churn_probability - churn_predictions.churned) ** 2
    ).mean() < churn_predictions.churned.var(ddof=0)
    assert 0.5 < value_predictions.predicted_revenue.sum() / actual.sum() < 1.5
    assert (value_predictions.predicted_revenue - actual).abs().mean() < (
        actual - actual.mean()
    ).abs().mean()


def test_forecast_learns_weekly_seasonality_from_three_weeks_of_sales(spark, tmp_path):
    days = [HOLDOUT_START - timedelta(offset) for offset in range(1, 22)]
    order_dates = [day for day in days for _ in range(10 if day.weekday() >= 5 else 30)]
    data_dir = write_shop(
        tmp_path,
        products=[(1, None, None, None, None, None)],
        shop_orders=[
            (key, 1, day, None, "Completed") for key, day in enumerate(order_dates)
        ],
        order_items=[
            (key, key, 1, 1, Decimal(1), Decimal(0)) for key in range(len(order_dates))
        ],
    )
    for row in seasonal_sales_forecast_query(spark, data_dir).collect():
        assert row.forecast_revenue == pytest.approx(
            10 if row.forecast_date.weekday() >= 5 else 30, rel=0.1
        )


def test_recommendations_retain_sixty_tied_copurchase_candidates(spark, tmp_path):
    """Each candidate is co-purchased twice with product 0. Two hundred unrelated products each have three buyers."""
    baskets = [
        [0],
        *([0, 1000 + i % 60] for i in range(120)),
        *([1 + i % 200] for i in range(600)),
    ]
    items = [(key, product) for key, basket in enumerate(baskets) for product in basket]
    data_dir = write_shop(
        tmp_path,
        shop_orders=[
            (key, key, date(2024, 1, 1), None, "Completed")
            for key in range(len(baskets))
        ],
        order_items=[
            (item_id, *item, 1, None, None) for item_id, item in enumerate(items)
        ],
    )
    assert recommendations_by_customer(spark, data_dir)[0] == list(range(1000, 1010))


def test_attribution_retains_all_250_categories(spark, tmp_path):
    """Every unit is priced at 100. Odd-numbered categories cost 30 more, and half of all items have a 10% discount."""
    price = Decimal(100)
    data_dir = write_shop(
        tmp_path,
        customers=[
            (key, None, None, None, country, None) for key, country in enumerate("ABC")
        ],
        products=[
            (key, None, str(key), None, price, Decimal(20 + key % 2 * 30))
            for key in range(250)
        ],
        shop_orders=[
            (key, key % 3, date(2024, 1, 1) + timedelta(key % 300), None, "Completed")
            for key in range(1000)
        ],
        order_items=[
            (key, key // 2, key // 2 % 250, 2, price, Decimal(key % 2 * 10))
            for key in range(2000)
        ],
    )
    rows = profit_driver_attribution_query(spark, data_dir).collect()

    mix_effects = {
        row.level: row.effect_per_unit for row in rows if row.factor == "product_mix"
    }
    assert mix_effects == pytest.approx(
        {str(key): 15 - key % 2 * 30 for key in range(250)}, abs=0.01
    )
    assert {row.factor: row.factor_share for row in rows} == pytest.approx(
        {"product_mix": 0.9, "discount": 0.1, "price": 0, "country": 0, "season": 0},
        abs=0.001,
    )


def test_absorbing_two_correlated_factors_matches_ordinary_least_squares(spark):
    rng = np.random.default_rng(0)
    shop = rng.integers(12, size=400)
    size = (shop + rng.integers(9, size=400)) // 7
    town = shop // 6 + rng.integers(4, size=400)
    levels = np.column_stack([size, shop, town])
    outcome = np.sin(levels).sum(axis=1) + rng.normal(0, 0.3, 400)
    rows = [
        (*map(str, level), 1, value, value**2)
        for level, value in zip(levels, outcome.tolist())
    ]
    schema = "size string, shop string, town string, weight long, total double, squares double"
    model = AdditiveModel(
        materialize(spark.createDataFrame(rows, schema)), ["size"], ("shop", "town")
    )

    design_matrix = np.hstack(
        [column[:, None] == np.unique(column) for column in levels.T]
    ).astype(float)
    ols_fitted = design_matrix @ np.linalg.lstsq(design_matrix, outcome)[0]
    effects = {(row.factor, row.level): row.effect for row in model.effects().collect()}
    model_fitted = [
        outcome.mean() + sum(map(effects.get, zip(("size", "shop", "town"), row)))
        for row in rows
    ]
    assert model_fitted == pytest.approx(ols_fitted, abs=1e-4)
    assert model.explained(["size", "shop", "town"]) == pytest.approx(
        ols_fitted.var() / outcome.var()
    )


def test_attribution_recovers_known_effects(spark, tmp_path):
    """Every unit is priced at 100. Gadgets cost 30 more than widgets, and half of all items have a 10% discount."""
    price = Decimal(100)
    data_dir = write_shop(
        tmp_path,
        customers=[
            (key, None, None, None, country, None) for key, country in enumerate("ABC")
        ],
        products=[
            (0, None, "Widgets", None, price, Decimal(20)),
            (1, None, "Gadgets", None, price, Decimal(50)),
        ],
        shop_orders=[
            (key, key % 3, date(2024, 1, 1) + timedelta(key), None, "Completed")
            for key in range(300)
        ],
        order_items=[
            (key, key // 4, key % 2, 2, price, Decimal(key // 2 % 2 * 10))
            for key in range(1200)
        ],
    )
    rows = profit_driver_attribution_query(spark, data_dir).collect()
    effects = {
        row.level: row.effect_per_unit
        for row in rows
        if abs(row.effect_per_unit) > 1e-6
    }

    assert effects == pytest.approx(
        {"Widgets": 15, "Gadgets": -15, "none": 5, "up to 10%": -5}
    )
    assert {row.factor: row.factor_share for row in rows} == pytest.approx(
        {"product_mix": 0.9, "discount": 0.1, "price": 0, "country": 0, "season": 0},
        abs=1e-6,
    )
    assert rows[0].holdout_r2 == pytest.approx(1)


def test_attribution_explains_holdout_profit(spark, medium_dir):
    attribution = profit_driver_attribution_query(spark, medium_dir).toPandas()
    by_factor = attribution.groupby("factor")

    assert set(attribution.factor) == set(FACTORS)
    assert by_factor.units.sum().nunique() == 1
    assert by_factor.factor_share.first().sum() == pytest.approx(1)
    assert attribution.holdout_r2.min() > 0.5


@pytest.mark.parametrize("query", QUERIES)
def test_models_return_finite_values_on_edge_case_data(spark, awkward_dir, query):
    result = query(spark, awkward_dir).toPandas()
    assert len(result) > 0
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert (result.filter(regex="probability|predicted|forecast_revenue") >= 0).all(
        axis=None
    )


@pytest.mark.parametrize("query", QUERIES)
def test_models_handle_empty_and_single_sale_inputs(spark, empty_dir, tmp_path, query):
    single_sale_dir = write_shop(
        tmp_path,
        customers=[(1, None, None, None, None, None)],
        products=[(1, None, None, None, None, Decimal(1))],
        shop_orders=[(1, 1, date(2024, 9, 1), None, "Completed")],
        order_items=[(1, 1, 1, 1, Decimal(5), Decimal(0))],
    )
    no_sales_df = query(spark, empty_dir)
    single_sale_df = query(spark, single_sale_dir)
    assert no_sales_df.collect() == []
    assert single_sale_df.dtypes == no_sales_df.dtypes
    assert bool(single_sale_df.collect()) == (
        query is not product_recommendations_query
    )
