"""Predict each customer's churn probability and revenue for the next quarter.

Training labels are derived from the order history. Each customer's features are computed at historical
point-in-time snapshots and labelled with their activity in the following quarter, truncated at the
cutoff. A model fitted to those snapshots then scores the customers using their features as of
the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import compute_order_totals, filter_purchases
from cartlore.functions.money import round_to_cents, coalesce_zero
from cartlore.operators.lineage import materialize
from cartlore.operators.tasks import bounded_tasks
from cartlore.periods import HOLDOUT_DAYS, HOLDOUT_START
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS

_INPUTS = (CUSTOMERS, ORDERS, ORDER_ITEMS)

# A day above this multiple of the rolling median buyer count is a spike, which carries little per-customer signal.
_SPIKE_FACTOR = 4

# A snapshot's training weight halves with every this many days of age.
_HALF_LIFE_DAYS = 365

# Aggregates of a customer's history as of a snapshot. A visit is a day with orders, its age is in days, and its
# weight (``credit``) is 1 unless it falls on a spike day.
_HISTORY_AGGREGATES = {
    "silence": "max_by(age, struct(credit > 0.5, -age))",
    "tenure": "max(age)",
    "visits": "sum(credit)",
    "recent_visits": "sum(credit * pow(0.5, age / 45))",
    "midterm_visits": "sum(credit * pow(0.5, age / 180))",
    "midterm_spend": "sum(credit * pow(0.5, age / 180) * amount)",
    "log_spend": "sum(credit * log1p(amount))",
}

_CHURN_FEATURES = (
    "log1p(silence)",
    "log1p(tenure)",
    "log1p(visits)",
    "log1p(recent_visits)",
    "log1p(midterm_visits)",
    "log1p(visit_value)",
    "log1p(silence * visits / tenure)",
    "double(same_season)",
)

# These features scale linearly with account size, so the model generalizes to accounts of any size.
_REVENUE_FEATURES = (
    "visit_rate",
    "visit_rate * visit_value",
    "recent_visits",
    "recent_visits * visit_value",
)


def _compute_day_weights(visits: DataFrame) -> DataFrame:
    """Compute the visit weight for each past day, downweighting spike days to the rolling median buyer count."""
    median = F.percentile_approx("count", 0.5).over(
        Window.orderBy("days_back").rowsBetween(-14, 14)
    )
    weight = F.when(
        F.col("count") > _SPIKE_FACTOR * (median + 1), median / F.col("count")
    ).otherwise(1.0)
    return (
        visits.filter("days_back > 0")
        .groupBy("days_back")
        .count()
        .select("days_back", weight.alias("credit"))
    )


def _get_lookback_days(history_days: int, horizon: int) -> list[int]:
    """Return snapshot offsets in days before the cutoff: one per horizon, plus three within the latest horizon.

    Those three observe only a partial horizon, but provide labels even when the history is short.
    """
    recent_days = min(history_days, horizon)
    return sorted(
        {
            *range(0, history_days, horizon),
            *(recent_days * step // 4 for step in range(4)),
        }
    )


def _build_snapshots(
    customers: DataFrame, purchases: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build one row per customer and ``lookback``: features, and outcomes over the ``observed`` fraction of a horizon.

    At lookback 0, the ``next_`` columns cover the holdout period. They are reported but never used for training.
    """
    visits = materialize(
        purchases.groupBy(
            "customer_id", F.expr(f"datediff(DATE '{cutoff}', order_date) AS days_back")
        )
        .agg(coalesce_zero(F.sum("revenue")).alias("revenue"))
        .filter(f"days_back > -{horizon}")
    )
    day_weights = materialize(_compute_day_weights(visits))
    lookbacks = ", ".join(
        map(
            str,
            _get_lookback_days(
                day_weights.agg(F.max("days_back")).first()[0] or 0, horizon
            ),
        )
    )
    snapshots = materialize(
        visits.join(F.broadcast(day_weights), "days_back", "left")
        .fillna({"credit": 1.0})
        # Shuffle by customer before exploding into snapshots. Each has at most one row per day, which bounds skew.
        .repartition("customer_id")
        .selectExpr(
            "*",
            "greatest(double(revenue), 0) AS amount",
            f"explode(array({lookbacks})) AS lookback",
        )
        .selectExpr("*", "days_back - lookback AS age")
        .filter(f"age > -{horizon} AND (lookback = 0 OR days_back > 0)")
        .groupBy("customer_id", "lookback")
        .agg(
            *(
                F.expr(f"{agg_sql} FILTER (WHERE age > 0) AS {name}")
                for name, agg_sql in _HISTORY_AGGREGATES.items()
            ),
            F.expr("sum(if(age <= 0, credit, 0)) AS next_visits"),
            F.expr("sum(if(age <= 0, credit * amount, 0)) AS next_amount"),
            F.expr("sum(if(age <= 0, revenue, 0)) AS next_revenue"),
        )
        .filter("visits > 0")
        .join(customers, "customer_id", "left_semi")
    )
    # Cap visit value at five times the customer's geometric mean, smoothed with two pseudo-observations
    # at the global mean, so that a single outlier order does not inflate the prediction.
    log_prior = (
        snapshots.filter("lookback = 0")
        .selectExpr("sum(log_spend) / sum(visits)")
        .first()[0]
        or 0.0
    )
    return snapshots.selectExpr(
        "*", f"5 * exp((log_spend + 2 * {log_prior}D) / (visits + 2)) AS ceiling"
    ).selectExpr(
        "*",
        "least(try_divide(midterm_spend, midterm_visits), ceiling) AS visit_value",
        f"visits * {horizon} / (tenure + {horizon}) AS visit_rate",
        f"lookback = 0 OR lookback >= 350 AND (lookback + 15) % 365 <= 30 AS same_season",
        f"if(lookback = 0, 1, least(lookback / {horizon}, 1)) AS observed",
        f"greatest(pow(0.5, lookback / {_HALF_LIFE_DAYS}), 1e-9) AS relevance",
    )


def _fit_and_predict(
    snapshots: DataFrame,
    pred_col: str,
    family: str,
    features: Sequence[str],
    training: DataFrame,
    default: float,
) -> DataFrame:
    """Fit a ridge GLM using the training ``label``, ``weight`` and ``offset``, and add predictions as ``pred_col``.

    The penalty is equivalent to one extra row, so small training sets are regularized more strongly. Fitting is
    skipped only when there are fewer than two distinct labels.
    """
    n, mean_label, has_variance = training.selectExpr(
        "count(*)", "avg(label)", "min(label) < max(label)"
    ).first()
    if not has_variance:
        return snapshots.withColumn(pred_col, F.lit(mean_label if n else default))
    vector = array_to_vector(F.expr(f"array({', '.join(features)})"))
    regression = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        offsetCol="offset",
        predictionCol=pred_col,
        regParam=1e-3 + 1 / n,
        tol=1e-2,
    )
    model = regression.fit(training.withColumn("features", vector))
    return model.transform(
        snapshots.withColumns({"features": vector, "offset": F.lit(0.0)})
    ).drop("features")


def _with_churn_probability(snapshots: DataFrame) -> DataFrame:
    """Predict churn, assuming order odds scale with days observed, as they do when purchase rates vary widely."""
    training = snapshots.filter("lookback > 0").selectExpr(
        "*",
        "greatest(1 - next_visits, 0) AS label",
        "observed * relevance AS weight",
        "-ln(observed) AS offset",
    )
    current = snapshots.filter("lookback = 0")
    return _fit_and_predict(
        current, "churn_probability", "binomial", _CHURN_FEATURES, training, 0.5
    )


def churn_probability(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: date,
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict each existing buyer's probability of placing no order in the ``horizon`` days from the cutoff."""
    purchases = filter_purchases(orders).join(
        compute_order_totals(order_items), "order_id", "left"
    )
    with bounded_tasks(customers, orders, order_items):
        snapshots = _build_snapshots(customers, purchases, cutoff, horizon)
    return _with_churn_probability(snapshots).selectExpr(
        "customer_id", "next_visits = 0 AS churned", "churn_probability"
    )


def future_value_prediction(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: date,
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict each existing buyer's expected revenue in the ``horizon`` days from the cutoff.

    Expected revenue is the probability of ordering times the expected spend conditional on ordering. Spend
    has higher variance for large accounts, so their snapshots are downweighted in the spend model.
    """
    purchases = filter_purchases(orders).join(
        compute_order_totals(order_items), "order_id"
    )
    with bounded_tasks(customers, orders, order_items):
        snapshots = _build_snapshots(customers, purchases, cutoff, horizon)
    # Extrapolate visits after the first linearly from the observed days to the full horizon.
    training = snapshots.filter("lookback > 0 AND next_visits > 0").selectExpr(
        "*",
        "least(next_amount / next_visits, 2 * ceiling) * (1 + greatest(next_visits - 1, 0) / observed) AS label",
        "least(next_visits, 1) * observed * relevance / ((1 + visit_rate) * ceiling) AS weight",
        "0D AS offset",
    )
    current = _with_churn_probability(snapshots)
    return _fit_and_predict(
        current, "spend_if_active", "gaussian", _REVENUE_FEATURES, training, 0.0
    ).select(
        "customer_id",
        round_to_cents("next_revenue").alias("actual_revenue"),
        F.expr(
            "(1 - churn_probability) * greatest(spend_if_active, 0) AS predicted_revenue"
        ),
    )


def churn_probability_query(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each buyer's churn probability and actual outcome for the quarter starting at the cutoff."""
    return churn_probability(*read_tables(spark, data_dir, *_INPUTS), cutoff)


def future_value_prediction_query(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each buyer's predicted and actual revenue for the quarter starting at the cutoff."""
    return future_value_prediction(*read_tables(spark, data_dir, *_INPUTS), cutoff)
