"""Forecast daily revenue per category from overall trend, seasonality and annual promotions.

Seasonality is fitted on daily order counts, which are much less noisy than revenue and pool data
across categories. The predicted order count is then scaled by each category's recent revenue per
order. After the initial aggregation, all tables have one row per day, or per day and category.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.analytics.sales import get_completed_order_lines
from cartlore.functions.money import round_to_cents, coalesce_zero
from cartlore.operators.calendar import fill_calendar
from cartlore.operators.joins import null_safe_join
from cartlore.operators.lineage import materialize
from cartlore.operators.tasks import bounded_tasks
from cartlore.periods import HOLDOUT_DAYS, HOLDOUT_START
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

# Half-lives, in days, of the recency weights for the seasonal model and the category levels.
_SHAPE_HALF_LIFE, _LEVEL_HALF_LIFE = 365, 45

_DAY_OF_YEAR = "month(order_date) * 100 + day(order_date) AS day_of_year"


def _flag_outlier_days(daily_totals: DataFrame) -> DataFrame:
    """Flag days with order counts far above the centered four-week median, or with extreme order values."""
    rolling_window = Window.orderBy("order_date").rowsBetween(-14, 14)
    return (
        fill_calendar(daily_totals, "order_date")
        .withColumn(
            "usual",
            F.greatest(
                F.percentile_approx("orders", 0.5).over(rolling_window), F.lit(1.0)
            ),
        )
        .withColumn(
            "usual_value",
            F.median(F.try_divide("amount", "orders")).over(Window.partitionBy()),
        )
        .selectExpr(
            "order_date",
            _DAY_OF_YEAR,
            "orders",
            "orders / usual AS uplift",
            "orders - 2 * sqrt(usual) > 1.5 * usual AS is_peak",
            "abs(amount) > 10 * abs(usual_value) * greatest(orders, usual) AS is_windfall",
        )
    )


def _predict_daily_orders(
    past_days: DataFrame, future_days: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a Poisson regression on non-peak days and predict ``expected`` orders for past and future days.

    The regularization is equivalent to one extra order, so a sparse history gives a conservative fit.
    """
    calendar = past_days.unionByName(future_days, allowMissingColumns=True)
    non_peak_days = past_days.filter("NOT is_peak")
    total_orders, first_day = non_peak_days.selectExpr(
        "sum(orders)", "min(unix_date(order_date))"
    ).first()
    if not total_orders:
        return calendar.withColumn("expected", F.lit(1.0))
    feature_exprs = [f"ln(unix_date(order_date) - {first_day} + 30)"]
    feature_exprs += [
        f"double(weekday(order_date) = {weekday})" for weekday in range(7)
    ]
    feature_exprs += [f"double(month(order_date) = {month})" for month in range(1, 13)]
    features = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    weight = F.expr(
        f"greatest(pow(0.5, datediff(DATE '{cutoff}', order_date) / {_SHAPE_HALF_LIFE}), 1e-9)"
    )
    reg_param = 1e-3 + 1 / total_orders
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="orders",
        weightCol="weight",
        predictionCol="expected",
        regParam=reg_param,
        tol=1e-2,
    )
    model = regression.fit(
        non_peak_days.withColumns({"features": features, "weight": weight})
    )
    prediction_days = calendar.filter(f"unix_date(order_date) >= {first_day}")
    return model.transform(prediction_days.withColumn("features", features)).drop(
        "features"
    )


def seasonal_sales_forecast(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: date,
    horizon: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return daily forecast and actual revenue over the horizon for each category sold before the cutoff.

    A date that was a peak in every observed year is forecast as a peak, using its minimum historical uplift.
    """
    spark = orders.sparkSession
    orders_in_range = orders.filter(
        f"order_date < DATE '{cutoff + timedelta(horizon)}'"
    )
    with bounded_tasks(products, orders, order_items):
        sales = materialize(
            get_completed_order_lines(
                orders_in_range, order_items, products.select("product_id", "category")
            )
            .groupBy("order_date", "order_id", "category")
            .agg(F.sum("revenue").alias("revenue"))
            .withColumn(
                "orders",
                F.expr(
                    "int(row_number() OVER (PARTITION BY order_id ORDER BY category) = 1)"
                ),
            )
            .groupBy("order_date", "category")
            .agg(
                F.sum("orders").alias("orders"),
                coalesce_zero(F.sum("revenue")).alias("revenue"),
            )
        )
    history = sales.filter(f"order_date < DATE '{cutoff}'").withColumn(
        "amount", F.col("revenue").cast("double")
    )
    daily_totals = history.groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    )
    past_days = materialize(_flag_outlier_days(daily_totals))

    future_dates_expr = f"explode(sequence(DATE '{cutoff}', DATE '{cutoff + timedelta(horizon - 1)}')) AS order_date"
    promotions = past_days.groupBy("day_of_year").agg(
        F.expr("if(every(is_peak), min(uplift), 1) AS uplift")
    )
    future_days = (
        spark.range(0, 1, numPartitions=1)
        .selectExpr(future_dates_expr)
        .selectExpr("*", _DAY_OF_YEAR)
        .join(promotions, "day_of_year", "left")
    )
    calendar = materialize(_predict_daily_orders(past_days, future_days, cutoff))

    age_days = F.datediff(F.max("order_date").over(Window.partitionBy()), "order_date")
    weights = (
        calendar.filter("NOT is_peak AND NOT is_windfall")
        .withColumn("recency", F.pow(0.5, age_days / _LEVEL_HALF_LIFE))
        .selectExpr(
            "order_date",
            "try_divide(recency, sum(recency * expected) OVER ()) AS weight",
        )
    )
    category_levels = (
        history.join(F.broadcast(weights), "order_date", "left")
        .groupBy("category")
        .agg(F.expr("greatest(sum(amount * weight), 0) AS per_order"))
    )
    forecast = category_levels.selectExpr("*", future_dates_expr).join(
        F.broadcast(calendar), "order_date"
    )
    return null_safe_join(
        forecast, sales.drop("orders"), ["category", "order_date"], "left"
    ).select(
        "category",
        F.col("order_date").alias("forecast_date"),
        round_to_cents(coalesce_zero("revenue")).alias("actual_revenue"),
        F.expr("per_order * expected * coalesce(uplift, 1) AS forecast_revenue"),
    )


def seasonal_sales_forecast_query(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each category's daily revenue for the quarter starting at the cutoff, alongside actuals."""
    return seasonal_sales_forecast(
        *read_tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS), cutoff
    )
