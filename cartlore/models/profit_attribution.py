"""Attribute profit to discounts, prices, product mix, country and season.

Profit per unit is modelled as a sum of one effect per factor, fitted by least squares, so each effect
controls for the other factors. Spark aggregates order lines into cells, one per combination of levels, and
``additive_effects`` fits the model to them. Every level gets its own effect, regardless of cardinality.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import get_completed_order_lines
from cartlore.models.additive_effects import AdditiveModel
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.lineage import materialize, scratch_scope
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

# Maps each factor to the SQL expression for its level label.
FACTORS = {
    "discount": "if(discount_band <= 0, 'none', concat('up to ', discount_band, '%'))",
    "price": "if(price_tier = 0, 'under 1', concat(price_tier, ' to ', 2 * price_tier))",
    "product_mix": "category",
    "country": "country",
    "season": "monthname(make_date(2000, month, 1))",
}
UNKNOWN = "(unknown)"

# These factors are free text. The others are limited by their column types to about 250 levels in total.
_HIGH_CARDINALITY_FACTORS = ("product_mix", "country")

# For evaluation, the model is refitted with one in this many orders held out.
_HOLDOUT_EVERY = 5


def _cells(order_lines: DataFrame) -> DataFrame:
    """Aggregate units (``weight``), profit (``total``) and sum of squares (``squares``) per combination of levels."""
    group_exprs = (
        "int(ceil(double(discount_percent) / 5)) * 5 AS discount_band",
        "if(unit_price < 1, 0, bigint(pow(2, floor(log2(unit_price))))) AS price_tier",
        "category",
        "country",
        "month(order_date) AS month",
        f"pmod(xxhash64(order_id), {_HOLDOUT_EVERY}) = 0 AS held_out",
    )
    level_exprs = (
        f"coalesce({level_sql}, '{UNKNOWN}') AS {factor}"
        for factor, level_sql in FACTORS.items()
    )
    return (
        order_lines.filter("quantity > 0")
        .dropna(subset=["unit_price", "discount_percent", "cost_price"])
        .withColumn("profit", F.expr("double(revenue) - quantity * double(cost_price)"))
        .groupBy(*map(F.expr, group_exprs))
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr("sum(profit) AS profit"),
            F.expr("sum(profit * profit / quantity) AS squares"),
        )
        .selectExpr(
            *level_exprs, "held_out", "units AS weight", "profit AS total", "squares"
        )
    )


def _compute_shapley_shares(model: AdditiveModel) -> dict[str, float | None]:
    """Compute each factor's Shapley share of R-squared, from its mean marginal gain over all factor orderings."""
    r2 = cache(model.explained)

    def compute_gain(factor: str, order: tuple[str, ...]) -> float:
        preceding_factors = frozenset(order[: order.index(factor)])
        return r2(preceding_factors | {factor}) - r2(preceding_factors)

    full_r2 = r2(frozenset(FACTORS))
    return {
        factor: (
            fmean(compute_gain(factor, order) for order in permutations(FACTORS))
            / full_r2
            if full_r2 > 1e-9
            else None
        )
        for factor in FACTORS
    }


def _fit(cells: DataFrame) -> AdditiveModel:
    return AdditiveModel(
        cells,
        [factor for factor in FACTORS if factor not in _HIGH_CARDINALITY_FACTORS],
        _HIGH_CARDINALITY_FACTORS,
    )


def profit_driver_attribution(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return one row per ``factor`` and ``level``, using completed order lines that have units, revenue and cost.

    ``profit_per_unit`` is the level's observed unit profit. ``effect_per_unit`` is what the level adds to
    the average unit profit, controlling for the other factors, and ``profit_impact`` is that effect times its
    units. Effects are shrunk towards zero to account for sampling noise, which matters for rare levels.
    ``factor_share`` is the factor's share of the explained variance. All of these use the full dataset.
    ``holdout_r2`` is the R-squared on held-out orders of a model refitted without them.
    """
    spark = orders.sparkSession
    costs = products.select("product_id", "category", "cost_price")
    order_lines = get_completed_order_lines(
        orders, order_items, costs, customers.select("customer_id", "country")
    )
    with scratch_scope(spark) as keep_result:
        cells = materialize(_cells(order_lines))
        model, holdout_r2 = run_concurrently(
            spark,
            [
                lambda: _fit(cells),
                lambda: _fit(cells.filter("NOT held_out")).accuracy(
                    cells.filter("held_out")
                ),
            ],
        )
        shares = {
            factor: F.lit(share).cast("double")
            for factor, share in _compute_shapley_shares(model).items()
        }
        share = F.coalesce(
            *(
                F.when(F.col("factor") == factor, value)
                for factor, value in shares.items()
            )
        )
        r2 = model.explained(FACTORS)
        signal = F.col("weight") * r2 * F.greatest(share, F.lit(0.0))
        shrunk_effect = F.col("effect") * F.zeroifnull(
            F.try_divide(signal, signal + max(1 - r2, 0))
        )
        return keep_result(
            model.effects().select(
                "factor",
                "level",
                F.col("weight").cast("long").alias("units"),
                F.expr("total / weight AS profit_per_unit"),
                shrunk_effect.alias("effect_per_unit"),
                (shrunk_effect * F.col("weight")).alias("profit_impact"),
                share.alias("factor_share"),
                F.lit(holdout_r2).cast("double").alias("holdout_r2"),
            )
        )


def profit_driver_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute profit per unit to discounts, prices, product mix, country and season."""
    return profit_driver_attribution(
        *read_tables(spark, data_dir, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    )
