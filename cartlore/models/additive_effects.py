"""Weighted least squares for additive categorical effects, where two factors may have unbounded cardinality.

By the Frisch-Waugh-Lovell theorem, those two can be absorbed first: Spark projects every other term onto
their levels. This leaves a linear system with one row per term, whose size does not depend on the data volume.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, release

_CONSTANT, _OUTCOME = "constant", "outcome"

# The fit has converged when a sweep changes no absorbed sum of squares by more than this fraction of its total.
_TOLERANCE = 1e-7
_MAX_SWEEPS = 50


class AdditiveModel:
    """An additive fixed-effects model fitted by weighted least squares.

    Args:
        cells: a materialized DataFrame with a non-null string level for each factor, a positive ``weight``, and
            the outcome's weighted sum (``total``) and sum of squares (``squares``).
        low_cardinality: factors with few levels. The terms are one indicator per level, a constant and the outcome.
        high_cardinality: the two factors with any number of levels. Their levels are never collected to the driver.
    """

    def __init__(
        self,
        cells: DataFrame,
        low_cardinality: Sequence[str],
        high_cardinality: tuple[str, str],
    ):
        self._cells = cells
        self._bounded = list(low_cardinality)
        self._unbounded = high_cardinality
        indicators = "".join(
            f"struct(concat('{factor}=', {factor}), 1D), " for factor in low_cardinality
        )
        terms = f"array({indicators}struct('{_CONSTANT}', 1D), struct('{_OUTCOME}', total / weight))"
        exploded = cells.selectExpr("*", f"inline({terms}) AS (term, value)")

        product_sql = f"if(term = other AND term = '{_OUTCOME}', squares, weight * value * other_value)"
        products = _sum_by_term_pair(
            exploded.selectExpr("*", f"inline({terms}) AS (other, other_value)"),
            product_sql,
        )
        self._terms = sorted({_CONSTANT, _OUTCOME, *(term for term, _ in products)})
        self._gram = self._matrix(products)

        self._sums = {
            factor: materialize(_sum_by_level(exploded, factor))
            for factor in high_cardinality
        }
        self._projections = {
            factor: _compute_level_means(sums) for factor, sums in self._sums.items()
        }
        self._absorbed = {
            frozenset(): 0,
            **{
                frozenset([factor]): self._absorb(factor) for factor in high_cardinality
            },
        }
        self._absorbed[frozenset(high_cardinality)] = self._absorb_jointly()

    def explained(self, factors: Collection[str]) -> float:
        """Return the R-squared of a model using only these factors, or 0 if the outcome has no variance."""
        tss = self._solve([])[1]
        outcome_idx = self._terms.index(_OUTCOME)
        return (
            1 - self._solve(factors)[1] / tss
            if tss > 1e-9 * self._gram[outcome_idx, outcome_idx]
            else 0.0
        )

    def effects(self) -> DataFrame:
        """Return ``weight``, ``total`` and ``effect`` per ``factor`` and ``level``. Effects average 0 per factor."""
        factors = [*self._bounded, *self._unbounded]
        coefficients = dict(zip(self._terms, self._solve(factors)[0])) | {
            _OUTCOME: -1.0
        }
        coef_map_sql = f"map({', '.join(f'{term!r}, {value:.17e}D' for term, value in coefficients.items())})"
        residual_sql = f"aggregate(terms, 0D, (sum, entry) -> sum - {coef_map_sql}[entry.term] * entry.value)"
        absorbed_effects = (
            projection.selectExpr(
                f"'{factor}' AS factor", "level", f"{residual_sql} AS raw"
            )
            for factor, projection in self._projections.items()
        )
        levels = materialize(
            self._cells.unpivot(["weight", "total"], factors, "factor", "level")
            .groupBy("factor", "level")
            .agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
            .join(
                reduce(DataFrame.union, absorbed_effects), ["factor", "level"], "left"
            )
            .withColumn(
                "raw",
                F.expr(f"coalesce(raw, {coef_map_sql}[concat(factor, '=', level)])"),
            )
        )
        factor_means = levels.groupBy("factor").agg(
            F.expr("sum(raw * weight) / sum(weight) AS average")
        )
        return levels.join(F.broadcast(factor_means), "factor").selectExpr(
            "factor", "level", "weight", "total", "raw - average AS effect"
        )

    def accuracy(self, cells: DataFrame) -> float | None:
        """Return the R-squared on held-out cells, or None if it is undefined. Unseen levels have zero effect."""
        constant = self._terms.index(_CONSTANT)
        outcome = self._terms.index(_OUTCOME)
        if not self._gram[constant, constant]:
            return None
        effects = self.effects()
        factors = [*self._bounded, *self._unbounded]
        levels = cells.withColumn("cell", F.struct("*")).unpivot(
            "cell", factors, "factor", "level"
        )
        weight, total, sum_squares, rss = (
            join_lookup(levels, effects, ["factor", "level"], "left", spread_by="cell")
            .groupBy("cell")
            .agg(
                (
                    F.zeroifnull(F.sum("effect"))
                    + self._gram[constant, outcome] / self._gram[constant, constant]
                )
            )
            .toDF("cell", "fit")
            .selectExpr("cell.*", "fit")
            .selectExpr(
                "sum(weight)",
                "sum(total)",
                "sum(squares)",
                "sum(squares - fit * (2 * total - fit * weight))",
            )
            .first()
        )
        has_variance = weight and sum_squares - total**2 / weight > 1e-9 * sum_squares
        return 1 - rss / (sum_squares - total**2 / weight) if has_variance else None

    def _matrix(self, products: dict[tuple[str, str], float]) -> np.ndarray:
        return np.array(
            [
                [products.get((term, other), 0.0) for other in self._terms]
                for term in self._terms
            ]
        )

    def _absorb(self, *factors: str) -> np.ndarray:
        """Return the part of the Gram matrix explained by the current projections onto these factors."""
        pairs = (
            self._sums[factor]
            .join(
                self._projections[factor].selectExpr("level", "terms AS projected"),
                "level",
            )
            .selectExpr("inline(terms)", "projected")
            .selectExpr("term", "value", "inline(projected) AS (other, other_value)")
            for factor in factors
        )
        return self._matrix(
            _sum_by_term_pair(reduce(DataFrame.union, pairs), "value * other_value")
        )

    def _absorb_jointly(self) -> np.ndarray:
        """Absorb both factors by alternating projections, fitting each to the other's residuals until convergence."""
        pair_weights = materialize(
            self._cells.groupBy(*self._unbounded).agg(F.sum("weight").alias("shared"))
        )
        absorbed = self._absorbed[frozenset(self._unbounded[1:])]
        for _ in range(_MAX_SWEEPS):
            for factor, other in (self._unbounded, self._unbounded[::-1]):
                other_proj = self._projections[other].selectExpr(
                    f"level AS {other}", "terms"
                )
                fitted = join_lookup(
                    pair_weights, other_proj, other, spread_by=factor
                ).selectExpr("*", "inline(terms)")
                observed = self._sums[factor].selectExpr(
                    f"level AS {factor}", "1 AS weight", "inline(terms)"
                )
                residuals = observed.union(
                    fitted.selectExpr(factor, "-shared", "term", "value")
                )
                sums = (
                    _sum_by_level(residuals, factor)
                    .drop("weight")
                    .join(self._sums[factor].drop("terms"), "level")
                )
                old_proj, self._projections[factor] = self._projections[
                    factor
                ], materialize(_compute_level_means(sums))
                release(old_proj)
            old_absorbed = absorbed
            absorbed = self._absorb(*self._unbounded)
            if (
                abs(np.diag(absorbed - old_absorbed))
                <= _TOLERANCE * np.diag(self._gram)
            ).all():
                break
        return absorbed

    def _solve(self, factors: Collection[str]) -> tuple[np.ndarray, float]:
        """Return the term coefficients and residual sum of squares for a model using these factors."""
        absorbed_factors = frozenset(factors) & frozenset(self._unbounded)
        gram = self._gram - self._absorbed[absorbed_factors]
        outcome_idx = self._terms.index(_OUTCOME)
        is_active = np.array(
            [term.partition("=")[0] in (*factors, _CONSTANT) for term in self._terms]
        )
        # A tiny ridge penalty handles terms that are collinear with other terms or with the absorbed factors.
        ridge = 1e-10 * np.diag(np.diag(self._gram) + 1)
        coefs = np.zeros(len(self._terms))
        coefs[is_active] = np.linalg.solve(
            (gram + ridge)[np.ix_(is_active, is_active)], gram[is_active, outcome_idx]
        )
        return coefs, float(
            gram[outcome_idx, outcome_idx] - coefs @ gram[:, outcome_idx]
        )


def _sum_by_term_pair(
    pairs: DataFrame, product_sql: str
) -> dict[tuple[str, str], float]:
    sums = pairs.groupBy("term", "other").agg(F.expr(f"sum({product_sql})"))
    return {(term, other): total for term, other, total in sums.collect()}


def _sum_by_level(exploded: DataFrame, factor: str) -> DataFrame:
    """Aggregate to one row per ``level``, with its ``weight`` and the weighted sums of its ``terms``."""
    return (
        exploded.groupBy(F.col(factor).alias("level"), "term")
        .agg(F.expr("sum(weight * value) AS value"))
        .groupBy("level")
        .agg(
            F.expr(f"sum(value) FILTER (WHERE term = '{_CONSTANT}') AS weight"),
            F.expr("collect_list(struct(term, value)) AS terms"),
        )
    )


def _compute_level_means(sums: DataFrame) -> DataFrame:
    return sums.selectExpr(
        "level",
        "transform(terms, sum -> struct(sum.term, sum.value / weight AS value)) AS terms",
    )
