"""Minimum covariance determinant (MCD) estimates for any number of groups, using only Spark's built-in functions.

The estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the
smallest determinant. As in FAST-MCD (Rousseeuw and Van Driessen, 1999), a concentration step (C-step) refits on the
points nearest to the current fit, which never increases the determinant. The better of two initializations is kept.

Each step is one aggregation. Tasks sum the points' moments into narrow distance bins, and each group's nearest
bins are then combined. No group's points are sorted or collected, so cost is linear in rows even for huge groups.

Every covariance is regularized by adding the identity (Boudt et al., 2020), which keeps it invertible when a
feature is nearly constant. Scale the features so that a difference of 1 is negligible.
"""

from __future__ import annotations

from itertools import count
from math import exp, lgamma, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, scratch_scope

_SHELLS_PER_LOG_UNIT = 32
_REWEIGHTING_LEVEL = 0.975

# C-steps have converged when no fit's log-determinant decreases by more than this in one step.
_TOLERANCE = 0.01


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    total = 0.0
    for k in count():
        term = exp((shape + k) * log(half_value) - half_value - lgamma(shape + k + 1))
        total += term
        if k > half_value and term < 1e-17:
            return total


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 200.0 + 4 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


class MinimumCovarianceDeterminant:
    """Per-group MCD estimator. Input rows have a ``peer_group`` and a ``point`` array of doubles.

    Args:
        support_fraction: the fraction of each group used for the fit. The rest may be arbitrary outliers.
        max_steps: the maximum number of C-steps to run if the fits do not converge earlier.
    """

    def __init__(
        self, dimensions: int, support_fraction: float = 0.6, max_steps: int = 12
    ):
        if not 0.5 <= support_fraction <= 1:
            raise ValueError("support must lie between 0.5 and 1")
        self._axes = range(dimensions)
        self._cells = [(row, column) for row in self._axes for column in range(row + 1)]
        self._support = support_fraction
        self._max_steps = max_steps
        self._moments = {f"sum_{axis}": f"point[{axis}]" for axis in self._axes}
        self._moments |= {
            f"sum_{row}_{column}": f"point[{row}] * point[{column}]"
            for row, column in self._cells
        }

    def fit(self, points: DataFrame, spread_by: str) -> DataFrame:
        """Return the ``fit`` for each ``peer_group``: its ``centre`` and the Cholesky ``factor`` of its covariance.

        Args:
            points: a stored or materialized table.
            spread_by: a column that varies within a group, used to spread skewed join keys.
        """
        with scratch_scope(points.sparkSession) as keep:
            fits = materialize(self._starts(points))
            for _ in range(self._max_steps):
                fits = materialize(self._concentrate(points, fits, spread_by))
                if fits.filter(F.col("gain") > _TOLERANCE).isEmpty():
                    break
            # Reweighting step: refitting on all inliers of the best fit recovers most of the statistical efficiency.
            best_fits = fits.select("peer_group", F.array_min("fits").alias("fit"))
            distances = self.with_distance(
                join_lookup(points, best_fits, "peer_group", spread_by=spread_by)
            )
            is_inlier = F.col("squared_distance") <= chi_square_quantile(
                _REWEIGHTING_LEVEL, len(self._axes)
            )
            refitted = self._solve(
                self._sums(distances.filter(is_inlier), "peer_group"),
                _REWEIGHTING_LEVEL,
            )
            return keep(refitted.select("peer_group", "fit"))

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add ``squared_distance``, the squared Mahalanobis distance from each row's ``point`` to its ``fit``."""
        factor = {
            cell: f"fit.factor[{index}]" for index, cell in enumerate(self._cells)
        }
        whitened = []
        for axis in self._axes:
            prev_terms = "".join(
                f" - {factor[axis, k]} * white_{k}" for k in range(axis)
            )
            whitened.append(
                f"(point[{axis}] - fit.centre[{axis}]{prev_terms}) / {factor[axis, axis]} AS white_{axis}"
            )
        sum_of_squares = " + ".join(
            f"white_{axis} * white_{axis}" for axis in self._axes
        )
        return df.selectExpr("*", *whitened).selectExpr(
            *df.columns, f"{sum_of_squares} AS squared_distance"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial ``fits`` per group: the classical estimate, and the medians with identity covariance."""
        medians = ", ".join(
            f"approx_percentile(point[{axis}], 0.5, 1000)" for axis in self._axes
        )
        identity = ", ".join(f"{int(row == column)}D" for row, column in self._cells)
        initial_log_det = "double('inf') AS log_determinant"
        classical = f"struct({initial_log_det}, fit.centre, fit.factor)"
        spherical = (
            f"struct({initial_log_det}, medians AS centre, array({identity}) AS factor)"
        )
        sums = self._sums(points, "peer_group", medians=f"array({medians})")
        return self._solve(sums, 1).selectExpr(
            "peer_group", f"array({classical}, {spherical}) AS fits"
        )

    def _concentrate(
        self, points: DataFrame, fits: DataFrame, spread_by: str
    ) -> DataFrame:
        """Refit on the nearest points and record the ``gain``. The bin at the support cutoff gets partial weight."""
        fit_keys = ("peer_group", "start", "earlier")
        point_fits = join_lookup(
            points, fits, "peer_group", spread_by=spread_by
        ).select("peer_group", "point", F.posexplode("fits").alias("start", "fit"))
        bin_id = F.floor(_SHELLS_PER_LOG_UNIT * F.log1p("squared_distance"))
        binned = self.with_distance(point_fits).withColumns(
            {"shell": bin_id, "earlier": F.col("fit.log_determinant")}
        )
        support_size = (
            f"ceil({self._support} * sum(n) OVER (PARTITION BY peer_group, start))"
        )
        preceding_count = (
            "(sum(n) OVER (PARTITION BY peer_group, start ORDER BY shell) - n)"
        )
        support_sums = (
            self._sums(binned, *fit_keys, "shell")
            .repartition("peer_group")
            .selectExpr(
                "*",
                f"greatest(0, least(1, ({support_size} - {preceding_count}) / double(n))) AS share",
            )
            .groupBy(*fit_keys)
            .agg(
                *(
                    F.expr(f"sum(share * {name}) AS {name}")
                    for name in ("n", *self._moments)
                )
            )
        )
        return (
            self._solve(support_sums, self._support)
            .groupBy("peer_group")
            .agg(
                F.expr("sort_array(collect_list(struct(start, fit))).fit AS fits"),
                F.expr("max(earlier - fit.log_determinant) AS gain"),
            )
        )

    def _sums(self, points: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
        aggregates = (
            {"n": "count(*)"}
            | {name: f"sum({term})" for name, term in self._moments.items()}
            | extra_aggs
        )
        return points.groupBy(*keys).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )

    def _solve(self, sums: DataFrame, fraction: float) -> DataFrame:
        """Add a ``fit`` column computed from the moment sums of the nearest ``fraction`` of each group.

        A consistency correction scales up the covariance to offset the trimming bias for normally distributed points.
        """
        dimensions = len(self._axes)
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dimensions), dimensions + 2
        )
        exprs = [f"sum_{axis} / n AS mean_{axis}" for axis in self._axes]
        for row, column in self._cells:
            residual = (
                f"{correction}D * (sum_{row}_{column} / n - mean_{row} * mean_{column})"
            )
            residual += "".join(
                f" - factor_{row}_{k} * factor_{column}_{k}" for k in range(column)
            )
            entry = (
                f"sqrt(1 + greatest({residual}, 0))"
                if row == column
                else f"({residual}) / factor_{column}_{column}"
            )
            exprs.append(f"{entry} AS factor_{row}_{column}")
        log_sum = " + ".join(f"ln(factor_{axis}_{axis})" for axis in self._axes)
        centre = ", ".join(f"mean_{axis}" for axis in self._axes)
        factor = ", ".join(f"factor_{row}_{column}" for row, column in self._cells)
        fit = f"struct(2 * ({log_sum}) AS log_determinant, array({centre}) AS centre, array({factor}) AS factor) AS fit"
        return sums.selectExpr("*", *exprs).selectExpr(*sums.columns, fit)
