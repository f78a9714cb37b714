"""Minimum covariance determinant (MCD) estimates per group, using only native Spark expressions.

Starting from the medians, each concentration step (Rousseeuw and Van Driessen, 1999) refits a group
to the closest fraction of its points, which lowers the determinant. A step scans all points and
sums their moments in narrow distance bins, so each task reduces even the largest group to a few
hundred rows. No group is ever sorted or collected, and any number of groups is supported.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremart.operators.graph import iterate_until_converged
from faremart.operators.skew import join_many_to_one
from faremart.sources.scratch import materialize

_DISTANCE_BINS_PER_UNIT = 16
_MIN_IMPROVEMENT = 0.05


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Approximate a chi-square quantile with `dimensions` degrees of freedom (Wilson-Hilferty)."""
    return dimensions * _cube_root_distribution(dimensions).inv_cdf(probability) ** 3


def _cube_root_distribution(dimensions: int) -> NormalDist:
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, variance**0.5)


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the covariance correction for normal data trimmed to the `support` fraction."""
    scaled_quantile = chi_square_quantile(support, dimensions) / (dimensions + 2)
    return support / _cube_root_distribution(dimensions + 2).cdf(
        scaled_quantile ** (1 / 3)
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from `center` under `precision`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def fit_robust_estimates(
    points: DataFrame,
    min_spreads: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Return `size`, `center`, `precision` and `log_determinant` per `group` of `point` arrays.

    `support` is the fraction of a group used for its estimate. The squares of `min_spreads` are
    added to the variances, which keeps the matrix invertible when most points are identical.
    `precision` is the inverse covariance in row-major order. `points` is read on every iteration,
    so it should be a plain scan.
    """
    dimensions = len(min_spreads)
    axes = range(dimensions)
    pairs = list(combinations_with_replacement(range(dimensions), 2))
    moments = {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    factor = _consistency_factor(support, dimensions)
    covariances = (
        f"{factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * spread**2}D"
        for i, spread in enumerate(min_spreads)
        for j in axes
    )
    inverse = _invert_matrix(F.expr(f"array({', '.join(covariances)})"), dimensions)
    distance_bin = F.floor(
        _DISTANCE_BINS_PER_UNIT * F.log(squared_mahalanobis_distance(dimensions) + 1e-3)
    ).alias("shell")
    bin_sums = [F.expr(f"sum({value}) AS {name}") for name, value in moments.items()]
    means = [
        F.expr(f"sum(share * {name}) / sum(share * count) AS {name}")
        for name in moments
    ]

    group_window = Window.partitionBy("group")
    preceding_count = F.sum("count").over(group_window.orderBy("shell")) - F.col(
        "count"
    )
    # The bin at the support cutoff gets a fractional weight, applied equally to all of its points.
    raw_weight = (
        support * F.sum("count").over(group_window) - preceding_count
    ) / F.col("count")
    bin_weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw_weight))

    def run_concentration_step(estimates: DataFrame, step: int) -> DataFrame:
        bins = join_many_to_one(points, estimates, ["group"]).groupBy(
            "group", distance_bin
        )
        bins = bins.agg(
            F.count("*").alias("count"),
            F.max("log_determinant").alias("before"),
            *bin_sums,
        )
        fitted = bins.withColumn("share", bin_weight).groupBy("group")
        fitted = fitted.agg(
            F.sum("count").alias("size"), F.max("before").alias("before"), *means
        )
        center = F.array(*(f"m{i}" for i in axes)).alias("center")
        fitted = fitted.select(
            "group", "size", "before", center, F.inline(F.array(inverse))
        )
        has_improved = F.col("log_determinant") < F.col("before") - _MIN_IMPROVEMENT
        return fitted.withColumn(
            "improved", has_improved & F.lit(step < max_steps)
        ).drop("before")

    diagonal = [
        (i == j) / spread**2 for i, spread in enumerate(min_spreads) for j in axes
    ]
    initial_estimates = points.groupBy("group").agg(
        F.array(
            *(F.percentile_approx(F.col("point")[i], 0.5, 500) for i in axes)
        ).alias("center"),
        F.lit(diagonal).alias("precision"),
        F.lit(float("inf")).alias("log_determinant"),
    )
    return iterate_until_converged(
        materialize(initial_estimates), run_concentration_step
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return the inverse and log-determinant of a positive definite matrix (Gauss-Jordan)."""

    def make_state(entries: Column, log_determinant: Column) -> Column:
        return F.struct(
            entries.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * size + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = F.floor(index / size), index % size
            return (
                F.when(i == k, F.when(j == k, 1.0).otherwise(entry) / pivot)
                .when(j == k, -entry / pivot)
                .otherwise(
                    entry - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        return make_state(
            F.transform(entries, update_entry), acc["log_determinant"] + F.log(pivot)
        )

    return F.aggregate(
        F.lit(list(range(size))), make_state(matrix, F.lit(0.0)), eliminate
    )
