"""Per-group ordinary least squares regression, computed from a single aggregation of moments."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are treated as collinear if the determinant of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning `row_count`, `intercept` and a coefficient named for each feature.

    All coefficients are null if the solution isn't unique. Input values must be non-null. The
    normal equations are solved with Cramer's rule, which is only suitable for a few features.
    """
    variables = [*features, target]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        reduce(and_, [F.min(name) < F.max(name) for name in features]).alias(
            "_all_vary"
        ),
        *[F.avg(name).alias(f"_mean_{i}") for i, name in enumerate(variables)],
        *[
            F.covar_pop(variables[i], variables[j]).alias(f"_cov_{i}_{j}")
            for i, j in pairs
        ],
    )

    num_features = len(features)
    *cov_matrix, target_cov = [
        [F.col(f"_cov_{min(i, j)}_{max(i, j)}") for j in range(num_features)]
        for i in range(num_features + 1)
    ]
    determinant = _determinant(cov_matrix)
    variance_product = reduce(mul, [cov_matrix[i][i] for i in range(num_features)])
    is_full_rank = F.col("_all_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * variance_product
    )
    slopes = {
        name: F.when(
            is_full_rank,
            _determinant([*cov_matrix[:i], target_cov, *cov_matrix[i + 1 :]])
            / determinant,
        )
        for i, name in enumerate(features)
    }
    mean_contribution = reduce(
        add, [F.col(name) * F.col(f"_mean_{i}") for i, name in enumerate(features)]
    )
    intercept = (F.col(f"_mean_{num_features}") - mean_contribution).alias("intercept")
    return moments.withColumns(slopes).select(*keys, "row_count", intercept, *features)


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *rest = matrix
    if not rest:
        return first_row[0]
    minors = [[row[:j] + row[j + 1 :] for row in rest] for j in range(len(first_row))]
    terms = [
        entry * _determinant(minor)
        for entry, minor in zip(first_row, minors, strict=True)
    ]
    return reduce(add, [-term if j % 2 else term for j, term in enumerate(terms)])
