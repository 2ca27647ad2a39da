"""Correlation and least-squares regression from means and covariances computed in a single pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns, value_at_index
from almoner.functions.predicates import all_of
from almoner.operators.aggregates import group_aggregate
from almoner.operators.ordering import reindex

# A predictor is treated as collinear when the others explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-11


def _is_non_constant(column: str) -> Column:
    """Aggregate check for at least two distinct values. A constant column's computed variance is not reliably zero."""
    return F.min(column) < F.max(column)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lower triangle of Pearson coefficients: ``column_a``, ``column_b``, ``pair_rows``, ``correlation``.

    Each pair uses the rows where both columns are non-null. The coefficient is null if either is constant in those rows.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[:i]]
    numeric_df = df.select([F.col(name).cast("double") for name in columns])
    stack_args = [
        arg
        for i, (a, b) in enumerate(pairs)
        for arg in (
            F.lit(i),
            _mask_incomplete_pairs(a, b),
            _mask_incomplete_pairs(b, a),
        )
    ]
    stacked = numeric_df.select(
        F.stack(F.lit(len(pairs)), *stack_args).alias("pair_no", "a", "b")
    )
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    correlations = group_aggregate(
        stacked,
        ["pair_no"],
        pair_rows=F.count("a"),
        correlation=F.when(_is_non_constant("a") & _is_non_constant("b"), coefficient),
    )
    return reindex(correlations, "pair_no", range(len(pairs))).select(
        value_at_index([a for a, _ in pairs], "pair_no").alias("column_a"),
        value_at_index([b for _, b in pairs], "pair_no").alias("column_b"),
        F.zeroifnull("pair_rows").alias("pair_rows"),
        "correlation",
    )


def _mask_incomplete_pairs(column: str, other_column: str) -> Column:
    return F.when(F.isnotnull(other_column), F.col(column))


def fit_least_squares(
    df: DataFrame, group_by: Sequence[str], target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit an OLS regression per group, returning ``row_count``, ``intercept``, the coefficients and ``r_squared``.

    Each coefficient is named after its predictor. Rows with a null are skipped. All statistics except the count are
    null when there is no unique solution, and ``r_squared`` is also null for a constant target.
    """
    variables = [*predictors, target]
    num_predictors = len(predictors)
    index_pairs = list(combinations_with_replacement(range(num_predictors + 1), 2))
    moments = group_aggregate(
        df.dropna(subset=variables),
        group_by,
        row_count=F.count("*"),
        solvable=all_of(map(_is_non_constant, predictors))
        & (F.count("*") > num_predictors),
        target_varies=_is_non_constant(target),
        **{f"mean_{i}": F.avg(name) for i, name in enumerate(variables)},
        **{
            f"cov_{i}_{j}": F.covar_pop(variables[i], variables[j])
            for i, j in index_pairs
        },
    ).withColumns({f"variance_{i}": _cov(i, i) for i in range(num_predictors + 1)})

    # Gaussian elimination on the covariance matrix. The target's remaining variance is the residual variance.
    for k in range(num_predictors):
        reduced = {
            f"cov_{i}_{j}": _cov(i, j)
            - _cov(k, j) * F.try_divide(_cov(k, i), _cov(k, k))
            for i, j in index_pairs
            if i > k
        }
        is_independent = _cov(k, k) > F.col(f"variance_{k}") * _COLLINEARITY_TOLERANCE
        moments = moments.withColumns(
            reduced | {"solvable": F.col("solvable") & is_independent}
        )
    for k in reversed(range(num_predictors)):
        explained = sum(
            _cov(k, j) * F.col(predictors[j]) for j in range(k + 1, num_predictors)
        )
        moments = moments.withColumn(
            predictors[k], F.try_divide(_cov(k, num_predictors) - explained, _cov(k, k))
        )

    fit = {
        "intercept": F.col(f"mean_{num_predictors}")
        - sum(F.col(f"mean_{i}") * F.col(name) for i, name in enumerate(predictors)),
        **{name: F.col(name) for name in predictors},
        "r_squared": F.when(
            F.col("target_varies"),
            1
            - F.try_divide(
                _cov(num_predictors, num_predictors), f"variance_{num_predictors}"
            ),
        ),
    }
    return moments.select(
        *group_by,
        "row_count",
        *alias_columns({name: F.when(F.col("solvable"), fit[name]) for name in fit}),
    )


def _cov(i: int, j: int) -> Column:
    return F.col(f"cov_{i}_{j}")
