"""Exact histograms, quantiles and box plot statistics computed from frequency tables.

Only each group's distinct values are shuffled, so the cost depends on cardinality rather than row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.aggregates import group_aggregate
from almoner.operators.frequencies import row_count, weighted_mean, drop_null_entries
from almoner.operators.joins import join_on, with_group_aggregates
from almoner.operators.ordering import running_totals
from almoner.operators.windows import exclusive_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_IQR_MULTIPLIER = 1.5


def histogram(
    counts_df: DataFrame, column: str, num_bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    The last bin includes the maximum. For a constant column, the range extends 0.5 to either side.
    Returns ``bin_no`` (zero-based), ``bin_start``, ``bin_end``, ``frequency``, ``group_size`` and ``group_mean``.
    """
    value = F.col(column)
    bin_no = F.col("bin_no")
    min_value = F.col("smallest")
    max_value = F.col("largest")
    group_aggs = {
        "smallest": F.min(value),
        "largest": F.max(value),
        "group_size": row_count(),
        "group_mean": weighted_mean(column),
    }
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    lower_bound = min_value - margin
    span = max_value + margin - lower_bound

    assigned_bin = F.least(
        F.floor((value - lower_bound) * num_bins / span), F.lit(num_bins - 1)
    ).cast("int")
    # Explode each group's minimum value across all bins so that empty bins appear in the output.
    bin_indices = F.when(
        value == min_value, F.sequence(F.lit(0), F.lit(num_bins - 1))
    ).otherwise(F.array(assigned_bin))
    exploded_df = with_group_aggregates(
        drop_null_entries(counts_df, column), group_cols, **group_aggs
    ).withColumn("bin_no", F.explode(bin_indices))
    return group_aggregate(
        exploded_df,
        [*group_cols, *group_aggs, "bin_no"],
        frequency=row_count(bin_no == assigned_bin),
    ).select(
        *group_cols,
        "bin_no",
        (lower_bound + bin_no * span / num_bins).alias("bin_start"),
        (lower_bound + (bin_no + 1) * span / num_bins).alias("bin_end"),
        "frequency",
        "group_size",
        "group_mean",
    )


def exact_quantiles(
    counts_df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    few_values: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute exact quantiles of an integer column per group, along with any extra aggregates.

    Quantile p of n sorted values is linearly interpolated at zero-based position p(n-1). Nulls are ignored.
    Set ``few_values`` to avoid a join when each group's distinct values fit in one task, as with ages.
    """
    value = F.col(column)
    weighted_df = counts_df.withColumn(
        "known", F.when(value.isNotNull(), F.col("frequency")).otherwise(0)
    )
    if few_values:
        window = Window.partitionBy(*group_cols)
        window_totals = {
            "known_before": exclusive_running_total("known", window.orderBy(value)),
            "known_total": F.sum("known").over(window),
        }
        cumulative_df = weighted_df.withColumns(window_totals)
    else:
        cumulative_df = running_totals(weighted_df, group_cols, value, ["known"])

    def value_at(index: Column) -> Column:
        offset = index - F.col("known_before")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("known")), value.cast("double"))
        )

    def quantile(p: float) -> Column:
        position = (F.col("known_total") - 1) * p
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    return group_aggregate(
        cumulative_df,
        group_cols,
        **{name: quantile(p) for name, p in quantiles.items()},
        **extra_aggs,
    )


def outlier_bounds() -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds (Tukey's fences) from the ``q1`` and ``q3`` columns."""
    margin = (F.col("q3") - F.col("q1")) * _IQR_MULTIPLIER
    return F.col("q1") - margin, F.col("q3") + margin


def box_stats(
    counts_df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    few_values: bool = False,
) -> DataFrame:
    """Compute ``group_size``, quartiles, ``whisker_low``, ``whisker_high`` and the ``outliers`` count per group.

    A whisker ends at the furthest value on or within its fence, and never inside the box.
    """
    value = F.col(column)
    within_bounds = value.between(*outlier_bounds())
    return group_aggregate(
        join_on(
            counts_df,
            exact_quantiles(counts_df, column, group_cols, QUARTILES, few_values),
            group_cols,
        ),
        group_cols,
        group_size=row_count(value.isNotNull()),
        **{name: F.max(name) for name in QUARTILES},
        whisker_low=F.min(F.least("q1", F.when(within_bounds, value))),
        whisker_high=F.max(F.greatest("q3", F.when(within_bounds, value))),
        outliers=row_count(~within_bounds),
    )
