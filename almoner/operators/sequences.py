"""Per-key lag, lead and running min/max, with support for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.aggregates import group_aggregate
from almoner.operators.windows import exclusive_running_total


def with_lag_and_lead(
    df: DataFrame,
    key: str,
    order_by: str,
    columns: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add each row's ``position`` within its key, and the ``columns`` of the ``previous`` and ``following`` row.

    ``order_by`` must be unique within a key. ``slice_by``, if given, must be non-decreasing in that order.
    Each slice is then a separate window partition, and only the slices' boundary rows are combined in one task.
    """
    row = F.struct(*columns)
    if slice_by is None:
        row_window = Window.partitionBy(key).orderBy(order_by)
        position = F.row_number().over(row_window).cast("bigint")
        return df.withColumns(
            {
                "position": position,
                "previous": F.lag(row).over(row_window),
                "following": F.lead(row).over(row_window),
            }
        )

    sliced = df.withColumn("slice", slice_by)
    slice_stats = group_aggregate(
        sliced,
        [key, "slice"],
        size=F.count("*"),
        first=F.min_by(row, order_by),
        last=F.max_by(row, order_by),
    )
    cross_slice_window = Window.partitionBy(key).orderBy("slice")
    boundaries = slice_stats.select(
        key,
        "slice",
        exclusive_running_total("size", cross_slice_window).alias("rows_before"),
        F.lag("last").over(cross_slice_window).alias("row_before"),
        F.lead("first").over(cross_slice_window).alias("row_after"),
    )
    row_window = Window.partitionBy(key, "slice").orderBy(order_by)
    return sliced.join(boundaries, [key, "slice"]).select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(row_window)).alias("position"),
        F.coalesce(F.lag(row).over(row_window), "row_before").alias("previous"),
        F.coalesce(F.lead(row).over(row_window), "row_after").alias("following"),
    )


def with_running_min_max(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_col: str,
    min_col: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a per-key running max, ``largest_so_far``, and reverse running min, ``smallest_to_come``.

    Both include the current row. For increasing values with nulls in between, they give the last and next non-null
    value, like a backward and forward as-of join. ``slice_by`` works as in ``with_lag_and_lead``.
    """
    keys = [key] if slice_by is None else [key, "slice"]
    sliced = df if slice_by is None else df.withColumn("slice", slice_by)
    running_max = F.max(max_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    reverse_min = F.min(min_col).over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    if slice_by is not None:
        cross_slice_window = Window.partitionBy(key).rowsBetween(
            Window.unboundedPreceding, -1
        )
        boundaries = group_aggregate(
            sliced, keys, high=F.max(max_col), low=F.min(min_col)
        ).select(
            *keys,
            F.max("high").over(cross_slice_window.orderBy("slice")).alias("high"),
            F.min("low").over(cross_slice_window.orderBy(F.desc("slice"))).alias("low"),
        )
        sliced = sliced.join(boundaries, keys)
        running_max = F.greatest(running_max, "high")
        reverse_min = F.least(reverse_min, "low")
    return sliced.select(
        *df.columns,
        running_max.alias("largest_so_far"),
        reverse_min.alias("smallest_to_come"),
    )
