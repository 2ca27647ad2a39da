"""Row numbering, ranking and pagination for tables of any size. Each task handles a bounded number of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column
from almoner.operators.aggregates import group_aggregate, reaggregate
from almoner.operators.joins import join_on
from almoner.operators.lookups import join_lookup
from almoner.operators.windows import exclusive_running_total
from almoner.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_BLOCK_BITS = 16
_MAX_TOP_ROWS = 10_000


def number_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Assign consecutive row numbers from 1 to a checkpoint, in stored order and without a shuffle.

    Each partition is offset by the row count of the preceding ones. The rows are read twice, to count and to number
    them, so ``df`` must be a checkpoint, or a filter or projection of one.
    """
    partition_id = F.spark_partition_id().alias("partition_no")
    counts = df.select(partition_id).groupBy("partition_no").count()
    offsets = counts.select(
        "partition_no",
        exclusive_running_total("count", Window.orderBy("partition_no")).alias(
            "rows_before"
        ),
    )
    indexed = df.select(
        "*",
        partition_id,
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("row_no"),
    )
    # Safe to broadcast: there is only one offset per partition.
    joined = indexed.join(F.broadcast(offsets), "partition_no")
    return joined.select(
        (F.col("rows_before") + F.col("row_no") + 1).alias(output_col), *df.columns
    )


def number_file_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Assign consecutive row numbers from 1 to rows read from Parquet files, without a shuffle.

    Each file is offset by the row count of the preceding ones. A row's index in its file is stable across tasks.
    """
    indexed = df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_no"),
    )
    counts = indexed.groupBy("file").count()
    offsets = counts.select(
        "file",
        exclusive_running_total("count", Window.orderBy("file")).alias("rows_before"),
    )
    row_number = F.col("rows_before") + F.col("row_no") + 1
    return join_lookup(indexed, offsets, ["file"]).select(
        row_number.alias(output_col), *df.columns
    )


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive surrogate key from 1 in the given order, using a distributed sort."""
    return number_rows(checkpoint(df.orderBy(*order_by)), output_col)


def sort_summary(summary: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort a small summary in one partition. ``orderBy`` would run its last stage twice, first to sample it."""
    return summary.repartition(1).sortWithinPartitions(*order_by)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with their row number in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def page(
    df: DataFrame, order_by: Sequence[ColumnOrName], offset: int, page_size: int
) -> DataFrame:
    """Return ``page_size`` rows after the first ``offset`` of a total ordering, with their row number in ``place``.

    Early pages use ``top_k``. Deep pages number the whole table, since their top rows would not fit in one task.
    """
    end = offset + page_size
    numbered = (
        top_k(df, order_by, end)
        if end <= _MAX_TOP_ROWS
        else add_surrogate_key(df, order_by, "place")
    )
    row_number = F.col("place")
    return (
        numbered.where(row_number.between(offset + 1, end))
        .select(*df.columns, row_number.cast("bigint"))
        .orderBy("place")
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: ColumnOrName,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_before``, the exclusive running total per group, and ``<measure>_total``, the group total.

    ``df`` must have one row per group and value of ``order_by``, a 32-bit integer. Sums are computed within blocks of
    65,536 consecutive values and then across at most 65,536 blocks, so no window partition exceeds that size.
    """
    blocked = df.withColumn("block", F.shiftright(as_column(order_by), _BLOCK_BITS))
    group_window = Window.partitionBy(*group_by)
    block_offsets = reaggregate(blocked, [*group_by, "block"], measures).select(
        *group_by,
        "block",
        *[
            exclusive_running_total(name, group_window.orderBy("block")).alias(
                f"{name}_before"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )
    block_window = Window.partitionBy(*group_by, "block").orderBy(order_by)
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + exclusive_running_total(name, block_window)
        for name in measures
    }
    return (
        join_on(blocked, block_offsets, [*group_by, "block"])
        .withColumns(prefix_sums)
        .drop("block")
    )


def rank_by_count(
    counts: DataFrame, group_by: Sequence[str], count_col: str
) -> DataFrame:
    """Add each label's descending ``count_rank`` within its group, and the ``group_total`` of the counts.

    The window runs over distinct counts rather than labels. Regardless of label cardinality,
    n rows produce fewer than sqrt(2n) distinct counts.
    """
    distinct_counts = group_aggregate(
        counts, [*group_by, count_col], labels=F.count("*")
    )
    group_window = Window.partitionBy(*group_by)
    ranked = distinct_counts.select(
        *group_by,
        count_col,
        (
            exclusive_running_total("labels", group_window.orderBy(F.desc(count_col)))
            + 1
        ).alias("count_rank"),
        F.sum(F.col(count_col) * F.col("labels"))
        .over(group_window)
        .alias("group_total"),
    )
    return join_on(counts, ranked, [*group_by, count_col])


def reindex(
    summary: DataFrame,
    column: str,
    labels: Sequence[str | Column],
    position: str = "position",
) -> DataFrame:
    """Reindex a summary to exactly the given labels, numbered from 1. Missing labels get a row of nulls."""
    index_rows = [
        F.struct(F.lit(i).alias(position), F.lit(label).alias(column))
        for i, label in enumerate(labels, 1)
    ]
    return join_on(
        summary.sparkSession.tvf.inline(F.array(*index_rows)), summary, [column], "left"
    )
