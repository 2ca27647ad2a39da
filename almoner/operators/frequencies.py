"""Frequency tables: one entry per distinct combination of values, with its row count in ``frequency``.

Pre-aggregating costs one hash lookup per row, however expensive the later processing of each value is.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column
from almoner.functions.numbers import sum_if
from almoner.functions.predicates import any_null
from almoner.operators.aggregates import group_aggregate
from almoner.operators.joins import join_on

_BLOCK_BYTES = 64 * 1024 * 1024
_VALUES_PER_TASK = 4_000_000


def ensure_frequency_column(df: DataFrame) -> DataFrame:
    """Add a ``frequency`` of 1 to each row unless the column already exists."""
    return df if "frequency" in df.columns else df.withColumn("frequency", F.lit(1))


def build_frequency_table(
    df: DataFrame, *columns: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Build a frequency table from raw rows or a finer-grained frequency table. Null counts as a value."""
    return group_aggregate(
        ensure_frequency_column(df), columns, frequency=row_count(), **extra_aggs
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    clean: Callable[[Column], Column] = as_column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count each column's values in a single scan, returning ``column_no`` (zero-based), ``label`` and ``frequency``.

    Every value in a column may be distinct. To bound memory per task, values are pre-aggregated in fixed-size blocks
    and then summed across ``num_partitions`` partitions, which defaults to ``estimate_count_partitions``.
    """
    partial_counts_df = _count_values_per_block(
        ensure_frequency_column(df), columns
    ).select("column_no", clean(F.col("value")).alias("label"), "frequency")
    repartitioned_df = partial_counts_df.repartition(
        num_partitions or estimate_count_partitions(df, columns), "column_no", "label"
    )
    return build_frequency_table(repartitioned_df, "column_no", "label")


def estimate_count_partitions(df: DataFrame, columns: Sequence[str]) -> int:
    """Estimate the number of partitions needed for each task's values to fit in memory, even if all are distinct."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() * len(columns) // _VALUES_PER_TASK + 1,
    )


def _count_values_per_block(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values per block of rows. A ``groupBy`` would hold state for an entire input split."""
    common_type = df.select(F.array(*columns)).schema[0].dataType.elementType
    value_cols = [f"value_{i}" for i in range(len(columns))]

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BLOCK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for i, name in enumerate(value_cols):
                counts = block.group_by(name, use_threads=False).aggregate(
                    [("frequency", "sum")]
                )
                arrays = [
                    pa.repeat(pa.scalar(i, pa.int32()), len(counts)),
                    counts[name],
                    counts["frequency_sum"],
                ]
                yield from pa.table(
                    arrays, ["column_no", "value", "frequency"]
                ).to_batches()

    values_df = df.select(
        *[F.col(column).cast(common_type) for column in columns], "frequency"
    ).toDF(*value_cols, "frequency")
    return values_df.mapInArrow(
        count_values,
        f"column_no int, value {common_type.simpleString()}, frequency bigint",
    )


def filter_counts(counts_df: DataFrame, condition: Column) -> DataFrame:
    """Filter entries after aggregation. A plain filter would be pushed down and evaluated on every source row."""
    return counts_df.where(F.when(condition, F.col("frequency")) > 0)


def drop_null_entries(counts_df: DataFrame, *columns: str) -> DataFrame:
    """Drop entries with a null in any of ``columns``."""
    return filter_counts(counts_df, ~any_null(*columns))


def row_count(condition: Column | None = None) -> Column:
    """Return an aggregate that counts source rows by summing ``frequency``, optionally filtered by ``condition``."""
    return F.sum("frequency") if condition is None else sum_if(condition, "frequency")


def weighted_mean(column: str) -> Column:
    """Return an aggregate for the frequency-weighted mean of a column, ignoring nulls."""
    return F.try_divide(
        F.sum(F.col(column).cast("double") * F.col("frequency")),
        row_count(F.isnotnull(column)),
    )


def crosstab(
    counts_df: DataFrame, row: str, column: str, labels: Mapping[str, str]
) -> DataFrame:
    """Build a contingency table with one column per entry of ``labels`` (output name to value), plus ``row_total``.

    Rows where either key is null are skipped. The total includes values not listed in ``labels``.
    """
    cell_counts = {
        name: row_count(F.col(column) == label) for name, label in labels.items()
    }
    return group_aggregate(
        drop_null_entries(counts_df, row, column),
        [row],
        **cell_counts,
        row_total=row_count(),
    )


def crosstab_cells(counts_df: DataFrame, row: str, column: str, name: str) -> DataFrame:
    """Build a long-format contingency table over the observed labels, filling empty cells with 0."""
    observed_df = group_aggregate(
        drop_null_entries(counts_df, row, column), [row, column], cell=row_count()
    )
    # The cross join is intentional: the output is the Cartesian product of the two label sets.
    grid_df = (
        observed_df.select(row)
        .distinct()
        .crossJoin(observed_df.select(column).distinct())
    )
    return join_on(grid_df, observed_df, [row, column], "left").select(
        row, column, F.zeroifnull("cell").alias(name)
    )
