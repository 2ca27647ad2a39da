"""Repartitioning helpers for balancing work across the cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName
from almoner.operators.frequencies import build_frequency_table
from almoner.operators.lookups import join_lookup
from almoner.operators.windows import grand_total, exclusive_running_total
from almoner.session import shuffle_partitions

_ROWS_PER_RANGE = 2_000_000


def ensure_parallelism(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition an input with too few partitions to utilize the cluster, ahead of expensive per-row work.

    An input that keeps at least half of the cores busy is returned unchanged, so large inputs are never shuffled.
    """
    num_cores = _default_parallelism(df)
    if 2 * df.select().rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *keys)


def repartition_by_counted_ranges(
    df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Range-partition rows by ``keys`` into evenly sized partitions. A large group spans several partitions.

    ``repartitionByRange`` would read every column a second time to find its bounds; this counts only the keys.
    """
    offset_cols = {
        "rows_before": exclusive_running_total("frequency", Window.orderBy(*keys)),
        "all_rows": grand_total("frequency"),
    }
    with_offsets = join_lookup(
        df, build_frequency_table(df, *keys).withColumns(offset_cols), keys
    )
    position = F.col("rows_before") + F.pmod(F.xxhash64(row_id), "frequency")
    max_partitions = shuffle_partitions(df.sparkSession)
    target_partitions = F.greatest(
        F.ceil(F.col("all_rows") / _ROWS_PER_RANGE), F.lit(_default_parallelism(df))
    )
    partition_id = F.floor(
        position * F.least(target_partitions, F.lit(max_partitions)) / F.col("all_rows")
    ).cast("int")
    return with_offsets.repartitionById(max_partitions, partition_id).select(df.columns)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
