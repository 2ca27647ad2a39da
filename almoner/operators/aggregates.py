"""Grouped aggregations. Each uses map-side partial aggregation before shuffling."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, alias_columns, value_at_index
from almoner.operators.joins import union_labelled
from almoner.session import shuffle_partitions

# Use several shards per task to reduce skew from hash partitioning.
_SHARDS_PER_TASK = 4


def group_aggregate(
    df: DataFrame, keys: Sequence[ColumnOrName], **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, which may be expressions. With no keys, return a single row."""
    return df.groupBy(*keys).agg(*alias_columns(measures))


def reaggregate(
    summary_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum additive measures to a coarser grain, so that rates can be computed as ratios of sums."""
    return group_aggregate(summary_df, keys, **{name: F.sum(name) for name in measures})


def subtotals(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up additive measures, adding a subtotal for each prefix of ``keys``. Null keys mark subtotal rows.

    A rollup replicates its input rows, so it is cheaper to run on the summary than on the source table.
    """
    return summary_df.rollup(*keys).agg(
        *[F.sum(name).alias(name) for name in summary_df.columns if name not in keys]
    )


def cube_with_distinct_count(
    summary_df: DataFrame,
    keys: Sequence[str],
    distinct_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Sum the measures over every subset of ``keys``, with an exact distinct count of ``distinct_cols``.

    A plain distinct count would shuffle each row once per grouping set. Instead, values are dense-ranked within
    shards and packed into 64-bit bitmaps, so only the bitmaps are replicated and merged.
    """
    measures = [
        column for column in summary_df.columns if column not in (*keys, *distinct_cols)
    ]
    sums = {measure: F.sum(measure) for measure in measures}
    shard = F.pmod(
        F.xxhash64(*distinct_cols),
        F.lit(shuffle_partitions(summary_df.sparkSession) * _SHARDS_PER_TASK),
    )
    value_rank = F.dense_rank().over(
        Window.partitionBy("shard").orderBy(*distinct_cols)
    )
    ranked_df = (
        summary_df.withColumn("shard", shard)
        .withColumn("no", value_rank)
        .withColumn("word", F.expr("no div 64"))
    )

    bitmap_keys = ["shard", "word"]
    bitmaps_df = group_aggregate(
        ranked_df,
        [*bitmap_keys, *keys],
        **sums,
        bits=F.bit_or(F.expr("shiftleft(1L, no % 64)")),
    )
    grouping_sets = [
        [*bitmap_keys, *subset]
        for size in range(len(keys) + 1)
        for subset in combinations(keys, size)
    ]
    bitmap_aggs = sums | {
        "subset": F.grouping_id(),
        output_col: F.bit_count(F.bit_or("bits")),
    }
    merged_df = bitmaps_df.groupingSets(grouping_sets, *bitmap_keys, *keys).agg(
        *alias_columns(bitmap_aggs)
    )
    return reaggregate(merged_df, ["subset", *keys], [*measures, output_col]).drop(
        "subset"
    )


def row_counts(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` of each named DataFrame."""
    return union_labelled(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()},
        label_col,
    )


def control_totals(
    dfs: Mapping[str, DataFrame], control_columns: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each named DataFrame's ``row_count`` and the ``control_total`` of one column, for reconciliation."""
    totals = {
        name: group_aggregate(
            dfs[name],
            [],
            row_count=F.count("*"),
            control_total=F.zeroifnull(F.sum(column)),
        )
        for name, column in control_columns.items()
    }
    return union_labelled(totals, label_col)


def column_totals(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``filled_values`` and ``control_total`` for every column in a single pass.

    The control total is the exact sum for integers, the total code point count for strings, and null for other types.
    """

    def build_metrics_sql(name: str, dtype: str) -> str:
        sum_inputs = dict.fromkeys(("smallint", "int", "bigint"), f"`{name}`") | {
            "string": f"length(`{name}`)"
        }
        total_sql = (
            f"zeroifnull(sum(CAST({sum_inputs[dtype]} AS decimal(38,0))))"
            if dtype in sum_inputs
            else "NULL"
        )
        return f"struct(count(`{name}`) AS filled_values, CAST({total_sql} AS decimal(38,0)) AS control_total)"

    column_metrics = F.expr(
        f"array({', '.join(build_metrics_sql(name, dtype) for name, dtype in df.dtypes)})"
    )
    totals_df = group_aggregate(df, [], row_count=F.count("*"), columns=column_metrics)
    exploded_df = totals_df.select("row_count", F.posexplode("columns"))
    return exploded_df.select(
        value_at_index(df.columns, "pos").alias("column_name"), "row_count", "col.*"
    )
