"""Dimension joins, aggregate joins and labelled unions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns
from almoner.functions.predicates import all_of


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join on columns of the same name. Each join key appears once in the result."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension on a case-insensitive string key, keeping the key's casing from ``df``.

    ``left_semi`` returns rows with a parent and ``left_anti`` returns orphans. No join hint is applied:
    Spark broadcasts the dimension as long as its files are below the session's auto-broadcast threshold.
    """
    keyed_dimension = dimension.withColumn("dimension_key", F.lower(key)).drop(key)
    return df.join(keyed_dimension, F.lower(key) == F.col("dimension_key"), how).drop(
        "dimension_key"
    )


def join_left(
    dimension: DataFrame, facts: DataFrame, key: str, extra_condition: Column
) -> DataFrame:
    """Left join a dimension to facts on a case-insensitive key and an additional condition.

    A plain left join cannot broadcast its left side and would shuffle the facts on a low-cardinality key.
    This uses an inner join instead, then unions the result with the unmatched dimension rows.
    """
    keyed_facts = facts.withColumnRenamed(key, "fact_key")
    matched = keyed_facts.join(
        dimension, (F.lower("fact_key") == F.lower(key)) & extra_condition
    ).drop("fact_key")
    unmatched = join_dimension(
        dimension, matched.select(key).distinct(), key, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def join_child_aggregates(
    parent: DataFrame, child: DataFrame, key: str, **measures: Column
) -> DataFrame:
    """Add aggregates of each parent's child rows. They are null for parents with no children."""
    return parent.join(child.groupBy(key).agg(*alias_columns(measures)), key, "left")


def with_group_aggregates(
    df: DataFrame, group_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add per-group or global aggregates to each row, without moving a whole group into one task."""
    totals = df.groupBy(*group_by).agg(*alias_columns(measures))
    if group_by:
        return join_on(df, totals, group_by)
    return df.withColumn("totals", totals.select(F.struct(*measures)).scalar()).select(
        *df.columns, "totals.*"
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, keeping duplicates, with each one's name in a leading ``label_col`` column."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
