import pytest
from pyspark.sql import functions as F

from almoner.operators import joins
from almoner.operators.partitioning import (
    repartition_by_counted_ranges,
    ensure_parallelism,
)
from tests.comparing import physical_plan, collect_sorted
from tests.made_up import frame


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("NORD", 1)]),
        ("left_semi", [("NORD",)]),
        ("left_anti", [(None,), ("Nord ",), ("Nörd",)]),
    ],
)
def test_dimension_join_keys_ignore_case_but_not_accents_or_spaces(
    spark, how, expected
):
    facts = frame(spark, [("NORD",), ("Nörd",), ("Nord ",), (None,)], "place string")
    dimension = frame(spark, [("Nord", 1)], "place string, size int")
    assert (
        collect_sorted(joins.join_dimension(facts, dimension, "place", how)) == expected
    )


def test_left_join_keeps_dimension_rows_when_no_facts_match_condition(spark):
    limits = frame(spark, [("A", 5), ("B", 5), ("C", 5)], "place string, bound int")
    facts = frame(
        spark,
        [("a", 6), ("A", 6), ("a", 5), ("b", 1), ("b", None), ("z", 9)],
        "place string, paid int",
    )
    joined = joins.join_left(limits, facts, "place", F.col("paid") > F.col("bound"))
    assert collect_sorted(joined, "place", "paid") == [
        ("A", 6),
        ("A", 6),
        ("B", None),
        ("C", None),
    ]


def test_group_aggregates_are_added_to_all_rows_including_null_keys(spark):
    df = frame(spark, [("a", 1), ("a", 2), (None, 4)], "key string, n int")
    assert collect_sorted(
        joins.with_group_aggregates(df, ["key"], total=F.sum("n"))
    ) == [(None, 4, 4), ("a", 1, 3), ("a", 2, 3)]
    assert collect_sorted(joins.with_group_aggregates(df, [], total=F.sum("n"))) == [
        (None, 4, 7),
        ("a", 1, 7),
        ("a", 2, 7),
    ]


def test_ensure_parallelism_skips_shuffle_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in physical_plan(ensure_parallelism(df, "id"))


def test_range_partitions_are_ordered_and_balanced_despite_skew(spark):
    df = spark.range(24_000).withColumn(
        "label", F.when(F.col("id") % 3 > 0, F.col("id") % 100)
    )
    partitioned = repartition_by_counted_ranges(df, ["label"], "id").select(
        F.spark_partition_id().alias("no"), "label"
    )
    stats = collect_sorted(
        partitioned.fillna(-1)
        .groupBy("no")
        .agg(F.count("*"), F.min("label"), F.max("label"))
    )
    num_partitions = min(8, spark.sparkContext.defaultParallelism)
    assert [size for _, size, _, _ in stats] == pytest.approx(
        [24_000 / num_partitions] * num_partitions, rel=0.1
    )
    bounds = [label for _, _, *min_max in stats for label in min_max]
    assert bounds == sorted(bounds)
