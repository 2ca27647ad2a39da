import pytest
from pyspark.sql import functions as F

from almoner.operators import lookups
from almoner.operators.joins import join_on
from tests.comparing import physical_plan, collect_sorted


@pytest.mark.parametrize(
    ("length", "join"),
    [(10, "BroadcastHashJoin"), (1000, "ShuffledHashJoin"), (9000, "SortMergeJoin")],
)
def test_join_strategy_depends_on_lookup_bytes_not_row_count(shuffling, length, join):
    shuffling.conf.set(lookups.BROADCAST_LIMIT_SETTING, "1000")
    lookup_df = shuffling.range(2).withColumn(
        "note", F.struct(F.lit("x" * length).alias("text"))
    )
    joined_df = lookups.join_lookup(shuffling.range(3), lookup_df, ["id"])
    assert join in physical_plan(joined_df)
    assert collect_sorted(joined_df, "id") == [(0,), (1,)]


def test_materialize_lookup_rejects_unsupported_column_type(spark):
    with pytest.raises(TypeError, match="tags"):
        lookups.materialize_lookup(
            spark.range(1).withColumn("tags", F.create_map("id", "id"))
        )


def test_lookup_size_includes_array_elements(shuffling):
    shuffling.conf.set(lookups.BROADCAST_LIMIT_SETTING, "1000")
    small_df, large_df = (
        shuffling.range(1).withColumn("tags", F.array_repeat(F.lit("x" * 50), size))
        for size in (2, 20)
    )
    assert (
        lookups.materialize_lookup(small_df).is_small
        and not lookups.materialize_lookup(large_df).is_small
    )


def make_skewed_df(session):
    """Set the hot key threshold and return a DataFrame in which a third of the keys are -1 and a third are null."""
    session.conf.set(lookups.HOT_KEY_SETTING, "2000")
    return session.range(30_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )


def test_detects_hot_keys(shuffling):
    assert collect_sorted(
        lookups.find_hot_keys(make_skewed_df(shuffling), ["key"]).stored
    ) == [(None,), (-1,)]


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    shuffling.conf.set("spark.sql.shuffle.partitions", "20")
    df = make_skewed_df(shuffling)
    lookup_df = shuffling.range(-1, 50).selectExpr("id AS key", "-id AS found")
    assert collect_sorted(
        lookups.salted_join(df, lookup_df, ["key"], how)
    ) == collect_sorted(join_on(df, lookup_df, ["key"], how))


def test_duplicate_hot_key_rows_are_distributed_across_partitions(shuffling):
    shuffling.conf.set("spark.sql.adaptive.enabled", "false")
    shuffling.conf.set("spark.sql.shuffle.partitions", "16")
    shuffling.conf.set(lookups.BROADCAST_LIMIT_SETTING, "100")
    joined_df = lookups.join_lookup(
        make_skewed_df(shuffling), shuffling.range(-1, 50).toDF("key"), ["key"], "left"
    )
    assert max(
        collect_sorted(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (6000,)


def make_sparse_match_data(session, broadcast_limit):
    """Return a DataFrame with a hot key and null keys, and a lookup that matches 10% of its other keys."""
    session.conf.set(lookups.BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    lookup_df = session.range(-2, 3000).selectExpr(
        "nullif(id, -2) AS key", "repeat('x', 50) AS found"
    )
    return make_skewed_df(session), lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "filtered"), [(10**6, False), (20_000, True), (2500, True), (1000, False)]
)
def test_bloom_filter_is_applied_within_size_limits_and_preserves_results(
    shuffling, how, limit, filtered
):
    df, lookup_df = make_sparse_match_data(shuffling, limit)
    joined_df = lookups.join_with_bloom_filter(df, lookup_df, ["key"], how)
    assert ("bloom_block" in physical_plan(joined_df)) == filtered
    assert collect_sorted(joined_df) == collect_sorted(
        join_on(df, lookup_df, ["key"], how)
    )


def test_unmatched_rows_bypass_the_shuffle(shuffling):
    shuffling.conf.set("spark.sql.shuffle.partitions", "1")
    df, lookup_df = make_sparse_match_data(shuffling, 20_000)
    joined_df = lookups.join_with_bloom_filter(
        df, lookup_df, ["key"], "left"
    ).withColumn("task", F.spark_partition_id())
    unmatched_df = joined_df.where(F.isnull("found"))
    assert unmatched_df.count() == 9000
    assert unmatched_df.where("task = 0").count() < 180


def test_bloom_filter_join_matches_keys_of_different_types(shuffling):
    df, lookup_df = make_sparse_match_data(shuffling, 20_000)
    int_lookup_df = lookup_df.withColumn("key", F.col("key").cast("int"))
    assert collect_sorted(
        lookups.join_with_bloom_filter(df, int_lookup_df, ["key"])
    ) == collect_sorted(join_on(df, lookup_df, ["key"]))
