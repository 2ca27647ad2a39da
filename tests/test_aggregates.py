from pyspark.sql import functions as F

from almoner.operators.aggregates import cube_with_distinct_count
from almoner.operators.frequencies import (
    filter_counts,
    crosstab,
    crosstab_cells,
    build_frequency_table,
)
from tests.comparing import physical_plan, collect_sorted
from tests.made_up import frame


def test_bitmap_cube_matches_builtin_cube_with_multiple_bitmaps_per_shard(shuffling):
    shuffling.conf.set("spark.sql.shuffle.partitions", "2")
    summary = shuffling.range(100_000).selectExpr(
        "nullif(id % 3, 0) AS a", "id % 2 AS b", "id % 70001 AS ward", "id AS n"
    )
    expected = summary.cube("a", "b").agg(F.sum("n"), F.count_distinct("ward"))
    assert collect_sorted(
        cube_with_distinct_count(summary, ["a", "b"], ["ward"], "wards")
    ) == collect_sorted(expected)


def test_crosstabs_skip_null_keys_and_fill_empty_cells(spark):
    rows = [("r", "x"), ("r", "x"), ("r", "odd"), ("s", "y"), ("s", None), (None, "z")]
    counts = build_frequency_table(
        frame(spark, rows, "row string, col string"), "row", "col"
    )
    assert collect_sorted(crosstab(counts, "row", "col", {"xs": "x", "ys": "y"})) == [
        ("r", 2, 0, 3),
        ("s", 0, 1, 1),
    ]
    cells = {
        (row, col): n
        for row, col, n in collect_sorted(crosstab_cells(counts, "row", "col", "n"))
    }
    assert cells == {
        ("r", "odd"): 1,
        ("r", "x"): 2,
        ("r", "y"): 0,
        ("s", "odd"): 0,
        ("s", "x"): 0,
        ("s", "y"): 1,
    }


def test_filter_counts_is_not_pushed_below_aggregation(spark):
    counts = filter_counts(
        build_frequency_table(spark.range(9).selectExpr("id % 3 AS x"), "x"),
        F.col("x") > 1,
    )
    plan = physical_plan(counts)
    assert plan.rindex("Filter") < plan.index("HashAggregate")
    assert collect_sorted(counts) == [(2, 3)]


def test_crosstab_cells_handles_high_cardinality(spark):
    df = spark.range(100_000).selectExpr("string(id % 2) AS row", "string(id) AS col")
    cells = crosstab_cells(build_frequency_table(df, "row", "col"), "row", "col", "n")
    assert collect_sorted(cells.groupBy("n").count()) == [(0, 100_000), (1, 100_000)]
