"""Tests for row numbering, running totals and sequences, checked against results sorted in Python."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from almoner.operators import ordering, sequences, windows
from almoner.sources.scratch import checkpoint
from tests.comparing import collect_sorted, values
from tests.made_up import frame


def test_row_numbers_are_consecutive_across_uneven_and_empty_partitions(spark):
    filtered_df = checkpoint(spark.range(1000, numPartitions=10)).where(
        "id % 7 = 0 AND id NOT BETWEEN 200 AND 450"
    )
    expected = [i for i in range(1000) if i % 7 == 0 and not 200 <= i <= 450]
    assert collect_sorted(ordering.number_rows(filtered_df, "no")) == list(
        enumerate(expected, 1)
    )


def test_surrogate_key_follows_sort_order_across_partitions(shuffling):
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [(i, rng.choice([None, 1, 5, 5, 5, 9])) for i in rng.sample(range(500), 500)]
    numbered_df = ordering.add_surrogate_key(
        frame(shuffling, rows, "id int, score int"), [F.desc("score"), "id"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (-(row[1] or 0), row[0]))
    assert collect_sorted(numbered_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("offset", [0, 200, 9_990, 10_095, 20_000])
def test_pagination_handles_small_large_and_out_of_range_offsets(spark, offset):
    page_df = ordering.page(spark.range(10_100), [F.desc("id")], offset, 20)
    assert [tuple(row) for row in page_df.collect()] == [
        (10_100 - position, position) for position in range(1, 10_101)
    ][offset:][:20]


def test_running_totals_accumulate_across_blocks(spark):
    levels = [-(2**31), -65_537, -65_536, -1, 0, 65_535, 65_536, 2**31 - 1]
    rows = [
        (group, level, i + 1) for group in (None, "a") for i, level in enumerate(levels)
    ]
    totals_df = ordering.running_totals(
        frame(spark, rows, "g string, level int, n int"), ["g"], "level", ["n"]
    )
    assert collect_sorted(totals_df) == [
        (group, level, n, n * (n - 1) // 2, 36) for group, level, n in rows
    ]


def test_tied_counts_share_a_rank_and_leave_a_gap(spark):
    counts_df = frame(
        spark,
        [("g", "a", 5), ("g", "b", 5), ("g", None, 2), ("h", "a", 1)],
        "g string, label string, n int",
    )
    ranked_df = ordering.rank_by_count(counts_df, ["g"], "n")
    assert collect_sorted(ranked_df) == [
        ("g", None, 2, 3, 12),
        ("g", "a", 5, 1, 12),
        ("g", "b", 5, 1, 12),
        ("h", "a", 1, 1, 1),
    ]


def test_reindex_drops_unlisted_labels_and_adds_missing_labels(spark):
    summary_df = frame(spark, [("b", 2), ("z", 9)], "label string, n int")
    reindexed_df = ordering.reindex(summary_df, "label", ["b", "a"])
    assert collect_sorted(reindexed_df, "position", "label", "n") == [
        (1, "b", 2),
        (2, "a", None),
    ]


def test_rank_by_rate_compares_unrounded_rates(spark):
    rates_df = frame(spark, [(1, 3), (2, 6), (33_333, 100_000)], "part int, whole int")
    assert collect_sorted(
        rates_df.select("part", windows.rank_by_rate("part", "whole"))
    ) == [(1, 1), (2, 1), (33_333, 3)]


def test_centred_mean_is_null_for_incomplete_windows(spark):
    means_df = spark.range(8).select(
        windows.centred_mean("id", Window.orderBy("id")).alias("mean")
    )
    assert values(means_df, "mean") == [None, None, None, 3.0, 4.0, None, None, None]


@pytest.mark.parametrize("slice_width", [None, 1, 7, 1000])
def test_lag_and_lead_are_independent_of_slice_width(spark, slice_width):
    rng = random.Random(2)
    events_by_key = {
        key: [
            (ts, rng.choice([None, "x", "y"]))
            for ts in sorted(rng.sample(range(-50, 150), 60))
        ]
        for key in "ab"
    }
    events_df = frame(
        spark,
        [(key, *event) for key, events in events_by_key.items() for event in events],
        "key string, at int, state string",
    )
    slice_by = F.floor(F.col("at") / slice_width) if slice_width else None

    result_df = sequences.with_lag_and_lead(events_df, "key", "at", ["state"], slice_by)

    expected = []
    for key, events in events_by_key.items():
        states = [None, *[(state,) for _, state in events], None]
        expected += [
            (key, *event, i, states[i - 1], states[i + 1])
            for i, event in enumerate(events, 1)
        ]
    assert collect_sorted(result_df) == expected
