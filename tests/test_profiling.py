import re

import pytest

from almoner.operators import frequencies
from almoner.plans.profiling import column_profile
from tests.comparing import physical_plan, collect_sorted


@pytest.mark.parametrize("rows", [600, 1200])
def test_column_profile_is_exact_and_respects_values_per_task_limit(
    spark, monkeypatch, rows
):
    session, values_per_task = spark.newSession(), 100
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "35")
    monkeypatch.setattr(frequencies, "_VALUES_PER_TASK", values_per_task, raising=False)
    monkeypatch.setattr(frequencies, "_BLOCK_BYTES", 1000, raising=False)
    staged_df = session.range(rows, numPartitions=2).selectExpr(
        "concat(if(id % 2 = 0, 'k', ' K'), id div 2) AS key",
        "elt(int(id % 3) + 1, 'é', 'É ', ' ') AS mark",
        "CAST(NULL AS string) AS unused",
    )

    profile_df = column_profile(staged_df)

    assert collect_sorted(profile_df) == [
        ("key", rows, 0, rows, rows // 2, 4),
        ("mark", rows // 3 * 2, rows // 3, 2, 1, 1),
        ("unused", 0, rows, 0, 0, None),
    ]
    plan = physical_plan(profile_df)
    partition_counts = re.findall(
        r"hashpartitioning\(column_no#\d+, \w+#\d+, (\d+)\)", plan
    )
    assert min(map(int, partition_counts)) * values_per_task >= 3 * rows
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
