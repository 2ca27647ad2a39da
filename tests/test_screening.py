"""Tests that screening avoids sorting or shuffling the full rows of a delivery."""

from threading import Event

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from almoner.operators.lookups import BROADCAST_LIMIT_SETTING
from almoner.operators.validation import flag_duplicate_keys
from almoner.plans.loading import materialize_screening
from almoner.session import run_concurrently
from tests.comparing import collect_sorted

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_each_outcome_keeps_its_own_file_writer_when_a_concurrent_load_finishes(
    spark, monkeypatch
):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    screened_df = session.range(9).selectExpr(
        "id", "elt(int(id % 3) + 1, '', 'no_parent:district', 'check:x') AS reasons"
    )
    first_started = Event()
    second_started = Event()
    first_finished = Event()
    writer_limits = []

    def write_with_overlap(writer, path):
        started, wait_event = (
            (second_started, first_finished)
            if first_started.is_set()
            else (first_started, second_started)
        )
        started.set()
        assert wait_event.wait(120)
        writer_limits.append(int(session.conf.get(MAX_FILE_WRITERS_SETTING)))
        original_write(writer, path)

    def run_load():
        screening_result = materialize_screening(screened_df)
        first_finished.set()
        return screening_result.counts()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_overlap)
    counts = run_concurrently(
        session, run_load, lambda: first_started.wait(120) and run_load()
    )

    assert counts == [{"kept": 3, "dropped": 3, "rejected": 3}] * 2
    assert min(writer_limits) > 3
    assert session.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_only_candidate_duplicates_are_shuffled_when_duplicate_keys_exceed_broadcast_limit(
    shuffling,
):
    shuffling.conf.set(BROADCAST_LIMIT_SETTING, "500")
    shuffling.conf.set("spark.sql.shuffle.partitions", "1")
    df = shuffling.range(1000).selectExpr(
        "id", "string(id % 990) AS person", "string(id % 995) AS form"
    )

    flagged_df = flag_duplicate_keys(df, df.drop("id"))

    actual = collect_sorted(
        flagged_df, "id", "person_repeated", "form_repeated", F.spark_partition_id()
    )
    assert [row[:3] for row in actual] == [
        (i, i % 990 < 10 or None, i % 995 < 5 or None) for i in range(1000)
    ]
    assert sum(partition_id == 0 for *_, partition_id in actual) < 40
