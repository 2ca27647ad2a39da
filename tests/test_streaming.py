"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from almoner.sources.warehouse import LIVE, QUARANTINE, STREAM_STATE, Warehouse
from almoner.streaming import ingest, monitors
from almoner.streaming.runner import Pace
from almoner.streaming.running_table import RunningTable
from tests import awkward, made_up
from tests.comparing import assert_same_rows, run_reference_query, collect_sorted

ONE_FILE_PER_BATCH = Pace(max_batch_bytes=1)
SOURCES = {
    ingest.stream_file_ingest: "beneficiary_file_lines",
    monitors.stream_daily_applications: "raw_beneficiaries",
    monitors.stream_quality_monitor: "raw_beneficiaries",
    monitors.stream_latest_status: "beneficiary_updates",
    monitors.stream_bank_failures: "beneficiary_updates",
}


def remove_last_commit(out_dir):
    """Delete the last commit log entry to simulate a crash after a batch is written but before it is committed."""
    (commits_dir,) = (out_dir / STREAM_STATE).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_stream_matches_reference_with_out_of_order_rows_replayed_batch_and_backdated_file(
    spark, tmp_path, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    tables = awkward.tables(seed=11, people=150)
    rows = tables[SOURCES[job]]
    random.Random(0).shuffle(rows)
    data_dir = made_up.write_input_dataset(
        tmp_path / "in", raw_districts=tables["raw_districts"]
    )
    out_dir = tmp_path / "out"

    for batch_rows in (rows[0::3], rows[1::3]):
        made_up.write_tables(data_dir, **{SOURCES[job]: batch_rows})
    job(session, data_dir, str(out_dir), ONE_FILE_PER_BATCH)
    remove_last_commit(out_dir)
    made_up.write_tables(data_dir, **{SOURCES[job]: rows[2::3]})
    os.utime(
        f"{data_dir}/{SOURCES[job]}.parquet/part-002.parquet",
        (0, time.time() - 30 * 86_400),
    )
    resumed_result = job(session, data_dir, str(out_dir), ONE_FILE_PER_BATCH).toArrow()
    idle_result = job(session, data_dir, str(out_dir)).toArrow()

    expected = run_reference_query(data_dir, job.__name__)
    assert_same_rows(resumed_result, expected)
    assert_same_rows(idle_result, expected)


@pytest.mark.parametrize(
    "job", [ingest.stream_file_ingest, monitors.stream_bank_failures]
)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, job):
    (tmp_path / f"{SOURCES[job]}.parquet").mkdir()
    assert collect_sorted(job(spark, made_up.write_input_dataset(tmp_path))) == []


def test_stream_with_trigger_interval_updates_table_until_stopped(spark, tmp_path):
    def write_status_update(update_id, status):
        made_up.write_tables(
            tmp_path,
            beneficiary_updates=[
                made_up.update(update_id, "B-1", update_id, application_status=status)
            ],
        )

    session = spark.newSession()
    out_dir = str(tmp_path / "out")
    table = monitors.latest_status_table(Warehouse(spark, out_dir))
    write_status_update(1, "Active")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_latest_status,
            session,
            str(tmp_path),
            out_dir,
            Pace("100 milliseconds"),
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            assert collect_sorted(table.read(), "application_status") == [("active",)]
            write_status_update(2, "Gone")
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted(future.result(), "application_status") == [("gone",)]


def test_ingest_writes_typed_rows_and_quarantines_invalid_rows_with_reasons(
    spark, tmp_path
):
    # Synthetic lines, three of them intentionally invalid.
    rows = [
        made_up.make_applicant(1, area_type=" RURAL"),
        made_up.make_applicant(2, district="Nowhere"),
        made_up.make_applicant(3, bank_name=""),
    ]
    lines = made_up.make_file_line_rows(
        {"f.csv": [made_up.HEADER, *map(made_up.csv_line, rows), "B-4,cut"]}
    )
    ingest.stream_file_ingest(
        spark,
        made_up.write_input_dataset(tmp_path / "in", beneficiary_file_lines=lines),
        str(tmp_path),
    )

    warehouse = Warehouse(spark, str(tmp_path))
    (loaded_row,) = warehouse.read_table(LIVE, ingest.INGESTED).collect()
    assert made_up.record(1).items() - loaded_row.asDict().items() == {("record_id", 1)}
    assert collect_sorted(
        warehouse.read_table(QUARANTINE, ingest.INGESTED),
        "line_no",
        "outcome",
        "reasons",
        "line_text",
    ) == [
        (3, "unknown_district", ["no_parent:district"], None),
        (4, "invalid", ["missing:bank_name"], None),
        (5, "malformed", ["wrong_field_count"], "B-4,cut"),
    ]


def test_ingest_processes_csv_files_incrementally(spark, tmp_path):
    def write_csv(file_name, *rows):
        (data_dir / file_name).write_text(
            "\n".join([",".join(rows[0]), *map(made_up.csv_line, rows)]),
            encoding="utf-8",
        )

    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    data_dir.mkdir()
    write_csv("district_summary.csv", made_up.district())
    write_csv(
        "monday.csv",
        made_up.make_applicant(1),
        made_up.make_applicant(2, district="Nowhere"),
    )
    ingest.stream_file_ingest(spark, str(data_dir), str(out_dir))
    write_csv("tuesday.csv", made_up.make_applicant(1))
    write_csv("wednesday.txt", made_up.make_applicant(3))

    ingested_df = ingest.stream_file_ingest(spark, str(data_dir), str(out_dir))
    assert len(set(collect_sorted(ingested_df, "line_id"))) == 3
    assert collect_sorted(ingested_df.drop("line_id")) == [
        ("monday.csv", "loaded", "B-1"),
        ("monday.csv", "unknown_district", "B-2"),
        ("tuesday.csv", "loaded", "B-1"),
    ]
    unread_files_df = Warehouse(spark, str(out_dir)).read_table(
        QUARANTINE, ingest.UNREAD_FILES
    )
    assert collect_sorted(unread_files_df) == [
        ("district_summary.csv",),
        ("wednesday.txt",),
    ]


def test_incremental_table_compacts_parts_and_deletes_only_those_from_current_run(
    spark, tmp_path
):
    def open_table():
        warehouse = Warehouse(spark, str(tmp_path))
        return RunningTable(
            warehouse, "total", lambda df: df.agg(F.sum("id").alias("id")), max_parts=2
        )

    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().upsert(spark.range(1, 2), 0)
    table = open_table()
    for batch_id in (1, 1, 2, 2, 3, 4, 5):
        table.upsert(spark.range(1, 2), batch_id)
        assert collect_sorted(table.read()) == [(batch_id + 1,)]
    assert sorted(
        int(path.name.split("-")[0]) for path in (tmp_path / LIVE / "total").iterdir()
    ) == [0, 2, 3, 4, 5]


def test_large_incremental_table_is_not_rewritten_for_small_upserts(spark, tmp_path):
    def open_table():
        return RunningTable(
            Warehouse(spark, str(tmp_path)),
            "keys",
            lambda df: df.distinct(),
            max_parts=2,
        )

    open_table().upsert(spark.range(50_000), 0)
    for batch_id in (1, 2, 3, 3):
        open_table().upsert(spark.range(-batch_id, 0), batch_id)
        assert open_table().read().count() == 50_000 + batch_id
    part_sizes = [
        sum(file.stat().st_size for file in part.iterdir())
        for part in (tmp_path / LIVE / "keys").iterdir()
    ]
    assert sum(part_sizes) < 1.1 * max(part_sizes)
