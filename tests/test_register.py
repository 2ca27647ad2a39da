"""Tests for register upserts, status updates and storage layout. All rows are synthetic."""

import re
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from almoner.jobs import register as jobs
from almoner.jobs.loading import load_beneficiaries, load_districts
from almoner.operators.lookups import BROADCAST_LIMIT_SETTING
from almoner.plans import changes
from almoner.plans.history import status_history
from almoner.queries.analysis import bank_transfer_performance
from almoner.sources.inputs import REGISTER, Inputs
from almoner.sources.warehouse import AUDIT, CORE, QUARANTINE, VIEWS, Warehouse
from tests import made_up
from tests.comparing import (
    assert_same_rows,
    physical_plan,
    run_reference_query,
    collect_sorted,
)
from tests.made_up import make_applicant, record, update


def test_upsert_classifies_rows_by_outcome_and_is_idempotent(spark, tmp_path):
    delivery = [
        make_applicant(10),
        make_applicant(20, beneficiary_id="b-20", first_payment_date=None),
        make_applicant(30, application_id="a-40"),
        make_applicant(1),
        make_applicant(2),
        make_applicant(3, area_type="Sea"),
    ]
    out_dir = str(tmp_path / "out")
    register = [record(i) for i in (10, 20, 30, 40)]
    first_dir = made_up.write_input_dataset(
        tmp_path / "first", beneficiary_register=register, raw_beneficiaries=delivery
    )

    merged_df = jobs.register_upsert(spark, first_dir, out_dir)

    assert collect_sorted(
        merged_df,
        "beneficiary_id",
        "old_record_id",
        "outcome",
        F.isnull("first_payment_date"),
    ) == [
        ("B-1", None, "inserted", False),
        ("B-10", 10, "unchanged", False),
        ("B-2", None, "inserted", False),
        ("B-30", 30, "kept", False),
        ("B-40", 40, "kept", False),
        ("b-20", 20, "updated", True),
    ]
    record_ids = [record_id for (record_id,) in collect_sorted(merged_df, "record_id")]
    assert record_ids[:4] == [10, 20, 30, 40] and 40 < record_ids[4] < record_ids[5]
    unmerged_df = Warehouse(spark, out_dir).read_table(QUARANTINE, jobs.UNMERGED_ROWS)
    assert collect_sorted(unmerged_df, "beneficiary_id", "reasons") == [
        ("B-3", ["check:area_type"]),
        ("B-30", ["held_by_another:application_id"]),
    ]

    current_df = merged_df.drop("old_record_id", "outcome")
    register = [row.asDict() for row in current_df.collect()]
    second_dir = made_up.write_input_dataset(
        tmp_path / "second", beneficiary_register=register, raw_beneficiaries=delivery
    )
    rerun_df = jobs.register_upsert(spark, second_dir, out_dir)
    assert collect_sorted(rerun_df.select(current_df.columns)) == collect_sorted(
        current_df
    )
    assert collect_sorted(rerun_df.select("outcome").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


def test_updates_apply_per_column_and_unmatched_updates_are_quarantined(
    spark, tmp_path
):
    feed = [
        update(4, "b-1", 20, application_status="Active"),
        update(
            3,
            "B-1",
            20,
            application_status="Paused",
            suspension_rejection_reason="Same instant, smaller id",
        ),
        *[update(9, "B-1", 10, ekyc_status="Pending")] * 2,
        update(5, "B-1", 30, suspension_rejection_reason="No status, so not applied"),
        update(6, None, 0),
        update(7, "B-1 ", 0),
    ]
    register = [
        record(1, suspension_rejection_reason="Old reason"),
        record(2, suspension_rejection_reason="Stays"),
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in", beneficiary_register=register, beneficiary_updates=feed
    )

    updated_df = jobs.apply_status_updates(spark, data_dir, str(tmp_path))

    assert collect_sorted(updated_df.drop("last_changed_at")) == [
        (1, "B-1", "Active", None, "Pending", "Credited Successfully", 4),
        (2, "B-2", "Active", "Stays", "Completed", "Credited Successfully", 0),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    assert set(record(1)) <= set(warehouse.read_version(CORE, REGISTER).columns)
    assert collect_sorted(
        warehouse.read_table(QUARANTINE, "unmatched_updates"), "update_id"
    ) == [(6,), (7,)]


def test_warehouse_register_reflects_latest_load_upsert_or_update(spark, tmp_path):
    def read_statuses():
        return collect_sorted(
            Inputs(spark, out_dir).register(), "beneficiary_id", "application_status"
        )

    out_dir = str(tmp_path / "warehouse")
    first_dir = made_up.write_input_dataset(
        tmp_path / "first", raw_beneficiaries=[make_applicant(1)]
    )
    second_dir = made_up.write_tables(
        tmp_path / "second", raw_beneficiaries=[make_applicant(2)]
    )
    feed_dir = made_up.write_tables(
        tmp_path / "feed",
        beneficiary_updates=[update(1, "B-2", 0, application_status="Gone")],
    )

    load_districts(spark, first_dir, out_dir)
    load_beneficiaries(spark, first_dir, out_dir)
    jobs.register_upsert(spark, second_dir, out_dir)
    jobs.apply_status_updates(spark, feed_dir, out_dir)
    assert read_statuses() == [("B-1", "Active"), ("B-2", "Gone")]
    load_beneficiaries(spark, first_dir, out_dir)
    assert read_statuses() == [("B-1", "Active")]


def test_status_history_matches_reference_when_skewed_keys_are_split(
    shuffling, awkward_dir
):
    history_df = status_history(Inputs(shuffling, awkward_dir).updates())
    assert "Union" in physical_plan(history_df)
    assert_same_rows(
        history_df.toArrow(), run_reference_query(awkward_dir, "status_history")
    )


def test_clustered_register_is_complete_partitioned_and_sorted(
    spark, awkward_dir, tmp_path
):
    jobs.clustered_register_write(spark, awkward_dir, str(tmp_path))

    register_df = Inputs(spark, awkward_dir).register()
    clustered_df = Warehouse(spark, str(tmp_path)).read_table(CORE, jobs.CLUSTERED)
    assert collect_sorted(clustered_df.select(register_df.columns)) == collect_sorted(
        register_df
    )

    active_rows = pq.read_table(
        tmp_path / CORE / jobs.CLUSTERED / "status_key=active"
    ).to_pylist()
    assert (
        len(active_rows)
        == register_df.where("lower(application_status) = 'active'").count()
    )
    sort_keys = [
        key
        for key, _ in groupby(
            (row["district"].lower(), row["application_date"]) for row in active_rows
        )
    ]
    assert sort_keys == sorted(set(sort_keys))


def test_each_status_has_its_own_partition_and_reports_prune_partitions(
    spark, tmp_path
):
    statuses = [
        "Active",
        "ACTIVE",
        "On hold",
        "On-hold",
        "On_hold",
        "सक्रिय",
        "निलंबित",
        "7",
    ]
    register = [
        record(i, application_status=status) for i, status in enumerate(statuses)
    ]
    data_dir = made_up.write_tables(tmp_path / "in", beneficiary_register=register)
    out_dir = str(tmp_path / "out")
    for source_dir in (data_dir, out_dir):
        jobs.clustered_register_write(spark, source_dir, out_dir)

    assert (
        len(list((tmp_path / "out" / CORE / jobs.CLUSTERED).glob("status_key=*"))) == 7
    )
    assert collect_sorted(Inputs(spark, out_dir).register()) == collect_sorted(
        Inputs(spark, data_dir).register()
    )
    assert collect_sorted(
        Inputs(spark, out_dir).register(["ON-HOLD", "सक्रिय"], ["northam"]), "record_id"
    ) == [(3,), (5,)]
    report_df = bank_transfer_performance(spark, out_dir)
    assert re.search(
        r"PartitionFilters: \[[^\]]*status_key#\d+ = active", physical_plan(report_df)
    )
    assert collect_sorted(report_df, "total_beneficiaries") == [(2,)]


def write_change_feed(data_dir):
    feed = [update(1, "B-2", 0, application_status="Gone"), update(2, "B-7", 0)]
    return made_up.write_input_dataset(
        data_dir,
        beneficiary_register=[record(1)],
        raw_beneficiaries=[make_applicant(2)],
        beneficiary_updates=feed,
    )


def test_successive_jobs_on_same_directories_preserve_earlier_changes(spark, tmp_path):
    data_dir = write_change_feed(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    jobs.register_upsert(spark, data_dir, out_dir)
    next_delivery = made_up.to_arrow_table(
        [make_applicant(30)], made_up.SCHEMAS["raw_beneficiaries"]
    )
    pq.write_table(
        next_delivery, f"{data_dir}/raw_beneficiaries.parquet/part-000.parquet"
    )
    jobs.register_upsert(spark, data_dir, out_dir)
    jobs.apply_status_updates(spark, data_dir, out_dir)

    statuses = collect_sorted(
        Inputs(spark, out_dir).register(), "beneficiary_id", "application_status"
    )
    assert statuses == [("B-1", "Active"), ("B-2", "Gone"), ("B-30", "Active")]


def test_warehouse_refresh_writes_all_layers_and_is_idempotent(spark, tmp_path):
    data_dir = write_change_feed(tmp_path / "in")
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for _ in range(2):
        assert collect_sorted(
            jobs.warehouse_refresh(spark, data_dir, warehouse.root)
        ) == [
            ("northam", "active", 1, 0, 0, 1, 0, 0, 3000),
            ("northam", "gone", 1, 1, 1, 1, 0, 0, 3000),
        ]
    assert collect_sorted(
        warehouse.read_table(QUARANTINE, jobs.UNMATCHED_UPDATES), "update_id"
    ) == [(2,)]
    assert collect_sorted(
        warehouse.read_table(AUDIT, "dq_results").where("check_id = 1"), "actual_value"
    ) == [(2,)]
    assert collect_sorted(
        warehouse.read_table(VIEWS, "v_status_breakdown"), "application_status"
    ) == [("active",), ("gone",)]


def with_single_shuffle_task(session):
    """Lower the broadcast limit so only a key filter fits, and send all shuffled rows to partition 0."""
    session.conf.set(BROADCAST_LIMIT_SETTING, "500")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def test_records_without_updates_are_not_shuffled_when_feed_exceeds_broadcast_limit(
    shuffling, tmp_path
):
    feed = [update(i, f"b-{i}", 0, ekyc_status="Pending") for i in range(280, 320)]
    data_dir = made_up.write_tables(
        tmp_path / "in",
        beneficiary_register=[record(i) for i in range(300)],
        beneficiary_updates=feed,
    )
    inputs = Inputs(with_single_shuffle_task(shuffling), data_dir)

    updated_df = changes.apply_status_updates(inputs.register(), inputs.updates())

    rows = collect_sorted(
        updated_df, "record_id", "ekyc_status", "updates", F.spark_partition_id()
    )
    assert [row[:3] for row in rows] == [
        (i, "Completed", 0) if i < 280 else (i, "Pending", 1) for i in range(300)
    ]
    assert sum(partition_id == 0 for *_, partition_id in rows) < 30
    unmatched_df = changes.unmatched_updates(inputs.register(), inputs.updates())
    assert collect_sorted(unmatched_df) == collect_sorted(
        inputs.updates().where("update_id >= 300")
    )


def test_upsert_does_not_shuffle_inserted_rows(shuffling, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path / "in", beneficiary_register=[record(i) for i in range(300)]
    )
    register_df = Inputs(with_single_shuffle_task(shuffling), data_dir).register()
    delivery_df = register_df.where("record_id >= 10").withColumnRenamed(
        "record_id", "delivery_no"
    )

    merged_df = changes.upsert_delivery(
        register_df.where("record_id < 20"), delivery_df
    )

    rows = collect_sorted(merged_df, "record_id", "outcome", F.spark_partition_id())
    assert [outcome for _, outcome, _ in rows] == ["kept"] * 10 + ["unchanged"] * 10 + [
        "inserted"
    ] * 280
    assert sum(partition_id == 0 for *_, partition_id in rows) < 30
    assert collect_sorted(
        merged_df.drop("record_id", "old_record_id", "outcome")
    ) == collect_sorted(register_df.drop("record_id"))
