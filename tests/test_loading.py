"""Tests for load job output, quarantine tables and run reports, using synthetic data with deliberately invalid rows."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from almoner.jobs import loading, rebuild, reporting, staging
from almoner.model.tables import BENEFICIARIES
from almoner.plans.loading import materialize_screening
from almoner.plans.star import screen_delivery
from almoner.queries.analysis import division_suspension_rank
from almoner.queries.delivery import dimension_schema_inference, staging_counts
from almoner.queries.verification import list_warehouse
from almoner.session import session_settings
from almoner.sources.inputs import FILES_SETTING_PREFIX, Inputs
from almoner.sources.warehouse import AUDIT, CORE, QUARANTINE, Warehouse
from tests import made_up
from tests.comparing import physical_plan, collect_sorted
from tests.made_up import make_applicant


def read_run_report(out_dir, name):
    return json.loads(
        (out_dir / "run_reports" / f"{name}.json").read_text(encoding="utf-8")
    )


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_each_row_is_loaded_or_quarantined_with_all_reasons(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    dirty_row = make_applicant(
        1,
        district=" NORTHAM ",
        application_date="3/8/2024",
        application_status="suspended – ineligible",
        fraud_type_detected=" ",
        grievance_filed=None,
        first_payment_date="1-1-1900",
        monthly_benefit_rs="1500.0",
    )
    invalid_cases = [
        (make_applicant(1, district="Nowhere"), "dropped", ["no_parent:district"]),
        (
            make_applicant(2, age_at_application="66", bank_name=""),
            "rejected",
            ["check:age_at_application", "missing:bank_name"],
        ),
        (
            make_applicant(3, first_payment_date="31-09-2024"),
            "rejected",
            ["unreadable:first_payment_date"],
        ),
        (
            make_applicant(4, ifsc_code="Z" * 16),
            "rejected",
            ["too_long:ifsc_code", "repeated:application_id"],
        ),
        (
            make_applicant(5, application_id=" a-4"),
            "rejected",
            ["repeated:application_id"],
        ),
        (make_applicant(6, ekyc_status="pending"), "rejected", ["rule:active_ekyc"]),
        *[
            (
                make_applicant(7),
                "rejected",
                ["repeated:beneficiary_id", "repeated:application_id"],
            )
        ]
        * 2,
    ]
    data_dir = made_up.write_input_dataset(
        tmp_path / "in",
        raw_beneficiaries=[dirty_row, *[row for row, _, _ in invalid_cases]],
    )

    fact_df = loading.load_beneficiaries(spark, data_dir, str(tmp_path))

    cleaned_values = {
        "application_status": "Suspended due to Ineligibility",
        "application_date": date(2024, 8, 3),
    }
    assert [row.asDict() for row in fact_df.collect()] == [
        made_up.record(1, **cleaned_values, first_payment_date=None)
    ]
    quarantined_df = Warehouse(spark, str(tmp_path)).read_table(
        QUARANTINE, "fact_beneficiaries"
    )
    assert collect_sorted(quarantined_df) == [
        (*row.values(), outcome, reasons) for row, outcome, reasons in invalid_cases
    ]
    assert read_run_report(tmp_path, "load_fact_beneficiaries") == {
        "rows_read": 9,
        "rows_dropped": 1,
        "rows_rejected": 7,
        "rows_written": 1,
        "aborted": False,
        "rows_quarantined": 8,
    }


def test_record_ids_are_consecutive_from_one(spark, medium_dir):
    record_ids = collect_sorted(
        loading.load_beneficiaries(spark, medium_dir), "record_id"
    )
    assert record_ids and record_ids == [(i,) for i in range(1, len(record_ids) + 1)]


def test_load_is_complete_after_mid_task_failure_and_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise ConnectionError("A failure made up for the test.")
            yield batch

    rows = [
        make_applicant(i, area_type="Rural" if i % 10 else "Sea") for i in range(400)
    ]
    staged_df = made_up.frame(spark, rows, "raw_beneficiaries").repartition(8)
    districts_df = made_up.frame(spark, [("Northam",)], "district string")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        result = loading.Loader(Warehouse(spark)).beneficiaries(
            staged_df.mapInArrow(fail_first_attempt, staged_df.schema), districts_df
        )

    assert (tmp_path / "died").exists()
    assert (result.rows_read, result.rows_rejected, result.rows_written) == (
        400,
        40,
        360,
    )
    assert collect_sorted(result.frame, "record_id") == [(i,) for i in range(1, 361)]


def test_strict_load_drops_unknown_districts_and_aborts_on_other_errors(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    base_rows = [
        make_applicant(1),
        make_applicant(2),
        make_applicant(3, district=None, age_at_application="9"),
    ]
    summary_df = loading.load_all_or_nothing(
        spark,
        made_up.write_input_dataset(tmp_path / "sound", raw_beneficiaries=base_rows),
        str(out_dir),
    )
    assert collect_sorted(summary_df)[-1] == (
        "fact_beneficiaries",
        3,
        1,
        0,
        "loaded",
        2,
    )

    invalid_dir = made_up.write_input_dataset(
        tmp_path / "flawed",
        raw_beneficiaries=[*base_rows, make_applicant(4, monthly_benefit_rs="1000")],
        raw_budgets=[
            made_up.make_budget(),
            made_up.make_budget("2025-26", key_events=None),
        ],
    )
    assert collect_sorted(
        loading.load_all_or_nothing(spark, invalid_dir, str(out_dir))
    ) == [
        ("dim_budget", 2, 0, 1, "aborted", 0),
        ("dim_district", 2, 0, 0, "loaded", 2),
        ("dim_installment", 2, 0, 2, "aborted", 0),
        ("fact_beneficiaries", 4, 1, 1, "aborted", 0),
    ]
    previous_load_df = Warehouse(spark, str(out_dir)).read_table(
        CORE, "fact_beneficiaries"
    )
    assert collect_sorted(previous_load_df, "beneficiary_id") == [("B-1",), ("B-2",)]
    assert read_run_report(out_dir, "load_fact_beneficiaries")["aborted_for"] == {
        "check:monthly_benefit_rs": 1
    }
    assert read_run_report(out_dir, "load_dim_installment")["aborted_for"] == {
        "no_parent:fiscal_year": 2
    }


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    files = {
        "north.csv": [
            make_applicant(1, bank_name='The "First", Ltd'),
            {"cut": "B-9,A-9"},
            make_applicant(2, area_type="Sea"),
        ],
        "south.csv": [
            make_applicant(
                3,
                district="Southam",
                application_status="Suspended due to Ineligibility",
            )
        ],
        "ruined.csv": [make_applicant(4), *[{"cut": "x"}] * 101],
        "district_summary.csv": [made_up.district(), made_up.district("Southam")],
        "final_installment_schedule.csv": [
            made_up.make_installment(1),
            made_up.make_installment(20),
        ],
        "budget_allocation_v2.csv": [made_up.make_budget()],
    }
    for file_name, rows in files.items():
        (input_dir / file_name).write_text(
            "\n".join([",".join(rows[0]), *map(made_up.csv_line, rows)]) + "\n",
            encoding="utf-8",
        )
    return str(input_dir)


def test_csv_staging_quarantines_malformed_lines_and_reports_rejected_files(
    spark, csv_dir, tmp_path
):
    staged_df = staging.stage_beneficiary_files(spark, csv_dir, str(tmp_path))

    warehouse = Warehouse(spark, str(tmp_path))
    assert staged_df.columns == ["line_id", "file_name", *BENEFICIARIES.columns]
    assert collect_sorted(staged_df, "beneficiary_id", "bank_name") == [
        ("B-1", 'The "First", Ltd'),
        ("B-2", "First Bank"),
        ("B-3", "First Bank"),
    ]
    malformed_lines = collect_sorted(
        warehouse.read_table(QUARANTINE, "beneficiaries_malformed_lines"),
        "file_name",
        "line_no",
        "line_text",
    )
    assert malformed_lines == [
        ("north.csv", 3, '"B-9,A-9"'),
        *[("ruined.csv", i, "x") for i in range(3, 104)],
    ]
    assert collect_sorted(
        warehouse.read_table(QUARANTINE, "beneficiaries_refused_files"), "file_name"
    ) == [("ruined.csv",)]
    assert read_run_report(tmp_path, "stage_beneficiaries")["refused_files"] == 1


def test_queries_read_csv_input_directly(spark, csv_dir):
    counts = dict(
        collect_sorted(staging_counts(spark, csv_dir), "table_name", "rows_loaded")
    )
    assert counts == {
        "raw_beneficiaries": 3,
        "raw_budgets": 1,
        "raw_districts": 2,
        "raw_installments": 2,
    }


def test_rebuild_recovers_from_interrupted_run_and_serves_reports(
    spark, csv_dir, tmp_path
):
    first_inventory = collect_sorted(
        rebuild.warehouse_rebuild(spark, csv_dir, str(tmp_path))
    )
    fact_dir = tmp_path / CORE / "fact_beneficiaries"
    (fact_dir / "_SUCCESS").unlink()
    (fact_dir / "part-half-written.parquet").write_bytes(b"PAR1")

    second_inventory = collect_sorted(
        rebuild.warehouse_rebuild(spark, csv_dir, str(tmp_path))
    )

    assert second_inventory == first_inventory
    assert {
        name: row_count
        for layer, name, _, row_count in second_inventory
        if layer in (CORE, AUDIT)
    } == {
        "dim_budget": 1,
        "dim_district": 2,
        "dim_installment": 1,
        "fact_beneficiaries": 2,
        "dq_results": 12,
    }
    assert collect_sorted(
        spark.sql("SELECT district, total_applications FROM v_district_kpis")
    ) == [
        ("northam", 1),
        ("southam", 1),
    ]
    assert collect_sorted(division_suspension_rank(spark, str(tmp_path))) == [
        ("upland", 2, 1, 1, 50, 1)
    ]
    assert (
        collect_sorted(
            rebuild.warehouse_rebuild(spark, f"file://{tmp_path}/", str(tmp_path))
        )
        == first_inventory
    )

    reporting.verification_run(spark, str(tmp_path), str(tmp_path))
    assert len(first_inventory) == 17
    assert (
        collect_sorted(
            Warehouse(spark, str(tmp_path)).read_table(
                "verification", "object_inventory"
            )
        )
        == first_inventory
    )
    assert collect_sorted(
        list_warehouse(spark, str(tmp_path)).drop("column_count")
    ) == [row for row in first_inventory if "table" in row]


def test_stages_all_applicant_files_and_reports_unread_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    file_names = [
        "a.csv",
        "B.CSV",
        "north_district_summary_applicants.csv",
        "_hidden.csv",
        "late.txt",
    ]
    files = {name: make_applicant(i) for i, name in enumerate(file_names)} | {
        "District_Summary.csv": made_up.district()
    }
    for file_name, row in files.items():
        (input_dir / file_name).write_text(
            f"{','.join(row)}\n{made_up.csv_line(row)}\n", encoding="utf-8"
        )

    staged_df = staging.stage_beneficiary_files(spark, str(input_dir), str(tmp_path))

    assert collect_sorted(staged_df, "beneficiary_id", "file_name") == [
        (f"B-{i}", file_names[i]) for i in range(3)
    ]
    unread_df = Warehouse(spark, str(tmp_path)).read_table(
        QUARANTINE, "beneficiaries_unread_files"
    )
    assert collect_sorted(unread_df) == [
        ("District_Summary.csv",),
        ("_hidden.csv",),
        ("late.txt",),
    ]
    assert read_run_report(tmp_path, "stage_beneficiaries")["unread_files"] == 3
    with session_settings(
        spark, {FILES_SETTING_PREFIX + BENEFICIARIES.raw_name: "*.txt"}
    ):
        assert collect_sorted(
            staging.stage_beneficiary_files(spark, str(input_dir)), "file_name"
        ) == [("late.txt",)]


def test_missing_columns_are_reported_and_fail_the_load(spark, tmp_path):
    data_dir = made_up.write_input_dataset(tmp_path)
    table = made_up.to_arrow_table([make_applicant(1)], BENEFICIARIES.staged_schema)
    pq.write_table(
        table.drop_columns(["fraud_type_detected", "grievance_type"]),
        tmp_path / "raw_beneficiaries.parquet",
    )

    assert (
        dict(
            collect_sorted(
                staging_counts(spark, data_dir), "table_name", "column_count"
            )
        )["raw_beneficiaries"]
        == 35
    )
    with pytest.raises(
        ValueError, match="lacks the columns fraud_type_detected, grievance_type"
    ):
        loading.load_beneficiaries(spark, data_dir)


def test_dimension_schema_inference_uses_source_headers(spark, csv_dir):
    budgets_df = dimension_schema_inference(spark, csv_dir).where(
        "table_name = 'raw_budgets' AND field_no <= 3"
    )
    assert collect_sorted(budgets_df.drop("table_name")) == [
        (1, "fiscal_year", 0, 1, 0, "text"),
        (2, "budget_allocated_cr_rs", 0, 1, 1, "integer"),
        (3, "actual_spent_cr_rs", 0, 1, 1, "fractional"),
    ]


def test_materialized_rows_are_compact_and_quarantine_read_prunes_partitions(
    spark, large_dir
):
    materialized = materialize_screening(screen_delivery(Inputs(spark, large_dir)))
    stored_bytes = sum(
        Path(path.removeprefix("file:")).stat().st_size
        for path in materialized.kept.inputFiles()
    )
    assert (
        stored_bytes < 2 * Path(large_dir, "raw_beneficiaries.parquet").stat().st_size
    )
    assert "PartitionFilters: [isnotnull(verdict" in physical_plan(materialized.refused)


def test_recovery_corrects_districts_with_unique_nearest_match_and_revalidates_rows(
    spark, tmp_path
):
    input_rows = [
        make_applicant(1),
        make_applicant(2, district=" NORTHAMM "),
        make_applicant(3, district="Sóuthm"),
        make_applicant(4, district="Sortham"),
        make_applicant(5, district="North"),
        make_applicant(6, district="Nort"),
        make_applicant(7, district=" "),
        make_applicant(8, district="Northm", application_id="A-1"),
        *[make_applicant(9, district="Northm")] * 2,
    ]
    data_dir = made_up.write_input_dataset(
        tmp_path / "in", raw_beneficiaries=input_rows
    )

    outcomes_df = loading.dropped_row_recovery(spark, data_dir, str(tmp_path))

    assert collect_sorted(outcomes_df.drop("application_id")) == [
        ("B-2", "NORTHAMM", "Northam", 1, "recovered"),
        ("B-3", "Sóuthm", "Southam", 2, "recovered"),
        ("B-4", "Sortham", None, None, "unmatched"),
        ("B-5", "North", "Northam", 2, "recovered"),
        ("B-6", "Nort", None, None, "unmatched"),
        ("B-7", None, None, None, "unmatched"),
        ("B-8", "Northm", "Northam", 1, "rejected"),
        *[("B-9", "Northm", "Northam", 1, "rejected")] * 2,
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    recovered_rows = collect_sorted(
        warehouse.read_table(loading.RECOVERY, "recovered_rows"),
        "beneficiary_id",
        "district",
    )
    assert recovered_rows == [
        ("B-2", "Northam"),
        ("B-3", "Southam"),
        ("B-5", "Northam"),
    ]
    reasons = dict(
        collect_sorted(
            warehouse.read_table(QUARANTINE, "unrecovered_rows"),
            "beneficiary_id",
            "reasons",
        )
    )
    assert (reasons["B-4"], reasons["B-8"]) == (
        ["no_parent:district"],
        ["repeated:application_id"],
    )
