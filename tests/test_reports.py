"""Tests for report thresholds, sort order and persisted outputs. All rows built by these tests are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from almoner.catalog import entry_points
from almoner.jobs import audit, reporting
from almoner.model import scheme
from almoner.plans import analysis, exploration, quality
from almoner.queries import delivery
from almoner.queries.analysis import installment_trend
from almoner.sources.warehouse import AUDIT, Warehouse
from tests import made_up
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    collect_sorted,
    values,
)
from tests.made_up import make_applicant, frame, record

ENTRY_POINTS = entry_points()


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("v_status_breakdown", "beneficiary_count", True),
        ("suspension_reasons", "affected_beneficiaries", True),
        ("division_suspension_rank", "suspension_rank", False),
        ("lowest_active_districts", "active_rate_pct", False),
        ("fraud_loss_breakdown", "total_loss_rs", True),
        ("installment_trend", "installment_no", False),
        ("installment_timeline", "installment_no", False),
        ("first_records", "record_id", False),
        ("top_districts_by_payout", "disbursed_cr_rs", True),
        ("top_fraud_cases", "total_amount_received_rs", True),
        ("register_page", "place", False),
        ("eda_division_rates", "active_rate", False),
        ("eda_channel_rates", "fraud_rate", True),
        ("eda_bank_rates", "dbt_rate", False),
    ],
)
def test_reports_are_sorted_by_expected_column(
    spark, medium_dir, name, column, descending
):
    actual = values(ENTRY_POINTS[name](spark, medium_dir), column)
    assert len(actual) > 1 and actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize(
    ("over_cap", "status"), [(0, "PASS"), (49, "WARN"), (50, "FAIL")]
)
def test_income_cap_check_applies_warn_and_fail_thresholds(spark, over_cap, status):
    rows = [
        record(i, annual_family_income_rs=250_000 if i < over_cap else 249_999)
        for i in range(60)
    ]
    expectations = quality.Expectations(
        rows=60, districts=1, payout_rs=(180_000, 180_000)
    )
    report_df = quality.dq_report(
        frame(spark, rows, "beneficiary_register"), expectations
    )
    assert collect_sorted(report_df, "check_id", "status") == [
        (i, status if i == 4 else "PASS") for i in range(1, 13)
    ]


def test_audits_overwrite_results_table_and_append_to_staging_log(spark, tmp_path):
    register = [
        record(
            i,
            beneficiary_id="Same",
            age_at_application=20,
            total_amount_received_rs=9_999_999,
        )
        for i in range(3)
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in",
        beneficiary_register=register,
        raw_beneficiaries=[make_applicant(1)],
    )
    for _ in range(2):
        audit.quality_audit(spark, data_dir, str(tmp_path))
        audit.staging_quality_audit(spark, data_dir, str(tmp_path))

    warehouse = Warehouse(spark, str(tmp_path))
    audit_rows = collect_sorted(
        warehouse.read_table(AUDIT, audit.RESULTS_TABLE),
        "check_id",
        "expected_value",
        "actual_text",
        "rows_affected",
    )
    assert len(audit_rows) == 12
    assert audit_rows[:3] == [
        (1, "500000", "3", 3),
        (2, "0", "1", 1),
        (3, "0", "3 out-of-range", 3),
    ]
    assert audit_rows[-1] == (12, "5000000000 to 20000000000", "₹2 Cr", None)
    assert json.loads(
        (tmp_path / "run_reports" / "quality_audit.json").read_text()
    ) == {
        "FAIL": 4,
        "PASS": 7,
        "WARN": 1,
    }
    run_counts_df = (
        warehouse.read_table(AUDIT, audit.STAGING_LOG_TABLE)
        .groupBy("run_timestamp")
        .count()
    )
    assert collect_sorted(run_counts_df, "count") == [(12,), (12,)]


def test_audit_accepts_expected_row_count(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, beneficiary_register=[record(1), record(2)]
    )
    assert collect_sorted(
        audit.quality_audit(spark, data_dir, expected_rows=2), "check_id", "status"
    )[0] == (1, "PASS")


def test_segments_are_flagged_by_rounded_rate(spark):
    active_counts = {"a": 13_998, "b": 13_999, "c": 14_398, "d": 14_399}
    template_df = frame(
        spark,
        [
            record(0, marital_status=name, ration_card_type=scheme.YELLOW_CARD)
            for name in "abcd"
        ],
        "beneficiary_register",
    )
    active_count = F.create_map(
        *[F.lit(value) for pair in active_counts.items() for value in pair]
    )[F.col("marital_status")]
    register_df = template_df.withColumn(
        "no", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    register_df = register_df.withColumn(
        "application_status",
        F.when(F.col("no") <= active_count, "Active").otherwise("Other"),
    )
    flags = collect_sorted(
        analysis.underserved_segments(register_df),
        "marital_status",
        F.substring("service_status_flag", 1, 7),
    )
    assert flags == [
        ("a", "CRITICA"),
        ("b", "AT RISK"),
        ("c", "AT RISK"),
        ("d", "Adequat"),
    ]


def test_installment_change_at_threshold_is_classified_as_normal(spark, tmp_path):
    paid_counts = [5_000_000, 5_500_000, 6_000_001, 5_000_001, 4_000_000]
    installments = [
        made_up.make_installment(i, beneficiaries_paid=str(count))
        for i, count in enumerate(paid_counts, 1)
    ]
    installments.append(made_up.make_installment(6, amount_per_beneficiary_rs="3000"))
    classifications = values(
        installment_trend(
            spark, made_up.write_input_dataset(tmp_path, raw_installments=installments)
        ),
        "month_classification",
    )
    assert [label.split(" —")[0] for label in classifications] == [
        "Normal",
        "Normal",
        "Major Surge",
        "Normal",
        "Major Drop",
        "Double Payment Month",
    ]


def test_bank_rates_use_exclusive_row_count_and_rate_thresholds(spark):
    banks = {"small": (19, 0), "on the line": (20, 17), "below": (20, 16)}
    rows = [
        make_applicant(
            i,
            bank_name=bank,
            dbt_transfer_status=scheme.TRANSFER_CREDITED if i < credited else None,
        )
        for bank, (total, credited) in banks.items()
        for i in range(total)
    ]
    rates_df = exploration.bank_rates(
        frame(spark, rows, "raw_beneficiaries"), min_rows=19
    )
    assert collect_sorted(rates_df, "bank_name", "dbt_rate", "below_threshold") == [
        ("below", 80, True),
        ("on the line", 85, False),
    ]


@pytest.mark.parametrize(
    ("job", "layer", "names", "further"),
    [
        (
            reporting.analysis_report_export,
            "analysis",
            list(reporting.REPORT_CONTROL_COLUMNS),
            {},
        ),
        (
            reporting.verification_run,
            "verification",
            list(reporting.GRID_CONTROL_COLUMNS),
            {"object_inventory": 12},
        ),
        (
            reporting.exploration_run,
            "exploration",
            [name for name in ENTRY_POINTS if name.startswith("eda_")],
            {"eda_table_shapes": 2, "eda_payment_runs": 14},
        ),
    ],
    ids=["analysis", "verification", "exploration"],
)
def test_stored_reports_match_reference_queries(
    spark, awkward_dir, tmp_path, job, layer, names, further
):
    job(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for name in names:
        assert_same_rows(
            warehouse.read_table(layer, name).toArrow(),
            run_reference_query(awkward_dir, name),
        )
    assert {
        name: warehouse.read_table(layer, name).count() for name in further
    } == further


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = run_reference_query(data_dir, "lenient_applicants").to_pylist()
    groups = {}
    for row in rows:
        for key in (("all", None), ("district", row["district"])):
            groups.setdefault(key, []).append(row)

    actual = collect_sorted(delivery.approx_distinct_applicants(spark, data_dir))

    assert len(actual) == len(groups)
    for grain, district, row_count, *estimates in actual:
        group_rows = groups[grain, district]
        keys = [("beneficiary_id",), ("ifsc_code", "bank_account_masked")]
        exact_counts = [
            sum(
                None not in value
                for value in {tuple(row[name] for name in key) for row in group_rows}
            )
            for key in keys
        ]
        assert row_count == len(group_rows)
        assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = {}
    for row in run_reference_query(data_dir, "lenient_applicants").to_pylist():
        if row["annual_family_income_rs"] is not None:
            groups.setdefault((row["district"], row["area_type"]), []).append(
                row["annual_family_income_rs"]
            )

    actual = collect_sorted(delivery.approx_income_quartiles(spark, data_dir))

    assert len(actual) == len(groups)
    for district, area, n, min_income, *quartiles, max_income in actual:
        incomes = sorted(groups[district, area])
        assert (n, min_income, max_income) == (len(incomes), incomes[0], incomes[-1])
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                incomes[max(math.floor((p - 0.01) * n) - 1, 0)]
                <= estimate
                <= incomes[min(math.ceil((p + 0.01) * n), n - 1)]
            )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dq_report", ["check_id"]),
        ("dq_summary", ["status"]),
        ("ekyc_gap_subtotals", ["division", "area_type"]),
        ("underserved_segments", ["active_rate_pct"]),
        ("application_cohorts", ["month_num"]),
    ],
)
def test_summaries_are_sorted_by_expected_columns(spark, small_dir, name, columns):
    report_df = ENTRY_POINTS[name](spark, small_dir)
    assert [
        tuple(row[column] for column in columns) for row in report_df.collect()
    ] == collect_sorted(report_df, *columns)


def test_post_load_checks_are_sorted_by_section_and_descending_row_count(
    spark, small_dir
):
    sort_keys = [
        (row.section == "fraud", -row.row_count)
        for row in delivery.post_load_checks(spark, small_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_new_session_reads_stored_views_by_name(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    new_session = spark.newSession()
    control_totals = {
        row[:2]: row[2:]
        for row in collect_sorted(
            reporting.reporting_layer_export(spark, data_dir, str(tmp_path))
        )
    }

    assert reporting.register_stored_views(
        Warehouse(new_session, str(tmp_path))
    ) == sorted(reporting.VIEW_CONTROL_COLUMNS)
    for name in reporting.VIEW_CONTROL_COLUMNS:
        view_df = new_session.table(name)
        expected = run_reference_query(data_dir, name)
        assert_same_rows(view_df.toArrow(), expected)
        for column, dtype in view_df.dtypes:
            non_null = expected[column].drop_null().to_pylist()
            total = (
                sum(non_null)
                if dtype.endswith("int")
                else sum(map(len, non_null)) if dtype == "string" else None
            )
            assert control_totals.pop((name, column)) == (
                expected.num_rows,
                len(non_null),
                total,
            )
    assert not control_totals


def test_payment_runs_chart_flags_double_payments_and_labels_selected_totals(spark):
    double_payment = made_up.make_installment(4, amount_per_beneficiary_rs="3000")
    installments = [
        double_payment,
        made_up.make_installment(2, beneficiaries_paid="150000"),
    ]
    chart_df = exploration.payment_runs(frame(spark, installments, "raw_installments"))
    annotations_df = chart_df.select(
        "installment_no",
        "beneficiaries_paid_lakh",
        "is_double_payment",
        "cumulative_label",
    )
    assert annotations_df.collect() == [
        (2, 1.5, False, None),
        (4, 20, True, "₹1,200 Cr"),
    ]
