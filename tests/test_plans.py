"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest

from almoner.catalog import entry_points
from almoner.plans import loading
from almoner.plans.star import screen_delivery
from almoner.sources.inputs import Inputs
from tests.comparing import physical_plan

ENTRY_POINTS = entry_points()


@pytest.fixture(scope="module")
def session(spark):
    untruncated_session = spark.newSession()
    untruncated_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return untruncated_session


def get_final_plan(df):
    """Execute the query and return its final physical plan, without the initial plans that AQE also prints."""
    df.collect()
    lines, skipped_depth = [], None
    for line in physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


def find_fact_table_scans(plan):
    return re.findall(
        r"FileScan parquet .*/(?:raw_beneficiaries|beneficiary_\w+)\.parquet.*", plan
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("division_suspension_rank", {"division", "application_status"}),
        (
            "ekyc_gap_subtotals",
            {"division", "area_type", "ekyc_status", "application_status"},
        ),
        (
            "real_population_estimates",
            {"district", "application_status", "suspension_rejection_reason"},
        ),
        ("eda_age_box", {"age_at_application", "application_status"}),
        ("eda_age_histogram", {"age_at_application"}),
        ("eda_income_histogram", {"area_type", "annual_family_income_rs"}),
        ("eda_fraud_crosstab", {"application_mode", "fraud_type_detected"}),
        ("eda_fraud_values", {"fraud_type_detected"}),
    ],
)
def test_report_uses_single_scan_with_column_pruning(session, small_dir, name, columns):
    plan = get_final_plan(ENTRY_POINTS[name](session, small_dir))
    (scan,) = find_fact_table_scans(plan)
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns
    assert not re.search("Python|collect_", plan)
    # Only the crosstab may use a cross join, since it is inherently the Cartesian product of two label sets.
    assert not re.search(
        "Subquery" if name == "eda_fraud_crosstab" else "NestedLoop|Cartesian", plan
    )


@pytest.mark.parametrize(
    ("name", "reader", "scans"),
    [("analysis_report_export", "register", 4), ("exploration_run", "staged", 6)],
)
def test_batched_reports_share_scans(
    spark, small_dir, monkeypatch, name, reader, scans
):
    original_reader = getattr(Inputs, reader)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        batches = list(batches)
        scan_count.add(min(len(batches), 1))
        yield from batches

    def read_and_count_scans(inputs, *args):
        df = original_reader(inputs, *args)
        return (
            df.coalesce(1).mapInArrow(count_scan, df.schema)
            if "beneficiary_id" in df.columns
            else df
        )

    monkeypatch.setattr(Inputs, reader, read_and_count_scans)
    ENTRY_POINTS[name](spark, small_dir)
    assert scan_count.value == scans


def test_case_search_pushes_down_range_predicates(session, small_dir):
    (scan,) = find_fact_table_scans(
        get_final_plan(ENTRY_POINTS["case_search"](session, small_dir))
    )
    assert "GreaterThanOrEqual(application_date,2024-08-20)" in scan
    assert "GreaterThan(total_amount_received_rs,0)" in scan


@pytest.mark.parametrize(
    "name",
    [
        "v_beneficiary_summary",
        "top_fraud_cases",
        "income_outliers",
        "missed_installments",
    ],
)
def test_row_level_queries_do_not_shuffle_the_register(session, small_dir, name):
    plan_above_scan, _, _ = get_final_plan(
        ENTRY_POINTS[name](session, small_dir)
    ).partition("beneficiary_register")
    assert not re.search(
        r"Exchange hashpartitioning\(.*(district|record_id)|NestedLoop", plan_above_scan
    )


@pytest.mark.parametrize("name", ["audit_sample", "worst_wards_per_district"])
def test_per_group_limits_apply_before_the_shuffle(session, small_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial",
        physical_plan(ENTRY_POINTS[name](session, small_dir)),
    )


def test_duplicate_check_uses_one_shuffle_join_for_both_keys_without_broadcast(
    shuffling, small_dir
):
    plan = physical_plan(screen_delivery(Inputs(shuffling, small_dir)))
    (shuffle_join,) = re.findall(r"(?:SortMerge|ShuffledHash)Join .*_id_key.*", plan)
    assert all(
        key in shuffle_join
        for key in ("beneficiary_id_key", "application_id_key", "salt")
    )


def test_load_codegen_stays_within_jit_method_size_limit(spark, small_dir, capsys):
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    screened_df = screen_delivery(Inputs(non_aqe_session, small_dir))
    for df in (
        screened_df,
        loading.fact_beneficiaries(loading.materialize_screening(screened_df)[0]),
    ):
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
