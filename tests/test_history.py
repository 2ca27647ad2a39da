"""Tests for change history and casework queries, using synthetic rows and hand-computed results."""

from datetime import date, timedelta

import pytest

from almoner.queries import casework
from tests import made_up
from tests.comparing import collect_sorted
from tests.made_up import NEW_YEAR, make_applicant, record, update

SECONDS_PER_DAY = 86_400


@pytest.fixture
def feed_dir(tmp_path):
    updates = [
        update(1, "B-1", 0, application_status="Active"),
        update(2, "B-2", 10, application_status="Active"),
        update(3, "B-1", 2 * SECONDS_PER_DAY, application_status="Paused"),
        update(
            4,
            "B-1",
            2 * SECONDS_PER_DAY + SECONDS_PER_DAY // 2,
            application_status="Active",
        ),
        update(5, "B-2", 2 * SECONDS_PER_DAY, application_status="Paused"),
        update(6, "B-2", 3 * SECONDS_PER_DAY, ekyc_status="Pending"),
    ]
    return made_up.write_tables(tmp_path, beneficiary_updates=updates)


def test_daily_status_counts_forward_fill_through_last_feed_date(spark, feed_dir):
    assert collect_sorted(casework.daily_status_counts(spark, feed_dir)) == [
        (date(2026, 1, 1), "active", 2, 0, 2),
        (date(2026, 1, 2), "active", 0, 0, 2),
        (date(2026, 1, 3), "active", 1, 2, 1),
        (date(2026, 1, 3), "paused", 2, 1, 1),
        (date(2026, 1, 4), "active", 0, 0, 1),
        (date(2026, 1, 4), "paused", 0, 0, 1),
    ]


def test_status_transitions_report_counts_and_closed_interval_durations(
    spark, feed_dir
):
    expected = [("active", "paused", 2, 1, 0.5), ("paused", "active", 1, 1, None)]
    assert collect_sorted(casework.status_transitions(spark, feed_dir)) == expected


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_improper_credits_use_status_as_of_credit_time(request, session, tmp_path):
    def timestamp_at(seconds):
        return NEW_YEAR + timedelta(seconds=seconds)

    credit = {"dbt_transfer_status": "Credited Successfully"}
    updates = [
        update(1, "b-1", 0, **credit),
        update(2, "B-1", 100, application_status="Active", **credit),
        *[update(3, "B-1", 200, **credit)] * 2,
        update(4, "B-1", 200, application_status="Paused"),
        update(5, "B-1", 900, application_status="Active"),
        update(6, "B-2", 0, **credit),
        update(7, "B-9", 5, **credit),
        update(8, None, 0, **credit),
    ]
    newer_record = record(
        3, beneficiary_id="B-1", application_status="Gone", monthly_benefit_rs=500
    )
    register = [record(1), record(2), newer_record]
    data_dir = made_up.write_tables(
        tmp_path, beneficiary_updates=updates, beneficiary_register=register
    )
    result = (
        casework.improper_credits(request.getfixturevalue(session), data_dir)
        .orderBy("update_id")
        .toArrow()
    )
    assert [tuple(row.values()) for row in result.to_pylist()] == [
        (1, "b-1", timestamp_at(0), "gone", "register", None, 500, timestamp_at(100)),
        (
            3,
            "b-1",
            timestamp_at(200),
            "paused",
            "feed",
            timestamp_at(200),
            500,
            timestamp_at(900),
        ),
        (7, "b-9", timestamp_at(5), None, "unknown", None, None, None),
    ]


def test_delivery_changes_classify_beneficiaries_as_new_missing_or_changed(
    spark, tmp_path
):
    delivery = [
        make_applicant(1, bank_name="Other Bank"),
        make_applicant(2, total_amount_received_rs="4500"),
        make_applicant(4),
    ]
    register = [record(i) for i in (1, 2, 3)]
    data_dir = made_up.write_input_dataset(
        tmp_path, raw_beneficiaries=delivery, beneficiary_register=register
    )
    assert collect_sorted(casework.delivery_changes(spark, data_dir)) == [
        ("b-2", 2, "changed", "active", "active", 1500),
        ("b-3", 3, "missing", "active", None, None),
        ("b-4", None, "new", None, "active", None),
    ]


def test_lists_each_eligibility_breach_for_active_beneficiaries(spark, tmp_path):
    register = [
        record(
            1,
            annual_family_income_rs=249_999,
            also_on_namo_shetkari_scheme="Yes",
            monthly_benefit_rs=500,
        ),
        record(2, annual_family_income_rs=250_000, also_on_namo_shetkari_scheme="YES"),
        record(3, application_date=date(2024, 10, 16)),
        record(4, declared_gender="Male", application_status="Pending Approval"),
    ]
    result = casework.eligibility_breaches(
        spark, made_up.write_tables(tmp_path, beneficiary_register=register)
    )
    expected = [
        (2, "full_benefit_on_second_scheme"),
        (2, "income_over_cap"),
        (3, "applied_outside_window"),
    ]
    assert collect_sorted(result, "record_id", "ground") == expected


def test_installments_are_due_from_first_payment_falling_back_to_application_date(
    spark, tmp_path
):
    # The default installments are credited on 9 August and 8 September.
    register = [
        record(1, first_payment_date=date(2024, 8, 9), installments_received=1),
        record(2, first_payment_date=date(2024, 8, 10), installments_received=1),
        record(
            3, first_payment_date=None, installments_received=0, monthly_benefit_rs=500
        ),
    ]
    result = casework.missed_installments(
        spark, made_up.write_input_dataset(tmp_path, beneficiary_register=register)
    )
    expected = [(1, 2, 1, 1500), (3, 2, 2, 1000)]
    assert (
        collect_sorted(
            result, "record_id", "runs_due", "runs_missed", "minimum_arrears_rs"
        )
        == expected
    )
