"""Tests for the ledger, budget outlook and key findings, using synthetic rows and hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from almoner.jobs.payments import PAYMENTS, payment_run_reconciliation
from almoner.queries.analysis import budget_outlook, key_findings
from almoner.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import collect_sorted
from tests.made_up import make_installment, record


def test_installments_are_assigned_to_runs_on_or_after_first_payment_date(
    spark, tmp_path
):
    # The payment runs are credited on 9 August, 8 September and 8 October.
    payment_runs = [
        make_installment(1),
        make_installment(2, amount_per_beneficiary_rs="3000"),
        make_installment(3, beneficiaries_paid="100"),
    ]
    register = [
        record(
            1,
            first_payment_date=date(2024, 9, 8),
            installments_received=5,
            total_amount_received_rs=4500,
        ),
        record(
            2,
            first_payment_date=date(2024, 8, 10),
            installments_received=1,
            monthly_benefit_rs=500,
        ),
        record(3, first_payment_date=None, total_amount_received_rs=0),
    ]
    data_dir = made_up.write_input_dataset(
        tmp_path / "in", raw_installments=payment_runs, beneficiary_register=register
    )
    payment_run_reconciliation(spark, data_dir, str(tmp_path))
    result_df = payment_run_reconciliation(spark, data_dir, str(tmp_path))

    columns = [
        "installment_no",
        "records_paid",
        "first_payments",
        "last_payments",
        "ledger_rs",
        "people_gap",
    ]
    assert collect_sorted(result_df, *columns, "money_gap_cr_rs") == [
        (1, 0, 0, 0, 0, Decimal("-2000000"), Decimal("-300")),
        (2, 2, 2, 1, 4000, Decimal("-1999898.8"), Decimal("-299.98")),
        (3, 1, 0, 1, 1500, Decimal("-49.4"), Decimal("-299.99")),
    ]
    tables = Warehouse(spark, str(tmp_path)).read_layer(PAYMENTS)
    assert collect_sorted(
        tables["ledger"], "record_id", "installment_no", "amount_rs"
    ) == [
        (1, 2, 3000),
        (1, 3, 1500),
        (2, 2, 1000),
    ]
    assert collect_sorted(tables["unbalanced_records"]) == [(2, "B-2", 3000, 1000)]


def test_benefit_increase_applies_only_to_standard_benefit_recipients(spark, tmp_path):
    register = [
        record(1),
        record(2, monthly_benefit_rs=500),
        record(3, application_status="SUSPENDED – Pending Verification"),
        record(4, application_status="Suspended due to Ineligibility"),
    ]
    outlook_df = budget_outlook(
        spark, made_up.write_input_dataset(tmp_path, beneficiary_register=register)
    )
    # Monthly totals of 2,600 and 4,700 rupees, at 50.6 people per record, over 9 months against a 4,000 crore budget.
    assert collect_sorted(
        outlook_df.where(
            "standard_benefit_rs = 2100 AND roll <> 'with_all_waiting'"
        ).drop("fiscal_year")
    ) == [
        ("active", 2100, 2, Decimal("0.12"), Decimal("3999.88"), Decimal("304043.78")),
        (
            "with_unverified",
            2100,
            3,
            Decimal("0.21"),
            Decimal("3999.79"),
            Decimal("168194.43"),
        ),
    ]


def test_key_findings_include_ties_and_exclude_null_reasons(spark, tmp_path):
    suspended_fields = {
        "application_status": "Suspended due to Ineligibility",
        "division": "Coast",
    }
    reasons = ["Late", "LATE", "Rich", "Rich", *[None] * 6]
    register = [
        record(i, suspension_rejection_reason=reason, **suspended_fields)
        for i, reason in enumerate(reasons)
    ]
    register += [record(i) for i in range(10, 20)]
    findings = key_findings(
        spark, made_up.write_tables(tmp_path, beneficiary_register=register)
    ).collect()

    by_group = {
        (row.finding, row.group_label): (row.cases, row.base, row.low_pct, row.rivals)
        for row in findings
    }
    assert len(findings) == 7
    assert by_group["top_suspension_reason", "late"] == pytest.approx(
        (2, 10, 5.668, 1), abs=0.001
    )
    assert (
        by_group["top_suspension_reason", "rich"]
        == by_group["top_suspension_reason", "late"]
    )
    assert by_group["most_suspending_division", "coast"] == pytest.approx(
        (10, 10, 72.246, 0), abs=0.001
    )
    assert by_group["safest_channel", "web"] == (0, 20, 0, 0)
