"""Table definitions for the scheme: columns in file order, with their types, constraints, keys and row rules."""

from datetime import date

from almoner.model import scheme
from almoner.model.spec import (
    BIGINT,
    DATE,
    INT,
    SMALLINT,
    TINY,
    Field,
    RowRule,
    Table,
    choice,
    decimal,
    text,
)

_YES_OR_NO = (scheme.YES, scheme.NO)

BENEFICIARIES = Table(
    source_name="raw_beneficiaries",
    raw_name="beneficiaries",
    core_name="fact_beneficiaries",
    expected_rows=scheme.EXPECTED_APPLICANTS,
    fields=(
        Field("beneficiary_id", text(30)),
        Field("application_id", text(20)),
        Field("application_date", DATE),
        Field("application_mode", text(60)),
        Field("district", text(60)),
        Field("division", text(40)),
        choice("area_type", 10, (scheme.URBAN, scheme.RURAL)),
        Field("taluka_ward_anganwadi", text(100)),
        choice("declared_gender", 10, (scheme.FEMALE, scheme.MALE)),
        Field("age_at_application", TINY, bounds=scheme.ELIGIBLE_AGE_RANGE),
        Field("birth_year_approx", SMALLINT),
        Field("marital_status", text(60)),
        Field("caste_category", text(30)),
        Field("annual_family_income_rs", INT, bounds=scheme.VALID_INCOME_RANGE_RS),
        Field(
            "ration_card_type",
            text(40),
            labels=scheme.RATION_CARDS,
            old_spellings=scheme.LEGACY_CARD_ALIASES,
        ),
        choice("family_member_govt_employee", 3, _YES_OR_NO),
        choice("income_tax_payer_in_family", 3, _YES_OR_NO),
        choice("also_on_namo_shetkari_scheme", 3, _YES_OR_NO),
        Field("domicile_proof_type", text(60)),
        Field("income_proof_submitted", text(60)),
        choice("hamipatra_declaration_submitted", 3, _YES_OR_NO),
        Field("aadhaar_number_masked", text(20)),
        Field("bank_name", text(60)),
        Field("bank_account_masked", text(20)),
        Field("ifsc_code", text(15)),
        choice("aadhaar_bank_linked_npci", 3, _YES_OR_NO),
        Field("ekyc_status", text(30), labels=scheme.EKYC_STATES),
        Field(
            "application_status",
            text(50),
            labels=scheme.STATUSES,
            old_spellings=scheme.LEGACY_STATUS_ALIASES,
        ),
        Field("suspension_rejection_reason", text(100), optional=True),
        Field(
            "fraud_type_detected",
            text(40),
            default=scheme.NO_FRAUD,
            labels=scheme.FRAUD_TYPES,
        ),
        Field("monthly_benefit_rs", SMALLINT, allowed=scheme.MONTHLY_BENEFITS_RS),
        Field("installments_received", TINY),
        Field("total_amount_received_rs", INT),
        Field("dbt_transfer_status", text(40), labels=(scheme.TRANSFER_CREDITED,)),
        Field("first_payment_date", DATE, optional=True, null_marker=date(1900, 1, 1)),
        choice("grievance_filed", 3, _YES_OR_NO, default=scheme.NO),
        Field("grievance_type", text(60), optional=True),
    ),
    unique_keys=("beneficiary_id", "application_id"),
    rules=(
        RowRule(
            "male_fraud_consistency",
            ("fraud_type_detected", "declared_gender"),
            lambda fraud_type, gender: (fraud_type == scheme.MALE_REGISTRANT)
            & (gender == scheme.FEMALE),
        ),
        RowRule(
            "active_ekyc",
            ("application_status", "ekyc_status"),
            lambda status, ekyc: (status == scheme.ACTIVE)
            & (ekyc != scheme.EKYC_COMPLETED),
        ),
        RowRule(
            "pending_no_payment",
            ("application_status", "installments_received"),
            lambda status, installments: (status == scheme.PENDING_APPROVAL)
            & (installments > 0),
        ),
    ),
)

DISTRICTS = Table(
    source_name="raw_districts",
    raw_name="district_summary",
    core_name="dim_district",
    expected_rows=scheme.EXPECTED_DISTRICTS,
    fields=(
        Field("district", text(60)),
        Field("division", text(40)),
        Field("approx_urban_pct", TINY, ignored_symbol="%"),
        Field("fraud_risk_score", decimal(3, 1)),
        Field("synthetic_total_applications", INT),
        Field("synthetic_active", INT),
        Field("synthetic_suspended_ineligible", INT),
        Field("synthetic_suspended_pending", INT),
        Field("synthetic_pending_approval", INT),
        Field("synthetic_male_fraud_cases", SMALLINT),
        Field("synthetic_govt_emp_cases", SMALLINT),
        Field("synthetic_dual_scheme", INT),
        Field("synthetic_total_disbursed_rs", BIGINT),
        Field("estimated_real_beneficiaries", text(20)),
    ),
    unique_keys=("district",),
)

INSTALLMENTS = Table(
    source_name="raw_installments",
    raw_name="installment_schedule",
    core_name="dim_installment",
    expected_rows=scheme.EXPECTED_INSTALLMENTS,
    fields=(
        Field("installment_no", TINY),
        Field("credit_date", DATE),
        Field("period_covered", text(40)),
        Field("amount_per_beneficiary_rs", SMALLINT),
        Field("beneficiaries_paid", INT),
        Field("notes", text(200)),
        Field("total_disbursed_cr_rs", decimal(8, 2)),
        Field("cumulative_disbursed_cr_rs", decimal(10, 2)),
    ),
    unique_keys=("installment_no",),
)

BUDGETS = Table(
    source_name="raw_budgets",
    raw_name="budget_allocation",
    core_name="dim_budget",
    expected_rows=scheme.EXPECTED_BUDGETS,
    fields=(
        Field("fiscal_year", text(7)),
        Field("budget_allocated_cr_rs", INT),
        Field("actual_spent_cr_rs", INT, optional=True),
        Field("utilisation_pct", decimal(5, 1), optional=True),
        Field("avg_active_beneficiaries_cr", decimal(4, 2)),
        Field("months_operational", TINY),
        Field("installments_released", text(50)),
        Field("key_events", text(400)),
    ),
    unique_keys=("fiscal_year",),
)

# Parent tables are loaded before the tables that depend on them.
LOAD_ORDER = (BUDGETS, DISTRICTS, INSTALLMENTS, BENEFICIARIES)

REGISTER_SCHEMA = f"record_id bigint, {BENEFICIARIES.typed_schema}"
FILE_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
UPDATES_SCHEMA = (
    "update_id bigint, beneficiary_id string, changed_at timestamp, received_at timestamp, district string, "
    "bank_name string, application_status string, suspension_rejection_reason string, ekyc_status string, "
    "dbt_transfer_status string"
)
