"""The eight reporting views over the star schema. String grouping keys are lowercased in the output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.dates import date_parts, month_label
from almoner.functions.numbers import integer_average, percent, safe_ratio
from almoner.functions.predicates import classify, flag, mentions
from almoner.functions.text import lowercase_columns
from almoner.model import scheme
from almoner.model.tables import BUDGETS
from almoner.operators.aggregates import group_aggregate
from almoner.operators.joins import join_dimension, join_child_aggregates
from almoner.operators.windows import lag_delta, share_of_total
from almoner.plans import conditions as rows
from almoner.plans.conditions import AGE, AMOUNT, INCOME, INSTALLMENTS_RECEIVED, REASON
from almoner.plans.star import Star

DISTRICT_ATTRIBUTES = (
    "approx_urban_pct",
    "fraud_risk_score",
    "estimated_real_beneficiaries",
)

# A case's reporting category comes from its fraud type, falling back to the first keyword that matches its reason.
CATEGORY_BY_FRAUD_TYPE = {
    scheme.MALE_REGISTRANT: "Gender Fraud",
    scheme.GOVT_EMPLOYEE: "Income Ineligibility",
}
CATEGORY_BY_REASON_WORD = {
    "duplicate": "Duplicate Registration",
    "ekyc": "eKYC Non-Compliance",
    "income": "Income Ineligibility",
    "domicile": "Domicile Issue",
    "pension": "Dual Benefit",
}
OTHER_CATEGORY = "Other / Pending"


def beneficiary_summary(register: DataFrame, districts: DataFrame) -> DataFrame:
    """Enrich applicants with date parts, bands, flags and district attributes; omit account and identity numbers."""
    return join_dimension(
        register, districts.select("district", *DISTRICT_ATTRIBUTES), "district"
    ).select(
        "record_id",
        "beneficiary_id",
        "application_id",
        "application_date",
        *date_parts("application_date", "application"),
        "application_mode",
        "district",
        "division",
        "area_type",
        "approx_urban_pct",
        "fraud_risk_score",
        "declared_gender",
        AGE,
        rows.age_group(),
        "marital_status",
        "caste_category",
        INCOME,
        rows.income_band(),
        "ration_card_type",
        "family_member_govt_employee",
        "income_tax_payer_in_family",
        "also_on_namo_shetkari_scheme",
        "domicile_proof_type",
        "hamipatra_declaration_submitted",
        "bank_name",
        "aadhaar_bank_linked_npci",
        "ekyc_status",
        "application_status",
        flag(rows.is_active()).alias("is_active"),
        flag(rows.in_any_suspension()).alias("is_suspended"),
        REASON,
        "fraud_type_detected",
        flag(rows.is_fraud()).alias("is_fraud"),
        "monthly_benefit_rs",
        INSTALLMENTS_RECEIVED,
        AMOUNT,
        "dbt_transfer_status",
        "first_payment_date",
        "grievance_filed",
        "grievance_type",
        "estimated_real_beneficiaries",
    )


def district_kpis(register: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute KPIs for each district in the dimension, split by the division given on the application.

    The dimension is joined after aggregation to avoid joining individual applicant rows.
    """
    applications = F.count("*")
    active = F.count_if(rows.is_active())
    verified = F.count_if(rows.ekyc_completed())
    credited = F.count_if(rows.transfer_credited())
    grievances = F.count_if(rows.filed_grievance())
    metrics = {
        "total_applications": applications,
        "active_beneficiaries": active,
        "suspended_ineligible": F.count_if(
            rows.has_status(scheme.SUSPENDED_INELIGIBLE)
        ),
        "suspended_pending": F.count_if(rows.has_status(scheme.SUSPENDED_PENDING)),
        "pending_approval": F.count_if(rows.has_status(scheme.PENDING_APPROVAL)),
        "active_rate_pct": percent(active, applications, places=1),
        "suspension_rate_pct": percent(
            F.count_if(rows.in_any_suspension()), applications, places=1
        ),
        "total_fraud_cases": F.count_if(rows.is_fraud()),
        "male_fraud_cases": F.count_if(rows.has_fraud_type(scheme.MALE_REGISTRANT)),
        "govt_emp_fraud_cases": F.count_if(rows.has_fraud_type(scheme.GOVT_EMPLOYEE)),
        "total_disbursed_rs": F.sum(AMOUNT),
        "avg_disbursed_per_beneficiary_rs": integer_average(AMOUNT),
        "avg_installments_received": F.avg(INSTALLMENTS_RECEIVED),
        "ekyc_completed": verified,
        "ekyc_completion_rate_pct": percent(verified, applications, places=1),
        "dbt_success_count": credited,
        "dbt_success_rate_pct": percent(credited, applications, places=1),
        "grievances_filed": grievances,
        "grievance_rate_pct": percent(grievances, applications, places=1),
        "dual_scheme_count": F.count_if(rows.on_second_scheme()),
    }
    kpis = group_aggregate(
        register, lowercase_columns("district", "division"), **metrics
    )
    enriched = join_dimension(
        kpis, districts.select("district", *DISTRICT_ATTRIBUTES), "district"
    )
    return enriched.select("district", "division", *DISTRICT_ATTRIBUTES, *metrics)


def status_breakdown(register: DataFrame) -> DataFrame:
    """Return applicant count, share and disbursement by status, sorted by count descending."""
    return group_aggregate(
        register,
        lowercase_columns("application_status"),
        beneficiary_count=F.count("*"),
        pct_of_total=share_of_total(F.count("*")),
        total_disbursed_rs=F.sum(AMOUNT),
        avg_installments=F.avg(INSTALLMENTS_RECEIVED),
    ).orderBy(F.desc("beneficiary_count"), "application_status")


def fraud_analysis(register: DataFrame) -> DataFrame:
    """Return inactive or fraud-flagged applicants with the fraudulent amount and a reporting category."""
    fraud_type_rules = [
        (rows.has_fraud_type(fraud_type), category)
        for fraud_type, category in CATEGORY_BY_FRAUD_TYPE.items()
    ]
    reason_rules = [
        (mentions(REASON, keyword), category)
        for keyword, category in CATEGORY_BY_REASON_WORD.items()
    ]
    return register.where(~rows.is_active() | rows.is_fraud()).select(
        "record_id",
        "beneficiary_id",
        "district",
        "division",
        "area_type",
        "declared_gender",
        AGE,
        "caste_category",
        "application_status",
        "fraud_type_detected",
        REASON,
        "application_mode",
        "bank_name",
        "ekyc_status",
        "aadhaar_bank_linked_npci",
        INSTALLMENTS_RECEIVED,
        AMOUNT,
        "grievance_filed",
        (flag(rows.is_fraud()) * F.col(AMOUNT)).alias("fraudulent_amount_rs"),
        classify(fraud_type_rules + reason_rules, OTHER_CATEGORY).alias(
            "suspension_category"
        ),
    )


def installment_tracker(installments: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each installment with its annual budget and change from the previous installment, across fiscal years.

    ``cumulative_budget_used_pct`` divides the all-time total by a single year's budget, so it can exceed 100.
    """
    window = Window.orderBy("installment_no")
    budget_used = percent(
        "cumulative_disbursed_cr_rs", "budget_allocated_cr_rs", places=1, digits=12
    )
    return installments.join(
        budgets.select("fiscal_year", "budget_allocated_cr_rs"), "fiscal_year"
    ).select(
        "installment_no",
        "credit_date",
        month_label("credit_date").alias("month_label"),
        "period_covered",
        "amount_per_beneficiary_rs",
        "beneficiaries_paid",
        "total_disbursed_cr_rs",
        "cumulative_disbursed_cr_rs",
        "notes",
        "fiscal_year",
        "budget_allocated_cr_rs",
        budget_used.alias("cumulative_budget_used_pct"),
        lag_delta(F.col("beneficiaries_paid").cast("bigint"), window).alias(
            "beneficiary_change_mom"
        ),
        lag_delta("total_disbursed_cr_rs", window).alias("disbursement_change_cr_mom"),
    )


def ekyc_dbt_health(register: DataFrame) -> DataFrame:
    """Aggregate eKYC and transfer outcomes by location, bank and account status.

    The conditions only use grouping keys, so rows are counted first and each condition is evaluated once per group.
    """
    keys = (
        "district",
        "division",
        "area_type",
        "bank_name",
        "ekyc_status",
        "aadhaar_bank_linked_npci",
        "dbt_transfer_status",
    )
    group_counts = group_aggregate(
        register, lowercase_columns(*keys), beneficiary_count=F.count("*")
    )
    conditions = {
        "ekyc_ok": rows.ekyc_completed(),
        "ekyc_fail_or_pending": ~rows.ekyc_completed(),
        "npci_linked": rows.account_linked(),
        "dbt_success": rows.transfer_credited(),
        "dbt_failed": rows.transfer_failed(),
    }
    outcome_counts = group_counts.withColumns(
        {
            name: flag(condition) * F.col("beneficiary_count")
            for name, condition in conditions.items()
        }
    )
    return outcome_counts.withColumn(
        "dbt_success_rate_pct", percent("dbt_success", "beneficiary_count", places=1)
    )


def caste_income_profile(register: DataFrame) -> DataFrame:
    """Aggregate coverage, income and payments by social group, ration card, location, age group and income band."""
    keys = lowercase_columns(
        "caste_category", "marital_status", "ration_card_type", "area_type", "division"
    )
    return group_aggregate(
        register,
        [*keys, rows.age_group(), rows.income_band()],
        beneficiary_count=F.count("*"),
        active_count=F.count_if(rows.is_active()),
        avg_annual_income_rs=integer_average(INCOME),
        total_disbursed_rs=F.sum(AMOUNT),
        avg_installments=F.avg(INSTALLMENTS_RECEIVED),
        grievances_filed=F.count_if(rows.filed_grievance()),
    )


def budget_utilisation(installments: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each fiscal year's budget with cost per beneficiary, year-over-year change and payment count."""
    with_payments = join_child_aggregates(
        budgets, installments, "fiscal_year", payments=F.sum("beneficiaries_paid")
    )
    active = F.col("avg_active_beneficiaries_cr")
    cost = F.when(
        active > 0, safe_ratio("actual_spent_cr_rs", active, places=2, digits=14)
    )
    yoy_change = lag_delta(
        F.col("budget_allocated_cr_rs").cast("bigint"), Window.orderBy("fiscal_year")
    )
    return with_payments.select(
        *BUDGETS.columns,
        cost.alias("cost_per_beneficiary_per_year_rs"),
        yoy_change.alias("budget_change_cr_yoy"),
        F.col("payments").alias("total_beneficiary_payments_in_fy"),
    ).orderBy("fiscal_year")


def build_all_views(star: Star) -> dict[str, DataFrame]:
    """Build all eight views, keyed by view name."""
    return {
        "v_beneficiary_summary": beneficiary_summary(star.register, star.districts),
        "v_district_kpis": district_kpis(star.register, star.districts),
        "v_status_breakdown": status_breakdown(star.register),
        "v_fraud_analysis": fraud_analysis(star.register),
        "v_installment_tracker": installment_tracker(star.installments, star.budgets),
        "v_ekyc_dbt_health": ekyc_dbt_health(star.register),
        "v_caste_income_profile": caste_income_profile(star.register),
        "v_budget_utilisation": budget_utilisation(star.installments, star.budgets),
    }


def register_views(star: Star) -> list[str]:
    """Create or replace all eight temp views for SQL queries and return their names."""
    views = build_all_views(star)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)
