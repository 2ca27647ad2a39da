"""The twelve analytical reports: suspensions, regions, fraud, payments, trends and equity.

Each runs a single aggregation over the register, or over a ``summarise`` result with the required dimensions. Shares
and ranks are then computed on the small aggregated result. String grouping keys are lowercased in the output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName
from almoner.functions.dates import month_label
from almoner.functions.numbers import percent, scale_units, sum_if
from almoner.functions.predicates import classify, is_label
from almoner.functions.text import lowercase_columns
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate, subtotals
from almoner.operators.frequencies import (
    build_frequency_table,
    row_count,
    ensure_frequency_column,
)
from almoner.operators.joins import with_group_aggregates
from almoner.operators.windows import (
    delta_from_first,
    lag_pct_change,
    rank_by_rate,
    share_of_total,
)
from almoner.plans import conditions as rows
from almoner.plans.conditions import AMOUNT, INCOME, INSTALLMENTS_RECEIVED, REASON
from almoner.session import map_concurrently
from almoner.sources.scratch import checkpoint

# A payment run is flagged when the change in beneficiaries paid exceeds these thresholds.
MAJOR_DROP_THRESHOLD = -1_000_000
MAJOR_SURGE_THRESHOLD = 500_000

# Active rates, in percent, below which a segment is flagged as underserved.
CRITICAL_ACTIVE_RATE = 70
AT_RISK_ACTIVE_RATE = 72


def summarise(register: DataFrame, *dimensions: ColumnOrName) -> DataFrame:
    """Pre-aggregate the register into a frequency table with summed measures that several reports can share."""
    sums = {
        name: F.sum(name)
        for name in (AMOUNT, INCOME, INSTALLMENTS_RECEIVED, "monthly_benefit_rs")
    }
    return build_frequency_table(register, *dimensions, **sums)


def _mean(sum_column: str) -> Column:
    return F.sum(sum_column) / row_count()


def suspension_reasons(register: DataFrame) -> DataFrame:
    """Aggregate suspended applicants and their payments by reason, most frequent first."""
    reason_stats = group_aggregate(
        ensure_frequency_column(register).where(rows.is_suspended()),
        [F.lower(REASON).alias("suspension_reason")],
        affected_beneficiaries=row_count(),
        total_rs_already_paid=F.sum(AMOUNT),
        avg_installments_before_caught=_mean(INSTALLMENTS_RECEIVED),
        avg_rs_per_person_paid=_mean(AMOUNT),
    )
    # Reasons are free text with high cardinality (up to one per applicant), so avoid a window for the total.
    shares = with_group_aggregates(
        checkpoint(reason_stats), [], suspended=F.sum("affected_beneficiaries")
    ).select(
        "suspension_reason",
        "affected_beneficiaries",
        percent("affected_beneficiaries", "suspended").alias("pct_of_all_suspended"),
        "total_rs_already_paid",
        "avg_installments_before_caught",
        "avg_rs_per_person_paid",
    )
    return shares.orderBy(F.desc("affected_beneficiaries"), "suspension_reason")


def division_suspension_rank(register: DataFrame) -> DataFrame:
    """Rank divisions by suspension rate."""
    applications = row_count()
    suspended = row_count(rows.is_suspended())
    return group_aggregate(
        ensure_frequency_column(register),
        lowercase_columns("division"),
        total_applications=applications,
        active=row_count(rows.is_active()),
        total_suspended=suspended,
        suspension_rate_pct=percent(suspended, applications),
        suspension_rank=rank_by_rate(suspended, applications),
    ).orderBy("suspension_rank", "division")


def lowest_active_districts(kpis: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` district scorecard rows with the lowest rounded active rate."""
    applications = F.col("total_applications")
    district_rates = kpis.select(
        "district",
        "division",
        F.col("approx_urban_pct").alias("urban_pct"),
        applications,
        "active_beneficiaries",
        "active_rate_pct",
        "suspension_rate_pct",
        "ekyc_completion_rate_pct",
        "dbt_success_rate_pct",
        "total_fraud_cases",
        "estimated_real_beneficiaries",
        percent(applications - F.col("active_beneficiaries"), applications).alias(
            "non_active_rate_pct"
        ),
    )
    return district_rates.orderBy("active_rate_pct", "district", "division").limit(k)


def division_scorecard(kpis: DataFrame) -> DataFrame:
    """Roll up the district scorecard to ranked divisions. Rates are ratios of sums, not averages of rates."""
    applications = F.sum("total_applications")
    active = F.sum("active_beneficiaries")
    return group_aggregate(
        kpis,
        ["division"],
        total_applications=applications,
        active_beneficiaries=active,
        division_active_rate_pct=percent(active, applications),
        division_fraud_rate_pct=percent(F.sum("total_fraud_cases"), applications),
        division_ekyc_rate_pct=percent(F.sum("ekyc_completed"), applications),
        division_dbt_rate_pct=percent(F.sum("dbt_success_count"), applications),
        total_disbursed_cr_rs=scale_units(
            F.sum("total_disbursed_rs"), scheme.CRORE, places=2, digits=14
        ),
        division_grievance_rate_pct=percent(F.sum("grievances_filed"), applications),
        performance_rank=rank_by_rate(active, applications),
    ).orderBy("performance_rank", "division")


def fraud_loss_breakdown(register: DataFrame) -> DataFrame:
    """Aggregate payments to fraud cases by fraud type, location and channel, largest loss first."""
    keys = (
        "fraud_type_detected",
        "district",
        "division",
        "area_type",
        "application_mode",
    )
    return group_aggregate(
        ensure_frequency_column(register).where(rows.is_fraud()),
        lowercase_columns(*keys),
        fraud_cases=row_count(),
        total_loss_rs=F.sum(AMOUNT),
        avg_loss_per_case_rs=_mean(AMOUNT),
        avg_installments_before_detection=_mean(INSTALLMENTS_RECEIVED),
        pct_of_total_fraud_loss=share_of_total(F.sum(AMOUNT), digits=18),
    ).orderBy(F.desc("total_loss_rs"), *keys)


def channel_fraud_risk(register: DataFrame) -> DataFrame:
    """Rank application channels by fraud rate, including the share of their payments lost to fraud."""
    applications = row_count()
    fraud = row_count(rows.is_fraud())
    suspended = row_count(rows.is_suspended())
    return group_aggregate(
        ensure_frequency_column(register),
        lowercase_columns("application_mode"),
        total_applications=applications,
        fraud_cases=fraud,
        suspended_cases=suspended,
        fraud_rate_pct=percent(fraud, applications, places=3, digits=6),
        suspension_rate_pct=percent(suspended, applications),
        fraud_risk_rank=rank_by_rate(fraud, applications),
        total_disbursed_rs=F.sum(AMOUNT),
        fraud_loss_as_pct_of_disbursed=percent(
            sum_if(rows.is_fraud(), AMOUNT), F.sum(AMOUNT), places=3, digits=18
        ),
    ).orderBy("fraud_risk_rank", "application_mode")


def bank_transfer_performance(register: DataFrame) -> DataFrame:
    """Rank banks by transfer success rate for active beneficiaries, lowest first."""
    beneficiaries = row_count()
    credited = row_count(rows.transfer_credited())
    unlinked = row_count(rows.account_unlinked())
    return group_aggregate(
        ensure_frequency_column(register).where(rows.is_active()),
        lowercase_columns("bank_name"),
        total_beneficiaries=beneficiaries,
        dbt_success=credited,
        dbt_failed=row_count(rows.transfer_failed()),
        npci_not_seeded=unlinked,
        dbt_success_rate_pct=percent(credited, beneficiaries),
        npci_gap_pct=percent(unlinked, beneficiaries),
        monthly_benefit_at_risk_rs=sum_if(rows.transfer_failed(), "monthly_benefit_rs"),
        failure_rank=rank_by_rate(credited, beneficiaries, highest_first=False),
    ).orderBy("failure_rank", "bank_name")


def ekyc_gap_subtotals(register: DataFrame) -> DataFrame:
    """Count eKYC statuses by division and area. A null area marks a subtotal, and two null keys the grand total."""
    keys = ["division", "area_type"]
    gap_statuses = {
        "ekyc_failed": scheme.EKYC_FAILED,
        "ekyc_pending": scheme.EKYC_PENDING,
        "ekyc_not_started": scheme.EKYC_NOT_STARTED,
    }
    status_counts = group_aggregate(
        ensure_frequency_column(register),
        lowercase_columns(*keys),
        total_beneficiaries=row_count(),
        ekyc_completed=row_count(rows.ekyc_completed()),
        **{
            name: row_count(rows.has_ekyc_status(status))
            for name, status in gap_statuses.items()
        },
        suspended_due_to_ekyc=row_count(rows.is_suspended() & ~rows.ekyc_completed()),
    )
    return (
        subtotals(status_counts, keys)
        .select(
            *keys,
            "total_beneficiaries",
            "ekyc_completed",
            *gap_statuses,
            percent("ekyc_completed", "total_beneficiaries").alias(
                "ekyc_completion_rate_pct"
            ),
            percent(sum(map(F.col, gap_statuses)), "total_beneficiaries").alias(
                "ekyc_gap_pct"
            ),
            "suspended_due_to_ekyc",
        )
        .orderBy(*keys)
    )


def installment_trend(tracker: DataFrame) -> DataFrame:
    """Classify each run in the installment tracker as a double payment, a major drop, a major surge or normal."""
    change = F.col("beneficiary_change_mom")
    rules = [
        (
            F.col("amount_per_beneficiary_rs") == scheme.DOUBLE_PAYMENT_RS,
            "Double Payment Month",
        ),
        (change < MAJOR_DROP_THRESHOLD, "Major Drop — Audit/Suspension Event"),
        (change > MAJOR_SURGE_THRESHOLD, "Major Surge — New Registrations"),
    ]
    change_pct = lag_pct_change(
        F.col("beneficiaries_paid").cast("bigint"),
        Window.orderBy("installment_no"),
        digits=14,
    )
    return tracker.select(
        "installment_no",
        "month_label",
        "fiscal_year",
        "period_covered",
        "amount_per_beneficiary_rs",
        "beneficiaries_paid",
        "total_disbursed_cr_rs",
        "cumulative_disbursed_cr_rs",
        change,
        change_pct.alias("beneficiary_change_mom_pct"),
        "cumulative_budget_used_pct",
        classify(rules, "Normal").alias("month_classification"),
    ).orderBy("installment_no")


def application_cohorts(register: DataFrame) -> DataFrame:
    """Aggregate applicants by application month and compare average installments with the earliest cohort."""
    active = row_count(rows.is_active())
    measures = {
        "total_applicants": row_count(),
        "active_count": active,
        "active_rate_pct": percent(active, row_count()),
        "avg_installments_received": _mean(INSTALLMENTS_RECEIVED),
        "avg_total_received_rs": _mean(AMOUNT),
        "total_disbursed_rs": F.sum(AMOUNT),
    }
    cohorts = group_aggregate(
        ensure_frequency_column(register),
        [F.trunc("application_date", "month").alias("month")],
        **measures,
    )
    return cohorts.select(
        month_label("month").alias("application_month"),
        F.month("month").alias("month_num"),
        *measures,
        delta_from_first("avg_installments_received", Window.orderBy("month")).alias(
            "installments_behind_july_cohort"
        ),
    ).orderBy("month_num", "month")


def caste_equity(register: DataFrame) -> DataFrame:
    """Rank caste categories by active rate, including suspension, income, payment and grievance metrics."""
    applicants = row_count()
    active = row_count(rows.is_active())
    suspended = row_count(rows.is_suspended())
    grievances = row_count(rows.filed_grievance())
    return group_aggregate(
        ensure_frequency_column(register),
        lowercase_columns("caste_category"),
        total_beneficiaries=applicants,
        active_count=active,
        active_rate_pct=percent(active, applicants),
        suspended_count=suspended,
        suspension_rate_pct=percent(suspended, applicants),
        avg_annual_income_rs=_mean(INCOME),
        avg_installments=_mean(INSTALLMENTS_RECEIVED),
        avg_total_received_rs=_mean(AMOUNT),
        grievances_filed=grievances,
        grievance_rate_pct=percent(grievances, applicants),
        equity_rank=rank_by_rate(active, applicants),
    ).orderBy("equity_rank", "caste_category")


def underserved_segments(register: DataFrame) -> DataFrame:
    """Segment applicants by marital status and ration card type, and flag each segment by its rounded active rate."""
    applicants = row_count()
    active = row_count(rows.is_active())
    grievances = row_count(rows.filed_grievance())
    segments = group_aggregate(
        ensure_frequency_column(register),
        lowercase_columns("marital_status", "ration_card_type"),
        total_beneficiaries=applicants,
        active_count=active,
        active_rate_pct=percent(active, applicants),
        avg_income_rs=_mean(INCOME),
        avg_installments=_mean(INSTALLMENTS_RECEIVED),
        grievances_filed=grievances,
        grievance_rate_pct=percent(grievances, applicants),
    )
    active_rate = F.col("active_rate_pct")
    has_yellow_card = is_label(
        "ration_card_type", scheme.YELLOW_CARD, *scheme.LEGACY_CARD_ALIASES
    )
    rules = [
        (
            has_yellow_card & (active_rate < CRITICAL_ACTIVE_RATE),
            "CRITICAL — Poorest Women Underserved",
        ),
        (active_rate < AT_RISK_ACTIVE_RATE, "AT RISK — Below Average Active Rate"),
    ]
    flagged_df = segments.withColumn(
        "service_status_flag", classify(rules, "Adequately Served")
    )
    return flagged_df.orderBy(active_rate, "marital_status", "ration_card_type")


def _report_groups() -> (
    list[tuple[list[ColumnOrName], list[Callable[[DataFrame], DataFrame]]]]
):
    """Return a ``(dimensions, reports)`` pair for each group of register reports that can share one summary."""
    status = "application_status"
    month = F.trunc("application_date", "month").alias("application_date")
    return [
        (
            [
                status,
                "division",
                "district",
                "area_type",
                "application_mode",
                "fraud_type_detected",
                "ekyc_status",
            ],
            [
                division_suspension_rank,
                fraud_loss_breakdown,
                channel_fraud_risk,
                ekyc_gap_subtotals,
            ],
        ),
        (
            [
                status,
                month,
                "caste_category",
                "marital_status",
                "ration_card_type",
                "grievance_filed",
            ],
            [application_cohorts, caste_equity, underserved_segments],
        ),
        (
            [
                status,
                REASON,
                "bank_name",
                "dbt_transfer_status",
                "aadhaar_bank_linked_npci",
            ],
            [suspension_reasons, bank_transfer_performance],
        ),
    ]


def get_report_builders(register: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the nine register reports, scanning the register three times in total."""
    groups = _report_groups()
    summaries = map_concurrently(
        register.sparkSession,
        lambda group: checkpoint(summarise(register, *group[0])),
        groups,
    )
    return {
        report.__name__: partial(report, summary)
        for (_, reports), summary in zip(groups, summaries, strict=True)
        for report in reports
    }
