"""Applicant-level case management and change tracking queries."""

from pyspark.sql import DataFrame, SparkSession

from almoner.model.scheme import CAMPAIGN_PHASES
from almoner.plans import casework, changes, history, loading
from almoner.plans.star import read_districts, read_schedule, screen_delivery
from almoner.sources.inputs import Inputs


def case_search(
    spark: SparkSession, data_dir: str, phase: int = 2, reason_word: str = "ekyc"
) -> DataFrame:
    """Find paid, suspended applicants in a campaign phase whose reason contains ``reason_word`` or is missing."""
    return casework.case_search(
        Inputs(spark, data_dir).register(), CAMPAIGN_PHASES[phase], reason_word
    )


def payout_ranked_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's position, rank and running total by amount received."""
    return casework.payout_ranked_extract(Inputs(spark, data_dir).register())


def register_page(
    spark: SparkSession, data_dir: str, offset: int = 200, size: int = 100
) -> DataFrame:
    """Return one page of the register, ordered by district and then by most recent application."""
    return casework.register_page(Inputs(spark, data_dir).register(), offset, size)


def district_costly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every district with the fraud cases whose payout exceeds its reported average."""
    inputs = Inputs(spark, data_dir)
    return casework.district_costly_fraud(inputs.register(), read_districts(inputs))


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants whose income is an outlier for their district and area type."""
    return casework.income_outliers(Inputs(spark, data_dir).register())


def missed_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active beneficiaries whose payments are behind schedule, with the minimum amount owed to them."""
    inputs = Inputs(spark, data_dir)
    installments, _ = read_schedule(inputs)
    return casework.missed_installments(inputs.register(), installments)


def eligibility_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active beneficiaries whose record violates an eligibility rule, with one row per violation."""
    return casework.eligibility_breaches(Inputs(spark, data_dir).register())


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    per_stratum: int = 20,
    draw_name: str = "audit-1",
) -> DataFrame:
    """Draw a stratified sample for field audits that is reproducible from the IDs alone."""
    return casework.audit_sample(
        Inputs(spark, data_dir).register(), per_stratum, draw_name
    )


def duplicate_registration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records linked directly or transitively by shared bank accounts or identity documents."""
    return casework.duplicate_registration_clusters(Inputs(spark, data_dir).register())


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivery against the register to find new, missing and changed applicants."""
    inputs = Inputs(spark, data_dir)
    return changes.delivery_changes(
        inputs.register(), loading.kept_applicants(screen_delivery(inputs))
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each applicant's status history from the update feed, with one row per period of unchanged status."""
    return history.status_history(Inputs(spark, data_dir).updates())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions, such as suspensions and reinstatements, and measure how long the new status lasts."""
    return history.status_transitions(status_history(spark, data_dir))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants by end-of-day status, based on the update feed."""
    return history.daily_status_counts(
        status_history(spark, data_dir), Inputs(spark, data_dir).updates()
    )


def improper_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers credited to applicants who were not active at the time."""
    inputs = Inputs(spark, data_dir)
    return history.improper_credits(inputs.updates(), inputs.register())
