"""One query for each of the eight reporting views."""

from pyspark.sql import DataFrame, SparkSession

from almoner.plans import views
from almoner.plans.star import read_districts, read_schedule
from almoner.sources.inputs import Inputs


def v_beneficiary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level extract for dashboards, excluding account and identity numbers."""
    inputs = Inputs(spark, data_dir)
    return views.beneficiary_summary(inputs.register(), read_districts(inputs))


def v_district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district KPIs for statuses, fraud, payouts, eKYC, transfers and grievances."""
    inputs = Inputs(spark, data_dir)
    return views.district_kpis(inputs.register(), read_districts(inputs))


def v_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant count, share and amount paid by application status."""
    return views.status_breakdown(Inputs(spark, data_dir).register())


def v_fraud_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List applicants who are not active or are flagged for fraud."""
    return views.fraud_analysis(Inputs(spark, data_dir).register())


def v_installment_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment run with its year's budget and the previous run."""
    return views.installment_tracker(*read_schedule(Inputs(spark, data_dir)))


def v_ekyc_dbt_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eKYC and direct benefit transfer (DBT) health metrics by location, bank and account status."""
    return views.ekyc_dbt_health(Inputs(spark, data_dir).register())


def v_caste_income_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the socioeconomic profile of the applicants."""
    return views.caste_income_profile(Inputs(spark, data_dir).register())


def v_budget_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget, cost per beneficiary and payments for each fiscal year."""
    return views.budget_utilisation(*read_schedule(Inputs(spark, data_dir)))
