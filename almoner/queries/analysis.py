"""Analytical reports on the beneficiary register."""

from pyspark.sql import DataFrame, SparkSession

from almoner.model.scheme import ACTIVE, SUSPENDED_INELIGIBLE, SUSPENDED_PENDING
from almoner.plans import analysis, dashboards, headlines, models, payments, population
from almoner.plans.star import read_budgets, read_districts
from almoner.queries.views import v_district_kpis, v_installment_tracker
from almoner.sources.inputs import Inputs


def suspension_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down suspended applicants by reason, with the amount disbursed before suspension."""
    return analysis.suspension_reasons(
        Inputs(spark, data_dir).register([SUSPENDED_INELIGIBLE, SUSPENDED_PENDING])
    )


def division_suspension_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank divisions by suspension rate."""
    return analysis.division_suspension_rank(Inputs(spark, data_dir).register())


def lowest_active_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten districts with the lowest active rate."""
    return analysis.lowest_active_districts(v_district_kpis(spark, data_dir))


def division_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up district KPIs to division level and rank the divisions."""
    return analysis.division_scorecard(v_district_kpis(spark, data_dir))


def fraud_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down fraud losses by fraud type, location and channel."""
    return analysis.fraud_loss_breakdown(Inputs(spark, data_dir).register())


def channel_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud risk across application channels."""
    return analysis.channel_fraud_risk(Inputs(spark, data_dir).register())


def bank_transfer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfer failures and the monthly amount at risk by bank."""
    return analysis.bank_transfer_performance(
        Inputs(spark, data_dir).register([ACTIVE])
    )


def ekyc_gap_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete eKYC checks by division and area, with subtotals and a grand total."""
    return analysis.ekyc_gap_subtotals(Inputs(spark, data_dir).register())


def installment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify installments with double payments, major drops or major surges."""
    return analysis.installment_trend(v_installment_tracker(spark, data_dir))


def application_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant outcomes by monthly application cohort."""
    return analysis.application_cohorts(Inputs(spark, data_dir).register())


def caste_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheme outcomes across caste categories."""
    return analysis.caste_equity(Inputs(spark, data_dir).register())


def underserved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify underserved segments by marital status and ration card type."""
    return analysis.underserved_segments(Inputs(spark, data_dir).register())


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six key findings, each with a population estimate and the statistically indistinguishable groups."""
    return headlines.key_findings(Inputs(spark, data_dir).register())


def budget_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project annual budget coverage at the current and announced benefits, with and without pending applicants."""
    inputs = Inputs(spark, data_dir)
    return payments.budget_outlook(inputs.register(), read_budgets(inputs))


def district_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily application time series for each district."""
    return dashboards.district_daily_trend(Inputs(spark, data_dir).register())


def worst_wards_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three wards by suspensions in each district."""
    return dashboards.worst_wards_per_district(Inputs(spark, data_dir).register())


def first_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to first payment by district and channel."""
    return dashboards.first_payment_delay(Inputs(spark, data_dir).register())


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of the four dashboard filters."""
    return dashboards.dashboard_cube(Inputs(spark, data_dir).register())


def real_population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population represented by the records for each status and suspension reason."""
    inputs = Inputs(spark, data_dir)
    return population.real_population_estimates(
        inputs.register(), read_districts(inputs)
    )


def raked_population_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-record raking weights that match district populations and the statewide urban share."""
    inputs = Inputs(spark, data_dir)
    return population.raked_population_weights(
        inputs.register(), read_districts(inputs)
    )


def payout_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the amount received on application delay, unlinked account status, age and income, per division."""
    return models.payout_regression(Inputs(spark, data_dir).register([ACTIVE]))
