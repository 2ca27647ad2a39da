"""Chart data for exploratory data analysis (EDA) of a staged delivery."""

from pyspark.sql import DataFrame, SparkSession

from almoner.model.tables import BENEFICIARIES
from almoner.plans import exploration
from almoner.sources.inputs import Inputs


def eda_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the delivery: size, key rates, payout, and date, age and income ranges."""
    return exploration.headline_kpis(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of applicants by application status."""
    return exploration.status_share(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_fraud_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each fraud type value, including blanks."""
    return exploration.fraud_values(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an age histogram with 22 equal-width bins, plus the mean age."""
    return exploration.age_histogram(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_age_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for age by application status."""
    return exploration.age_box(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family income histograms for rural and urban applicants, with 30 equal-width bins each."""
    return exploration.income_histogram(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_ration_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ration card type by application status for a stacked chart."""
    return exploration.ration_by_status(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent suspension reasons."""
    return exploration.top_reasons(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_division_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active, eKYC and transfer success rates by division."""
    return exploration.division_rates(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_fraud_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud cases by channel and fraud type for a heatmap."""
    return exploration.fraud_crosstab(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_channel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud and suspension rates by application channel."""
    return exploration.channel_rates(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_caste_active_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active rate and mean income by caste category, flagging rates below 74%."""
    return exploration.caste_active_rate(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_marital_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate marital status and application status, smallest group first."""
    return exploration.marital_by_status(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_bank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer success rates for banks with over 500 active applicants, flagging rates below 85%."""
    return exploration.bank_rates(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_ekyc_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate area type and eKYC status."""
    return exploration.ekyc_by_area(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_daily_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per day, with a moving average and the campaign phase."""
    return exploration.daily_applications(Inputs(spark, data_dir).staged(BENEFICIARIES))


def eda_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between age, income, benefit, installments and amount received."""
    return exploration.correlations(Inputs(spark, data_dir).staged(BENEFICIARIES))
