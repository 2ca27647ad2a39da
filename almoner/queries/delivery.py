"""Pre-load checks for a delivery: file inspection, validation and column profiling."""

from pyspark.sql import DataFrame, SparkSession

from almoner.model.tables import BENEFICIARIES, BUDGETS, DISTRICTS, INSTALLMENTS
from almoner.operators import validation
from almoner.operators.inference import infer_column_types
from almoner.plans import findings, loading, profiling
from almoner.plans.star import screen_delivery
from almoner.sources import csv
from almoner.sources.inputs import Inputs


def staging_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed lines in each applicant file and report whether the file is accepted."""
    return csv.csv_error_budget(Inputs(spark, data_dir).parsed_lines())


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each applicant file's column names and types from its header and values."""
    return csv.csv_infer_schema(Inputs(spark, data_dir).parsed_lines())


def dimension_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the district, installment and budget files, ignoring the declared schemas."""
    inputs = Inputs(spark, data_dir)
    dimension_dfs = {
        table: inputs.as_delivered(table)
        for table in (DISTRICTS, INSTALLMENTS, BUDGETS)
    }
    return findings.validate_all_tables(
        dimension_dfs, lambda df, _: infer_column_types(df).drop("longest")
    )


def staging_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging table's row and column counts, with the expected row count for a complete delivery."""
    inputs = Inputs(spark, data_dir)
    return findings.staging_counts(inputs.delivery(), inputs.column_count)


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank values in the required columns of the four staging tables."""
    return findings.validate_all_tables(
        Inputs(spark, data_dir).delivery(), validation.validate_required
    )


def unconvertible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that cannot be cast to their declared type or exceed the maximum length."""
    return findings.validate_all_tables(
        Inputs(spark, data_dir).delivery(), validation.validate_types
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged applicant values that cast successfully but violate their column's check constraint."""
    violations = validation.validate_domains(
        Inputs(spark, data_dir).staged(BENEFICIARIES), BENEFICIARIES
    )
    return violations.withColumnRenamed("row_key", "beneficiary_id")


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged applicants that violate cross-column rules, with one row per violation."""
    return validation.validate_row_rules(
        Inputs(spark, data_dir).staged(BENEFICIARIES), BENEFICIARIES
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all staged rows with a duplicate value in a unique key."""
    return findings.validate_all_tables(
        Inputs(spark, data_dir).delivery(), validation.validate_unique
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged applicants with an unknown district and payment runs in years with no budget."""
    return findings.orphan_rows(Inputs(spark, data_dir).delivery())


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the main load and count the rows it would drop or reject, by reason."""
    return loading.reason_counts(screen_delivery(Inputs(spark, data_dir)))


def post_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status distribution and fraud breakdown of the rows accepted by the main load."""
    return loading.post_load_checks(
        loading.kept_applicants(screen_delivery(Inputs(spark, data_dir)))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged applicant columns: blanks, exact distinct value and spelling counts, and longest value."""
    return profiling.column_profile(Inputs(spark, data_dir).staged(BENEFICIARIES))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the delivery's categorical columns, including missing values."""
    return profiling.value_frequencies(Inputs(spark, data_dir).staged(BENEFICIARIES))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicant and account counts, per district and overall, as a quick check for duplicates."""
    return profiling.approx_distinct_applicants(
        Inputs(spark, data_dir).staged(BENEFICIARIES)
    )


def approx_income_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery's income quartiles by district and area type."""
    return profiling.approx_income_quartiles(
        Inputs(spark, data_dir).staged(BENEFICIARIES)
    )
