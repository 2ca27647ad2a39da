"""Jobs that run the data quality checks and save their results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.model.tables import BENEFICIARIES
from almoner.plans import quality
from almoner.plans.profiling import read_leniently
from almoner.sources.inputs import Inputs
from almoner.sources.scratch import checkpoint
from almoner.sources.warehouse import AUDIT, Warehouse

RESULTS_TABLE = "dq_results"
STAGING_LOG_TABLE = "staging_dq_log"
CHECK_RESULT_COLUMNS = ("check_id", "check_name", "actual_value", "status")


def quality_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected_rows: int = BENEFICIARIES.expected_rows,
) -> DataFrame:
    """Run the twelve data quality checks on the register and overwrite the audit table with the results."""
    register_df = Inputs(spark, data_dir).register()
    expectations = quality.Expectations(rows=expected_rows)
    return audit_register(Warehouse(spark, out_dir), register_df, expectations).select(
        *CHECK_RESULT_COLUMNS
    )


def audit_register(
    warehouse: Warehouse,
    register_df: DataFrame,
    expectations: quality.Expectations = quality.SCHEME_EXPECTATIONS,
) -> DataFrame:
    """Write and return the audit table, and report check counts by status."""
    results_df = warehouse.write_table(
        _with_run_timestamp(quality.dq_report(register_df, expectations)),
        AUDIT,
        RESULTS_TABLE,
    )
    warehouse.report(
        "quality_audit", **dict(sorted(quality.dq_summary(results_df).collect()))
    )
    return results_df


def staging_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the data quality checks on staged data, before invalid rows are removed, and append the results to a log."""
    applicants_df = read_leniently(
        Inputs(spark, data_dir).staged(BENEFICIARIES), *quality.AUDITED_COLUMNS
    )
    results_df = checkpoint(quality.dq_report(applicants_df))
    Warehouse(spark, out_dir).append(
        _with_run_timestamp(results_df), AUDIT, STAGING_LOG_TABLE
    )
    return results_df.select(
        *CHECK_RESULT_COLUMNS,
        F.count("*").over(Window.partitionBy("status")).alias("checks_with_status")
    )


def _with_run_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("run_timestamp", F.current_timestamp())
