"""Staging jobs: load source files into string-typed tables without interpreting the values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.model.spec import Table
from almoner.model.tables import BENEFICIARIES
from almoner.session import run_concurrently
from almoner.sources import csv
from almoner.sources.inputs import Inputs
from almoner.sources.scratch import checkpoint_with_metrics, temporary_checkpoints
from almoner.sources.storage import Location
from almoner.sources.warehouse import QUARANTINE, RAW, Warehouse


@temporary_checkpoints()
def stage_beneficiary_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the applicant files, skipping malformed lines and rejecting files with more than 100 of them."""
    return stage_files(
        Warehouse(spark, out_dir), Inputs(spark, data_dir), BENEFICIARIES
    )


@temporary_checkpoints()
def stage_table(warehouse: Warehouse, inputs: Inputs, table: Table) -> DataFrame:
    """Stage a table from its source files, or copy it if the input is already staged."""
    if inputs.has_files(table):
        return stage_files(warehouse, inputs, table)
    staged_df = inputs.loadable(table)
    # Skip the copy when a warehouse is rebuilt from its own staging tables.
    if Location(inputs.spark, inputs.staged_path(table)).is_same_as(
        warehouse.path(RAW, table.raw_name)
    ):
        return staged_df
    return warehouse.write_table(staged_df, RAW, table.raw_name)


def stage_files(
    warehouse: Warehouse,
    inputs: Inputs,
    table: Table,
    max_errors: int = csv.MAX_ERRORS_PER_FILE,
) -> DataFrame:
    """Write and return the staging table, recording malformed lines and rejected or unread files in quarantine."""
    parsed_df = inputs.parsed_lines(table, stored=True)
    file_stats_df, metrics = checkpoint_with_metrics(
        csv.csv_error_budget(parsed_df, max_errors),
        data_lines=F.zeroifnull(F.sum("data_lines")),
        malformed_lines=F.zeroifnull(F.sum("malformed_lines")),
        refused_files=F.count_if(~F.col("accepted")),
    )
    rejected_df = file_stats_df.where(~F.col("accepted"))
    name = table.raw_name
    staged_df, unread_count, _, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_table(
            csv.csv_stage(parsed_df, table.columns, rejected_df), RAW, name
        ),
        lambda: warehouse.write_table(
            inputs.unread_files(parsed_df, table), QUARANTINE, f"{name}_unread_files"
        ).count(),
        lambda: warehouse.write_table(
            csv.malformed_lines(parsed_df), QUARANTINE, f"{name}_malformed_lines"
        ),
        lambda: warehouse.write_table(rejected_df, QUARANTINE, f"{name}_refused_files"),
    )
    warehouse.report(
        f"stage_{name}",
        **metrics,
        unread_files=unread_count,
        rows_staged=staged_df.count(),
    )
    return staged_df
