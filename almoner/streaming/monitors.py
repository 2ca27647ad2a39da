"""Monitoring tables maintained incrementally from the applicant and status update streams.

Each job returns its table as of the end of the stream. Late rows are never dropped, and results do not depend on
arrival order, batch size or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns
from almoner.functions.dates import utc_day
from almoner.functions.numbers import percent
from almoner.functions.predicates import any_null, flag
from almoner.functions.text import lowercase_columns
from almoner.model.tables import BENEFICIARIES, UPDATES_SCHEMA
from almoner.operators.aggregates import group_aggregate, reaggregate
from almoner.plans import conditions as rows
from almoner.plans.conditions import REASON
from almoner.plans.profiling import read_leniently
from almoner.plans.quality import AUDITED_COLUMNS, row_defects
from almoner.sources.inputs import UPDATES
from almoner.sources.warehouse import Warehouse
from almoner.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    read_stream,
)
from almoner.streaming.running_table import RunningTable

ALERT_BELOW_SUCCESS_PCT = 85
MONITORED_DEFECTS = (
    "bad_age",
    "over_income_cap",
    "outside_window",
    "bad_benefit",
    "active_without_ekyc",
    "critical_nulls",
)


def daily_applications_table(warehouse: Warehouse) -> RunningTable:
    """Return the table of received row and distinct application counts per day and district."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return reaggregate(
            counts_df,
            ["application_date", "district"],
            ["rows_received", "applications"],
        )

    return RunningTable(warehouse, "daily_applications", sum_counts)


def stream_daily_applications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running counts of received rows and distinct applications per day and district."""
    applications_df = read_leniently(
        _read_applicant_stream(spark, data_dir, pace),
        "application_date",
        "district",
        "application_id",
    )
    valid_df = applications_df.where(~any_null("application_date", "application_id"))
    received_df = valid_df.withColumns(
        {"rows_received": F.lit(1), "applications": F.lit(0)}
    )
    distinct_df = deduplicate_stream(valid_df).withColumns(
        {"rows_received": F.lit(0), "applications": F.lit(1)}
    )
    return daily_applications_table(Warehouse(spark, out_dir)).follow(
        received_df.unionByName(distinct_df), pace
    )


def quality_monitor_table(warehouse: Warehouse) -> RunningTable:
    """Return the table of received and defective row counts per application channel."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return reaggregate(
            counts_df, ["application_mode"], ["rows_received", *MONITORED_DEFECTS]
        )

    return RunningTable(warehouse, "quality_monitor", sum_counts)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running counts of defective rows per application channel."""
    defects = row_defects()
    count_columns = {"rows_received": F.lit(1)} | {
        name: flag(defects[name]) for name in MONITORED_DEFECTS
    }
    applicants_df = read_leniently(
        _read_applicant_stream(spark, data_dir, pace),
        "application_mode",
        *AUDITED_COLUMNS
    )
    flagged_df = applicants_df.select("application_mode", *alias_columns(count_columns))
    return quality_monitor_table(Warehouse(spark, out_dir)).follow(flagged_df, pace)


def latest_status_table(warehouse: Warehouse) -> RunningTable:
    """Return the table of each beneficiary's latest status update."""

    def keep_latest(statuses_df: DataFrame) -> DataFrame:
        update = F.struct("changed_at", "update_id", "application_status", REASON)
        latest_df = group_aggregate(
            statuses_df, ["beneficiary_id"], update=F.max(update)
        )
        return latest_df.select("beneficiary_id", "update.*").select(
            statuses_df.columns
        )

    return RunningTable(warehouse, "latest_status", keep_latest)


def stream_latest_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each beneficiary's current application status. A late update never overwrites a newer one."""
    beneficiary_id, status, reason = lowercase_columns(
        "beneficiary_id", "application_status", REASON
    )
    updates_df = _read_update_stream(spark, data_dir, pace).where(
        ~any_null("beneficiary_id", "application_status")
    )
    statuses_df = updates_df.select(
        beneficiary_id, "update_id", "changed_at", status, reason
    )
    return latest_status_table(Warehouse(spark, out_dir)).follow(statuses_df, pace)


def bank_failures_table(warehouse: Warehouse) -> RunningTable:
    """Return the table of credited and failed transfer counts per day and bank, with success rate and alert flag."""

    def compute_daily_metrics(counts_df: DataFrame) -> DataFrame:
        credited = F.sum("credited")
        failed = F.sum("failed")
        return group_aggregate(
            counts_df,
            ["transfer_date", "bank_name"],
            credited=credited,
            failed=failed,
            success_rate_pct=percent(credited, credited + failed),
            alert=credited * 100 < (credited + failed) * ALERT_BELOW_SUCCESS_PCT,
        )

    return RunningTable(warehouse, "bank_failures", compute_daily_metrics)


def stream_bank_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily credited and failed transfer counts per bank, flagging success rates below 85 percent."""
    is_credited = rows.transfer_credited()
    is_failed = rows.transfer_failed()
    settled_df = _read_update_stream(spark, data_dir, pace).where(
        is_credited | is_failed
    )
    derived_columns = {
        "transfer_date": utc_day("changed_at"),
        "credited": flag(is_credited),
        "failed": flag(is_failed),
    }
    transfers_df = deduplicate_stream(
        settled_df.select(
            "update_id",
            *lowercase_columns("bank_name"),
            *alias_columns(derived_columns)
        )
    )
    return bank_failures_table(Warehouse(spark, out_dir)).follow(transfers_df, pace)


def _read_applicant_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return read_stream(
        spark, data_dir, BENEFICIARIES.source_name, BENEFICIARIES.staged_schema, pace
    )


def _read_update_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return read_stream(spark, data_dir, UPDATES, UPDATES_SCHEMA, pace)
