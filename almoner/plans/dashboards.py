"""Dashboard drill-down metrics by day, ward and any combination of filters. String grouping keys are lowercased."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.numbers import percent
from almoner.functions.text import lowercase_columns
from almoner.operators.aggregates import cube_with_distinct_count, group_aggregate
from almoner.operators.distributions import exact_quantiles
from almoner.operators.frequencies import (
    build_frequency_table,
    row_count,
    weighted_mean,
)
from almoner.operators.windows import (
    centred_mean,
    delta_from_first,
    lag_delta,
    lag_pct_change,
    exclusive_running_total,
)
from almoner.plans import conditions as rows
from almoner.plans.conditions import AMOUNT

WARD_COLUMNS = ("district", "taluka_ward_anganwadi")
DASHBOARD_FILTERS = ("division", "area_type", "application_mode", "caste_category")


def district_daily_trend(register: DataFrame) -> DataFrame:
    """Count daily applications per district, with deltas, a centred moving average and an exclusive running total."""
    counts = group_aggregate(
        register,
        [*lowercase_columns("district"), "application_date"],
        applications=F.count("*"),
    )
    window = Window.partitionBy("district").orderBy("application_date")
    return counts.withColumns(
        {
            "day_change": lag_delta("applications", window),
            "day_change_pct": lag_pct_change("applications", window, digits=18),
            "change_from_first": delta_from_first("applications", window),
            "centred_mean": centred_mean("applications", window),
            "applications_before": exclusive_running_total("applications", window),
        }
    )


def worst_wards_per_district(
    register: DataFrame, top_n: int = 3, min_applicants: int = 10
) -> DataFrame:
    """Return the ``top_n`` wards with the highest suspension rates in each district, including ties."""
    wards = group_aggregate(
        register,
        lowercase_columns(*WARD_COLUMNS),
        applicants=F.count("*"),
        suspended=F.count_if(rows.in_any_suspension()),
    )
    window = Window.partitionBy("district").orderBy(
        (F.col("suspended") / F.col("applicants")).desc()
    )
    ranked_df = wards.where(F.col("applicants") >= min_applicants).withColumn(
        "ward_rank", F.rank().over(window)
    )
    return ranked_df.where(F.col("ward_rank") <= top_n).select(
        *wards.columns,
        percent("suspended", "applicants").alias("suspension_rate_pct"),
        "ward_rank",
    )


def first_payment_delay(register: DataFrame) -> DataFrame:
    """Summarise days from application to first payment by district and channel, including the exact median and p90."""
    keys = ["district", "application_mode"]
    delay_days = F.datediff("first_payment_date", "application_date").alias("days")
    return exact_quantiles(
        build_frequency_table(register, *lowercase_columns(*keys), delay_days),
        "days",
        keys,
        {"median_days": 0.5, "p90_days": 0.9},
        few_values=True,
        paid=row_count(F.isnotnull("days")),
        never_paid=row_count(F.isnull("days")),
        mean_days=weighted_mean("days"),
        max_days=F.max("days"),
    ).select(
        *keys, "paid", "never_paid", "mean_days", "median_days", "p90_days", "max_days"
    )


def dashboard_cube(
    register: DataFrame, dimensions: tuple[str, ...] = DASHBOARD_FILTERS
) -> DataFrame:
    """Compute headline metrics for every combination of the filter dimensions. Rolled-up dimensions are null."""
    additive_measures = {
        "applicants": F.count("*"),
        "active": F.count_if(rows.is_active()),
        "suspended": F.count_if(rows.in_any_suspension()),
        "fraud_cases": F.count_if(rows.is_fraud()),
        "total_disbursed_rs": F.sum(AMOUNT),
    }
    aggregated_df = group_aggregate(
        register, lowercase_columns(*dimensions, *WARD_COLUMNS), **additive_measures
    )
    return cube_with_distinct_count(
        aggregated_df, dimensions, WARD_COLUMNS, "wards"
    ).select(
        *dimensions,
        "applicants",
        "active",
        "suspended",
        "fraud_cases",
        percent("active", "applicants").alias("active_rate_pct"),
        "total_disbursed_rs",
        "wards",
    )
