"""Beneficiary status history derived from the update feed. IDs and statuses are lowercased."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.dates import SECONDS_PER_DAY, utc_day
from almoner.functions.predicates import classify
from almoner.functions.text import lowercase_columns
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate
from almoner.operators.lookups import find_hot_keys, join_lookup
from almoner.operators.sequences import with_lag_and_lead, with_running_min_max
from almoner.plans.conditions import is_active, transfer_credited
from almoner.sources.scratch import checkpoint, materialize_as_parquet


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per beneficiary. A period runs from its first update to the next change.

    Non-skewed keys need one shuffle. Hot keys are partitioned by minute to spread their updates across tasks,
    which gives the same result.
    """
    key = "beneficiary_id"
    status_updates = updates.select(
        *lowercase_columns(key, "application_status"), "changed_at", "update_id"
    ).dropna()
    hot_keys = find_hot_keys(status_updates, [key])
    if hot_keys.is_empty:
        return _build_status_periods(
            _deduplicate_status_updates(status_updates.repartition(key))
        )
    non_skewed = _deduplicate_status_updates(
        status_updates.join(hot_keys.frame, key, "left_anti").repartition(key)
    )
    skewed = checkpoint(
        _deduplicate_status_updates(
            status_updates.join(hot_keys.frame, key, "left_semi")
        )
    )
    return _build_status_periods(non_skewed).unionByName(
        _build_status_periods(skewed, slice_by=_epoch_minute())
    )


def _deduplicate_status_updates(status_updates: DataFrame) -> DataFrame:
    latest_status = F.max_by("application_status", "update_id")
    return group_aggregate(
        status_updates,
        ["beneficiary_id", "changed_at"],
        application_status=latest_status,
    )


def _build_status_periods(
    statuses: DataFrame, slice_by: Column | None = None
) -> DataFrame:
    def with_adjacent_updates(df: DataFrame) -> DataFrame:
        return with_lag_and_lead(
            df,
            "beneficiary_id",
            "changed_at",
            ["application_status", "changed_at"],
            slice_by,
        )

    previous_status = F.col("previous.application_status")
    changes = with_adjacent_updates(statuses).where(
        ~previous_status.eqNullSafe(F.col("application_status"))
    )
    return with_adjacent_updates(changes.select(statuses.columns)).select(
        "beneficiary_id",
        F.col("position").alias("period_no"),
        "application_status",
        previous_status.alias("previous_status"),
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between statuses, with the mean days spent in the new status over closed periods."""
    duration_days = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / (
        SECONDS_PER_DAY * 1e6
    )
    return group_aggregate(
        history.dropna(subset="previous_status"),
        ["previous_status", "application_status"],
        transitions=F.count("*"),
        still_current=F.count_if(F.isnull("valid_to")),
        mean_days_until_next_change=F.avg(duration_days),
    )


def daily_status_counts(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return arrivals, departures and the end-of-day beneficiary count per status and UTC day.

    Each status has a row for every day from its first appearance to the end of the feed. A period contributes one
    arrival and at most one departure; only per-status balances are forward-filled across days with no changes.
    """
    boundaries = F.stack(
        F.lit(2), F.lit(True), "valid_from", F.lit(False), "valid_to"
    ).alias("arrives", "instant")
    daily_changes = group_aggregate(
        history.select("application_status", boundaries).dropna(subset="instant"),
        [utc_day("instant").alias("status_date"), "application_status"],
        arrivals=F.count_if("arrives"),
        departures=F.count_if(~F.col("arrives")),
    )
    window = Window.partitionBy("application_status").orderBy("status_date")
    status_date = F.col("status_date")
    last_feed_date = updates.agg(F.max(utc_day("changed_at"))).scalar()
    running_total = F.sum(F.col("arrivals") - F.col("departures")).over(window)
    balances = daily_changes.withColumns(
        {
            "people": running_total,
            "until": F.date_sub(F.lead(status_date).over(window), 1),
        }
    )
    balance_ranges = balances.withColumn("until", F.coalesce("until", last_feed_date))
    return balance_ranges.withColumn(
        "day", F.explode(F.sequence(status_date, "until"))
    ).select(
        F.col("day").alias("status_date"),
        "application_status",
        *[
            F.when(F.col("day") == status_date, F.col(name)).otherwise(0).alias(name)
            for name in ("arrivals", "departures")
        ],
        "people",
    )


def improper_credits(updates: DataFrame, register: DataFrame) -> DataFrame:
    """Find transfers credited while the beneficiary was not active, along with when they next became active.

    The status as of the credit comes from the feed's history. If there is no history yet at that time, it falls
    back to the beneficiary's latest register record.
    """
    key = "beneficiary_id"
    status_column = "application_status"
    credits = (
        updates.where(transfer_credited())
        .select("update_id", *lowercase_columns(key), "changed_at")
        .dropna()
        .distinct()
    )
    periods = status_history(updates).select(
        key,
        F.col("valid_from").alias("changed_at"),
        F.struct("valid_from", status_column).alias("period"),
        F.when(is_active(), F.col("valid_from")).alias("active_from"),
    )
    events = credits.unionByName(periods, allowMissingColumns=True).withColumn(
        "is_credit", F.isnotnull("update_id")
    )

    def with_as_of_status(df: DataFrame, slice_by: Column | None = None) -> DataFrame:
        return with_running_min_max(
            df, key, ["changed_at", "is_credit"], "period", "active_from", slice_by
        )

    hot_keys = find_hot_keys(updates.select(lowercase_columns(key)).dropna(), [key])
    if hot_keys.is_empty:
        timeline = with_as_of_status(events)
    else:
        events = materialize_as_parquet(events)
        skewed = with_as_of_status(
            events.join(hot_keys.frame, key, "left_semi"), _epoch_minute()
        )
        timeline = with_as_of_status(
            events.join(hot_keys.frame, key, "left_anti")
        ).unionByName(skewed)
    as_of_period = F.col("largest_so_far")
    candidates = materialize_as_parquet(
        timeline.where(
            F.col("is_credit")
            & ~as_of_period[status_column].eqNullSafe(scheme.ACTIVE.lower())
        )
    )

    latest_record_agg = F.max(
        F.struct(
            "record_id",
            F.lower(status_column).alias(status_column),
            "monthly_benefit_rs",
        )
    )
    matched_records = join_lookup(
        register.withColumn(key, F.lower(key)), candidates.select(key).distinct(), [key]
    )
    latest_records = group_aggregate(matched_records, [key], record=latest_record_agg)
    record = F.col("record")
    enriched_credits = join_lookup(candidates, latest_records, [key], "left").select(
        "update_id",
        key,
        F.col("changed_at").alias("credited_at"),
        F.coalesce(as_of_period[status_column], record[status_column]).alias(
            "status_then"
        ),
        classify(
            [(as_of_period.isNotNull(), "feed"), (record.isNotNull(), "register")],
            "unknown",
        ).alias("status_source"),
        as_of_period["valid_from"].alias("status_since"),
        "record.monthly_benefit_rs",
        F.col("smallest_to_come").alias("next_active_at"),
    )
    return enriched_credits.where(
        ~F.col("status_then").eqNullSafe(scheme.ACTIVE.lower())
    )


def _epoch_minute() -> Column:
    return F.floor(F.unix_seconds("changed_at") / 60)
