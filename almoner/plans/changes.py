"""Incremental register updates: diffing and upserting deliveries, and applying the status update feed.

Ids are matched case-insensitively and are not necessarily unique in the register.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.predicates import classify
from almoner.functions.text import lowercase_columns
from almoner.model.tables import BENEFICIARIES
from almoner.operators.aggregates import group_aggregate
from almoner.operators.compact import compact_row, expand_rows
from almoner.operators.joins import join_on
from almoner.operators.lookups import (
    Lookup,
    materialize_lookup,
    join_with_bloom_filter,
    salted_join,
    split_by_candidate_keys,
)
from almoner.operators.validation import add_rejection_reasons
from almoner.plans.conditions import AMOUNT, REASON, ekyc_completed, transfer_failed
from almoner.plans.loading import is_kept

STATUS_COLUMNS = ("application_status", "ekyc_status", "dbt_transfer_status")


def _person_key() -> Column:
    return F.lower("beneficiary_id").alias("person")


def delivery_changes(register: DataFrame, delivery: DataFrame) -> DataFrame:
    """Detect new, missing and changed beneficiaries in a loaded delivery by comparing the three statuses and amount."""
    state = F.struct(
        *lowercase_columns(*STATUS_COLUMNS), F.col(AMOUNT).cast("bigint").alias(AMOUNT)
    )
    existing_df = register.select(_person_key(), "record_id", state.alias("old"))
    joined_df = salted_join(
        existing_df,
        delivery.select(_person_key(), state.alias("new")),
        ["person"],
        "full",
    )
    old, new = F.col("old"), F.col("new")
    return joined_df.where(~old.eqNullSafe(new)).select(
        F.col("person").alias("beneficiary_id"),
        "record_id",
        classify([(new.isNull(), "missing"), (old.isNull(), "new")], "changed").alias(
            "change_type"
        ),
        old["application_status"].alias("old_status"),
        new["application_status"].alias("new_status"),
        (new[AMOUNT] - old[AMOUNT]).alias("amount_change_rs"),
    )


def find_application_id_conflicts(register: DataFrame, delivery: DataFrame) -> Lookup:
    """Return a lookup of each incoming ``person`` whose application id is registered to another beneficiary."""
    app_id = F.lower("application_id").alias("form")
    owner_id = F.lower("beneficiary_id")
    person = F.col("person")
    owners = group_aggregate(
        register, [app_id], first_holder=F.min(owner_id), last_holder=F.max(owner_id)
    )
    has_conflict = (F.col("first_holder") != person) | (F.col("last_holder") != person)
    conflicts = (
        delivery.select(app_id, _person_key()).join(owners, "form").where(has_conflict)
    )
    return materialize_lookup(
        conflicts.select(person, F.lit(True).alias("is_contested"))
    )


def reject_id_conflicts(validated_df: DataFrame, conflicts: Lookup) -> DataFrame:
    """Add a rejection reason to rows of beneficiaries with an application id conflict, so they are not merged."""
    keyed_df = validated_df.withColumn(
        "person", F.lower(F.trim("staged.beneficiary_id"))
    )
    flagged_df = conflicts.join_to_wide(keyed_df, ["person"], "left")
    rejection_rules = {
        "held_by_another:application_id": is_kept() & F.col("is_contested")
    }
    return add_rejection_reasons(flagged_df, rejection_rules).select(
        validated_df.columns
    )


def upsert_delivery(register: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the register, adding ``old_record_id`` and ``outcome`` to each row.

    ``delivery`` must have one row per person and a 1-based ``delivery_no``. An inserted row's id is that number plus
    the register's maximum ``record_id``, so no extra numbering pass is needed. Only incoming rows that may match
    the register are shuffled, at the cost of reading ``delivery`` twice.
    """
    schema = register.select(*BENEFICIARIES.columns).schema
    payload = compact_row(schema)
    existing_df = register.select(
        _person_key(), F.col("record_id").alias("old_record_id"), payload.alias("old")
    )
    incoming_df = delivery.select(_person_key(), "delivery_no", *schema.names)
    candidates, inserts = split_by_candidate_keys(
        incoming_df, register.select(_person_key()), ["person"]
    )
    joined_df = salted_join(
        existing_df,
        candidates.select("person", "delivery_no", payload.alias("new")),
        ["person"],
        "full",
    )
    old, new = F.col("old"), F.col("new")
    merge_columns = {
        "outcome": classify(
            [
                (old.isNull(), "inserted"),
                (new.isNull(), "kept"),
                (new == old, "unchanged"),
            ],
            "updated",
        ),
        "merged": F.coalesce(new, old),
    }
    merged_df = expand_rows(
        joined_df.withColumns(merge_columns).drop("old", "new"), "merged", schema
    )
    upserted_df = merged_df.unionByName(
        inserts.withColumn("outcome", F.lit("inserted")), allowMissingColumns=True
    )
    max_record_id = register.agg(F.zeroifnull(F.max("record_id"))).scalar()
    record_id = F.coalesce("old_record_id", max_record_id + F.col("delivery_no"))
    return upserted_df.select(
        record_id.alias("record_id"), "old_record_id", "outcome", *schema.names
    )


def apply_status_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest non-null value of each status, adding an ``updates`` count and ``last_changed_at``.

    Updates are partial. The reason is tied to the application status and is overwritten together with it.
    Records with no update bypass the shuffle, at the cost of possibly reading the register more than once.
    """
    events = updates.select(
        _person_key(), "update_id", "changed_at", *STATUS_COLUMNS, REASON
    )

    def get_latest_value(value_column: str, non_null_column: str) -> Column:
        return F.max_by(
            value_column,
            F.when(F.isnotnull(non_null_column), F.struct("changed_at", "update_id")),
        )

    latest_df = group_aggregate(
        events.distinct(),
        ["person"],
        updates=F.count("*"),
        last_changed_at=F.max("changed_at"),
        new_reason=get_latest_value(REASON, "application_status"),
        **{f"new_{name}": get_latest_value(name, name) for name in STATUS_COLUMNS},
    )
    assignments = {name: F.coalesce(f"new_{name}", name) for name in STATUS_COLUMNS}
    assignments[REASON] = F.when(
        F.isnull("new_application_status"), F.col(REASON)
    ).otherwise(F.col("new_reason"))
    updated_df = join_with_bloom_filter(
        register.select("*", _person_key()), latest_df, ["person"], "left"
    ).withColumns(assignments)
    return updated_df.select(
        *register.columns, F.zeroifnull("updates").alias("updates"), "last_changed_at"
    )


def unmatched_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates whose beneficiary id is null or not in the register."""
    update_keys, register_keys = (
        df.select(_person_key()).distinct() for df in (updates, register)
    )
    unmatched_keys = join_on(update_keys, register_keys, ["person"], "left_anti")
    return join_with_bloom_filter(
        updates.select("*", _person_key()), unmatched_keys, ["person"]
    ).drop("person")


def refresh_control_totals(refreshed_register: DataFrame) -> DataFrame:
    """Compute control totals by district and status after the upsert and status updates."""
    return group_aggregate(
        refreshed_register,
        lowercase_columns("district", "application_status"),
        row_count=F.count("*"),
        inserted_rows=F.count_if(F.col("outcome") == "inserted"),
        rows_with_updates=F.count_if(F.col("updates") > 0),
        ekyc_completed=F.count_if(ekyc_completed()),
        dbt_failed=F.count_if(transfer_failed()),
        with_reason=F.count(REASON),
        total_disbursed_rs=F.sum(AMOUNT),
    )
