"""Headline findings of the analysis, with confidence intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.numbers import unrounded_percent
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate
from almoner.operators.joins import union_labelled, with_group_aggregates
from almoner.operators.lookups import join_lookup
from almoner.plans import analysis
from almoner.sources.scratch import checkpoint

HIGHEST, LOWEST = 1, -1
# Finding name -> (ranking direction, report name, group column, numerator column, denominator column).
FINDINGS = {
    "top_suspension_reason": (
        HIGHEST,
        "suspension_reasons",
        "suspension_reason",
        "affected_beneficiaries",
        None,
    ),
    "most_suspending_division": (
        HIGHEST,
        "division_suspension_rank",
        "division",
        "total_suspended",
        "total_applications",
    ),
    "riskiest_channel": (
        HIGHEST,
        "channel_fraud_risk",
        "application_mode",
        "fraud_cases",
        "total_applications",
    ),
    "safest_channel": (
        LOWEST,
        "channel_fraud_risk",
        "application_mode",
        "fraud_cases",
        "total_applications",
    ),
    "least_active_caste": (
        LOWEST,
        "caste_equity",
        "caste_category",
        "active_count",
        "total_beneficiaries",
    ),
    "worst_bank": (
        LOWEST,
        "bank_transfer_performance",
        "bank_name",
        "dbt_success",
        "total_beneficiaries",
    ),
}

_Z_95 = 1.96


def key_findings(register: DataFrame) -> DataFrame:
    """Return each finding's top-ranked groups, including ties, with population estimates and 95% Wilson intervals.

    ``rivals`` counts the finding's other groups whose intervals overlap. Groups with the same ``cases`` and ``base``
    are collapsed into one tier, which keeps the self-join small for high-cardinality free-text reasons.
    """
    report_builders = analysis.get_report_builders(register)
    candidates = {
        name: _groups(report_builders[report](), sign, *columns)
        for name, (sign, report, *columns) in FINDINGS.items()
    }
    groups = checkpoint(union_labelled(candidates, "finding"))

    tier_keys = ["finding", "cases", "base"]
    rate = unrounded_percent("cases", "base")
    tiers = group_aggregate(groups, [*tier_keys, "sign"], size=F.count("*")).select(
        "*", rate.alias("rate_pct"), *_wilson_interval()
    )
    signed_rate = F.col("sign") * F.col("rate_pct")
    top_tiers = (
        with_group_aggregates(tiers, ["finding"], best=F.max(signed_rate))
        .where(signed_rate == F.col("best"))
        .drop("size")
    )
    intervals = tiers.select(
        "finding",
        "size",
        F.col("low_pct").alias("from_pct"),
        F.col("high_pct").alias("to_pct"),
    )
    overlapping = top_tiers.join(intervals, "finding").where(
        "from_pct <= high_pct AND low_pct <= to_pct"
    )
    overlap_counts = group_aggregate(
        overlapping,
        [*tier_keys, "rate_pct", "low_pct", "high_pct"],
        rivals=F.sum("size") - 1,
    )

    scaled_cases = (
        (F.col("cases") * F.lit(scheme.PEOPLE_PER_RECORD))
        .cast("decimal(22,1)")
        .alias("real_cases")
    )
    top_groups = join_lookup(groups, overlap_counts, tier_keys).orderBy(
        "finding", "group_label"
    )
    return top_groups.select(
        "finding",
        "group_label",
        *tier_keys[1:],
        "rate_pct",
        scaled_cases,
        "low_pct",
        "high_pct",
        "rivals"
    )


def _groups(
    report: DataFrame,
    sign: int,
    label_column: str,
    cases_column: str,
    base_column: str | None,
) -> DataFrame:
    """Select each group's numerator and denominator. Without ``base_column``, use the report's total cases."""
    with_base = (
        report.withColumn("base", F.col(base_column))
        if base_column
        else with_group_aggregates(report, [], base=F.sum(cases_column))
    )
    groups = with_base.select(
        F.col(label_column).alias("group_label"),
        F.col(cases_column).alias("cases"),
        "base",
    )
    return groups.where(F.isnotnull("group_label")).withColumn("sign", F.lit(sign))


def _wilson_interval() -> tuple[Column, Column]:
    cases = F.col("cases").cast("double")
    sample_size = F.col("base").cast("double")
    centre = cases + _Z_95**2 / 2
    margin = _Z_95 * F.sqrt(cases * (sample_size - cases) / sample_size + _Z_95**2 / 4)
    low, high = (
        unrounded_percent(bound, sample_size + _Z_95**2)
        for bound in (centre - margin, centre + margin)
    )
    return F.when(cases > 0, low).otherwise(0.0).alias("low_pct"), F.least(
        high, F.lit(100.0)
    ).alias("high_pct")
