"""Profiling of staged data before cleaning. All staged rows are counted, including duplicates."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns, value_at_index
from almoner.functions.numbers import unrounded_percent
from almoner.functions.predicates import any_null
from almoner.functions.text import blank_to_null
from almoner.model.spec import Field
from almoner.model.tables import BENEFICIARIES
from almoner.operators.aggregates import group_aggregate
from almoner.operators.distributions import QUARTILES
from almoner.operators.frequencies import (
    estimate_count_partitions,
    row_count,
    value_counts,
)
from almoner.operators.ordering import rank_by_count, reindex
from almoner.plans.conditions import INCOME

CATEGORY_COLUMNS = (
    "application_mode",
    "district",
    "division",
    "area_type",
    "declared_gender",
    "marital_status",
    "caste_category",
    "ration_card_type",
    "bank_name",
    "ekyc_status",
    "application_status",
    "fraud_type_detected",
    "dbt_transfer_status",
    "grievance_filed",
)

# 2^15 HLL buckets give distinct counts a standard error of 0.6%; quantiles have a rank error of at most 0.1%.
_HLL_LG_CONFIG_K = 15
_QUANTILE_ACCURACY = 1000


def read_leniently(
    staged: DataFrame, *columns: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse staged applicant columns without rejecting any rows, and append the ``carry`` columns unchanged.

    Strings are trimmed and lowercased, and legacy spellings are replaced. Blank and unparseable values become null.
    """
    return staged.select(
        *alias_columns({name: _lenient_value(BENEFICIARIES[name]) for name in columns}),
        *carry
    )


@cache
def _lenient_value(field: Field) -> Column:
    return (
        F.lower(field.read(F.col(field.name)))
        if field.old_spellings
        else field.comparable
    )


def column_profile(staged: DataFrame) -> DataFrame:
    """Profile each string column: filled and blank rows, exact distinct counts (raw and lowercased) and max length."""
    num_partitions = estimate_count_partitions(staged, staged.columns)
    raw_counts = value_counts(
        staged, staged.columns, blank_to_null, num_partitions
    ).withColumn("value", F.lower("label"))
    normalized_counts = group_aggregate(
        raw_counts.repartition(num_partitions, "column_no", "value"),
        ["column_no", "value"],
        frequency=row_count(),
        spellings=F.count("label"),
        length=F.max(F.length("label")),
    )
    count_exprs = {
        "filled_rows": row_count(F.isnotnull("value")),
        "blank_rows": row_count(F.isnull("value")),
        "distinct_spellings": F.sum("spellings"),
        "distinct_values": F.count("value"),
    }
    profile = group_aggregate(
        normalized_counts, ["column_no"], **count_exprs, max_length=F.max("length")
    )
    named_profile = profile.withColumn(
        "column_name", value_at_index(staged.columns, "column_no")
    )
    return (
        reindex(named_profile, "column_name", staged.columns)
        .drop("position", "column_no")
        .fillna(0, list(count_exprs))
    )


def value_frequencies(
    staged: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the count, share and rank of each raw value in the categorical columns, ignoring case."""
    labels = value_counts(staged, columns).withColumn(
        "label", F.lower(blank_to_null("label"))
    )
    counts = group_aggregate(labels, ["column_no", "label"], row_count=row_count())
    return rank_by_count(counts, ["column_no"], "row_count").select(
        value_at_index(columns, "column_no").alias("column_name"),
        "label",
        "row_count",
        unrounded_percent("row_count", "group_total").alias("share_pct"),
        F.col("count_rank").cast("int").alias("frequency_rank"),
    )


def approx_distinct_applicants(staged: DataFrame) -> DataFrame:
    """Estimate distinct applicants and bank accounts per district. The total row merges the district HLL sketches."""
    parsed = read_leniently(
        staged, "district", "beneficiary_id", "ifsc_code", "bank_account_masked"
    )
    district_sketches = group_aggregate(
        parsed,
        ["district"],
        row_count=F.count("*"),
        applicants=_hll_sketch("beneficiary_id"),
        accounts=_hll_sketch("ifsc_code", "bank_account_masked"),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
        for name in ("applicants", "accounts")
    ]
    grain = F.when(F.grouping("district") == 1, "all").otherwise("district")
    merged = district_sketches.rollup("district").agg(
        grain.alias("grain"), F.sum("row_count").alias("row_count"), *estimates
    )
    return merged.select("grain", *district_sketches.columns)


def _hll_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(
        F.when(~any_null(*columns), F.xxhash64(*columns)), _HLL_LG_CONFIG_K
    )


def approx_income_quartiles(staged: DataFrame) -> DataFrame:
    """Return approximate income quartiles per district and area type, with the exact count, min and max."""
    keys = ["district", "area_type"]
    summary = group_aggregate(
        read_leniently(staged, *keys, INCOME),
        keys,
        incomes=F.count(INCOME),
        min_income=F.min(INCOME),
        quartiles=F.percentile_approx(
            INCOME, list(QUARTILES.values()), _QUANTILE_ACCURACY
        ),
        max_income=F.max(INCOME),
    )
    quartiles = [
        F.col("quartiles")[i].cast("double").alias(name)
        for i, name in enumerate(QUARTILES)
    ]
    return summary.where(F.col("incomes") > 0).select(
        *keys, "incomes", "min_income", *quartiles, "max_income"
    )
