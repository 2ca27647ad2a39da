"""Validate raw staged rows and load them into the star schema, recording why any are excluded.

Each ``screen_`` function returns every staged row, with any validation failures in its ``reasons`` column.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns
from almoner.functions.dates import fiscal_year
from almoner.functions.predicates import classify
from almoner.functions.text import lowercase_columns
from almoner.model.spec import Table
from almoner.model.tables import BENEFICIARIES, BUDGETS, DISTRICTS, INSTALLMENTS
from almoner.operators.aggregates import group_aggregate, reaggregate
from almoner.operators.joins import join_dimension
from almoner.operators.lookups import materialize_lookup
from almoner.operators.ordering import number_file_rows
from almoner.operators.partitioning import ensure_parallelism
from almoner.operators.validation import (
    add_rejection_reasons,
    validate_rows,
    flag_duplicate_keys,
    pack_staged_columns,
    rejection_reasons_array,
    cast_valid_rows,
)
from almoner.operators.windows import share_of_total
from almoner.plans.conditions import AMOUNT, is_fraud
from almoner.sources.scratch import checkpoint, materialize_as_parquet

KEPT = "kept"
DROPPED = "dropped"
REJECTED = "rejected"

_UNKNOWN_DISTRICT = "no_parent:district"


class MaterializedScreening(NamedTuple):
    """Materialized screening results, with valid (``kept``) and invalid (``refused``) rows in separate files."""

    kept: DataFrame
    refused: DataFrame

    def counts(self) -> dict[str, int]:
        """Return the row count for each outcome."""
        outcome_counts = (
            self.kept.select("verdict")
            .union(self.refused.select("verdict"))
            .groupBy("verdict")
            .count()
        )
        return dict.fromkeys((KEPT, DROPPED, REJECTED), 0) | dict(
            outcome_counts.collect()
        )


def screen_budgets(staged: DataFrame) -> DataFrame:
    """Validate budgets, rejecting invalid rows and all rows with a duplicate fiscal year."""
    return _screen_dimension(staged, BUDGETS)


def screen_districts(staged: DataFrame) -> DataFrame:
    """Validate districts, rejecting invalid rows and all rows with a duplicate name."""
    return _screen_dimension(staged, DISTRICTS)


def screen_installments(staged: DataFrame, budgets: DataFrame) -> DataFrame:
    """Validate payment runs, also rejecting those whose credit date falls in a fiscal year with no budget."""
    runs = _screen_dimension(staged, INSTALLMENTS).withColumn(
        "fiscal_year", fiscal_year("credit_date_value")
    )
    with_budget = runs.join(
        budgets.select("fiscal_year", F.lit(True).alias("budgeted")),
        "fiscal_year",
        "left",
    )
    return add_rejection_reasons(
        with_budget,
        {"no_parent:fiscal_year": F.isnotnull("fiscal_year") & F.isnull("budgeted")},
    )


def _screen_dimension(staged: DataFrame, table: Table) -> DataFrame:
    (key,) = table.unique_keys
    validated = validate_rows(
        pack_staged_columns(staged, table, unique_key=table[key].comparable), table
    )
    # Dimension size is independent of the applicant count, so a window is safe for detecting duplicate keys.
    return add_rejection_reasons(
        validated,
        {
            f"repeated:{key}": F.count("unique_key").over(
                Window.partitionBy("unique_key")
            )
            > 1
        },
    )


def screen_beneficiaries(
    staged: DataFrame,
    districts: DataFrame,
    beside: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Validate applicants: drop rows with unknown districts, then reject invalid rows and all with a duplicate key.

    Rows in ``beside`` are included in duplicate detection but are not validated. ``carry`` columns pass through.
    """
    district_lookup = materialize_lookup(districts.select("district")).frame
    keys = {
        f"{name}_key": BENEFICIARIES[name].comparable
        for name in BENEFICIARIES.unique_keys
    }
    all_staged = (
        staged if beside is None else beside.unionByName(staged.select(beside.columns))
    )
    keys_with_district = all_staged.select(
        F.trim("district").alias("district"), *alias_columns(keys)
    )
    matched_keys = join_dimension(
        keys_with_district, district_lookup, "district", "left_semi"
    ).drop("district")
    passthrough = {name: name for name in carry}
    packed = flag_duplicate_keys(
        ensure_parallelism(
            pack_staged_columns(staged, BENEFICIARIES, **keys, **passthrough), *keys
        ),
        matched_keys,
    )
    has_known_district = F.isnotnull("parent")
    duplicate_checks = {
        f"repeated:{name}": has_known_district & F.col(f"{name}_key_repeated")
        for name in BENEFICIARIES.unique_keys
    }
    return screen_applicant_rows(packed, district_lookup, duplicate_checks).drop(
        *keys, *[f"{key}_repeated" for key in keys]
    )


def screen_applicant_rows(
    packed: DataFrame,
    districts: DataFrame,
    extra_checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply row-level validation to packed applicants. ``parent`` holds the dimension's canonical district name."""
    district_lookup = districts.select(F.col("district").alias("parent"))
    with_district = packed.join(
        district_lookup, F.lower(F.trim("staged.district")) == F.lower("parent"), "left"
    )
    return validate_rows(
        with_district,
        BENEFICIARIES,
        {_UNKNOWN_DISTRICT: F.isnull("parent"), **(extra_checks or {})},
    )


def is_kept() -> Column:
    """Return a predicate that is true for screened rows with no validation failures."""
    return F.col("reasons") == ""


def outcome() -> Column:
    """Classify a screened row as kept, dropped or rejected."""
    return classify(
        [(is_kept(), KEPT), (F.col("reasons").contains(_UNKNOWN_DISTRICT), DROPPED)],
        REJECTED,
    )


def materialize_screening(screened: DataFrame) -> MaterializedScreening:
    """Materialize screened rows, partitioned by outcome, so downstream steps do not recompute them."""
    materialized = materialize_as_parquet(
        screened.withColumn("verdict", outcome()), ["verdict"]
    )
    return MaterializedScreening(
        materialized.where(F.col("verdict") == KEPT),
        materialized.where(F.col("verdict") != KEPT),
    )


def quarantine(screened: DataFrame) -> DataFrame:
    """Return dropped and rejected rows exactly as staged, with their outcome and an array of reasons."""
    return screened.where(~is_kept()).select(
        "staged.*",
        outcome().alias("outcome"),
        rejection_reasons_array().alias("reasons"),
    )


def reason_counts(screened: DataFrame) -> DataFrame:
    """Count dropped and rejected rows per reason, most frequent first. A row counts under each of its reasons."""
    reasons = screened.select(
        outcome().alias("outcome"),
        F.explode_outer(rejection_reasons_array()).alias("reason"),
    )
    # Exclude kept rows with a conditional count. Filtering first would evaluate every row's reasons twice.
    counts = group_aggregate(
        reasons, ["outcome", "reason"], row_count=F.count_if(F.col("outcome") != KEPT)
    )
    return counts.where(F.col("row_count") > 0).orderBy(
        F.desc("row_count"), "outcome", "reason"
    )


def dim_budget(screened: DataFrame) -> DataFrame:
    """Build the typed budget dimension from valid rows, with surrogate keys ordered by fiscal year."""
    return _build_dimension(screened, BUDGETS, "budget_id")


def dim_district(screened: DataFrame) -> DataFrame:
    """Build the typed district dimension from valid rows, with surrogate keys ordered by name."""
    return _build_dimension(screened, DISTRICTS, "district_id")


def _build_dimension(screened: DataFrame, table: Table, key_name: str) -> DataFrame:
    surrogate_key = (
        F.row_number().over(Window.orderBy(*table.unique_keys)).cast("bigint")
    )
    return cast_valid_rows(screened.where(is_kept()), table).select(
        surrogate_key.alias(key_name), "*"
    )


def dim_installment(screened: DataFrame) -> DataFrame:
    """Build the typed installment dimension from valid payment runs, including their fiscal year."""
    data_columns = [name for name in INSTALLMENTS.columns if name != "notes"]
    runs = cast_valid_rows(
        screened.where(is_kept()), INSTALLMENTS, fiscal_year="fiscal_year"
    )
    return runs.select(*data_columns, "notes", "fiscal_year")


def kept_applicants(screened: DataFrame, *passthrough: str) -> DataFrame:
    """Return valid applicants cast to the table schema, followed by the ``passthrough`` columns."""
    return cast_valid_rows(
        screened.where(is_kept()),
        BENEFICIARIES,
        district="parent",
        **{name: name for name in passthrough},
    )


def fact_beneficiaries(kept: DataFrame) -> DataFrame:
    """Build the fact table from the ``kept`` rows stored by ``materialize_screening``, assigning record IDs."""
    numbered = number_file_rows(kept, "record_id")
    return kept_applicants(numbered, "record_id").select(
        "record_id", *BENEFICIARIES.columns
    )


def post_load_checks(loaded: DataFrame) -> DataFrame:
    """Summarise loaded rows: count and percentage per status, and count and amount disbursed per fraud type."""
    keys = lowercase_columns("application_status", "fraud_type_detected")
    counts = checkpoint(
        group_aggregate(
            loaded, keys, row_count=F.count("*"), total_rs_disbursed=F.sum(AMOUNT)
        )
    )
    status_section = reaggregate(counts, ["application_status"], ["row_count"]).select(
        F.lit("status").alias("section"),
        F.col("application_status").alias("label"),
        "row_count",
        share_of_total("row_count", places=1).alias("pct_of_total"),
    )
    fraud_totals = reaggregate(
        counts.where(is_fraud()),
        ["fraud_type_detected"],
        ["row_count", "total_rs_disbursed"],
    )
    fraud_section = fraud_totals.withColumnRenamed(
        "fraud_type_detected", "label"
    ).withColumn("section", F.lit("fraud"))
    sections = status_section.unionByName(fraud_section, allowMissingColumns=True)
    return sections.orderBy(F.desc("section"), F.desc("row_count"), "label")
