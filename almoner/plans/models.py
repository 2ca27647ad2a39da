"""Statistical models of the register: risk scoring, applicant segmentation and payout regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import alias_columns
from almoner.functions.dates import days_since
from almoner.functions.predicates import flag
from almoner.functions.text import lowercase_columns
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate
from almoner.operators.classification import (
    MAX_TRAINING_ROWS,
    Features,
    Scorecard,
    cross_fitted_probability,
    fit_scorecard,
)
from almoner.operators.clustering import k_means, standardise
from almoner.operators.moments import fit_least_squares
from almoner.operators.ordering import add_surrogate_key
from almoner.plans import conditions as rows
from almoner.plans.conditions import AGE, AMOUNT, INCOME, INSTALLMENTS_RECEIVED
from almoner.sources.scratch import checkpoint

# Categorical features for each model, used alongside age and income. All come from the application form.
SUSPENSION_CATEGORIES = (
    "application_mode",
    "district",
    "area_type",
    "marital_status",
    "ration_card_type",
    "income_tax_payer_in_family",
    "income_proof_submitted",
    "hamipatra_declaration_submitted",
    "aadhaar_bank_linked_npci",
)
FRAUD_CATEGORIES = (
    "application_mode",
    "district",
    "area_type",
    "domicile_proof_type",
    "income_proof_submitted",
    "hamipatra_declaration_submitted",
)
SEGMENT_COLUMNS = (AGE, INCOME, INSTALLMENTS_RECEIVED, AMOUNT)

_HOLDOUT_MODULUS = 5

# Age and income are used both as numeric features and in bins of these widths, to capture non-linear effects.
_BIN_WIDTHS = {AGE: 10, INCOME: 50_000}


def _build_features(categorical_columns: Sequence[str]) -> Features:
    binned = {
        name: (F.floor(F.col(name) / width) * width).cast("string")
        for name, width in _BIN_WIDTHS.items()
    }
    return Features(
        {name: F.lower(name) for name in categorical_columns} | binned,
        {name: F.col(name) for name in _BIN_WIDTHS},
    )


def _is_holdout() -> Column:
    return F.col("record_id") % _HOLDOUT_MODULUS == 0


def fit_suspension_model(
    register: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Scorecard:
    """Fit a model of suspension probability, holding out 20% of records for evaluation only."""
    training = register.where(~_is_holdout())
    return fit_scorecard(
        training,
        "record_id",
        _build_features(SUSPENSION_CATEGORIES),
        rows.in_any_suspension(),
        max_rows,
    )


def suspension_risk(model: Scorecard) -> Column:
    """Predict suspension probability from application form columns only. Also works on streaming DataFrames."""
    return model.probability(_build_features(SUSPENSION_CATEGORIES))


def suspension_risks(register: DataFrame, model: Scorecard) -> DataFrame:
    """Return each record's predicted suspension risk, actual outcome and holdout flag."""
    columns = {
        "is_suspended": rows.in_any_suspension(),
        "held_out": _is_holdout(),
        "risk": suspension_risk(model),
    }
    return register.select("record_id", *alias_columns(columns))


def fraud_scores(register: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Compute an out-of-fold fraud ``score`` for each record, so its own label does not leak into the score."""
    flags = {
        "is_fraud": rows.is_fraud(),
        "to_review": rows.is_active() & ~rows.is_fraud(),
    }
    score = cross_fitted_probability(
        register,
        "record_id",
        _build_features(FRAUD_CATEGORIES),
        rows.is_fraud(),
        max_rows,
    )
    return checkpoint(
        register.select("record_id", *alias_columns(flags), score.alias("score"))
    )


def with_review_order(scores: DataFrame) -> DataFrame:
    """Rank unflagged active beneficiaries by descending fraud score. Other rows get a null ``review_order``."""
    review_queue = add_surrogate_key(
        scores.where("to_review"), [F.desc("score"), "record_id"], "review_order"
    )
    return (
        scores.where(~F.col("to_review"))
        .unionByName(review_queue, allowMissingColumns=True)
        .drop("to_review")
    )


def applicant_segments(register: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster applicants with k-means on standardised age, income, installments and amount received."""
    applicants = register.select("record_id", *SEGMENT_COLUMNS)
    return k_means(
        applicants, "record_id", standardise(applicants, SEGMENT_COLUMNS), num_segments
    )


def segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and its centroid in the original units."""
    return group_aggregate(
        segmented,
        ["segment"],
        applicants=F.count("*"),
        **{name: F.avg(name) for name in SEGMENT_COLUMNS},
    )


def payout_regression(register: DataFrame) -> DataFrame:
    """Regress active beneficiaries' payouts on application delay, unlinked account, age and income, per division."""
    start_date, _ = scheme.APPLICATION_WINDOW
    predictors = {
        "per_day": days_since(start_date, "application_date"),
        "if_unlinked": flag(rows.account_unlinked()),
        "per_year_of_age": F.col(AGE),
        "per_lakh_income": F.col(INCOME) / scheme.LAKH,
    }
    active = register.where(rows.is_active()).select(
        *lowercase_columns("division"), AMOUNT, *alias_columns(predictors)
    )
    return fit_least_squares(
        active, ["division"], AMOUNT, list(predictors)
    ).withColumnRenamed("row_count", "beneficiaries")
