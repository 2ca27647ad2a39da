"""Model training and evaluation jobs.

Both risk models score every record. Larger training sets are downsampled to about ``max_training_rows`` rows.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.classification import MAX_TRAINING_ROWS, Scorecard, score_quality
from almoner.plans import models
from almoner.session import run_concurrently
from almoner.sources.inputs import Inputs
from almoner.sources.storage import Location
from almoner.sources.warehouse import MODELS, Warehouse


def suspension_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a suspension risk model on application form features, save it and return each record's risk score."""
    register_df = Inputs(spark, data_dir).register()
    warehouse = Warehouse(spark, out_dir)
    model = models.fit_suspension_model(register_df, max_training_rows)
    _suspension_model_file(warehouse).write_text(model.to_json())
    scores_df = models.suspension_risks(register_df, model)
    metrics = score_quality(
        scores_df.where("held_out"), "record_id", "is_suspended", "risk"
    )
    warehouse.report("suspension_risk_model", held_out=metrics)
    return scores_df


def read_suspension_model(warehouse: Warehouse) -> Scorecard:
    """Load the saved model for scoring new applicants with ``almoner.plans.models.suspension_risk``."""
    return Scorecard.from_json(_suspension_model_file(warehouse).read_text())


def _suspension_model_file(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, warehouse.path(MODELS, "suspension_risk.json"))


def fraud_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a model on detected fraud and rank unflagged active beneficiaries for review."""
    scores_df = models.fraud_scores(
        Inputs(spark, data_dir).register(), max_training_rows
    )
    metrics, ranked_df = run_concurrently(
        spark,
        lambda: score_quality(scores_df, "record_id", "is_fraud", "score"),
        lambda: models.with_review_order(scores_df),
    )
    Warehouse(spark, out_dir).report("fraud_risk_model", out_of_fold=metrics)
    return ranked_df


def applicant_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster applicants into five segments and report each segment's size and centroid."""
    segmented_df = models.applicant_segments(Inputs(spark, data_dir).register())
    centroids = sorted(models.segment_centroids(segmented_df).collect())
    Warehouse(spark, out_dir).report(
        "applicant_segments", segments=[centroid.asDict() for centroid in centroids]
    )
    return segmented_df.select("record_id", "segment", "distance_sq")
