"""Compare the models with NumPy baselines on held-out rows and check for label leakage."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from almoner.jobs import models as jobs
from almoner.operators.classification import Features, fit_scorecard
from almoner.operators.clustering import k_means
from almoner.plans import models
from almoner.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import run_sql, run_reference_query, collect_sorted


def read_register(data_dir):
    return (
        run_reference_query(data_dir, "folded_register")
        .to_pandas()
        .sort_values("record_id", ignore_index=True)
    )


def to_sorted_pandas(df):
    return df.toPandas().sort_values("record_id", ignore_index=True)


def area_under_roc(labels, scores):
    labels = np.asarray(labels)
    positives = labels.sum()
    ranks = pd.Series(np.asarray(scores)).rank()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def reference_logistic_scores(register, categorical_cols, labels, train_mask):
    numeric = register[["age_at_application", "annual_family_income_rs"]]
    features = [
        pd.get_dummies(register[list(categorical_cols)]),
        (numeric - numeric.mean()) / numeric.std(),
    ]
    design_matrix = pd.concat(features, axis=1).to_numpy(float)
    x = design_matrix[train_mask]
    y = np.asarray(labels)[train_mask]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p)) @ x + np.eye(len(weights)), x.T @ (y - p) - weights
        )
    return design_matrix @ weights


def write_modified_register(data_dir, out_dir, get_overrides):
    rows = run_sql(data_dir, "FROM beneficiary_register").to_pylist()
    return made_up.write_tables(
        out_dir, beneficiary_register=[row | get_overrides(row) for row in rows]
    )


@pytest.fixture(scope="module")
def suspension_run(spark, medium_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("suspension")
    return (
        to_sorted_pandas(jobs.suspension_risk_model(spark, medium_dir, str(out_dir))),
        out_dir,
    )


def test_suspension_risk_is_calibrated_and_matches_baseline_auc(
    suspension_run, medium_dir
):
    (scored, out_dir), register = suspension_run, read_register(medium_dir)
    held_out = register.record_id % 5 == 0
    labels = register.in_any_suspension
    baseline_scores = reference_logistic_scores(
        register, models.SUSPENSION_CATEGORIES, labels, ~held_out
    )
    auc = area_under_roc(labels[held_out], scored.risk[held_out])

    assert (
        scored.held_out.equals(held_out)
        and scored.is_suspended.equals(labels)
        and scored.risk.between(0, 1).all()
    )
    assert auc >= area_under_roc(labels[held_out], baseline_scores[held_out]) - 0.02
    assert scored.risk[~held_out].mean() == pytest.approx(
        labels[~held_out].mean(), abs=0.005
    )
    metrics = json.loads(
        (out_dir / "run_reports" / "suspension_risk_model.json").read_text()
    )["held_out"]
    assert (metrics["rows"], metrics["area_under_roc"]) == (
        held_out.sum(),
        pytest.approx(auc, abs=1e-12),
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, suspension_run, medium_dir, tmp_path
):
    relabelled_dir = write_modified_register(
        medium_dir,
        tmp_path,
        lambda row: {} if row["record_id"] % 5 else {"application_status": "Suspended"},
    )
    assert np.allclose(
        to_sorted_pandas(jobs.suspension_risk_model(spark, relabelled_dir)).risk,
        suspension_run[0].risk,
        atol=1e-8,
    )


def test_saved_model_scores_new_applicants_with_unseen_categories(
    spark, suspension_run, medium_dir
):
    scored, out_dir = suspension_run
    model = jobs.read_suspension_model(Warehouse(spark, str(out_dir)))
    (known_row,) = run_sql(
        medium_dir, "FROM beneficiary_register ORDER BY record_id LIMIT 1"
    ).to_pylist()
    new_rows = [
        known_row | {"record_id": 1, "district": known_row["district"].swapcase()},
        made_up.record(2),
    ]
    applicants_df = made_up.frame(spark, new_rows, "beneficiary_register")
    risks = to_sorted_pandas(
        applicants_df.withColumn("risk", models.suspension_risk(model))
    ).risk
    assert risks[0] == pytest.approx(scored.risk[0]) and 0 < risks[1] < 1


def test_fraud_scores_match_baseline_auc_and_rank_reviews_without_label_leakage(
    spark, medium_dir, tmp_path
):
    register = read_register(medium_dir)
    scored = to_sorted_pandas(jobs.fraud_risk_model(spark, medium_dir))
    folds = np.arange(len(register)) % 5
    baseline_scores = np.zeros(len(register))
    for fold in range(5):
        scores = reference_logistic_scores(
            register, models.FRAUD_CATEGORIES, register.is_fraud, folds != fold
        )
        baseline_scores[folds == fold] = scores[folds == fold]

    assert scored.is_fraud.equals(register.is_fraud) and np.isfinite(scored.score).all()
    assert (
        area_under_roc(register.is_fraud, scored.score)
        >= area_under_roc(register.is_fraud, baseline_scores) - 0.04
    )
    review_mask = register.is_active & ~register.is_fraud
    queue = scored[review_mask].sort_values(
        ["score", "record_id"], ascending=[False, True]
    )
    assert queue.review_order.tolist() == list(range(1, len(queue) + 1))
    assert scored.review_order[~review_mask].isna().all()

    target_index = queue.index[-1]
    overrides = {register.record_id[target_index]: {"fraud_type_detected": "Forged"}}
    rescored = to_sorted_pandas(
        jobs.fraud_risk_model(
            spark,
            write_modified_register(
                medium_dir, tmp_path, lambda row: overrides.get(row["record_id"], {})
            ),
        )
    )
    assert rescored.score[target_index] == pytest.approx(
        scored.score[target_index], rel=1e-6
    )
    assert not np.allclose(rescored.score, scored.score)


def make_synthetic_feature(kind, size, rng):
    """Return a feature's column name, its random values, and the label log-odds derived from those values."""
    if kind == "many labels":
        categories = rng.integers(5000, size=size)
        return (
            "application_mode",
            [f"mode {category}" for category in categories],
            np.where(categories % 2, 4.0, -4.0),
        )
    low, high = {
        "high incomes": (250_000, 500_000),
        "within one step": (50_000, 99_999),
    }[kind]
    incomes = rng.integers(low, high, size)
    return (
        "annual_family_income_rs",
        incomes.tolist(),
        10 * ((incomes - low) / (high - low) - 0.5),
    )


@pytest.mark.parametrize(
    ("kind", "size"),
    [("high incomes", 3000), ("within one step", 3000), ("many labels", 40_000)],
)
def test_risk_models_learn_numeric_and_high_cardinality_signals(
    spark, tmp_path, kind, size
):
    rng = np.random.default_rng(1)
    column, values, log_odds = make_synthetic_feature(kind, size, rng)
    labels = rng.random(size) < 1 / (1 + np.exp(-log_odds))
    positive_fields = {
        "application_status": "Suspended",
        "fraud_type_detected": "Forged",
    }
    register = [
        made_up.record(
            i, **{column: values[i]}, **(positive_fields if labels[i] else {})
        )
        for i in range(size)
    ]
    data_dir = made_up.write_tables(tmp_path, beneficiary_register=register)

    risks = to_sorted_pandas(jobs.suspension_risk_model(spark, data_dir))
    scores = to_sorted_pandas(jobs.fraud_risk_model(spark, data_dir))

    assert (
        area_under_roc(labels[::5], risks.risk[::5])
        >= area_under_roc(labels[::5], log_odds[::5]) - 0.02
    )
    assert (
        area_under_roc(labels, scores.score) >= area_under_roc(labels, log_odds) - 0.02
    )


def test_fit_scorecard_samples_approximately_max_rows(spark):
    features = Features({"own": F.col("id").cast("string")}, {})
    scorecard = fit_scorecard(
        spark.range(5000), "id", features, F.col("id") % 2 == 0, max_rows=500
    )
    assert len(scorecard.weights["own"]) == pytest.approx(500, abs=70)


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(1000)
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(points_df, "id", [F.col("id") + 100.0], 5, max_passes=1)


def best_k_means_cost(points, k, runs):
    rng, costs = np.random.default_rng(6), []
    for _ in range(runs):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_segments_are_converged_ordered_by_size_and_near_best_k_means_cost(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    raw_features = read_register(data_dir)[list(models.SEGMENT_COLUMNS)].astype(float)
    points = (
        (raw_features - raw_features.mean()) / raw_features.std(ddof=0)
    ).to_numpy()

    segmented = to_sorted_pandas(jobs.applicant_segments(spark, data_dir))

    centroids = pd.DataFrame(points).groupby(segmented.segment).mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    sizes = segmented.segment.value_counts().sort_index()
    assert sizes.index.tolist() == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    assert np.allclose(
        segmented.distance_sq, distances[np.arange(len(points)), segmented.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == segmented.segment).mean() >= 0.99
    assert segmented.distance_sq.sum() <= 1.1 * best_k_means_cost(points, 5, runs=10)


def test_segment_count_is_capped_at_distinct_point_count(spark, tmp_path):
    ages = [40, 30, 30, 40, 50]
    register = [made_up.record(i, age_at_application=age) for i, age in enumerate(ages)]
    segmented_df = jobs.applicant_segments(
        spark, made_up.write_tables(tmp_path, beneficiary_register=register)
    )
    assert collect_sorted(segmented_df) == [
        pytest.approx((i, segment, 0)) for i, segment in enumerate([1, 2, 2, 1, 3])
    ]


@pytest.mark.parametrize("rare_incomes", [(1, 2, 3, 4), (1, 2, 3, 400_000)])
def test_rare_nearby_points_get_separate_segments(spark, tmp_path, rare_incomes):
    register = [
        made_up.record(i, annual_family_income_rs=income)
        for i, income in enumerate([*[0] * 396, *rare_incomes])
    ]
    segmented_df = jobs.applicant_segments(
        spark, made_up.write_tables(tmp_path, beneficiary_register=register)
    )
    assert collect_sorted(segmented_df.groupBy("segment").count()) == [
        (1, 396),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


@pytest.mark.parametrize(
    "job", [jobs.suspension_risk_model, jobs.fraud_risk_model, jobs.applicant_segments]
)
@pytest.mark.parametrize("size", [0, 1])
def test_models_handle_empty_and_single_row_registers(spark, tmp_path, job, size):
    scored = job(
        spark,
        made_up.write_tables(tmp_path, beneficiary_register=[made_up.record(5)] * size),
    ).toPandas()
    assert len(scored) == size and np.isfinite(scored.to_numpy(float)).all()
