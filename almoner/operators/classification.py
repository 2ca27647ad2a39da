"""Logistic regression scorecards, with one weight per categorical value and one slope per numeric feature.

Training uses Spark ML's L-BFGS on sparse vectors, so categorical features can have any cardinality. Scoring is a
native column expression.
"""

import json
import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from almoner.functions.columns import constant, alias_columns
from almoner.operators.aggregates import group_aggregate
from almoner.operators.ordering import add_surrogate_key
from almoner.session import map_concurrently
from almoner.sources.scratch import checkpoint, temporary_checkpoints

MAX_TRAINING_ROWS = 10_000_000

# L2 regularisation equivalent to a standard normal prior on each weight.
_PRIOR_PRECISION = 1.0
_TOLERANCE = 1e-5
_MAX_STEPS = 1000
_ROWS_PER_TASK = 100_000
_LABELS_PER_BUCKET = 8
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class Features:
    """Model inputs keyed by feature name: string-valued ``categories`` and numeric ``numbers``."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]


@dataclass(frozen=True)
class Scorecard:
    """A logistic model: log-odds = intercept + category weights + numeric features times their slopes."""

    intercept: float
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    slopes: dict[str, float] = field(default_factory=dict)

    def probability(self, features: Features) -> Column:
        """Return the predicted probability. Unseen categories have zero weight, and null numeric values count as 0."""
        return _probability([self], F.lit(0), features)

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False, indent=2)

    @classmethod
    def from_json(cls, text: str) -> "Scorecard":
        return cls(**json.loads(text))


def fit_scorecard(
    df: DataFrame,
    row_id: str,
    features: Features,
    outcome: Column,
    max_rows: int = MAX_TRAINING_ROWS,
) -> Scorecard:
    """Fit a logistic regression to a boolean outcome with light L2 regularisation.

    Inputs larger than ``max_rows`` are sampled down to roughly that size by hashing ``row_id``.
    """
    (scorecard,) = _fit_subsets(
        df, row_id, features, outcome, F.lit(0), [F.lit(True)], max_rows
    )
    return scorecard


def cross_fitted_probability(
    df: DataFrame,
    row_id: str,
    features: Features,
    outcome: Column,
    max_rows: int = MAX_TRAINING_ROWS,
    num_folds: int = 5,
) -> Column:
    """Return out-of-fold probabilities: each row is scored by a scorecard trained on the other folds."""
    fold = F.pmod(F.xxhash64(row_id), F.lit(num_folds))
    subsets = [F.col("fold") != i for i in range(num_folds)]
    scorecards = _fit_subsets(df, row_id, features, outcome, fold, subsets, max_rows)
    return _probability(scorecards, fold.cast("int"), features)


def _probability(
    scorecards: Sequence[Scorecard], scorecard_index: Column, features: Features
) -> Column:
    """Score with the scorecard at ``scorecard_index``. Each category is looked up once, not once per scorecard."""

    def select_coefficient(values: list[float]) -> Column:
        return F.get(constant(values, "array<double>"), scorecard_index)

    log_odds = select_coefficient([scorecard.intercept for scorecard in scorecards])
    for name, value in features.numbers.items():
        log_odds += select_coefficient(
            [scorecard.slopes.get(name, 0.0) for scorecard in scorecards]
        ) * F.zeroifnull(value)
    for name, category in features.categories.items():
        weight_maps = [scorecard.weights.get(name, {}) for scorecard in scorecards]
        weights = {
            key: [weight_map.get(key, 0.0) for weight_map in weight_maps]
            for key in sorted(set().union(*weight_maps))
        }
        log_odds += F.coalesce(
            F.get(
                _lookup_weight(weights, F.coalesce(category, F.lit(""))),
                scorecard_index,
            ),
            F.lit(0.0),
        )
    return 1 / (1 + F.exp(-log_odds))


def _lookup_weight(weights: Mapping[str, list[float]], category: Column) -> Column:
    """Look up a category's weights. Spark scans maps linearly, so keys are bucketed into small maps by CRC32."""
    buckets = [{} for _ in range(len(weights) // _LABELS_PER_BUCKET + 1)]
    for key, values in weights.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = values
    bucket = F.get(
        constant(buckets, "array<map<string,array<double>>>"),
        (F.crc32(category) % len(buckets)).cast("int"),
    )
    return F.try_element_at(bucket, category)


@temporary_checkpoints()
def _fit_subsets(
    df: DataFrame,
    row_id: str,
    features: Features,
    outcome: Column,
    fold: Column,
    subsets: Sequence[Column],
    max_rows: int,
) -> list[Scorecard]:
    """Fit one scorecard per ``fold`` predicate in ``subsets``, encoding the training data only once."""
    num_rows = max(df.count(), 1)
    sampled_df = df.where(
        F.pmod(F.xxhash64(F.lit("draw"), row_id), F.lit(_SAMPLING_BUCKETS))
        < _SAMPLING_BUCKETS * min(1.0, max_rows / num_rows)
    )
    tokens = [
        F.concat(F.lit(f"{name}="), F.coalesce(category, F.lit("")))
        for name, category in features.categories.items()
    ]
    numeric_cols = {
        name: F.zeroifnull(value).cast("double")
        for name, value in features.numbers.items()
    }
    columns = {
        "tokens": F.array(*tokens),
        "label": outcome.eqNullSafe(True).cast("double"),
        "fold": fold,
        **numeric_cols,
    }
    num_partitions = math.ceil(min(num_rows, max_rows) / _ROWS_PER_TASK)
    prepared_df = checkpoint(
        sampled_df.select(row_id, *alias_columns(columns))
        .repartition(num_partitions, row_id)
        .sortWithinPartitions(row_id)
    )

    vocabulary = sorted(
        token
        for (token,) in prepared_df.select(F.explode("tokens")).distinct().collect()
    )
    if not vocabulary:
        return [Scorecard(0.0)] * len(subsets)
    stats = prepared_df.agg(
        F.count("*"), *[_scaling_stats(name).alias(name) for name in numeric_cols]
    ).first()
    scaled_df = prepared_df.withColumns(
        {
            name: (F.col(name) - stats[name].mean) / stats[name].unit
            for name in numeric_cols
        }
    )
    encoded_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "indicators"
    ).transform(scaled_df)
    assembled_df = VectorAssembler(
        inputCols=[*numeric_cols, "indicators"], outputCol="features"
    ).transform(encoded_df)
    train_df = checkpoint(assembled_df.select("features", "label", "fold"))
    scales = {name: stats[name] for name in numeric_cols}
    return map_concurrently(
        df.sparkSession,
        lambda predicate: _fit(train_df.where(predicate), scales, vocabulary),
        subsets,
    )


def _scaling_stats(column: str) -> Column:
    scale = F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(1.0)
    return F.struct(F.avg(column).alias("mean"), scale.alias("unit"))


def _fit(
    train_df: DataFrame, scales: Mapping[str, Row], vocabulary: Sequence[str]
) -> Scorecard:
    num_rows, num_positives = (
        total or 0 for total in train_df.agg(F.count("*"), F.sum("label")).first()
    )
    if num_positives in (0, num_rows):
        return Scorecard(
            math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
        )
    reg_param = _PRIOR_PRECISION / num_rows
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, tol=_TOLERANCE, maxIter=_MAX_STEPS
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= _MAX_STEPS:
        raise RuntimeError(f"The weights have not settled after {_MAX_STEPS} steps.")

    coefficients = model.coefficients.toArray().tolist()
    slopes = {
        name: coefficients[i] / scale.unit
        for i, (name, scale) in enumerate(scales.items())
    }
    weights: dict[str, dict[str, float]] = {}
    for token, weight in zip(vocabulary, coefficients[len(scales) :], strict=True):
        feature, _, category = token.partition("=")
        weights.setdefault(feature, {})[category] = weight
    return Scorecard(
        model.intercept - sum(slopes[name] * scales[name].mean for name in scales),
        weights,
        slopes,
    )


@temporary_checkpoints()
def score_quality(
    scored: DataFrame, row_id: str, outcome: str, probability: str
) -> dict[str, float | None]:
    """Evaluate predicted probabilities against outcomes. ROC AUC is ``None`` unless both classes are present.

    The AUC is exact: it is computed from the rank sum of the positive rows, using average ranks for ties.
    """
    actual = F.col(outcome).cast("double")
    predicted = F.col(probability)
    ranked_df = add_surrogate_key(
        checkpoint(scored.select(row_id, outcome, probability)),
        [probability, row_id],
        "rank",
    )
    score_stats_df = group_aggregate(
        ranked_df,
        [probability],
        size=F.count("*"),
        positives=F.sum(actual),
        rank_sum=F.sum(actual) * F.avg("rank"),
        squared_error=F.sum(F.pow(predicted - actual, 2)),
    )
    num_rows = F.sum("size")
    num_positives = F.sum("positives")
    mann_whitney_u = F.sum("rank_sum") - num_positives * (num_positives + 1) / 2
    metrics_df = group_aggregate(
        score_stats_df,
        [],
        rows=F.zeroifnull(num_rows),
        positive_share=num_positives / num_rows,
        mean_probability=F.sum(predicted * F.col("size")) / num_rows,
        brier_score=F.sum("squared_error") / num_rows,
        area_under_roc=F.try_divide(
            mann_whitney_u, num_positives * (num_rows - num_positives)
        ),
    )
    return metrics_df.first().asDict()
