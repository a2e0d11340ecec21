"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents.

Unlabelled text is a mixture of positives (high quality) and negatives. Given the positive class
prior pi, the negative-label loss on unlabelled text minus pi times that on trusted documents is
an unbiased estimate of the loss on the negatives alone. The model minimises the resulting risk,
keeping this estimate non-negative to prevent overfitting (Kiryo et al., 2017).

The prior is estimated first, by best bin estimation. A trusted-versus-unlabelled classifier ranks
all documents, and pi is the ratio of the two groups' fractions above the best score threshold
(Garg et al., 2021).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    log1p,
    pmod,
    tanh,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.joins import prepare_texts, join_on_ids
from tillcast.llm.text_profile import PROFILE_METRICS, text_profile
from tillcast.runtime import materialize_as_parquet

MAX_TRAINING_ROWS = 20_000
_SPARE_DRAWS = 100
_SCORE_BINS = 1000
_CONFIDENCE_DELTA = 0.1
_MIN_SCALE = 0.02
_RANKER_PENALTY, _RISK_PENALTY = 1e-2, 1e-4
_STEPS, _STEP_SIZE = 300, 0.05


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each text metric's deviation from its typical value.

    ``weights`` holds one weight per metric for deviations above ``centres``, then one per metric
    for deviations below, then the intercept. ``prior`` is the fraction of positives in the
    unlabelled data.
    """

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, profile: Column) -> Column:
        """Score a :func:`text_profile` from 0 to 1, where higher means better quality."""
        weights_above, weights_below = self.weights[:-1].reshape(2, -1)
        metric_params = lit(
            np.column_stack(
                [self.centres, self.scales, weights_above, weights_below]
            ).tolist()
        )

        def compute_contribution(metric: Column, params: Column) -> Column:
            deviation = (metric - params[0]) / params[1]
            return when(deviation > 0, params[2]).otherwise(params[3]) * log1p(
                deviation * deviation
            )

        contributions = zip_with(profile, metric_params, compute_contribution)
        margin = aggregate(
            contributions, lit(float(self.weights[-1])), lambda acc, x: acc + x
        )
        return (1 + tanh(margin / 2)) / 2

    def inputs(self, profiles: np.ndarray) -> np.ndarray:
        """Build the feature matrix for ``profiles``, including the intercept column."""
        deviation = (profiles - self.centres) / self.scales
        magnitude = np.log1p(deviation**2)
        return np.column_stack(
            [
                magnitude * (deviation > 0),
                magnitude * (deviation < 0),
                np.ones(len(magnitude)),
            ]
        )


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    held_out: Column | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for the full text of each document (``doc_id``, ``text``).

    ``trusted_ids`` lists the ``doc_id`` of known high-quality documents, and the corpus itself is
    the unlabelled set. ``held_out`` is a predicate on ``doc_id`` marking documents that are scored
    but excluded from training. See :func:`fit_quality_model` for ``max_training_rows``.

    Null text is treated as empty, and identical texts get the same score. Rows with a null ID are
    dropped, and rows are deduplicated by ID, keeping the greatest text. Null, duplicate and
    unknown trusted IDs are ignored. If there are no trusted documents to train on, every score
    is 0.5. Empty input returns no rows.
    """
    profiles = prepare_texts(docs).select(
        "doc_id", text_profile("text").alias("profile")
    )
    profiles = materialize_as_parquet(profiles, "profiles")
    unlabelled = profiles if held_out is None else profiles.where(~held_out)
    positives = materialize_as_parquet(
        join_on_ids(unlabelled, trusted_ids.select("doc_id").distinct()), "trusted"
    )
    model = fit_quality_model(positives, unlabelled, max_training_rows)
    return profiles.select("doc_id", model.score(col("profile")).alias("score"))


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model to positive and unlabelled DataFrames of ``doc_id`` and ``profile``.

    The weights are fitted on at most ``max_training_rows`` rows of each DataFrame, sampled by ID
    hash. If ``prior`` is not given, it is estimated from all rows of both.
    """
    x_positive, x_unlabelled = (
        _sample_profiles(df, max_training_rows) for df in (positives, unlabelled)
    )
    zero_weights = np.zeros(2 * len(PROFILE_METRICS) + 1)
    if not len(x_positive) or not len(x_unlabelled):
        return QualityModel(
            np.zeros(len(PROFILE_METRICS)),
            np.ones(len(PROFILE_METRICS)),
            zero_weights,
            0.5,
        )
    scales = np.maximum(x_unlabelled.std(axis=0), _MIN_SCALE)
    model = QualityModel(np.median(x_positive, axis=0), scales, zero_weights, 0.5)
    x_positive = model.inputs(x_positive)
    x_unlabelled = model.inputs(x_unlabelled)
    ranker = replace(model, weights=_fit_ranker(x_positive, x_unlabelled))
    prior = _estimate_prior(ranker, positives, unlabelled) if prior is None else prior
    return replace(
        model,
        weights=_minimize_risk(x_positive, x_unlabelled, prior, ranker.weights),
        prior=prior,
    )


def _sample_profiles(df: DataFrame, limit: int) -> np.ndarray:
    """Collect up to ``limit`` profiles with the lowest ID hashes.

    Prefiltering means that tasks emit only about ``2 * limit`` rows in total.
    """
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    candidates = df.where(hash_fraction * df.count() < 2 * limit + _SPARE_DRAWS)
    sample = (
        candidates.orderBy(hash_fraction, "doc_id")
        .limit(limit)
        .select("profile")
        .toArrow()
    )
    return (
        pc.list_flatten(sample["profile"])
        .to_numpy()
        .astype(float)
        .reshape(-1, len(PROFILE_METRICS))
    )


def _fit_ranker(x_positive: np.ndarray, x_unlabelled: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive versus unlabelled examples."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _sigmoid(-x_positive @ weights) @ x_positive / len(x_positive)
        return (
            _sigmoid(x_unlabelled @ weights) @ x_unlabelled / len(x_unlabelled)
            - positive_term
        )

    return _optimize_adam(
        compute_gradient, np.zeros(x_positive.shape[1]), _RANKER_PENALTY
    )


def _estimate_prior(
    ranker: QualityModel, positives: DataFrame, unlabelled: DataFrame
) -> float:
    """Estimate the class prior from histograms of the ``ranker`` scores of all rows."""
    profiles = positives.select(lit(0).alias("side"), "profile")
    profiles = profiles.union(unlabelled.select(lit(1), "profile"))
    bin_expr = floor((1 - ranker.score(col("profile"))) * _SCORE_BINS)
    counts = np.zeros((2, _SCORE_BINS + 1))
    for side, score_bin, count in profiles.groupBy("side", bin_expr).count().collect():
        counts[side, score_bin] = count
    return _best_bin_ratio(counts)


def _best_bin_ratio(counts: np.ndarray) -> float:
    """Return the unlabelled-to-positive CDF ratio at the bin that minimises its upper bound."""
    totals = counts.sum(axis=1, keepdims=True)
    cdfs = counts.cumsum(axis=1) / totals
    positive_cdf, unlabelled_cdf = cdfs[:, cdfs[0] > 0]
    confidence_margin = np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * totals)).sum()
    best_bin = np.argmin((unlabelled_cdf + confidence_margin) / positive_cdf)
    return float(min(unlabelled_cdf[best_bin] / positive_cdf[best_bin], 1))


def _minimize_risk(
    x_positive: np.ndarray,
    x_unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss.

    The risk is ``prior * R(P, +1) + max(0, R(U, -1) - prior * R(P, -1))``, where ``R(X, y)`` is
    the mean loss on the positive (P) or unlabelled (U) set with label ``y``. When the difference
    inside ``max`` is negative, the step performs gradient ascent on that difference instead.
    """

    def compute_loss_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(features @ weights)
        return scores.mean(), scores * (1 - scores) @ features / len(features)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_loss, positive_grad = compute_loss_and_grad(x_positive, weights)
        unlabelled_loss, unlabelled_grad = compute_loss_and_grad(x_unlabelled, weights)
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        return (
            -negative_risk_grad
            if unlabelled_loss < prior * positive_loss
            else negative_risk_grad - prior * positive_grad
        )

    return _optimize_adam(compute_gradient, initial_weights, _RISK_PENALTY)


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Run Adam with linear learning rate decay and an L2 penalty that excludes the intercept."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + l2_penalty * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
