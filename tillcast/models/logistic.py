"""Per-series growth classifiers, all fitted and scored in one job."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.models.linear import growth_prediction_columns
from tillcast.models.specs import GROWTH_SPEC, ModelSpec
from tillcast.operators.keyed import keyed_schema
from tillcast.runtime import register_module_by_value

register_module_by_value(__name__)

_MAX_NEWTON_ITERATIONS = 100
_NEWTON_TOLERANCE = 1e-9


def classify_per_series(
    features_df: DataFrame, keys: Sequence[str], spec: ModelSpec = GROWTH_SPEC
) -> DataFrame:
    """Fit a classifier on each series' ``is_train`` rows and score its holdout rows.

    The result has the keys, ``date``, the label, ``prediction`` and ``prob_growth``. Series
    without training rows are omitted. A task holds one series in memory at a time, which is at
    most one row per calendar day.
    """
    label = spec.label
    features = spec.features
    penalty = spec.penalty
    passthrough_cols = [*keys, "date", label]

    def fit_and_score(group: pa.Table) -> pa.Table:
        inputs = np.column_stack([group[name].to_numpy() for name in features]).astype(
            float
        )
        train_mask = group["is_train"].to_numpy()
        log_odds = np.zeros(len(group))
        if train_mask.any():
            intercept, weights = _solve(
                inputs[train_mask], group[label].to_numpy()[train_mask], penalty
            )
            log_odds = intercept + inputs @ weights
        scored = group.select(passthrough_cols).append_column(
            "log_odds", pa.array(log_odds)
        )
        return scored.filter(~train_mask & train_mask.any())

    grouped = features_df.select(*passthrough_cols, "is_train", *features).groupBy(
        *keys
    )
    schema = keyed_schema(
        features_df.select(*passthrough_cols).schema, "log_odds double"
    )
    scored_df = grouped.applyInArrow(fit_and_score, schema)
    return scored_df.withColumns(growth_prediction_columns(col("log_odds"))).drop(
        "log_odds"
    )


def _solve(
    inputs: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize L2-regularized log loss with damped Newton steps; return intercept and weights."""
    n_rows, n_features = inputs.shape
    if labels.min() == labels.max():
        return np.inf if labels[0] else -np.inf, np.zeros(n_features)
    means = inputs.mean(axis=0)
    scale = 1 / np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0, ddof=1), np.inf)
    design = np.column_stack([np.ones(n_rows), (inputs - means) * scale])
    l2_penalties = np.r_[0.0, np.full(n_features, penalty)]

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
            + l2_penalties @ coefs**2 / 2
        )

    coefs = np.zeros(n_features + 1)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (probs - labels) / n_rows + l2_penalties * coefs
        hessian = (design.T * (probs * (1 - probs))) @ design / n_rows + np.diag(
            l2_penalties
        )
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        current_loss = compute_loss(coefs)
        while (
            compute_loss(coefs - step) > current_loss
            and np.abs(step).max() > _NEWTON_TOLERANCE
        ):
            step /= 2
        coefs -= step
        if np.abs(step).max() <= _NEWTON_TOLERANCE:
            break
    weights = coefs[1:] * scale
    return coefs[0] - weights @ means, weights
