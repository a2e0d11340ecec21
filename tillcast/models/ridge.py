"""Single-pass ridge regression from sufficient statistics.

Spark aggregates the input with :func:`~tillcast.operators.moments.compute_moments`, and only the
moments are sent to Python. They determine both the weights and the test error, so nothing is
cached or scanned twice, and additional groups or penalties need no extra pass.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.models.linear import LinearModel
from tillcast.models.specs import REVENUE_SPEC, ModelSpec
from tillcast.operators.keyed import keyed_schema
from tillcast.operators.moments import compute_moments
from tillcast.runtime import register_module_by_value

register_module_by_value(__name__)

_MODEL_SCHEMA = """
    penalty double, train_rows bigint, test_rows bigint, intercept double, weights array<double>,
    rmse double, r2 double"""


def solve_ridge(rows: DataFrame, spec: ModelSpec = REVENUE_SPEC) -> LinearModel:
    """Fit a single ridge model on ``rows``, matching MLlib's solution."""
    moments = compute_moments(rows, spec.columns).first()
    if moments["row_count"] == 0:
        return LinearModel({}, 0.0)
    intercept, weights = _solve(_merge_stats([moments]), spec.penalty)
    return LinearModel(dict(zip(spec.features, weights.tolist())), intercept)


def fit_ridge_per_series(
    features_df: DataFrame, keys: Sequence[str], spec: ModelSpec = REVENUE_SPEC
) -> DataFrame:
    """Fit a model on each series' ``is_train`` rows and evaluate it on the remaining rows."""
    moments_df = compute_moments(features_df, spec.columns, [*keys, "is_train"])
    return fit_and_test(moments_df, keys, [spec.penalty]).drop("penalty")


def fit_and_test(
    sums: DataFrame, keys: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Fit and evaluate a model per group and penalty, from moments split by ``is_train``.

    The result has ``penalty``, ``train_rows``, ``test_rows``, ``intercept``, the unscaled
    ``weights``, ``rmse`` and ``r2``. Groups with no training rows or no test rows are omitted.
    """
    schema = keyed_schema(sums.select(*keys).schema, _MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        moments = group.to_pylist()
        train_moments = [row for row in moments if row["is_train"]]
        test_moments = [row for row in moments if not row["is_train"]]
        if not train_moments or not test_moments:
            return arrow_schema.empty_table()
        train = _merge_stats(train_moments)
        test = _merge_stats(test_moments)
        models = [
            moments[0] | _fit_and_evaluate(train, test, penalty)
            for penalty in penalties
        ]
        return pa.Table.from_pylist(models, arrow_schema)

    return sums.groupBy(*keys).applyInArrow(fit_group, schema)


class _SummaryStats(NamedTuple):
    """Sufficient statistics. The label is column 0, and constant columns have zero covariance."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray


def _merge_stats(partial_stats: Sequence[Mapping]) -> _SummaryStats:
    """Merge partial statistics, summing the within-group and between-group covariance."""

    def stack_field(name: str) -> np.ndarray:
        return np.array([stats[name] for stats in partial_stats])

    counts = stack_field("row_count")
    mins = stack_field("lows").min(axis=0)
    fractions = counts / counts.sum()
    has_variance = mins < stack_field("highs").max(axis=0)
    means = np.where(has_variance, fractions @ stack_field("means"), mins)
    offsets = stack_field("means") - means
    within_cov = np.tensordot(fractions, stack_field("covariance"), axes=1)
    covariance = (within_cov + fractions * offsets.T @ offsets) * np.outer(
        has_variance, has_variance
    )
    return _SummaryStats(int(counts.sum()), means, covariance)


def _solve(train: _SummaryStats, penalty: float) -> tuple[float, np.ndarray]:
    """Solve the normal equations and return the intercept and unscaled weights.

    With all columns standardized, the weights solve ``(R + penalty / t) w = r``, where R is the
    feature correlation matrix, r holds the feature-label correlations, and t is the label's
    standard deviation.
    """
    std = np.sqrt(train.covariance.diagonal().clip(0))
    scale = 1 / np.where(std > 0, std, np.inf)
    correlation = train.covariance * np.outer(scale, scale)
    normal_matrix = correlation[1:, 1:] + penalty * scale[0] * np.eye(len(scale) - 1)
    weights = (
        np.linalg.lstsq(normal_matrix, correlation[1:, 0], rcond=None)[0]
        * scale[1:]
        * std[0]
    )
    return float(train.means[0] - weights @ train.means[1:]), weights


def _fit_and_evaluate(
    train: _SummaryStats, test: _SummaryStats, penalty: float
) -> dict:
    intercept, weights = _solve(train, penalty)
    # The residual is linear in the columns, so its mean and variance follow from their moments.
    residual_coefs = np.r_[-1, weights]
    mse = (
        max(residual_coefs @ test.covariance @ residual_coefs, 0)
        + (intercept + residual_coefs @ test.means) ** 2
    )
    label_variance = test.covariance[0, 0]
    return {
        "penalty": penalty,
        "train_rows": train.rows,
        "test_rows": test.rows,
        "intercept": intercept,
        "weights": weights,
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / label_variance if label_variance > 0 else None,
    }
