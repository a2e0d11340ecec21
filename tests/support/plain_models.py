"""Brute-force reference models, implemented directly from their objectives. Rows are dicts."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

import numpy as np

REVENUE_FEATURES = "day_index lag_1 lag_2 lag_3 lag_7 rolling_avg_3 rolling_avg_7 month day_of_week".split()
GROWTH_FEATURES = (
    "day_index prev_revenue lag_1 lag_7 rolling_avg_3 month day_of_week".split()
)


@dataclass
class Model:
    intercept: float
    weights: dict

    def value(self, row):
        return self.intercept + sum(
            weight * row[name] for name, weight in self.weights.items()
        )

    def chance(self, row):
        return float(1 + np.tanh(self.value(row) / 2)) / 2

    def terms(self):
        return [*self.weights.items(), ("intercept", self.intercept)]


def ridge(rows, features=REVENUE_FEATURES, label="daily_revenue", penalty=0.01):
    """Fit ridge regression by least squares, adding one L2 penalty row per feature."""
    inputs = _feature_matrix(rows, features)
    labels = _feature_matrix(rows, [label])[:, 0]
    non_constant = np.ptp(inputs, axis=0) > 0
    weights = np.zeros(len(features))
    if np.ptp(labels) > 0:
        centred = (inputs - inputs.mean(axis=0))[:, non_constant]
        penalty_scale = np.sqrt(len(rows) * penalty / labels.std())
        design = np.vstack([centred, penalty_scale * np.diag(centred.std(axis=0))])
        target = np.r_[labels - labels.mean(), np.zeros(non_constant.sum())]
        weights[non_constant] = np.linalg.lstsq(design, target, rcond=None)[0]
    return _build_model(labels.mean(), weights, inputs, features)


def logistic(rows, features=GROWTH_FEATURES, penalty=0.01):
    """Fit logistic regression with an L2 penalty by running gradient descent to convergence."""
    inputs = _feature_matrix(rows, features)
    labels = _feature_matrix(rows, ["growth"])[:, 0]
    if np.ptp(labels) == 0:
        return Model(
            float("inf" if labels[0] else "-inf"), dict.fromkeys(features, 0.0)
        )
    scale = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0, ddof=1), np.inf)
    design = np.c_[np.ones(len(rows)), (inputs - inputs.mean(axis=0)) / scale]
    coefficients = np.zeros(design.shape[1])
    gradient = np.ones(1)
    while np.abs(gradient).max() > 1e-11:
        errors = 1 / (1 + np.exp(-design @ coefficients)) - labels
        gradient = design.T @ errors / len(rows) + penalty * np.r_[0, coefficients[1:]]
        coefficients -= gradient
    return _build_model(coefficients[0], coefficients[1:] / scale, inputs, features)


def split(rows):
    return [r for r in rows if r["is_train"]], [r for r in rows if not r["is_train"]]


def group_series(rows, key):
    """Group rows by key, with each group sorted by date."""
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["date"]):
        series[row[key]].append(row)
    return series


def with_label_and_split(series):
    """Sort one series by date and add ``prev_revenue``, ``growth`` and ``is_train``."""
    return [
        row
        | {"prev_revenue": row["lag_1"], "is_train": i < len(series) * 4 // 5}
        | {"growth": float(i > 0 and row["daily_revenue"] > row["lag_1"])}
        for i, row in enumerate(sorted(series, key=lambda row: row["date"]))
    ]


def rmse_and_r2(rows, predict):
    labels = np.array([row["daily_revenue"] for row in rows])
    mse = float(np.mean((labels - [predict(row) for row in rows]) ** 2))
    return mse**0.5, float(1 - mse / labels.var()) if np.ptp(labels) else None


def roc_auc(scores, labels):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.array(scores)
    labels = np.array(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [
                np.mean((score > negatives) + (score == negatives) / 2)
                for score in positives
            ]
        )
    )


def zero_history_forecast(model, series, horizon=30):
    """Return (date, prediction) for each future day, with lag and rolling features set to 0."""
    dates = [
        series[-1]["date"] + timedelta(days_ahead)
        for days_ahead in range(1, horizon + 1)
    ]
    return [
        (date, model.value(defaultdict(float, _calendar_features(date, series))))
        for date in dates
    ]


def reference_recursive_forecast(
    model, series, measure="daily_revenue", lags=(1, 2, 3, 7), horizon=30
):
    """Return (date, days ahead, prediction) rows, appending each prediction to the full history."""
    values = [record[measure] for record in series]
    forecast = []
    for days_ahead in range(1, horizon + 1):
        date = series[-1]["date"] + timedelta(days_ahead)
        row = _calendar_features(date, series)
        row |= {f"lag_{lag}": values[-lag] if lag <= len(values) else 0 for lag in lags}
        row |= {f"rolling_avg_{n}": sum(values[-n:]) / len(values[-n:]) for n in (3, 7)}
        values.append(model.value(row))
        forecast.append((date, days_ahead, values[-1]))
    return forecast


def _calendar_features(date, series):
    elapsed = date - series[0]["date"]
    return {
        "day_index": elapsed.days,
        "month": date.month,
        "day_of_week": date.isoweekday(),
    }


def _feature_matrix(rows, columns):
    return np.array([[row[name] for name in columns] for row in rows], float)


def _build_model(centred_intercept, weights, inputs, features):
    intercept = float(centred_intercept - weights @ inputs.mean(axis=0))
    return Model(intercept, dict(zip(features, weights.tolist())))
