"""Distributed training of a single pooled model with MLlib.

Models are saved as a standard ``PipelineModel`` that any Spark application can load. For scoring
here, feature scaling is folded into the weights so the model becomes a plain column expression.
MLlib scans the input several times, so materialize it first.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tillcast.models.linear import LinearModel
from tillcast.models.specs import GROWTH_SPEC, REVENUE_SPEC, ModelSpec


@dataclass(frozen=True)
class PooledModel(LinearModel):
    """A linear model with its fitted MLlib pipeline, which has no stages if untrained."""

    fitted: PipelineModel

    def save(self, path: str) -> None:
        """Save the pipeline, including its scaler, overwriting any existing model at ``path``."""
        self.fitted.write().overwrite().save(path)


def fit_ridge(rows: DataFrame, spec: ModelSpec = REVENUE_SPEC) -> PooledModel:
    """Fit a ridge regression by solving the normal equations exactly."""
    return _fit(LinearRegression(solver="normal"), rows, spec)


def fit_logistic(rows: DataFrame, spec: ModelSpec = GROWTH_SPEC) -> PooledModel:
    """Fit an L2-regularized logistic regression. With only one class, the intercept is infinite."""
    return _fit(LogisticRegression(family="binomial", tol=1e-9), rows, spec)


def load_model(path: str) -> PooledModel:
    """Load a model written by :meth:`PooledModel.save`."""
    return _to_unscaled_model(PipelineModel.load(path))


def _fit(
    estimator: LinearRegression | LogisticRegression, rows: DataFrame, spec: ModelSpec
) -> PooledModel:
    if rows.isEmpty():
        return _to_unscaled_model(PipelineModel([]))
    stages = [
        VectorAssembler(inputCols=list(spec.features), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        estimator.setLabelCol(spec.label).setRegParam(spec.penalty),
    ]
    return _to_unscaled_model(Pipeline(stages=stages).fit(rows))


def _to_unscaled_model(pipeline: PipelineModel) -> PooledModel:
    if not pipeline.stages:
        return PooledModel({}, 0.0, pipeline)
    assembler, scaler, model = pipeline.stages
    std = scaler.std.toArray()
    weights = model.coefficients.toArray() / np.where(std > 0, std, np.inf)
    intercept = float(model.intercept - weights @ scaler.mean.toArray())
    return PooledModel(
        dict(zip(assembler.getInputCols(), weights.tolist())), intercept, pipeline
    )
