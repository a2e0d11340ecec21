"""Fitted linear models as column expressions, so scoring runs inside whole-stage codegen."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, explode, lit, map_from_arrays

from tillcast.functions.names import quoted_col


@dataclass(frozen=True)
class LinearModel:
    """A linear model with per-feature ``weights`` and an ``intercept``, for unscaled features.

    A model fitted on no rows has no weights, so its terms and predictions are empty.
    """

    weights: Mapping[str, float]
    intercept: float

    def value(self, features: Mapping[str, Column] | None = None) -> Column:
        """Return the linear predictor over the feature columns or the given expressions."""
        features = features or {name: quoted_col(name) for name in self.weights}
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the linear predictor as ``prediction``, without rounding or clipping."""
        return self.if_trained(df).withColumn("prediction", self.value())

    def classify(self, df: DataFrame) -> DataFrame:
        """Add :func:`growth_prediction_columns`, treating the linear predictor as log-odds."""
        return self.if_trained(df).withColumns(growth_prediction_columns(self.value()))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one (``term``, ``weight``) row per feature, plus one for the intercept."""
        terms = {**self.weights, "intercept": self.intercept}
        weight_map = map_from_arrays(lit(list(terms)), lit(list(terms.values())))
        single_row_df = self.if_trained(spark.range(1, numPartitions=1))
        return single_row_df.select(explode(weight_map).alias("term", "weight"))

    def if_trained(self, df: DataFrame) -> DataFrame:
        """Return ``df``, or an empty DataFrame with the same schema if the model is untrained."""
        return df if self.weights else df.where("false")


def growth_prediction_columns(log_odds: Column) -> dict[str, Column]:
    """Convert log-odds to ``prob_growth`` and a binary ``prediction`` (1.0 if it exceeds 0.5)."""
    probability = 1 / (1 + exp(-log_odds))
    return {
        "prediction": (probability > 0.5).cast("double"),
        "prob_growth": probability,
    }
