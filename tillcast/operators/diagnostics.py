"""Training table diagnostics: feature drift, baseline comparison and anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tillcast.operators.features import training_rows
from tillcast.operators.keyed import full_series_window
from tillcast.operators.metrics import rmse, is_non_constant

# Maps each naive baseline to the feature column used as its prediction.
NAIVE_BASELINES = {
    "yesterday": "lag_1",
    "last_week": "lag_7",
    "week_mean": "rolling_avg_7",
}
# Revenue is reported to the cent, so a smaller standard deviation is just rounding noise.
_MIN_SPREAD = 0.01


def with_standardized_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` array of z-scores based on the training mean and standard deviation.

    Features that are constant in the training set are 0 for all rows. The input is scanned
    twice, so materialize it first.
    """
    train_stats_df = training_rows(df).agg(
        *[
            when(is_non_constant(name), array(avg(name), stddev_samp(name)))
            for name in features
        ]
    )
    z_scores = [
        (col(name) - stats[0]) / stats[1] if stats else lit(0.0)
        for name, stats in zip(features, train_stats_df.first())
    ]
    return df.withColumn("features", array(*z_scores))


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's train-to-holdout mean shift, in training standard deviations."""
    train_value = when(col("is_train"), col("value"))
    train_mean = avg(train_value)
    train_sd = when(is_non_constant(train_value), stddev_samp(train_value)).when(
        count(train_value) > 1, 0.0
    )
    test_mean = avg(when(~col("is_train"), col("value")))
    return (
        df.unpivot([*keys, "is_train"], list(features), "feature", "value")
        .groupBy(*keys, "feature")
        .agg(
            train_mean.alias("train_mean"),
            train_sd.alias("train_sd"),
            test_mean.alias("test_mean"),
            try_divide(test_mean - train_mean, train_sd).alias("shift"),
        )
    )


def compare_to_baselines(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the RMSE of ``prediction`` and of each baseline in ``NAIVE_BASELINES``."""
    prediction_cols = {"model": "prediction", **NAIVE_BASELINES}
    rmse_exprs = [
        rmse(prediction=column).alias(f"{name}_rmse")
        for name, column in prediction_cols.items()
    ]
    return scored_df.groupBy(*keys).agg(count("*").alias("test_rows"), *rmse_exprs)


def detect_anomalies(
    scored_df: DataFrame, keys: Sequence[str] = (), threshold: float = 3.0
) -> DataFrame:
    """Return the holdout days whose absolute ``score`` exceeds ``threshold``.

    The score is the z-score of the residual (revenue minus ``prediction``) relative to the series'
    training residuals. Series with near-constant training residuals produce no anomalies.
    """
    residual = col("daily_revenue") - col("prediction")
    train_residual = when(col("is_train"), residual)
    window = full_series_window(keys)
    mean = avg(train_residual).over(window)
    stddev = stddev_samp(train_residual).over(window)
    z_score = when(stddev >= _MIN_SPREAD, (residual - mean) / stddev)
    return scored_df.withColumn("score", z_score).where(
        ~col("is_train") & (F.abs("score") > threshold)
    )
