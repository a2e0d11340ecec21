"""Retrain the revenue model on newer sales and promote it only if it performs better."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillcast.models.forecast import recursive_forecast
from tillcast.models.pooled import fit_ridge
from tillcast.models.specs import REVENUE_SPEC
from tillcast.models.versions import ModelRegistry
from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    holdout_rows,
    training_rows,
    build_training_table,
)
from tillcast.operators.future import (
    DEFAULT_HORIZON,
    validate_horizon,
    get_series_tails,
)
from tillcast.operators.keyed import full_outer_join_all
from tillcast.operators.metrics import rmse
from tillcast.operators.series import build_dense_series
from tillcast.runtime import materialize
from tillcast.sources.results import write_parquet


def refresh_revenue_model(
    lines: DataFrame,
    registry_dir: str,
    keys: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Fit a pooled model on lagged features of ``lines`` and compare it with the current model.

    Both are evaluated on the same holdout set. The new model is promoted if its overall RMSE is
    strictly lower, or if ``registry_dir`` has no trained model yet. Both errors and the decision
    are logged, and ``registry_dir/forecast`` is overwritten with a recursive forecast from the
    selected model. Returns ``test_rows``, ``old_rmse``, ``new_rmse``, ``forecast_total`` and
    ``promoted`` for each series, or an empty DataFrame if there is no training data.
    """
    validate_horizon(horizon)
    registry = ModelRegistry(lines.sparkSession, registry_dir)
    features_df = build_revenue_features(lines, keys)
    old_model = registry.current()
    new_model = fit_ridge(training_rows(features_df))
    old_prediction = (
        old_model.value()
        if old_model and old_model.weights
        else lit(None).cast("double")
    )
    scored_df = new_model.predict(holdout_rows(features_df)).withColumn(
        "old_prediction", old_prediction
    )
    rmse_exprs = rmse(prediction="old_prediction").alias("old_rmse"), rmse().alias(
        "new_rmse"
    )

    old_rmse, new_rmse = scored_df.agg(*rmse_exprs).first()
    promoted = new_rmse is not None and (old_rmse is None or new_rmse < old_rmse)
    registry.record(new_model, promoted, old_rmse, new_rmse)
    selected_model = registry.current() or new_model
    forecast_df = recursive_forecast(
        get_series_tails(features_df, keys), selected_model, keys, horizon
    )
    forecast_df = write_parquet(forecast_df, f"{registry_dir}/forecast")

    comparison_df = scored_df.groupBy(*keys).agg(
        count("*").alias("test_rows"), *rmse_exprs
    )
    totals_df = forecast_df.groupBy(*keys).agg(
        F.sum("prediction").alias("forecast_total")
    )
    summary_dfs = [comparison_df.withColumn("promoted", lit(promoted)), totals_df]
    return full_outer_join_all(summary_dfs, keys).where("new_rmse IS NOT NULL")


def build_revenue_features(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Materialize the revenue model's training and scoring features, using only prior days."""
    features_df = build_training_table(
        build_dense_series(lines, keys), keys, EXCLUSIVE_LOOKBACK
    )
    return materialize(
        features_df.select(*keys, "date", "is_train", *REVENUE_SPEC.columns)
    )
