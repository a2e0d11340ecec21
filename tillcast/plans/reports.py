"""Dashboard tables and evaluation metrics for predictions uploaded by planners."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numbers import is_finite
from tillcast.jobs.dashboard import DAILY_PREVIEW_ROWS, preview_forecasts
from tillcast.operators import metrics, predictions, roc
from tillcast.operators.features import with_features
from tillcast.plans.inputs import STORE_KEYS, read_forecast_uploads, read_growth_uploads
from tillcast.plans.series import store_daily_series


def store_daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest rows of each store's feature table."""
    # Features never depend on later rows, so the series can be truncated before computing them.
    series_df = store_daily_series(spark, data_dir)
    preview_df = predictions.get_earliest_rows(
        series_df, STORE_KEYS, DAILY_PREVIEW_ROWS
    ).drop("place")
    return with_features(preview_df, STORE_KEYS)


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 earliest rows of each uploaded forecast."""
    preview_df = preview_forecasts(
        read_forecast_uploads(spark, data_dir, "future"), STORE_KEYS
    )
    return preview_df.select("upload_id", "place", *STORE_KEYS, "date", "prediction")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join uploaded holdout predictions to each store's actual revenue."""
    uploads_df = read_forecast_uploads(spark, data_dir, "holdout").drop("uploaded_at")
    joined_df = predictions.with_actuals(
        uploads_df, store_daily_series(spark, data_dir), STORE_KEYS
    )
    return joined_df.select(
        "upload_id", *STORE_KEYS, "date", "daily_revenue", "prediction"
    )


def revenue_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot actual and predicted revenue to long format for a two-line chart."""
    return predictions.unpivot_actual_and_predicted(
        actual_vs_predicted(spark, data_dir)
    )


def growth_probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded growth predictions with the probability string parsed as a number."""
    parsed_df = predictions.with_growth_probability(
        read_growth_uploads(spark, data_dir)
    )
    return parsed_df.select(
        "upload_id", *STORE_KEYS, "date", "prob_growth", "prediction"
    )


def uploaded_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for each upload of holdout predictions."""
    scored_df = actual_vs_predicted(spark, data_dir).where(is_finite("prediction"))
    return metrics.regression_metrics(scored_df, ["upload_id"])


def uploaded_growth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and accuracy of the uploaded growth predictions per store."""
    return roc.classification_metrics(
        _load_growth_with_actuals(spark, data_dir), STORE_KEYS
    )


def growth_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the uploaded growth probabilities for threshold selection."""
    return roc.roc_curve(_load_growth_with_actuals(spark, data_dir))


def approx_growth_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the growth uploads' ROC AUC to within 0.003, in one pass and without a sort."""
    return roc.approximate_auc(_load_growth_with_actuals(spark, data_dir))


def growth_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the uploaded growth probabilities with the observed frequency of growth."""
    return metrics.compute_calibration(_load_growth_with_actuals(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of past forecasts by horizon in days."""
    return predictions.error_by_horizon(_load_forecasts_with_actuals(spark, data_dir))


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error percentiles of past forecasts by horizon, as error bands for new forecasts."""
    return predictions.error_percentiles_by_horizon(
        _load_forecasts_with_actuals(spark, data_dir)
    )


def _load_growth_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads_df = growth_probability_series(spark, data_dir)
    return predictions.with_actual_growth(
        uploads_df, store_daily_series(spark, data_dir), STORE_KEYS
    )


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = predictions.with_days_ahead(
        read_forecast_uploads(spark, data_dir, "future")
    )
    return predictions.with_actuals(
        forecasts_df, store_daily_series(spark, data_dir), STORE_KEYS
    )
