"""Feature tables and feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.models.specs import GROWTH_SPEC, REVENUE_SPEC
from tillcast.operators import diagnostics
from tillcast.operators.autocorrelation import compute_autocorrelations
from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    INCLUSIVE_LOOKBACK,
    LookbackSpec,
    training_rows,
    build_training_table,
    with_features,
    with_train_test_split,
    with_split_sizes,
)
from tillcast.operators.future import DEFAULT_HORIZON, build_future_features
from tillcast.operators.moments import compute_correlations
from tillcast.operators.series import build_dense_series, transaction_date_bounds
from tillcast.plans.inputs import PRODUCT_KEYS, STORE_KEYS, transactions
from tillcast.plans.series import daily_series, store_daily_series
from tillcast.runtime import materialize, new_scratch_path
from tillcast.sources.results import write_json

DEMAND_LOOKBACK = LookbackSpec(
    "daily_quantity", lags=(1, 7, 14, 28), include_current=False
)


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain's daily series with calendar, lag and rolling features."""
    return with_features(daily_series(spark, data_dir))


def store_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features, growth label and train/test flag for each store and day."""
    return build_training_table(
        store_daily_series(spark, data_dir), STORE_KEYS, INCLUSIVE_LOOKBACK
    )


def leak_free_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store training table with rolling means over prior days only, to avoid target leakage."""
    return build_training_table(
        store_daily_series(spark, data_dir), STORE_KEYS, EXCLUSIVE_LOOKBACK
    )


def product_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units per product, with lags of up to four weeks."""
    series = build_dense_series(transactions(spark, data_dir), PRODUCT_KEYS)
    daily_units = series.select(*PRODUCT_KEYS, "date", DEMAND_LOOKBACK.measure)
    return with_features(daily_units, PRODUCT_KEYS, DEMAND_LOOKBACK)


def store_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store's date bounds and split sizes as JSON and read them back."""
    metadata = with_split_sizes(
        transaction_date_bounds(transactions(spark, data_dir), STORE_KEYS)
    )
    date_string_cols = {
        name: col(name).cast("string") for name in ("min_date", "max_date")
    }
    return write_json(
        metadata.withColumns(date_string_cols), new_scratch_path(spark, "metadata")
    )


def store_future_features(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Build each store's features over the forecast horizon, with lookback features set to zero."""
    return build_future_features(
        transaction_date_bounds(transactions(spark, data_dir), STORE_KEYS),
        STORE_KEYS,
        horizon,
    )


def standardized_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue model's features as an array, standardised on training statistics only."""
    passthrough_cols = (*STORE_KEYS, "date", "is_train")
    features = materialize(
        store_training_table(spark, data_dir).select(
            *passthrough_cols, *REVENUE_SPEC.features
        )
    )
    return diagnostics.with_standardized_features(
        features, REVENUE_SPEC.features
    ).select(*passthrough_cols, "features")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among all features and labels to detect redundancy and leakage."""
    train_df = training_rows(store_training_table(spark, data_dir))
    return compute_correlations(train_df, {*REVENUE_SPEC.columns, *GROWTH_SPEC.columns})


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each store's lags and rolling means between training and hold-out sets."""
    return diagnostics.compute_feature_drift(
        store_training_table(spark, data_dir), INCLUSIVE_LOOKBACK.features, STORE_KEYS
    )


def revenue_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each store's training revenue at lags of 1 to 28 days."""
    series = with_train_test_split(store_daily_series(spark, data_dir), STORE_KEYS)
    return compute_autocorrelations(training_rows(series), STORE_KEYS)
