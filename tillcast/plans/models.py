"""Training, evaluation and forecasting queries for the revenue, growth and demand models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub

from tillcast.jobs.forecast import export_recursive_forecast
from tillcast.models.logistic import classify_per_series
from tillcast.models.pooled import fit_logistic, fit_ridge
from tillcast.models.replay import replay_holdout
from tillcast.models.ridge import fit_ridge_per_series, solve_ridge
from tillcast.models.specs import GROWTH_SPEC, REVENUE_SPEC, ModelSpec
from tillcast.models.validation import (
    backtest,
    compute_horizon_errors,
    search_penalties,
)
from tillcast.operators.diagnostics import compare_to_baselines, detect_anomalies
from tillcast.operators.features import (
    CALENDAR_FEATURES,
    holdout_rows,
    training_rows,
    build_training_table,
    with_train_test_split,
)
from tillcast.operators.subtotals import aggregate_with_totals
from tillcast.plans.features import DEMAND_LOOKBACK, leak_free_store_features
from tillcast.plans.inputs import PRODUCT_KEYS, STORE_KEYS, transactions, with_territory
from tillcast.plans.series import daily_series
from tillcast.runtime import materialize, new_scratch_path
from tillcast.sources.results import write_parquet

DEMAND_SPEC = ModelSpec(
    DEMAND_LOOKBACK.measure, (*CALENDAR_FEATURES, *DEMAND_LOOKBACK.features)
)


def revenue_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge regression coefficients for chain-wide daily revenue."""
    return solve_ridge(
        training_rows(build_training_table(daily_series(spark, data_dir)))
    ).terms(spark)


def revenue_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual chain-wide revenue on the holdout set (the last 20% of days)."""
    input_df = build_chain_model_input(spark, data_dir, REVENUE_SPEC)
    scored_df = fit_ridge(training_rows(input_df)).predict(holdout_rows(input_df))
    return scored_df.select("date", "daily_revenue", "prediction")


def growth_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients for chain-wide day-over-day growth."""
    return fit_logistic(
        training_rows(build_chain_model_input(spark, data_dir, GROWTH_SPEC))
    ).terms(spark)


def growth_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chain-wide growth class and probability on the holdout set (the last 20% of days)."""
    input_df = build_chain_model_input(spark, data_dir, GROWTH_SPEC)
    scored_df = fit_logistic(training_rows(input_df)).classify(holdout_rows(input_df))
    return scored_df.select(
        "date", "daily_revenue", "prev_revenue", "prediction", "prob_growth"
    )


def leak_free_revenue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one-day-ahead revenue on each store's holdout set with a leak-free pooled model."""
    return _predict_holdout(spark, data_dir).select(
        *STORE_KEYS, "date", "daily_revenue", "prediction"
    )


def leak_free_growth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict growth probability on each store's holdout set with a leak-free pooled model."""
    input_df = build_store_model_input(spark, data_dir, GROWTH_SPEC)
    scored_df = fit_logistic(training_rows(input_df)).classify(holdout_rows(input_df))
    return scored_df.select(*STORE_KEYS, "date", "growth", "prediction", "prob_growth")


def per_store_revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one revenue model per store, along with its holdout error."""
    models_df = fit_ridge_per_series(
        leak_free_store_features(spark, data_dir), STORE_KEYS
    )
    return write_parquet(models_df, new_scratch_path(spark, "store-models"))


def per_store_growth_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one classifier per store and predict growth probability on its holdout set."""
    return classify_per_series(leak_free_store_features(spark, data_dir), STORE_KEYS)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled revenue model with naive baselines for each store."""
    return compare_to_baselines(_predict_holdout(spark, data_dir), STORE_KEYS)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent store-days whose revenue deviates sharply from the pooled model's prediction."""
    features_df = leak_free_store_features(spark, data_dir)
    input_df = _materialize_model_input(
        features_df, REVENUE_SPEC, *STORE_KEYS, "num_transactions"
    )
    anomalies_df = detect_anomalies(
        solve_ridge(training_rows(input_df)).predict(input_df), STORE_KEYS
    )
    return anomalies_df.select(
        *STORE_KEYS, "date", "daily_revenue", "num_transactions", "prediction", "score"
    )


def point_in_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's holdout predictions with those using only data known by 06:00 that day."""
    return replay_holdout(transactions(spark, data_dir), STORE_KEYS)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pooled revenue model on five consecutive 30-day folds, refitting before each."""
    return backtest(
        build_store_model_input(spark, data_dir, REVENUE_SPEC), folds=5, days=30
    )


def revenue_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each penalty on the last 20% of training days, without using the holdout set."""
    train_df = training_rows(leak_free_store_features(spark, data_dir))
    return search_penalties(with_train_test_split(train_df, STORE_KEYS))


def forecast_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of recursive and calendar-only store forecasts by horizon."""
    return compute_horizon_errors(
        build_store_model_input(spark, data_dir, REVENUE_SPEC), STORE_KEYS
    )


def recursive_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a 30-day revenue forecast per store; predictions feed the next day's features."""
    lines_df = transactions(spark, data_dir)
    path = new_scratch_path(spark, "store-forecast")
    return export_recursive_forecast(lines_df, path, STORE_KEYS)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a 30-day unit forecast per product, using one model pooled over all products."""
    lines_df = transactions(spark, data_dir)
    path = new_scratch_path(spark, "demand-forecast")
    return export_recursive_forecast(
        lines_df, path, PRODUCT_KEYS, spec=DEMAND_SPEC, history=DEMAND_LOOKBACK
    )


def territory_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum store forecasts by territory and overall for dates after the chain's last sale."""
    forecast_df = recursive_store_forecast(spark, data_dir)
    last_sale_date = forecast_df.agg(F.max(date_sub("date", "days_ahead"))).scalar()
    return aggregate_with_totals(
        with_territory(forecast_df.where(col("date") > last_sale_date), data_dir),
        "territory",
        ["date"],
        count("*").alias("store_count"),
        F.sum("prediction").alias("prediction"),
    )


def build_chain_model_input(
    spark: SparkSession, data_dir: str, spec: ModelSpec
) -> DataFrame:
    """Build the training and scoring input for a model of the chain-wide series."""
    return _materialize_model_input(
        build_training_table(daily_series(spark, data_dir)), spec, "daily_revenue"
    )


def build_store_model_input(
    spark: SparkSession, data_dir: str, spec: ModelSpec
) -> DataFrame:
    """Build the leak-free training and scoring input for a model of the per-store series."""
    return _materialize_model_input(
        leak_free_store_features(spark, data_dir), spec, *STORE_KEYS
    )


def _materialize_model_input(
    df: DataFrame, spec: ModelSpec, *extra_columns: str
) -> DataFrame:
    # Pruning the invoice count here removes its shuffle from the upstream aggregation.
    return materialize(
        df.select(*dict.fromkeys([*extra_columns, "date", "is_train", *spec.columns]))
    )


def _predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    input_df = build_store_model_input(spark, data_dir, REVENUE_SPEC)
    return solve_ridge(training_rows(input_df)).predict(holdout_rows(input_df))
