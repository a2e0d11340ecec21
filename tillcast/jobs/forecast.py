"""Forecast job that reads raw sales lines and writes a results folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.functions.probability import format_probability
from tillcast.jobs.intake import Intake, read_transactions
from tillcast.models.forecast import calendar_forecast, recursive_forecast
from tillcast.models.pooled import fit_logistic, fit_ridge
from tillcast.models.ridge import solve_ridge
from tillcast.models.specs import REVENUE_SPEC, ModelSpec
from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    LookbackSpec,
    holdout_rows,
    training_rows,
    build_training_table,
    with_features,
    with_train_test_split,
    with_split_sizes,
)
from tillcast.operators.future import (
    DEFAULT_HORIZON,
    validate_horizon,
    get_series_tails,
)
from tillcast.operators.keyed import repartition_by_series, full_outer_join_all
from tillcast.operators.metrics import holdout_metrics
from tillcast.operators.roles import resolve_column
from tillcast.operators.series import (
    daily_totals,
    fill_gaps,
    series_bounds,
    rebalance_series,
)
from tillcast.runtime import materialize, run_concurrently
from tillcast.sources.results import (
    DAILY_SALES,
    FORECAST,
    GROWTH_HOLDOUT,
    REVENUE_HOLDOUT,
    ResultsFolder,
    read_csv,
    write_csv,
    write_json,
    write_parquet,
)
from tillcast.sources.scans import estimate_partition_count


def run_forecast_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    horizon: int = DEFAULT_HORIZON,
    keys: Sequence[str] = (),
    *,
    intake: Intake = Intake(),
    recursive: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Build daily series from raw sales lines, train and evaluate two models, and forecast.

    With ``keys`` there is one series per key, and both models are pooled over all series. By
    default, rolling means include the current day and the forecast uses no history. With
    ``recursive``, the models use only prior days and each prediction feeds into the next; use
    this mode for forecasts intended for planning.

    The input is cleaned once. Every output under ``output_dir`` is overwritten, so rerunning
    repairs an interrupted or stale run. Returns the written metrics, one row per series,
    or an empty DataFrame if no series is long enough to train on.
    """
    validate_horizon(horizon)
    results = ResultsFolder(output_dir)
    lines = read_transactions(
        spark, input_path, results.staging, intake, keys, other_columns=False
    )
    keys = [resolve_column(lines.columns, key) for key in keys]
    lookback = LookbackSpec(include_current=not recursive)
    features_df = materialize(
        build_training_table(_build_sorted_series(lines, keys), keys, lookback)
    )
    export = partial(_export, results, keys, single_file)

    revenue_model, growth_model, bounds_df, _ = run_concurrently(
        spark,
        partial(fit_ridge, training_rows(features_df)),
        partial(fit_logistic, training_rows(features_df)),
        partial(save_series_bounds, features_df, results, keys, recursive),
        partial(
            export,
            DAILY_SALES,
            features_df.drop("prev_revenue", "growth", "rownum", "is_train"),
        ),
    )

    growth_df = growth_model.classify(holdout_rows(features_df))
    growth_df = growth_df.withColumn(
        "probability", format_probability(col("prob_growth"))
    )
    revenue_df = revenue_model.predict(growth_df)
    forecast_fn = recursive_forecast if recursive else calendar_forecast
    partitioned_bounds_df = repartition_by_series(bounds_df, keys, in_key_order=True)
    forecast_df = forecast_fn(partitioned_bounds_df, revenue_model, keys, horizon).drop(
        "days_ahead"
    )
    base_columns = (*keys, "date", "daily_revenue")
    growth_columns = (*base_columns, "prev_revenue", "prediction", "probability")
    *_, metrics_df = run_concurrently(
        spark,
        partial(revenue_model.save, results.revenue_model),
        partial(growth_model.save, results.growth_model),
        partial(
            export, REVENUE_HOLDOUT, revenue_df.select(*base_columns, "prediction")
        ),
        partial(export, GROWTH_HOLDOUT, growth_df.select(*growth_columns)),
        partial(export, FORECAST, forecast_df),
        lambda: write_json(
            _build_metrics(bounds_df, revenue_df, forecast_df, keys), results.metrics
        ),
    )
    return metrics_df


def export_daily_sales(
    lines: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Overwrite only the daily sales table in a results folder, then read it back."""
    results = ResultsFolder(output_dir)
    daily_df = with_features(_build_sorted_series(lines, keys), keys)
    _export(results, keys, single_file, DAILY_SALES, daily_df)
    return read_csv(lines.sparkSession, results.table(DAILY_SALES), daily_df.schema)


def export_recursive_forecast(
    lines: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
    spec: ModelSpec = REVENUE_SPEC,
    history: LookbackSpec = EXCLUSIVE_LOOKBACK,
) -> DataFrame:
    """Overwrite a Parquet table with the forecast of any daily measure, and return that table.

    One ridge model is fitted on the training rows of all series. Only days with sales are
    materialized between fitting and forecasting; the much larger feature table is never stored.
    """
    validate_horizon(horizon)
    if spec.label != history.measure:
        raise ValueError(
            f"Predictions of {spec.label} cannot stand in for {history.measure}."
        )
    daily_df = materialize(
        daily_totals(lines, keys).select(*keys, "date", history.measure)
    )
    daily_df = rebalance_series(daily_df, keys, lines)
    features_df = with_train_test_split(
        with_features(fill_gaps(daily_df, keys), keys, history), keys
    )
    model = solve_ridge(training_rows(features_df), spec)
    tails_df = get_series_tails(daily_df, keys, history)
    return write_parquet(
        recursive_forecast(tails_df, model, keys, horizon, history), path
    )


def save_series_bounds(
    series: DataFrame,
    results: ResultsFolder,
    keys: Sequence[str] = (),
    recursive: bool = False,
) -> DataFrame:
    """Save each series' date bounds for later forecasts, plus recent values if ``recursive``."""
    bounds_df = (
        get_series_tails(series, keys) if recursive else series_bounds(series, keys)
    )
    return write_json(bounds_df, results.metadata)


def _build_sorted_series(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    daily_df = daily_totals(lines, keys)
    num_partitions = estimate_partition_count(lines)
    return fill_gaps(
        repartition_by_series(
            daily_df, keys, in_key_order=True, partitions=num_partitions
        ),
        keys,
    )


def _export(
    results: ResultsFolder,
    keys: Sequence[str],
    single_file: bool,
    name: str,
    rows: DataFrame,
) -> None:
    """Write sorted CSV without a global sort. Partitions must already be in key order."""
    rows = rows.repartition(1) if single_file else rows
    write_csv(rows.sortWithinPartitions(*keys, "date"), results.table(name))


def _build_metrics(
    bounds: DataFrame, holdout: DataFrame, forecast: DataFrame, keys: Sequence[str]
) -> DataFrame:
    date_columns = [col(name).cast("string") for name in ("min_date", "max_date")]
    summary_dfs = [
        with_split_sizes(bounds).select(
            *keys, *date_columns, "train_rows", "test_rows"
        ),
        holdout_metrics(holdout, keys),
        forecast.groupBy(*keys).agg(F.sum("prediction").alias("forecast_total")),
    ]
    return full_outer_join_all(summary_dfs, keys).where("rmse IS NOT NULL")
