"""Run the batch jobs on the standard tables, each writing to a new folder in the shared scratch area."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval

from tillcast.jobs import forecast
from tillcast.jobs.dashboard import build_dashboard, build_timeline
from tillcast.jobs.incremental import FeatureTable, ForecastTable
from tillcast.jobs.intake import Intake
from tillcast.jobs.refresh import refresh_revenue_model, build_revenue_features
from tillcast.jobs.saved_models import forecast_again, score_with_saved_models
from tillcast.models.pooled import fit_logistic, fit_ridge
from tillcast.models.specs import REVENUE_SPEC
from tillcast.models.versions import ModelRegistry
from tillcast.operators.cleaning import clean_lines
from tillcast.operators.features import training_rows
from tillcast.plans.cleaning import clean_by_column_name
from tillcast.plans.features import store_training_table
from tillcast.plans.inputs import (
    STORE_KEYS,
    STORE_KEY_SCHEMA,
    read_raw_lines,
    read_forecast_uploads,
    read_growth_uploads,
)
from tillcast.plans.models import build_chain_model_input
from tillcast.plans.series import store_daily_series
from tillcast.runtime import materialize, run_concurrently, new_scratch_path
from tillcast.sources.results import (
    DAILY_SALES,
    FORECAST,
    GROWTH_HOLDOUT,
    REVENUE_HOLDOUT,
    ResultsFolder,
    write_csv,
)
from tillcast.sources.tables import EXPORT_COLUMNS, read_table, table_path

LATE_ARRIVAL_DAYS = 30
MODEL_AGE_DAYS = 180


def sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on the chain's invoice lines as one series and return its metrics."""
    input_path = table_path(data_dir, "invoice_lines")
    return forecast.run_forecast_job(
        spark, input_path, new_scratch_path(spark, "results")
    )


def store_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job with per-store series and pooled models, and return per-store metrics."""
    input_path = table_path(data_dir, "invoice_lines")
    return forecast.run_forecast_job(
        spark, input_path, new_scratch_path(spark, "results"), keys=STORE_KEYS
    )


def recursive_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-store job with a recursive forecast and features from prior days only."""
    input_path = table_path(data_dir, "invoice_lines")
    output_dir = new_scratch_path(spark, "results")
    return forecast.run_forecast_job(
        spark, input_path, output_dir, keys=STORE_KEYS, recursive=True
    )


def results_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain-level forecast job and build the dashboard data from its results folder."""
    output_dir = new_scratch_path(spark, "results")
    forecast.run_forecast_job(spark, table_path(data_dir, "invoice_lines"), output_dir)
    return build_dashboard(spark, output_dir).drop("upload_id")


def workbook_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on the workbooks and return its output as a daily timeline."""
    return _run_job_on_exports(spark, table_path(data_dir, "workbook_files"))


def csv_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on the CSV exports and return its output as a daily timeline."""
    return _run_job_on_exports(spark, table_path(data_dir, "csv_files"))


def forecast_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the chain's next 30 days from a saved revenue model and saved series bounds."""
    results = ResultsFolder(new_scratch_path(spark, "results"))
    features = build_chain_model_input(spark, data_dir, REVENUE_SPEC)
    run_concurrently(
        spark,
        lambda: fit_ridge(training_rows(features)).save(results.revenue_model),
        lambda: forecast.save_series_bounds(features, results),
    )
    return forecast_again(spark, results.root)


def score_feed_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store-day of the order feed with saved models trained on the invoice lines."""
    results = ResultsFolder(new_scratch_path(spark, "results"))
    features = materialize(
        store_training_table(spark, data_dir).drop("num_transactions")
    )
    run_concurrently(
        spark,
        lambda: fit_logistic(training_rows(features)).save(results.growth_model),
        lambda: fit_ridge(training_rows(features)).save(results.revenue_model),
        lambda: forecast.save_series_bounds(features, results, STORE_KEYS),
    )
    orders = clean_by_column_name(spark, data_dir)
    return score_with_saved_models(orders, results.root, STORE_KEYS)


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a six-month-old store model with a retrained one and forecast with the better model."""
    registry_dir = new_scratch_path(spark, "models")
    raw_lines = read_raw_lines(spark, data_dir)
    arrived_by_cutoff = _arrived_by_cutoff(
        read_table(spark, data_dir, "invoice_lines"), "loaded_at", MODEL_AGE_DAYS
    )
    historical_features = build_revenue_features(
        clean_lines(raw_lines.where(arrived_by_cutoff)), STORE_KEYS
    )
    ModelRegistry(spark, registry_dir).install(
        fit_ridge(training_rows(historical_features))
    )
    return refresh_revenue_model(clean_lines(raw_lines), registry_dir, STORE_KEYS)


def daily_export_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily store sales to CSV as of a month ago, then overwrite with a rerun on all lines."""
    output_dir = new_scratch_path(spark, "results")
    raw_lines = read_raw_lines(spark, data_dir)
    arrived_by_cutoff = _arrived_by_cutoff(
        read_table(spark, data_dir, "invoice_lines"), "loaded_at"
    )
    forecast.export_daily_sales(
        clean_lines(raw_lines.where(arrived_by_cutoff)), output_dir, STORE_KEYS
    )
    return forecast.export_daily_sales(clean_lines(raw_lines), output_dir, STORE_KEYS)


def incremental_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store feature table as of a month ago, then merge in the lines loaded since."""
    table = FeatureTable(spark, new_scratch_path(spark, "features"), STORE_KEY_SCHEMA)
    raw_lines = read_raw_lines(spark, data_dir)
    arrived_by_cutoff = _arrived_by_cutoff(
        read_table(spark, data_dir, "invoice_lines"), "loaded_at"
    )
    table.merge(0, clean_lines(raw_lines.where(arrived_by_cutoff)))
    table.merge(1, clean_lines(raw_lines.where(~arrived_by_cutoff)))
    return table.read()


def latest_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert older uploads, then the last month's, and return the latest forecast per store and day."""
    table = ForecastTable(spark, new_scratch_path(spark, "forecasts"), STORE_KEY_SCHEMA)
    uploads = read_forecast_uploads(spark, data_dir, "future")
    arrived_by_cutoff = _arrived_by_cutoff(uploads, "uploaded_at")
    table.apply(uploads.where(arrived_by_cutoff))
    table.apply(uploads.where(~arrived_by_cutoff))
    return table.read()


def dashboard_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard data from the stores' daily CSV export and the planners' uploads."""
    output_dir = new_scratch_path(spark, "dashboard")
    results = ResultsFolder(f"{output_dir}/results")
    uploads = {
        REVENUE_HOLDOUT: read_forecast_uploads(spark, data_dir, "holdout").drop(
            "uploaded_at"
        ),
        GROWTH_HOLDOUT: read_growth_uploads(spark, data_dir),
        FORECAST: read_forecast_uploads(spark, data_dir, "future").drop("uploaded_at"),
    }
    upload_paths = {name: f"{output_dir}/uploads/{name}" for name in uploads}
    run_concurrently(
        spark,
        partial(
            write_csv, store_daily_series(spark, data_dir), results.table(DAILY_SALES)
        ),
        *[partial(write_csv, df, upload_paths[name]) for name, df in uploads.items()],
    )
    return build_dashboard(spark, results.root, upload_paths, STORE_KEY_SCHEMA)


def _run_job_on_exports(spark: SparkSession, input_path: str) -> DataFrame:
    output_dir = new_scratch_path(spark, "results")
    forecast.run_forecast_job(
        spark, input_path, output_dir, intake=Intake(EXPORT_COLUMNS)
    )
    return build_timeline(spark, output_dir)


def _arrived_by_cutoff(
    df: DataFrame, arrival_col: str, days: int = LATE_ARRIVAL_DAYS
) -> Column:
    """Return a predicate for rows that arrived at least ``days`` days before the latest arrival."""
    cutoff = F.max(arrival_col) - make_dt_interval(lit(days))
    # Use a literal of the column's own type so the predicate is pushed down to the Parquet reader.
    cutoff_str = df.agg(cutoff.cast("string")).first()[0]
    return col(arrival_col) <= lit(cutoff_str).cast(df.schema[arrival_col].dataType)
