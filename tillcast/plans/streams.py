"""Streaming jobs backfilled from the standard tables. Each returns its output once caught up.

By default, a job runs in a new subdirectory of the shared directory. Pass the ``folder`` of a
stopped run to resume it.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.pooled import fit_ridge
from tillcast.models.specs import REVENUE_SPEC
from tillcast.models.versions import ModelRegistry
from tillcast.operators.cleaning import clean_lines
from tillcast.operators.features import training_rows
from tillcast.plans.inputs import STORE_KEYS, filter_forecasts_by_kind
from tillcast.plans.models import build_store_model_input
from tillcast.runtime import run_concurrently, new_scratch_path
from tillcast.sources.tables import (
    FORECAST_UPLOADS_SCHEMA,
    INBOX_FILES_SCHEMA,
    INVOICE_LINES_SCHEMA,
    SALES_SCHEMA,
    table_path,
)
from tillcast.streaming.forecasts import (
    start_next_day_forecast_stream,
    start_forecast_tracking_stream,
)
from tillcast.streaming.ingest import ingest_files, ingest_lines
from tillcast.streaming.running import replay_table
from tillcast.streaming.series import (
    start_daily_sales_stream,
    start_growth_labels_stream,
)


def stream_clean_ingest(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Clean invoice lines as they arrive and quarantine rejected rows."""
    backfill = _Backfill(spark, data_dir, folder)
    raw_df = backfill.stream("invoice_lines", INVOICE_LINES_SCHEMA)
    return ingest_lines(raw_df, backfill.folder).wait().read("transactions")


def stream_inbox_ingest(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Ingest each inbox file once as it arrives and return the ingestion ledger."""
    backfill = _Backfill(spark, data_dir, folder)
    files_df = backfill.stream("inbox_files", INBOX_FILES_SCHEMA)
    return ingest_files(files_df, backfill.folder).wait().read("ledger")


def stream_store_daily_sales(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Update each store's daily revenue, units and invoice count as invoice lines arrive."""
    backfill = _Backfill(spark, data_dir, folder)
    return (
        start_daily_sales_stream(backfill.sales(), backfill.folder, STORE_KEYS)
        .wait()
        .read("daily_sales")
    )


def stream_growth_labels(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain each store's gap-filled revenue, weekly mean and growth label, updating on late data."""
    backfill = _Backfill(spark, data_dir, folder)
    return (
        start_growth_labels_stream(backfill.sales(), backfill.folder, STORE_KEYS)
        .wait()
        .read("growth_labels")
    )


def stream_next_day_forecast(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Refresh each store's next-day revenue forecast as sales arrive, using the run's initial model."""
    backfill = _Backfill(spark, data_dir, folder)
    registry = ModelRegistry(spark, f"{backfill.folder}/model")

    def ensure_model_registered() -> str:
        if registry.current_path() is None:
            registry.install(
                fit_ridge(
                    training_rows(
                        build_store_model_input(spark, data_dir, REVENUE_SPEC)
                    )
                )
            )
        return registry.current_path()

    sales_df, model_path = run_concurrently(
        spark, backfill.sales, ensure_model_registered
    )
    return (
        start_next_day_forecast_stream(
            sales_df, model_path, backfill.folder, STORE_KEYS
        )
        .wait()
        .read("next_day")
    )


def stream_forecast_tracking(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Track actual revenue against the latest uploaded forecast as sales and uploads arrive."""
    backfill = _Backfill(spark, data_dir, folder)
    forecasts_df = filter_forecasts_by_kind(
        backfill.stream("forecast_uploads", FORECAST_UPLOADS_SCHEMA), "future"
    )
    return (
        start_forecast_tracking_stream(
            backfill.sales(), forecasts_df, backfill.folder, STORE_KEYS
        )
        .wait()
        .read("tracking")
    )


class _Backfill:
    """Holds a run's working directory and replays the standard tables as streams."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.folder = folder or new_scratch_path(spark, "stream")

    def stream(self, table: str, schema: str) -> DataFrame:
        staging_dir = f"{self.folder}/replay/{table}"
        return replay_table(
            self.spark, table_path(self.data_dir, table), schema, staging_dir
        )

    def sales(self) -> DataFrame:
        return clean_lines(self.stream("invoice_lines", SALES_SCHEMA))
