"""Forecast and score using the models and metadata in a results folder, without retraining."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, datediff
from pyspark.sql.types import ArrayType, DateType, DoubleType, StructField, StructType

from tillcast.models.forecast import calendar_forecast, recursive_forecast
from tillcast.models.pooled import load_model
from tillcast.operators.features import LookbackSpec, with_features, with_growth_label
from tillcast.operators.future import DEFAULT_HORIZON, validate_horizon
from tillcast.operators.keyed import EMPTY_KEY_SCHEMA, join_series_attributes
from tillcast.operators.series import build_dense_series
from tillcast.runtime import run_concurrently
from tillcast.sources.results import (
    FORECAST,
    ResultsFolder,
    read_csv,
    read_json,
    write_csv,
)

# Types of the non-key metadata columns. Only recursive runs save ``recent``.
_METADATA_TYPES = {
    "min_date": DateType(),
    "max_date": DateType(),
    "recent": ArrayType(DoubleType()),
}


def forecast_again(
    spark: SparkSession,
    results_dir: str,
    horizon: int = DEFAULT_HORIZON,
    key_schema: StructType = EMPTY_KEY_SCHEMA,
) -> DataFrame:
    """Overwrite a results folder's forecast using only its saved model and metadata."""
    validate_horizon(horizon)
    results = ResultsFolder(results_dir)
    keys = key_schema.names
    bounds_df = read_series_bounds(spark, results, key_schema)
    forecast_fn = (
        recursive_forecast if "recent" in bounds_df.columns else calendar_forecast
    )
    forecast_df = forecast_fn(
        bounds_df, load_model(results.revenue_model), keys, horizon
    )
    forecast_df = forecast_df.drop("days_ahead").orderBy(*keys, "date")
    write_csv(forecast_df, results.table(FORECAST))
    return read_csv(spark, results.table(FORECAST), forecast_df.schema)


def score_with_saved_models(
    lines: DataFrame, results_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Predict revenue and ``prob_growth`` for each day of a new transaction feed.

    As in training, ``day_index`` is relative to the series' saved start date. Series not seen
    in training use their own first date.
    """
    spark = lines.sparkSession
    results = ResultsFolder(results_dir)
    revenue_model, growth_model, bounds_df = run_concurrently(
        spark,
        partial(load_model, results.revenue_model),
        partial(load_model, results.growth_model),
        partial(read_series_bounds, spark, results, lines.select(*keys).schema),
    )
    series_df = with_growth_label(build_dense_series(lines, keys), keys)
    features_df = with_features(
        series_df, keys, LookbackSpec(include_current="recent" not in bounds_df.columns)
    )
    features_df = join_series_attributes(
        features_df, bounds_df.select(*keys, "min_date"), keys
    ).withColumn("day_index", coalesce(datediff("date", "min_date"), "day_index"))
    scored_df = revenue_model.predict(growth_model.classify(features_df))
    return scored_df.select(*keys, "date", "daily_revenue", "prediction", "prob_growth")


def read_series_bounds(
    spark: SparkSession,
    results: ResultsFolder,
    key_schema: StructType = EMPTY_KEY_SCHEMA,
) -> DataFrame:
    """Read the saved metadata, one row per series. Raise ``ValueError`` on a key mismatch."""
    first_row = spark.read.text(results.metadata).first()
    saved_fields = (
        json.loads(first_row.value)
        if first_row
        else [*key_schema.names, "min_date", "max_date"]
    )
    saved_keys = [name.lower() for name in saved_fields if name not in _METADATA_TYPES]
    key_types = {field.name.lower(): field.dataType for field in key_schema}
    if set(saved_keys) != set(key_types):
        raise ValueError(f"The series in {results.root} have the keys {saved_keys}.")
    fields = [
        StructField(name, (key_types | _METADATA_TYPES)[name.lower()])
        for name in saved_fields
    ]
    return read_json(spark, results.metadata, StructType(fields))
