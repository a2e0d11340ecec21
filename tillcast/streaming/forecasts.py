"""Update forecasts and forecast errors from a stream of clean transactions.

No watermark is used, so late-arriving transactions and forecasts are always included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform

from tillcast.functions.numbers import to_revenue
from tillcast.functions.times import utc_date
from tillcast.models.forecast import recursive_forecast
from tillcast.models.pooled import load_model
from tillcast.operators.features import LookbackSpec
from tillcast.operators.future import update_series_tails
from tillcast.operators.keyed import keyed_schema, restrict_to, union_by_name
from tillcast.operators.revisions import (
    FORECAST_TYPE,
    forecast_sort_key,
    filter_valid_forecasts,
)
from tillcast.operators.series import exact_revenue
from tillcast.runtime import cached
from tillcast.sources.loads import UpsertTable
from tillcast.streaming.running import StreamJob, start

_EXACT_HISTORY = LookbackSpec("exact_revenue", include_current=False)
_NEXT_DAY_COLUMNS = (
    "date date, prediction double, min_date date, last_week array<decimal(38,4)>"
)
_TRACKING_COLUMNS = f"date date, line_total decimal(38,4), forecast {FORECAST_TYPE}"


def start_next_day_forecast_stream(
    lines: DataFrame,
    model_path: str,
    output_dir: str,
    keys: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``next_day``: a saved model's revenue forecast for the day after each series ends.

    The model must have been trained on features that exclude the current day. Each forecast is
    stored with its series' start date and last week of revenue, so state stays at one row per
    series however long the stream runs.
    """
    model = load_model(model_path)
    schema = keyed_schema(lines.select(*keys).schema, _NEXT_DAY_COLUMNS)
    table = UpsertTable(lines.sparkSession, f"{output_dir}/next_day", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(exact_revenue(batch_df, keys)) as increments_df:
            affected_df = table.read(lambda df: restrict_to(df, increments_df, keys))
            state_df = affected_df.selectExpr(
                "*", "date - 1 AS max_date", "last_week AS recent"
            )
            tails_df = update_series_tails(
                state_df, increments_df, keys, _EXACT_HISTORY
            ).withColumns(
                {"last_week": col("recent"), "recent": transform("recent", to_revenue)}
            )
            passthrough_cols = [*keys, "min_date", "last_week"]
            table.upsert(
                batch_id,
                recursive_forecast(tails_df, model, passthrough_cols, horizon=1),
            )

    input_df = lines.select(*keys, "ts", "line_total")
    query = start(
        input_df.writeStream.foreachBatch(process_batch),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )
    return StreamJob(
        [query], {"next_day": lambda: table.read().drop("min_date", "last_week")}
    )


def start_forecast_tracking_stream(
    lines: DataFrame,
    forecasts: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``tracking``: each day's current forecast, revenue so far and forecast error.

    A stream-stream join would have to keep every row of both inputs in state. Instead, the streams
    are unioned and each micro-batch upserts a revenue increment and a candidate forecast per series
    and day. This needs no streaming state and no lookup of existing rows.
    """
    day_keys = [*keys, "date"]
    schema = keyed_schema(lines.select(*keys).schema, _TRACKING_COLUMNS)
    agg_funcs = {"line_total": "sum", "forecast": "max"}
    table = UpsertTable(
        lines.sparkSession, f"{output_dir}/tracking", schema, day_keys, agg_funcs
    )
    streams = [
        lines.select(*keys, utc_date("ts").alias("date"), "line_total").dropna(
            subset=day_keys
        ),
        filter_valid_forecasts(forecasts, keys).select(
            *day_keys, forecast_sort_key().alias("forecast")
        ),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()
        ]
        table.upsert(batch_id, batch_df.groupBy(*day_keys).agg(*agg_exprs))

    def read_tracking() -> DataFrame:
        daily_df = table.read().where("forecast IS NOT NULL")
        revenue = to_revenue("line_total")
        return daily_df.select(
            *day_keys,
            "forecast.upload_id",
            "forecast.prediction",
            revenue.alias("daily_revenue"),
            (col("forecast.prediction") - revenue).alias("forecast_error"),
        )

    query = start(
        union_by_name(streams).writeStream.foreachBatch(process_batch),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )
    return StreamJob([query], {"tracking": read_tracking})
