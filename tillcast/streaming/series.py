"""Update daily tables from a stream of clean transactions.

A transaction updates its own day however late it arrives, so no watermark could evict state. These
jobs therefore keep no streaming state: each micro-batch is merged into tables under its batch ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.numbers import to_revenue
from tillcast.jobs.incremental import INCREMENT_SCHEMA, InvoiceLedger, SeriesTable
from tillcast.operators.features import LookbackSpec, with_features, with_growth_label
from tillcast.operators.keyed import keyed_schema
from tillcast.operators.series import exact_revenue
from tillcast.sources.loads import UpsertTable
from tillcast.streaming.running import StreamJob, start

_WEEKLY_MEAN = LookbackSpec(lags=(), spans=(7,))
_LABEL_COLUMNS = """
    date date, exact_revenue decimal(38,4), daily_revenue double, prev_revenue double,
    rolling_avg_7 double, growth double"""


def start_daily_sales_stream(
    lines: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``daily_sales``: revenue, quantity and exact invoice count per day with sales.

    Each micro-batch increments the totals of the days it covers. The ledger is queried only to
    deduplicate invoices already counted for those days.
    """
    spark = lines.sparkSession
    key_schema = lines.select(*keys).schema
    ledger = InvoiceLedger(spark, f"{output_dir}/invoices", key_schema)
    schema = keyed_schema(key_schema, INCREMENT_SCHEMA)
    day_keys = [*keys, "date"]
    agg_funcs = {name: "sum" for name in schema.names if name not in day_keys}
    table = UpsertTable(spark, f"{output_dir}/daily_sales", schema, day_keys, agg_funcs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.add(batch_id, batch_df)
        table.upsert(
            batch_id, ledger.additions_after(table.last_load(), up_to=batch_id)
        )

    def read_daily_sales() -> DataFrame:
        revenue = to_revenue("exact_revenue").alias("daily_revenue")
        return table.read().select(
            *day_keys, revenue, "daily_quantity", "num_transactions"
        )

    input_df = lines.select(*keys, "ts", "invoice_no", "quantity", "line_total")
    query = start(
        input_df.writeStream.foreachBatch(process_batch),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )
    return StreamJob([query], {"daily_sales": read_daily_sales})


def start_growth_labels_stream(
    lines: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``growth_labels``: gap-filled revenue with its 1-day lag, 7-day mean and label.

    Each day also stores its unrounded revenue, so that later transactions can be added to it.
    """

    def add_features_and_label(
        series_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        return with_growth_label(
            with_features(series_df, partition_cols, _WEEKLY_MEAN), partition_cols
        )

    spark = lines.sparkSession
    key_schema = lines.select(*keys).schema
    path = f"{output_dir}/growth_labels"
    table = SeriesTable(
        spark,
        path,
        key_schema,
        _LABEL_COLUMNS,
        add_features_and_label,
        _WEEKLY_MEAN.reach,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, exact_revenue(batch_df, keys))

    input_df = lines.select(*keys, "ts", "line_total")
    query = start(
        input_df.writeStream.foreachBatch(process_batch),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )
    return StreamJob(
        [query], {"growth_labels": lambda: table.read().drop("merge_action")}
    )
