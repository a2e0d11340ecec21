"""Tables updated by incremental loads of new and late-arriving rows.

Each load has a monotonically increasing ID. Loads are idempotent: reapplying one changes nothing,
and a load interrupted at any point can be completed by retrying it. All tables are partitioned
by month, and a load reads only the partitions it can affect.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_date, when
from pyspark.sql.types import StructType

from tillcast.functions.numbers import to_revenue
from tillcast.operators.features import INCLUSIVE_LOOKBACK, LookbackSpec, with_features
from tillcast.operators.keyed import (
    join_series_attributes,
    null_safe_join,
    keyed_schema,
    restrict_to,
)
from tillcast.operators.revisions import (
    FORECAST_TYPE,
    compute_daily_deltas,
    forecast_sort_key,
    build_series_upserts,
    get_dates_to_recompute,
    filter_valid_forecasts,
    with_recompute_ranges,
)
from tillcast.operators.series import (
    group_by_day,
    exact_quantity,
    fill_gaps,
    series_bounds,
)
from tillcast.runtime import cached
from tillcast.sources.loads import (
    NO_LOAD_ID,
    UpsertTable,
    month_partition_key,
    collect_partition_months,
)

# Schema of the daily deltas. Revenue keeps full precision so that it is rounded only once.
INCREMENT_SCHEMA = """
    date date, exact_revenue decimal(38,4), daily_quantity bigint, num_transactions bigint"""


class InvoiceLedger:
    """Exact totals per series, day and invoice, used to tell new invoices from existing ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: StructType,
        loads_per_snapshot: int = 100,
    ) -> None:
        columns = "date date, invoice_no string, line_total decimal(38,4), quantity decimal(38,0)"
        self.keys = key_schema.names
        self.invoices = UpsertTable(
            spark,
            path,
            keyed_schema(key_schema, columns),
            key=[*self.keys, "date", "invoice_no"],
            combine={"line_total": "sum", "quantity": "sum"},
            loads_per_snapshot=loads_per_snapshot,
        )

    def add(self, load_id: int, lines: DataFrame) -> None:
        """Upsert a load's invoice totals, unless the load has already been applied."""
        totals_df = group_by_day(lines, [*self.keys, "invoice_no"]).agg(
            F.sum("line_total").alias("line_total"), exact_quantity()
        )
        self.invoices.upsert(load_id, totals_df)

    def additions_after(self, load_id: int, up_to: int) -> DataFrame:
        """Return the daily deltas from loads after ``load_id``, through ``up_to`` inclusive.

        Existing invoices are read only for the affected dates.
        """
        change_log = self.invoices.changes
        incoming_df = change_log.read_loads(
            [load for load in change_log.loads(load_id) if load <= up_to]
        )
        if load_id == NO_LOAD_ID:
            return compute_daily_deltas(
                incoming_df, incoming_df.where("false"), self.keys
            )
        agg_exprs = collect_set(month_partition_key("date")), collect_set(
            unix_date("date")
        )
        months, epoch_days = incoming_df.agg(*agg_exprs).first()
        dates_sql = (
            ", ".join(f"date_from_unix_date({day})" for day in epoch_days) or "NULL"
        )
        existing_df = self.invoices.versions(load_id, months).where(
            f"date IN ({dates_sql})"
        )
        return compute_daily_deltas(incoming_df, existing_df, self.keys)


class SeriesTable:
    """Gap-filled daily series whose remaining ``columns`` are derived from additive measures.

    ``derive(series, keys)`` may look back up to ``reach`` days. A load processes only the dates
    within that distance of its own and writes only the changed rows. ``bounds`` stores each
    series' first and last date, so the affected dates can be found without scanning the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: StructType,
        columns: str,
        derive: Callable[[DataFrame, Sequence[str]], DataFrame],
        reach: int,
    ) -> None:
        schema = keyed_schema(
            key_schema, f"{columns}, merge_action string, last_change bigint"
        )
        bounds_schema = keyed_schema(key_schema, "min_date date, max_date date")
        bounds_aggs = {"min_date": "min", "max_date": "max"}
        self.keys = key_schema.names
        self.derive = derive
        self.reach = reach
        self.table = UpsertTable(spark, path, schema, [*self.keys, "date"])
        self.bounds = UpsertTable(
            spark, f"{path}_bounds", bounds_schema, self.keys, bounds_aggs
        )

    def add(self, load_id: int, deltas: DataFrame) -> None:
        """Add the measures in ``deltas``, including ``exact_revenue``, to the daily totals."""
        last_load_id = self.table.last_load()
        if NO_LOAD_ID < load_id <= last_load_id:
            return
        with cached(deltas):
            self.bounds.upsert(load_id, series_bounds(deltas, self.keys))
            if last_load_id == NO_LOAD_ID:
                initial_df = self._derive(fill_gaps(deltas, self.keys), self.keys)
                self._store(
                    load_id, initial_df.withColumn("merge_action", lit("inserted"))
                )
            else:
                self._revise(load_id, deltas, last_load_id)

    def read(self) -> DataFrame:
        """Return all rows with the last load's ``merge_action``: inserted, updated or unchanged."""
        is_unchanged = col("last_change") < self.table.last_load()
        action = when(is_unchanged, "unchanged").otherwise(col("merge_action"))
        df = self.table.read().withColumn("merge_action", action)
        return df.drop("exact_revenue", "last_change")

    def _revise(self, load_id: int, deltas: DataFrame, last_load_id: int) -> None:
        keys, join_keys = self.keys, [*self.keys, "date"]
        bounds_df = self.bounds.read(
            lambda df: restrict_to(df, deltas, keys), last_load_id
        )
        has_day_index = "day_index" in self.table.schema.names
        changes_df = with_recompute_ranges(
            join_series_attributes(deltas, bounds_df, keys),
            keys,
            self.reach,
            has_day_index,
        )
        with cached(changes_df), cached(
            get_dates_to_recompute(changes_df, keys)
        ) as dates_df:
            date_filter = partial(restrict_to, wanted=dates_df, keys=join_keys)
            candidates_df = self.table.read(
                date_filter, months=collect_partition_months(dates_df)
            )
            existing_df = null_safe_join(
                candidates_df.drop("merge_action", "last_change"),
                dates_df,
                join_keys,
                "inner",
            )
            incoming_df = changes_df.select(*deltas.columns, "since")
            self._store(
                load_id,
                build_series_upserts(
                    existing_df, incoming_df, [*keys, "since"], self._derive
                ),
            )

    def _derive(self, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.derive(
            series.withColumn("daily_revenue", to_revenue("exact_revenue")), keys
        )

    def _store(self, load_id: int, df: DataFrame) -> None:
        self.table.upsert(
            load_id, df.withColumn("last_change", lit(load_id).cast("long"))
        )


class FeatureTable(SeriesTable):
    """Incrementally maintained daily features, equivalent to a full rebuild from all loads."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        key_schema: StructType,
        history: LookbackSpec = INCLUSIVE_LOOKBACK,
    ) -> None:
        features_ddl = ", ".join(f"{name} double" for name in history.features)
        columns = f"""
            date date, exact_revenue decimal(38,4), daily_revenue double, daily_quantity bigint,
            num_transactions bigint, day_index double, month int, day_of_week int, {features_ddl}"""
        derive = partial(with_features, history=history)
        super().__init__(
            spark, f"{base_dir}/features", key_schema, columns, derive, history.reach
        )
        self.ledger = InvoiceLedger(spark, f"{base_dir}/invoices", key_schema)

    def merge(self, load_id: int, lines: DataFrame) -> None:
        """Merge a load of transactions, upserting only new or changed rows."""
        self.ledger.add(load_id, lines)
        self.add(
            load_id, self.ledger.additions_after(self.table.last_load(), up_to=load_id)
        )


class ForecastTable:
    """The latest forecast for each series and day, deduplicated across overlapping uploads.

    The latest upload takes precedence regardless of load order, so loads need no ID and can be
    applied without reading existing rows.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: StructType) -> None:
        self.keys = key_schema.names
        self.day = [*key_schema.names, "date"]
        schema = keyed_schema(key_schema, f"date date, forecast {FORECAST_TYPE}")
        self.table = UpsertTable(spark, path, schema, self.day, {"forecast": "max"})

    def apply(self, forecasts: DataFrame) -> None:
        """Upsert the latest valid forecast for each series and day."""
        grouped = filter_valid_forecasts(forecasts, self.keys).groupBy(*self.day)
        latest_df = grouped.agg(F.max(forecast_sort_key()).alias("forecast"))
        self.table.upsert(self.table.last_load() + 1, latest_df)

    def read(self) -> DataFrame:
        """Return the latest forecast for each series and day."""
        forecast_fields = (
            "forecast.prediction",
            "forecast.upload_id",
            "forecast.uploaded_at",
        )
        return self.table.read().select(*self.day, *forecast_fields)
