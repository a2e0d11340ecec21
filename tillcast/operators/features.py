"""Features, growth labels and chronological train/test splits for gap-free daily series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    first,
    floor,
    lag,
    lit,
    month,
    rint,
)

from tillcast.functions.times import iso_weekday
from tillcast.operators.keyed import UNBOUNDED_FRAME, date_ordered_window

CALENDAR_FEATURES = ("day_index", "month", "day_of_week")
TRAIN_PERCENT = 80
# Like prices, measures have at most four decimal places.
_FIXED_POINT_SCALE = 10_000


@dataclass(frozen=True)
class LookbackSpec:
    """Configuration for a measure's lag and rolling mean features.

    With ``include_current``, rolling means include the current row. This is useful for
    descriptive analysis but leaks the label, so disable it for forecasting.
    """

    measure: str = "daily_revenue"
    lags: Sequence[int] = (1, 2, 3, 7)
    spans: Sequence[int] = (3, 7)
    include_current: bool = True

    def __post_init__(self) -> None:
        if min((*self.lags, *self.spans), default=0) < 1:
            raise ValueError("A history needs lags or spans, each of at least one day.")

    @property
    def lag_features(self) -> dict[str, int]:
        return {f"lag_{days}": days for days in self.lags}

    @property
    def mean_features(self) -> dict[str, int]:
        return {f"rolling_avg_{days}": days for days in self.spans}

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.lag_features, *self.mean_features)

    @property
    def reach(self) -> int:
        """Maximum lookback across all features, in days."""
        return max((*self.lags, *self.spans))


INCLUSIVE_LOOKBACK = LookbackSpec()
EXCLUSIVE_LOOKBACK = LookbackSpec(include_current=False)


def calendar_columns(date: Column, first_date: Column) -> dict[str, Column]:
    """Return expressions for days since ``first_date``, month and ISO weekday."""
    values = datediff(date, first_date).cast("double"), month(date), iso_weekday(date)
    return dict(zip(CALENDAR_FEATURES, values))


def training_day_count(
    total_days: Column, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return the number of training days: ``train_percent`` of ``total_days``, rounded down."""
    if not 0 < train_percent < 100:
        raise ValueError(
            f"The training share must lie between 0 and 100, not {train_percent}."
        )
    return floor(total_days.cast("long") * train_percent / 100)


def with_features(
    series: DataFrame,
    keys: Sequence[str] = (),
    history: LookbackSpec = INCLUSIVE_LOOKBACK,
) -> DataFrame:
    """Add calendar features, lags (0 before the start) and rolling means over available days."""
    return series.withColumns(_feature_columns(date_ordered_window(keys), history))


def with_growth_label(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_revenue`` and ``growth`` (1.0 if revenue rose day over day, 0.0 on day one)."""
    return series.withColumns(_growth_columns(date_ordered_window(keys)))


def with_train_test_split(
    series: DataFrame, keys: Sequence[str] = (), train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``rownum`` and ``is_train``, which flags each series' earliest days for training."""
    return series.withColumns(_split_columns(date_ordered_window(keys), train_percent))


def build_training_table(
    series: DataFrame,
    keys: Sequence[str] = (),
    history: LookbackSpec = INCLUSIVE_LOOKBACK,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add the features, growth label and train/test split in one pass over each series."""
    window = date_ordered_window(keys)
    return series.withColumns(
        _feature_columns(window, history)
        | _growth_columns(window)
        | _split_columns(window, train_percent)
    )


def with_split_sizes(
    bounds_df: DataFrame, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``series_days``, ``train_rows`` and ``test_rows`` to series bounds."""
    days = datediff("max_date", "min_date").cast("long") + 1
    train_days = training_day_count(days, train_percent)
    return bounds_df.withColumns(
        {"series_days": days, "train_rows": train_days, "test_rows": days - train_days}
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.where("is_train")


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the holdout set, which follows the training period."""
    return df.where("NOT is_train")


def _feature_columns(window: WindowSpec, history: LookbackSpec) -> dict[str, Column]:
    value = col(history.measure).cast("double")
    columns = calendar_columns(
        col("date"), first("date").over(window.rowsBetween(*UNBOUNDED_FRAME))
    )
    for name, days in history.lag_features.items():
        columns[name] = lag(value, days, 0.0).over(window)
    # Fixed-point values sum exactly, so equal means yield identical doubles. Otherwise rounding
    # error would give a constant series a tiny variance, which standardization would amplify.
    scaled_value = rint(value * _FIXED_POINT_SCALE)
    frame_end = 0 if history.include_current else -1
    for name, days in history.mean_features.items():
        mean = avg(scaled_value).over(
            window.rowsBetween(frame_end - days + 1, frame_end)
        )
        columns[name] = coalesce(mean / _FIXED_POINT_SCALE, lit(0.0))
    return columns


def _growth_columns(window: WindowSpec) -> dict[str, Column]:
    prev_revenue = lag("daily_revenue").over(window)
    return {
        "prev_revenue": coalesce(prev_revenue, lit(0.0)),
        "growth": coalesce(
            (col("daily_revenue") > prev_revenue).cast("double"), lit(0.0)
        ),
    }


def _split_columns(window: WindowSpec, train_percent: int) -> dict[str, Column]:
    row_number = F.row_number().over(window)
    total_days = count("*").over(window.rowsBetween(*UNBOUNDED_FRAME))
    return {
        "rownum": row_number,
        "is_train": row_number <= training_day_count(total_days, train_percent),
    }
