"""Forecast beyond the last date of each series using a fitted model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    date_add,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
)

from tillcast.models.linear import LinearModel
from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    LookbackSpec,
    calendar_columns,
)
from tillcast.operators.future import (
    DEFAULT_HORIZON,
    validate_horizon,
    build_future_features,
)


def calendar_forecast(
    bounds: DataFrame,
    model: LinearModel,
    keys: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast from calendar features only, with all lags and rolling means set to 0.

    This needs only the first and last date of each series, but may underestimate it severely.
    """
    forecast_df = model.predict(build_future_features(bounds, keys, horizon))
    return forecast_df.select(*keys, "date", "prediction")


def recursive_forecast(
    tails: DataFrame,
    model: LinearModel,
    keys: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
    history: LookbackSpec = EXCLUSIVE_LOOKBACK,
) -> DataFrame:
    """Forecast each series one day at a time, feeding each prediction back as that day's value.

    The recursion is an array fold on one row per series, so any horizon runs in a single stage
    without a shuffle.
    """
    validate_horizon(horizon)
    if history.include_current:
        raise ValueError(
            "A day cannot be forecast from means that include the day itself."
        )

    def prepend_prediction(recent_values: Column, days_ahead: Column) -> Column:
        features = calendar_columns(date_add("max_date", days_ahead), col("min_date"))
        for name, days in history.lag_features.items():
            features[name] = recent_values[days - 1]
        for name, days in history.mean_features.items():
            total = aggregate(
                F.slice(recent_values, 1, days), lit(0.0), lambda acc, x: acc + x
            )
            features[name] = total / least(features["day_index"], lit(days))
        return concat(array(model.value(features)), recent_values)

    steps = sequence(lit(1), lit(horizon))
    extended_values = aggregate(
        steps, col("recent").cast("array<double>"), prepend_prediction
    )
    predictions = posexplode(reverse(F.slice(extended_values, 1, horizon)))
    days_ahead = col("_step") + 1
    forecast_df = model.if_trained(tails).select(
        "*", predictions.alias("_step", "prediction")
    )
    return forecast_df.select(
        *keys,
        date_add("max_date", days_ahead).alias("date"),
        days_ahead.alias("days_ahead"),
        "prediction",
    )
