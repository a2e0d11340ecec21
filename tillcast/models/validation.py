"""Out-of-time validation for ridge models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
)

from tillcast.models.forecast import calendar_forecast, recursive_forecast
from tillcast.models.ridge import fit_and_test, solve_ridge
from tillcast.models.specs import REVENUE_SPEC, ModelSpec
from tillcast.operators.features import holdout_rows, training_rows
from tillcast.operators.future import DEFAULT_HORIZON, get_series_tails
from tillcast.operators.keyed import full_outer_join_all
from tillcast.operators.metrics import rmse
from tillcast.operators.moments import compute_moments

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)


def backtest(
    features_df: DataFrame,
    spec: ModelSpec = REVENUE_SPEC,
    folds: int = 5,
    days: int = 30,
) -> DataFrame:
    """Run an expanding-window backtest over the last ``folds`` periods of ``days`` days each.

    The input is aggregated to one row of moments per period, plus one for all earlier days, and
    these are reused across folds. Folds with no training rows or no test rows are omitted.
    Finding the last date takes an extra scan, so materialize the input first.
    """
    if folds < 1 or days < 1:
        raise ValueError("A backtest needs at least one fold of at least one day.")
    periods_back = floor(datediff("last_date", "date") / days)
    bucketed_df = features_df.withColumn(
        "last_date", features_df.agg(F.max("date")).scalar()
    )
    bucketed_df = bucketed_df.withColumn(
        "period", greatest(folds - periods_back, lit(0))
    )
    days_to_end = (folds - col("fold") + 1) * days - 1
    moments_df = (
        compute_moments(bucketed_df, spec.columns, ["period", "last_date"])
        .withColumn("fold", explode(sequence(lit(1), lit(folds))))
        .where("period <= fold")
        .withColumn("test_start", date_sub("last_date", days_to_end))
        .withColumn("is_train", col("period") < col("fold"))
    )
    results_df = fit_and_test(moments_df, ["fold", "test_start"], [spec.penalty])
    return results_df.select(
        "fold", "test_start", "train_rows", "test_rows", "rmse", "r2"
    )


def search_penalties(
    features_df: DataFrame,
    spec: ModelSpec = REVENUE_SPEC,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Grid-search ``penalties``, fitting on the ``is_train`` rows and validating on the rest.

    ``is_best`` flags the lowest RMSE, with ties broken by the smaller penalty.
    """
    results_df = fit_and_test(
        compute_moments(features_df, spec.columns, ["is_train"]), (), penalties
    )
    return results_df.select(
        "penalty",
        col("train_rows").alias("fit_rows"),
        col("test_rows").alias("validation_rows"),
        "rmse",
        (row_number().over(Window.orderBy("rmse", "penalty")) == 1).alias("is_best"),
    )


def compute_horizon_errors(
    features_df: DataFrame, keys: Sequence[str] = (), horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute revenue RMSE by ``days_ahead``, forecasting each series from its last training day.

    Holdout predictions use the previous day's actual revenue, which a multi-step forecast lacks.
    Their ``one_day_rmse`` is reported alongside the forecasts' ``recursive_rmse`` and
    ``calendar_rmse``. The features must be free of target leakage. The input is scanned several
    times, so materialize it first.
    """
    train_df = training_rows(features_df)
    model = solve_ridge(train_df)
    tails_df = get_series_tails(train_df, keys)
    scored_df = model.predict(holdout_rows(features_df)).select(
        *keys, "date", "daily_revenue", "prediction"
    )
    forecasts = {
        "one_day": scored_df,
        "recursive": recursive_forecast(tails_df, model, keys, horizon),
        "calendar": calendar_forecast(tails_df, model, keys, horizon),
    }
    renamed_dfs = [
        df.withColumnRenamed("prediction", name) for name, df in forecasts.items()
    ]
    rmse_exprs = [rmse(prediction=name).alias(f"{name}_rmse") for name in forecasts]
    joined_df = full_outer_join_all(renamed_dfs, keys, "date").dropna(
        subset=["daily_revenue", "days_ahead"]
    )
    return joined_df.groupBy("days_ahead").agg(
        count("*").alias("scored_rows"), *rmse_exprs
    )
