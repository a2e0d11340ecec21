"""Comparison of generated or uploaded predictions with actuals.

These are standard equi-joins, so null keys and dates never match. Series are unique on key and
date, so the joins cannot fan out, and Spark splits skewed partitions on the prediction side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    datediff,
    percentile_approx,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.functions.numbers import is_finite, nan_to_null
from tillcast.functions.probability import parse_probability
from tillcast.functions.times import utc_date
from tillcast.operators.features import with_growth_label
from tillcast.operators.metrics import rmse
from tillcast.operators.ranking import top_n_per_group

ERROR_PERCENTILES = (5, 50, 95)


def with_actuals(
    predictions_df: DataFrame, series_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join predictions with actual ``daily_revenue``, converting NaN predictions to null."""
    join_keys = [*keys, "date"]
    matched_df = predictions_df.join(
        series_df.select(*join_keys, "daily_revenue"), join_keys
    )
    id_cols = [name for name in predictions_df.columns if name != "prediction"]
    return matched_df.select(
        *id_cols, "daily_revenue", nan_to_null("prediction").alias("prediction")
    )


def unpivot_actual_and_predicted(matched_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`with_actuals` into ``series`` and ``revenue`` columns."""
    value_cols = ["daily_revenue", "prediction"]
    id_cols = [name for name in matched_df.columns if name not in value_cols]
    return matched_df.unpivot(id_cols, value_cols, "series", "revenue")


def with_growth_probability(predictions_df: DataFrame) -> DataFrame:
    """Replace the ``probability`` string column with the parsed numeric ``prob_growth``."""
    parsed = evaluate_once(prob_growth=parse_probability(col("probability")))
    return predictions_df.select("*", parsed).drop("probability")


def with_actual_growth(
    predictions_df: DataFrame, series_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Filter to predictions with ``prob_growth`` in [0, 1] and join the actual ``growth`` label."""
    join_keys = [*keys, "date"]
    actuals_df = with_growth_label(series_df, keys).select(*join_keys, "growth")
    return predictions_df.where(col("prob_growth").between(0, 1)).join(
        actuals_df, join_keys
    )


def get_earliest_rows(
    df: DataFrame, group_cols: Sequence[str], n: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows per group by ``date``, nulls last, numbered in ``place``."""
    return top_n_per_group(
        df, group_cols, [asc_nulls_last(c) for c in ("date", *tiebreakers)], n
    )


def with_days_ahead(
    forecasts_df: DataFrame, issued_at_col: str = "uploaded_at"
) -> DataFrame:
    """The finite forecasts that looked at least one day ahead, with that ``days_ahead``."""
    lead_time_df = forecasts_df.withColumn(
        "days_ahead", datediff("date", utc_date(issued_at_col))
    )
    return lead_time_df.where((col("days_ahead") >= 1) & is_finite("prediction"))


def error_by_horizon(matched_df: DataFrame) -> DataFrame:
    """Compute the mean error (``bias``) and ``rmse`` for each ``days_ahead``."""
    return matched_df.groupBy("days_ahead").agg(
        count("*").alias("scored_rows"),
        avg(col("prediction") - col("daily_revenue")).alias("bias"),
        rmse().alias("rmse"),
    )


def error_percentiles_by_horizon(
    matched_df: DataFrame,
    percentiles: Sequence[int] = ERROR_PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate error percentiles per ``days_ahead``, with rank error at most ``1 / accuracy``."""
    error = col("prediction") - col("daily_revenue")
    estimates = percentile_approx(
        error, [level / 100 for level in percentiles], accuracy
    )
    return matched_df.groupBy("days_ahead").agg(
        count("*").alias("scored_rows"),
        *[
            estimates[i].alias(f"error_p{level:02}")
            for i, level in enumerate(percentiles)
        ],
    )
