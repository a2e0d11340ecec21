"""ROC curves and AUC, computed from rows with a ``prob_growth`` score and a ``growth`` label.

Both need cumulative sums in score order. Rows are first counted per distinct score, and those
counts are range-partitioned by score. Each cumulative sum is the sum within a partition plus
the totals of the preceding partitions, so no task sorts a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    try_divide,
    when,
)

from tillcast.runtime import materialize


def classification_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``scored_rows``, ``growth_rows``, exact ``auc`` and ``accuracy`` for each group.

    ``auc`` is the fraction of concordant (growth, no-growth) pairs, with ties counting as half,
    and is null if a class is missing. For ``accuracy``, a null ``prediction`` is incorrect.
    """
    correct_count = count_if(col("prediction") == col("growth")).alias("right")
    counts = _counts_by_score_range(scored, keys, correct_count)
    totals = [
        F.sum(name).alias(name) for name in ("positives", "negatives", "right", "wins")
    ]
    within_range_window = _cumulative_window(
        Window.partitionBy(*keys, "score_range").orderBy("prob_growth")
    )
    range_totals = (
        counts.withColumn("wins", _concordant_pairs(within_range_window))
        .groupBy(*keys, "score_range")
        .agg(*totals)
    )

    cross_range_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy("score_range")
    )
    positives = col("positives")
    negatives = col("negatives")
    cross_range_pairs = positives.cast("double") * (
        F.sum(negatives).over(cross_range_window) - negatives
    )
    groups = range_totals.withColumn("wins", col("wins") + cross_range_pairs).groupBy(
        *keys
    )
    return groups.agg(*totals).select(
        *keys,
        (positives + negatives).alias("scored_rows"),
        positives.alias("growth_rows"),
        try_divide("wins", positives.cast("double") * negatives).alias("auc"),
        try_divide("right", positives + negatives).alias("accuracy"),
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as a threshold."""
    # Range boundaries are sampled, so materialize to give both branches the same partitions.
    counts = materialize(_counts_by_score_range(scored, ()))
    classes = ("positives", "negatives")
    descending_window = Window.orderBy(desc("score_range"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        counts.groupBy("score_range")
        .agg(*[F.sum(name).alias(name) for name in classes])
        .select(
            "score_range",
            *[
                (F.sum(c).over(_cumulative_window(descending_window)) - col(c)).alias(
                    f"{c}_above"
                )
                for c in classes
            ],
            *[F.sum(c).over(unbounded_window).alias(f"all_{c}") for c in classes],
        )
    )
    within_range_window = _cumulative_window(
        Window.partitionBy("score_range").orderBy(desc("prob_growth"))
    )
    true_positives, false_positives = (
        col(f"{c}_above") + F.sum(c).over(within_range_window) for c in classes
    )
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of data size.
    return counts.join(broadcast(offsets), "score_range").select(
        col("prob_growth").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "all_positives").alias("tpr"),
        try_divide(false_positives, "all_negatives").alias("fpr"),
    )


def approximate_auc(scored: DataFrame, num_quantiles: int = 500) -> DataFrame:
    """Return one row with exact counts and an AUC accurate to within ``1.5 / num_quantiles``.

    A single pass sketches each class with ``num_quantiles`` evenly spaced quantiles, and the
    AUC is computed from those. The quantiles adapt to the data, so the error bound holds
    regardless of score distribution or class imbalance.
    """
    is_growth = col("growth") == 1
    score = col("prob_growth")
    quantile_levels = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    sketch = scored.agg(
        count("*").alias("scored_rows"),
        count_if(is_growth).alias("growth_rows"),
        concat(
            percentile_approx(
                when(is_growth, score), quantile_levels, 4 * num_quantiles
            ),
            percentile_approx(
                when(~is_growth, score), quantile_levels, 4 * num_quantiles
            ),
        ).alias("quantiles"),
    )
    count_cols = ("scored_rows", "growth_rows")
    counts = (
        sketch.select(
            *count_cols, posexplode_outer("quantiles").alias("point", "prob_growth")
        )
        .groupBy(*count_cols, "prob_growth")
        .agg(*_class_counts(col("point") < num_quantiles))
    )
    concordant_pairs = _concordant_pairs(
        _cumulative_window(Window.partitionBy(*count_cols).orderBy("prob_growth"))
    )
    auc = try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return (
        counts.withColumn("wins", concordant_pairs)
        .groupBy(*count_cols)
        .agg(auc.alias("approx_auc"))
    )


def _counts_by_score_range(
    scored: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    counts = scored.groupBy(*keys, "prob_growth").agg(
        *_class_counts(col("growth") == 1), *extra_aggregates
    )
    partitioned = counts.repartitionByRange(*keys, "prob_growth")
    return partitioned.withColumn("score_range", spark_partition_id())


def _class_counts(is_growth: Column) -> tuple[Column, Column]:
    return count_if(is_growth).alias("positives"), count_if(~is_growth).alias(
        "negatives"
    )


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _concordant_pairs(cumulative_window: WindowSpec) -> Column:
    """Count pairs of a score's positives with lower-scored negatives, with ties counting as half."""
    return col("positives") * (
        F.sum("negatives").over(cumulative_window) - col("negatives") / 2
    )
