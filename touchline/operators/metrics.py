"""Evaluation metrics for win predictions. Inputs have binary `actual` and `predicted` columns, where 1 is a win."""

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.values import safe_divide


def metric_columns(
    actual: Column, predicted: Column, count_name: str = "test_rows"
) -> list[Column]:
    """Build aggregates for the row count, `real_wins`, `called_wins`, `true_wins` and the derived `rate_columns`."""
    counts = {
        count_name: F.count("*"),
        "real_wins": F.count_if(actual),
        "called_wins": F.count_if(predicted),
        "true_wins": F.count_if(actual & predicted),
    }
    return [
        *(count.alias(name) for name, count in counts.items()),
        *rate_columns(*counts.values()),
    ]


def rate_columns(
    rows: Column, actual_wins: Column, predicted_wins: Column, true_positives: Column
) -> list[Column]:
    """Build `accuracy` (null if there are no rows) and `win_precision` (0 if no wins are predicted)."""
    errors = actual_wins + predicted_wins - 2 * true_positives
    return [
        F.try_divide(rows - errors, rows).alias("accuracy"),
        safe_divide(true_positives, predicted_wins).alias("win_precision"),
    ]


def compute_prediction_metrics(
    scored: DataFrame, keys: Sequence[str] = (), count_name: str = "test_rows"
) -> DataFrame:
    """Compute `metric_columns` per key. Supports streaming DataFrames."""
    return scored.groupBy(*keys).agg(
        *metric_columns(F.col("actual") == 1, F.col("predicted") == 1, count_name)
    )


def confusion_matrix(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return `predicted_0` and `predicted_1` counts per key and observed `actual` label, with 0 in empty cells."""
    cells = [
        F.count_if(F.col("predicted") == label).alias(f"predicted_{label}")
        for label in (0, 1)
    ]
    return scored.groupBy(*keys, "actual").agg(*cells)


def threshold_sweep(
    scored: DataFrame, keys: Sequence[str], prob_col: str, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute precision and recall per key and `threshold_pct`, predicting a win at or above each threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are replicated per threshold.
    """
    bucket = F.coalesce(
        *(
            F.when(F.col(prob_col) >= pct / 100, pct)
            for pct in sorted(threshold_pcts, reverse=True)
        )
    )
    counts = scored.groupBy(*keys, bucket.alias("passed")).agg(
        F.count("*").alias("size"), F.sum("actual").alias("wins")
    )
    predicted = F.col("passed") >= F.col("threshold_pct")
    predicted_wins = F.sum(F.when(predicted, F.col("size")).otherwise(0))
    true_positives = F.sum(F.when(predicted, F.col("wins")).otherwise(0))
    return (
        counts.withColumn(
            "threshold_pct", F.explode(F.lit(sorted(set(threshold_pcts))))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            predicted_wins.alias("called_wins"),
            true_positives.alias("true_wins"),
            safe_divide(true_positives, predicted_wins).alias("win_precision"),
            safe_divide(true_positives, F.sum("wins")).alias("win_recall"),
        )
    )


def calibration_curve(
    scored: DataFrame, prob_col: str, bin_width_pct: int = 10
) -> DataFrame:
    """Compute `test_rows`, `mean_chance` and `win_share` per probability bin, with `from_pct` as its lower bound."""
    prob_pct = F.least(F.floor(F.col(prob_col) * 100), F.lit(99))
    return scored.groupBy(
        (prob_pct - prob_pct % bin_width_pct).cast("int").alias("from_pct")
    ).agg(
        F.count("*").alias("test_rows"),
        F.avg(prob_col).alias("mean_chance"),
        F.avg("actual").alias("win_share"),
    )


def roc_area(scored: DataFrame, prob_col: str) -> float | None:
    """Return the exact ROC AUC for `prob_col`, or None if either class is absent."""
    if scored.select("actual").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=prob_col, labelCol="actual", numBins=0
    ).evaluate(scored)
