"""Evaluate predictions that need no model: tipsters' published calls and rule-based baselines."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.values import binary_label
from touchline.operators.layout import limit_task_rows
from touchline.operators.metrics import (
    compute_prediction_metrics,
    metric_columns,
    threshold_sweep,
)
from touchline.plans.features import CUTOFF, split_at_cutoff
from touchline.plans.form import HISTORY_COLUMNS, compute_rolling_form
from touchline.plans.names import pair_opponents, with_short_names
from touchline.sources.scratch import materialize

TIPSTER_DATE_KEY = ("tipster", "date")
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def with_outcomes(
    calls: DataFrame, log: DataFrame, context_columns: Sequence[str] = ()
) -> DataFrame:
    """Inner-join calls to the log on `row_id`, adding `actual` (1 for a win) and the log's `context_columns`."""
    outcomes = log.select(
        "row_id", binary_label(F.col("result"), "W").alias("actual"), *context_columns
    )
    return calls.join(outcomes, "row_id")


def get_valid_calls(
    calls: DataFrame, log: DataFrame, context_columns: Sequence[str] = ()
) -> DataFrame:
    """Return calls whose `pick` (renamed `predicted`) is 0 or 1, with their outcomes. Calls are not deduplicated."""
    return with_outcomes(
        calls.filter(F.col("pick").isin(0, 1)).withColumnRenamed("pick", "predicted"),
        log,
        context_columns,
    )


def compute_tipster_metrics(
    valid_calls: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and win precision of valid calls, grouped by tipster and `keys`."""
    return compute_prediction_metrics(
        valid_calls, ["tipster", *keys], count_name="calls"
    ).drop("real_wins")


def compute_monthly_metrics(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Compute tipster metrics per competition and match month."""
    log_with_month = log.dropna(subset=["comp", "date"]).withColumn(
        "month_start", F.trunc("date", "month")
    )
    return compute_tipster_metrics(
        get_valid_calls(calls, log_with_month, ["comp", "month_start"]),
        ["comp", "month_start"],
    )


def sweep_confidence_thresholds(
    calls: DataFrame, log: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute each tipster's precision and recall per threshold, predicting from `confidence` instead of `pick`."""
    calls_with_confidence = with_outcomes(
        calls.filter(F.col("confidence").between(0, 1)), log
    )
    return threshold_sweep(calls_with_confidence, ["tipster"], "confidence", percents)


def pair_opposing_calls(
    calls: DataFrame, log: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Join each valid call (`_x`) to the same tipster's calls for the opponent in that match (`_y`)."""
    columns = ["actual", "predicted", "team", "opponent", "result", "new_team"]
    valid_calls = with_short_names(
        get_valid_calls(calls, log, ["date", "team", "opponent", "result"]), aliases
    )
    with limit_task_rows(log):
        valid_calls = materialize(
            valid_calls.select("call_id", *TIPSTER_DATE_KEY, *columns), "calls"
        )
    suffixed_columns = [name + suffix for suffix in ("_x", "_y") for name in columns]
    pairs = pair_opponents(valid_calls, valid_calls, TIPSTER_DATE_KEY)
    return pairs.select("call_id_x", "call_id_y", *TIPSTER_DATE_KEY, *suffixed_columns)


def count_agreed_call_outcomes(
    calls: DataFrame, log: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Count call pairs that predict a win for exactly one side, per tipster and actual outcome.

    Calls are counted per side and the counts multiplied, which avoids join fan-out from duplicate calls.
    """
    valid_calls = with_short_names(
        get_valid_calls(calls, log, ["date", "team", "opponent"]), aliases
    )
    predicted_win = F.col("predicted") == 1
    actual_win = F.col("actual") == 1
    favoured_team = (
        F.when(predicted_win, F.col("new_team"))
        .otherwise(F.col("opponent"))
        .alias("favoured")
    )
    pair_counts = valid_calls.groupBy(*TIPSTER_DATE_KEY, favoured_team).agg(
        (F.count_if(predicted_win & ~actual_win) * F.count_if(~predicted_win)).alias(
            "non_wins"
        ),
        (F.count_if(predicted_win & actual_win) * F.count_if(~predicted_win)).alias(
            "wins"
        ),
    )
    totals = (
        pair_counts.dropna()
        .groupBy("tipster")
        .agg(F.array(F.sum("non_wins"), F.sum("wins")).alias("by_actual"))
    )
    outcomes = totals.select(
        "*", F.posexplode("by_actual").alias("actual_x", "pairs")
    ).filter(F.col("pairs") > 0)
    total_pairs = F.col("by_actual")[0] + F.col("by_actual")[1]
    return outcomes.select(
        "tipster",
        "actual_x",
        "pairs",
        (F.col("pairs") / total_pairs).alias("pair_share"),
    )


def evaluate_baseline_rules(
    log: DataFrame, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Evaluate baselines on the model's test set: predict no wins, home wins, or wins on positive goal form."""
    rules = {
        "never": F.lit(False),
        "home": F.col("venue").eqNullSafe("Home"),
        "goal_form": F.col("gf_rolling") > F.col("ga_rolling"),
    }
    _, test_df = split_at_cutoff(
        compute_rolling_form(log.select(*HISTORY_COLUMNS, "venue", "result")), cutoff
    )
    actual_win = F.col("result").eqNullSafe("W")
    metrics = [
        F.struct(F.lit(name).alias("rule_name"), *metric_columns(actual_win, rule))
        for name, rule in rules.items()
    ]
    return (
        test_df.agg(F.array(*metrics).alias("scores"))
        .select(F.inline("scores"))
        .drop("real_wins")
    )
