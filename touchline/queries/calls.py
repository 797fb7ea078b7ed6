"""Queries that evaluate tipsters' published predictions (calls)."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.metrics import confusion_matrix
from touchline.plans import calls
from touchline.queries.sql_parts import CALL_PAIRS, VALID_CALLS, METRICS, WIN
from touchline.sources.catalog import read_tables

CALLS_WITH_CONTEXT_SQL = f"""
with {VALID_CALLS} select call_id, tipster, row_id, actual, predicted, date, team, opponent, result from counted
"""


def calls_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call to its actual outcome and match details.

    Returns one row per call with a pick of 0 or 1 and a matching log row. Calls are not deduplicated.
    """
    context_columns = ["date", "team", "opponent", "result"]
    valid_calls = calls.get_valid_calls(
        *read_tables(spark, data_dir, "tipster_calls", "match_log"), context_columns
    )
    return valid_calls.select(
        "call_id", "tipster", "row_id", "actual", "predicted", *context_columns
    )


CALL_CONFUSION_MATRIX_SQL = f"""
with {VALID_CALLS}
select tipster, actual, count(*) filter (predicted = 0) as predicted_0, count(*) filter (predicted = 1) as predicted_1
from counted group by tipster, actual
"""


def call_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of actual versus predicted wins for each tipster.

    Returns one row per tipster and actual outcome, with a column for each predicted class.
    """
    valid_calls = calls.get_valid_calls(
        *read_tables(spark, data_dir, "tipster_calls", "match_log")
    )
    return confusion_matrix(valid_calls, ["tipster"])


CALL_ACCURACY_PRECISION_SQL = f"""
with {VALID_CALLS} select tipster, count(*) as calls, {METRICS} from counted group by tipster
"""


def call_accuracy_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tipster's accuracy and win precision.

    Returns one row per tipster. Precision is 0 if the tipster never predicts a win.
    """
    return calls.compute_tipster_metrics(
        calls.get_valid_calls(
            *read_tables(spark, data_dir, "tipster_calls", "match_log")
        )
    )


CALL_PRECISION_BREAKDOWN_SQL = f"""
with {VALID_CALLS}
select tipster, comp, date_trunc('month', date)::date as month_start, count(*) as calls, {METRICS}
from counted where comp is not null and date is not null group by tipster, comp, month_start
"""


def call_precision_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each tipster's accuracy and precision by competition and month.

    Returns one row per tipster, competition and match month.
    """
    return calls.compute_monthly_metrics(
        *read_tables(spark, data_dir, "tipster_calls", "match_log")
    )


PRECISION_BY_THRESHOLD_SQL = f"""
with stated as (
    select tipster, confidence, {WIN} as actual, unnest(range(5, 100, 5))::int as threshold_pct
    from tipster_calls join match_log using (row_id) where confidence between 0 and 1
),
checked as (select *, (confidence >= threshold_pct::double / 100)::int as predicted from stated)
select tipster, threshold_pct, sum(predicted)::bigint as called_wins, sum(predicted * actual)::bigint as true_wins,
    coalesce(avg(actual) filter (predicted = 1), 0) as win_precision,
    coalesce(avg(predicted) filter (actual = 1), 0) as win_recall
from checked group by tipster, threshold_pct
"""


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each confidence threshold for predicting a win.

    Returns one row per tipster and threshold from 5% to 95%. Ignores the pick and any confidence outside [0, 1].
    """
    return calls.sweep_confidence_thresholds(
        *read_tables(spark, data_dir, "tipster_calls", "match_log")
    )


PAIRED_CALLS_SQL = f"""
with {VALID_CALLS}
select x.call_id as call_id_x, y.call_id as call_id_y, x.tipster, x.date,
    x.actual as actual_x, x.predicted as predicted_x, x.team as team_x, x.opponent as opponent_x,
    x.result as result_x, x.new_team as new_team_x,
    y.actual as actual_y, y.predicted as predicted_y, y.team as team_y, y.opponent as opponent_y,
    y.result as result_y, y.new_team as new_team_y
from {CALL_PAIRS}
"""


def paired_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call to the same tipster's call for the opposing team in that match.

    Returns one row per ordered pair, so calls on both teams yield two rows. Duplicate calls fan out in the join.
    """
    return calls.pair_opposing_calls(
        *read_tables(spark, data_dir, "tipster_calls", "match_log", "team_aliases")
    )


AGREEMENT_OUTCOMES_SQL = f"""
with {VALID_CALLS}
select x.tipster, x.actual as actual_x, count(*) as pairs,
    count(*) / sum(count(*)) over (partition by x.tipster) as pair_share
from {CALL_PAIRS} where x.predicted = 1 and y.predicted = 0 group by x.tipster, x.actual
"""


def agreement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual wins and non-wins where a tipster's calls for both teams agree on the winner.

    Returns one row per tipster and actual outcome, with the number of `pairs` and their share of the tipster's
    agreeing pairs.
    """
    return calls.count_agreed_call_outcomes(
        *read_tables(spark, data_dir, "tipster_calls", "match_log", "team_aliases")
    )
