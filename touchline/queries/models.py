"""Queries that train, evaluate and apply the random forest model."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.models.forest import ForestSettings
from touchline.models.group_forests import MAX_TRAIN_ROWS
from touchline.operators.metrics import calibration_curve
from touchline.plans import backtest, calls, flow, forecast, model_study
from touchline.plans.features import (
    ALL_PREDICTORS,
    BASE_PREDICTORS,
    BOTH_SIDES_PREDICTORS,
    CUTOFF,
)
from touchline.queries.sql_parts import FORM, METRICS, WIN
from touchline.sources.catalog import read_table, read_tables
from touchline.sources.scratch import new_scratch_folder
from touchline.sources.tables import Table

FORM_RULE_BACKTEST_SQL = f"with {FORM} " + " union all ".join(
    f"""
    select '{name}' as rule_name, count(*) as test_rows, {METRICS}
    from (select {WIN} as actual, coalesce({rule}, false)::int as predicted from form where date > '2022-01-01')
    """
    for name, rule in {
        "never": "false",
        "home": "venue = 'Home'",
        "goal_form": "gf_rolling > ga_rolling",
    }.items()
)


def form_rule_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Evaluate three rule-based baselines on the random forest's test set.

    Returns one row per rule: 'never' predicts no wins, 'home' predicts a win for the home team, and 'goal_form'
    predicts a win when a team's rolling goals scored exceed its rolling goals conceded.
    """
    return calls.evaluate_baseline_rules(
        read_table(spark, data_dir, "match_log"), cutoff
    )


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on venue, opponent, hour and weekday before the cutoff, and predict the matches after it.

    Returns one row per test row, `predicted` as a win if `win_chance` exceeds 0.5. Accuracy and precision are
    written to `scores`, and the confusion matrix to `confusion`.
    """
    log_df = read_table(spark, data_dir, "match_log")
    result = backtest.backtest(
        log_df,
        output_dir or new_scratch_folder(spark, "backtest"),
        BASE_PREDICTORS,
        cutoff,
        settings,
    )
    return result.predictions.drop("team", "opponent", "result")


def form_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
    predictors: Sequence[str] = ALL_PREDICTORS,
) -> DataFrame:
    """Run the backtest with each team's form added to the predictors.

    Returns one row per test row with form, and writes the same reports as `baseline_backtest`. `predictors` accepts
    any numeric log column, or `<column>_rolling` for its rolling average.
    """
    log_df = read_table(spark, data_dir, "match_log")
    output_dir = output_dir or new_scratch_folder(spark, "backtest")
    return backtest.backtest(
        log_df, output_dir, predictors, cutoff, settings
    ).predictions


def opponent_form_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
    predictors: Sequence[str] = BOTH_SIDES_PREDICTORS,
) -> DataFrame:
    """Run the backtest with both the team's and the opponent's form added to the predictors.

    Returns one row per test row where both teams have form; `rival_row_id` identifies the opponent's row. Use
    `rival_<predictor>` for the opponent's value of any predictor. Writes the same reports as `baseline_backtest`.
    """
    log_df, aliases_df = read_tables(spark, data_dir, "match_log", "team_aliases")
    output_dir = output_dir or new_scratch_folder(spark, "backtest")
    return backtest.backtest_both_sides(
        log_df, aliases_df, output_dir, predictors, cutoff, settings
    ).predictions


def agreed_winners_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
    predictors: Sequence[str] = ALL_PREDICTORS,
) -> DataFrame:
    """Join the predictions for both teams in each match, and flag those that agree on a winner.

    Returns one row per ordered pair, with `agreed` set if x is predicted to win and y is not. How often x actually
    won in the agreed pairs is written to `outcomes`.
    """
    output_dir = output_dir or new_scratch_folder(spark, "backtest")
    predictions_df = form_backtest(
        spark, data_dir, output_dir, cutoff, settings, predictors
    )
    return backtest.compare_sides(
        predictions_df, read_table(spark, data_dir, "team_aliases"), output_dir
    ).pairs


def csv_to_agreed_winners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
    predictors: Sequence[str] = ALL_PREDICTORS,
    csv_dir: str | None = None,
) -> DataFrame:
    """Run the full prediction pipeline on match CSV files, quarantining malformed records.

    Returns one row per test record with form, with the number of `pairs` it forms with opponent rows and how many
    of those agree that it wins. Files are read from the `match_files` table or from `csv_dir`, which may hold an
    export from this library. Precision is written to `scores`, and agreed pair counts by outcome to `outcomes`.
    """
    csv_source = csv_dir or read_table(spark, data_dir, "match_files")
    aliases_df = read_table(spark, data_dir, "team_aliases")
    output_dir = output_dir or new_scratch_folder(spark, "flow")
    return flow.run_agreement_pipeline(
        csv_source, aliases_df, output_dir, predictors, cutoff, settings
    ).pairs


def pages_to_agreed_winners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the end-to-end pipeline: parse stored pages to CSV, compute form, train, and evaluate agreed predictions.

    Returns one row with the counts at each step. Every step's output is stored under `output_dir`.
    """
    tables = read_tables(spark, data_dir, "leagues", "site_pages", "team_aliases")
    output_dir = output_dir or new_scratch_folder(spark, "flow")
    return flow.run_end_to_end_pipeline(
        *tables, output_dir, cutoff=cutoff, settings=settings
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run a walk-forward backtest that retrains on the first of each month and predicts that month.

    Returns one row per log row with form from January to April 2022, excluding the first of each month, along with
    its model's `cutoff`.
    """
    log_df = read_table(spark, data_dir, "match_log")
    return backtest.walk_forward(
        log_df, output_dir or new_scratch_folder(spark, "backtest"), settings=settings
    ).predictions


def per_competition_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Run the form backtest with a separate random forest for each competition.

    Returns one row per test row with form and a non-null competition. A competition with no training data gets no
    model or scores. Training sets larger than `max_train_rows` are downsampled to approximately that size.
    """
    log_df = read_table(spark, data_dir, "match_log")
    output_dir = output_dir or new_scratch_folder(spark, "backtest")
    return backtest.backtest_per_competition(
        log_df, output_dir, cutoff, settings, max_train_rows
    ).predictions


def predictor_set_comparison(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare models trained with and without form predictors on the same test set.

    Returns one row each for 'base' and 'with_form', with accuracy, win precision and ROC AUC.
    """
    log_df = read_table(spark, data_dir, "match_log")
    return model_study.compare_predictor_sets(log_df, cutoff=cutoff, settings=settings)


def forest_tuning(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Tune tree count and depth for precision on a validation period before the cutoff.

    Returns one row per combination, with one flagged as `chosen`. All other hyperparameters come from `settings`.
    """
    return model_study.tune_forest(
        read_table(spark, data_dir, "match_log"), settings=settings
    )


def predictor_importance(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank the twelve predictors by random forest feature importance.

    Returns one row per predictor. Importances measure impurity decrease and are normalised to sum to 1.
    """
    return model_study.rank_predictors(
        read_table(spark, data_dir, "match_log"), cutoff, settings
    )


def win_chance_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the form backtest's calibration curve: predicted win probability against observed win rate.

    Returns one row per probability bin of width 0.1. In a well-calibrated bin, `win_share` is close to `mean_chance`.
    """
    return calibration_curve(
        form_backtest(spark, data_dir, output_dir, cutoff, settings), "win_chance"
    )


def score_upcoming_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on the full match log, save the model, and score upcoming fixtures with the saved model.

    Returns one row per fixture. Fixtures with no form as of their date are left unscored.
    """
    log_df, fixtures_df = read_tables(spark, data_dir, "match_log", "upcoming_fixtures")
    output_dir = output_dir or new_scratch_folder(spark, "forecast")
    forecast.train_model(log_df, f"{output_dir}/model", settings=settings)
    return forecast.score_fixtures(
        fixtures_df, log_df, f"{output_dir}/model", f"{output_dir}/predictions"
    )


def upcoming_agreed_winners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """List the predicted winners of upcoming matches where the predictions for both teams agree.

    Returns one row per pair of fixtures in which x is predicted to win and y is not, with x's `win_chance`.
    """
    fixtures_df, aliases_df = read_tables(
        spark, data_dir, "upcoming_fixtures", "team_aliases"
    )
    predictions_df = score_upcoming_fixtures(spark, data_dir, output_dir, settings)
    return forecast.agreed_fixture_winners(fixtures_df, predictions_df, aliases_df)


def settle_fixture_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate fixture predictions against the actual results from later updates.

    Returns one row per fixture: 'unscored' (no form), 'pending' (no result) or 'settled' (with a `correct` flag).
    Reuses predictions already in `output_dir`, or generates them if there are none. Accuracy, precision and the
    confusion matrix are written to `settlement`.
    """
    output_dir = output_dir or new_scratch_folder(spark, "forecast")
    predictions_table = Table(spark, f"{output_dir}/predictions")
    predictions_df = (
        predictions_table.read()
        if predictions_table.partitions()
        else score_upcoming_fixtures(spark, data_dir, output_dir, settings)
    )
    fixtures_df, updates_df = read_tables(
        spark, data_dir, "upcoming_fixtures", "match_updates"
    )
    return forecast.settle(
        fixtures_df, predictions_df, updates_df, f"{output_dir}/settlement"
    ).predictions
