"""Tests for the random forest queries: output rows, score consistency and performance on held-out matches."""

import datetime
from collections import Counter, defaultdict
from operator import itemgetter

import pandas as pd
import pytest

from tests.support import awkward_tables, by_hand
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from touchline.models.forest import ForestSettings
from touchline.plans.features import ALL_PREDICTORS
from touchline.plans.flow import run_prediction_stage
from touchline.queries import models
from touchline.queries.form import FORM_AGAINST_OPPONENT_SQL, UPCOMING_FIXTURE_FORM_SQL
from touchline.queries.ingest import export_match_csv
from touchline.queries.sql_parts import FORM, NAMED_LOG, WIN
from touchline.sources.catalog import MATCH_COLUMNS, read_table
from touchline.sources.tables import Table

# Minimum sample size for a meaningful check of model performance.
MIN_ROWS = 2000
SMALL_FOREST = ForestSettings(trees=5, max_depth=4)
PAST = "date < '2022-01-01'"
FUTURE = "date > '2022-01-01'"


def query_form(input_dir: str, query: str) -> list[tuple]:
    return to_tuples(run_sql(input_dir, f"with {FORM} {query}"))


def assert_valid_scores(scored_df, min_auc: float | None = None) -> pd.DataFrame:
    pdf = scored_df.toPandas()
    assert pdf["win_chance"].between(0, 1).all()
    assert (pdf["predicted"] == (pdf["win_chance"] > 0.5)).all()
    if min_auc and len(pdf) >= MIN_ROWS:
        ranks = pdf["win_chance"].rank()[pdf["actual"] == 1]
        assert (
            min_auc
            < (ranks.mean() - (len(ranks) + 1) / 2) / (len(pdf) - len(ranks))
            < 0.8
        )
    return pdf


def compute_precision(pdf: pd.DataFrame) -> float:
    predicted_win_labels = pdf.loc[pdf["predicted"] == 1, "actual"]
    return float(predicted_win_labels.mean()) if len(predicted_win_labels) else 0.0


def assert_scores_by_group(group_col: str, pdf: pd.DataFrame, scores: Table) -> None:
    expected = [
        (key, len(group), compute_precision(group))
        for key, group in pdf.groupby(group_col)
    ]
    assert_same_rows(
        scores.read().select(group_col, "test_rows", "win_precision"), expected
    )


def pair_with_opponents(predictions_df, input_dir: str) -> list[tuple]:
    short_names = {
        alias["team"]: alias["short_name"]
        for alias in by_hand.table(input_dir, "team_aliases")
    }
    rows = predictions_df.collect()
    by_date_and_opponent = defaultdict(list)
    for y in rows:
        by_date_and_opponent[y.date, y.opponent].append(y)
    return [
        (x, y)
        for x in rows
        for y in by_date_and_opponent[x.date, short_names.get(x.team, x.team)]
    ]


def assert_home_is_favoured(pdf: pd.DataFrame) -> None:
    if len(pdf) >= 500:
        mean_probabilities = pdf.groupby("venue")["win_chance"].mean()
        assert mean_probabilities["Home"] > mean_probabilities["Away"]


def test_baseline_backtest(spark, model_dir, tmp_path):
    result_df = models.baseline_backtest(spark, model_dir, str(tmp_path))
    expected = run_sql(
        model_dir, f"select row_id, date, {WIN} from match_log where {FUTURE}"
    )
    assert_same_rows(result_df.select("row_id", "date", "actual"), expected)
    pdf = assert_valid_scores(result_df, 0.55)

    predicted_wins = pdf[pdf["predicted"] == 1]
    accuracy = float((pdf["actual"] == pdf["predicted"]).mean()) if len(pdf) else None
    scores_df = (
        Table(spark, f"{tmp_path}/scores").read().select("accuracy", "win_precision")
    )
    assert_same_rows(
        scores_df,
        [
            (
                accuracy,
                float(predicted_wins["actual"].mean()) if len(predicted_wins) else 0.0,
            )
        ],
    )
    confusion_rows = [
        (actual, sum(1 - preds), sum(preds))
        for actual, preds in pdf.groupby("actual")["predicted"]
    ]
    assert_same_rows(Table(spark, f"{tmp_path}/confusion").read(), confusion_rows)


def test_form_backtest_and_agreed_winners(spark, model_dir, tmp_path):
    pairs_df = models.agreed_winners_backtest(spark, model_dir, str(tmp_path))
    predictions_df = Table(spark, f"{tmp_path}/predictions").read()
    expected = query_form(
        model_dir,
        f"select row_id, date, team, opponent, result, {WIN} from form where {FUTURE}",
    )
    assert_same_rows(predictions_df.drop("predicted", "win_chance"), expected)
    assert_valid_scores(predictions_df, 0.58)

    predictions_by_id = {row.row_id: row for row in predictions_df.collect()}
    id_pairs = run_sql(
        model_dir,
        f"select row_id_x, row_id_y from ({FORM_AGAINST_OPPONENT_SQL}) where {FUTURE}",
    )
    expected = [
        (
            x.row_id,
            y.row_id,
            x.date,
            x.team,
            y.team,
            x.actual,
            x.predicted,
            y.predicted,
            x.predicted > y.predicted,
        )
        for x, y in (map(predictions_by_id.get, pair) for pair in to_tuples(id_pairs))
    ]
    assert_same_rows(pairs_df, expected)
    pdf = pairs_df.toPandas()
    agreed_labels = pdf.loc[pdf["agreed"], "actual_x"]
    assert (
        dict(to_tuples(Table(spark, f"{tmp_path}/outcomes").read()))
        == agreed_labels.value_counts().to_dict()
    )
    assert len(pdf) < MIN_ROWS or agreed_labels.mean() > pdf["actual_x"].mean()


def test_pages_to_agreed_winners(spark, model_dir, tmp_path):
    result_df = models.pages_to_agreed_winners(spark, model_dir, f"{tmp_path}/flow")
    crawled_rows = sorted(by_hand.build_match_log(model_dir), key=lambda row: row[0])
    match_log = [
        dict(zip(MATCH_COLUMNS, row[1:]), row_id=row_id)
        for row_id, row in enumerate(crawled_rows)
    ]
    tables = {
        "match_log": match_log,
        "team_aliases": by_hand.table(model_dir, "team_aliases"),
    }
    crawled_dir = awkward_tables.write_tables(tmp_path, tables)
    [split_counts] = query_form(
        crawled_dir,
        f"select count(*) filter ({PAST}), count(*) filter ({FUTURE}) from form",
    )
    [pair_count] = to_tuples(
        run_sql(
            crawled_dir,
            f"select count(*) from ({FORM_AGAINST_OPPONENT_SQL}) where {FUTURE}",
        )
    )

    [totals] = result_df.collect()
    assert totals[:4] == (len(match_log), *split_counts, *pair_count)
    predictions_df = Table(spark, f"{tmp_path}/flow/predictions").read()
    outcomes = Counter(
        x.actual
        for x, y in pair_with_opponents(predictions_df, model_dir)
        if x.predicted > y.predicted
    )
    assert totals[4:] == (
        outcomes[1],
        outcomes[0],
        pytest.approx(compute_precision(predictions_df.toPandas())),
    )
    aliases_df = read_table(spark, model_dir, "team_aliases")
    assert_same_rows(
        run_prediction_stage(
            f"{tmp_path}/flow/matches", aliases_df, f"{tmp_path}/again"
        ),
        [totals],
    )


def test_opponent_form_backtest(spark, model_dir):
    result_df = models.opponent_form_backtest(spark, model_dir)
    opponents_sql = f"""with {NAMED_LOG} select x.row_id, min(y.row_id) as rival_row_id
        from named_log x join named_log y on x.date = y.date and x.opponent = y.new_team group by all"""
    opponent_form_sql = "select row_id as rival_row_id, sh_rolling as shots from form"
    join_sql = f"form join ({opponents_sql}) using (row_id) join ({opponent_form_sql}) using (rival_row_id)"
    expected = query_form(
        model_dir,
        f"select row_id, rival_row_id, {WIN}, shots from {join_sql} where {FUTURE}",
    )
    assert_same_rows(
        result_df.drop("predicted", "win_chance"), [row[:3] for row in expected]
    )
    pdf = assert_valid_scores(result_df, 0.6)
    opponent_shots = pdf["row_id"].map({row[0]: row[3] for row in expected})
    assert len(pdf) < MIN_ROWS or pdf["win_chance"].corr(opponent_shots) < -0.2


def test_csv_to_agreed_winners(spark, model_dir, tmp_path):
    result_df = models.csv_to_agreed_winners(spark, model_dir, f"{tmp_path}/flow")
    csv_rows = sorted(by_hand.load_match_csv(model_dir), key=lambda row: row[0])
    log = [
        dict(zip(MATCH_COLUMNS, row[2:]), row_id=row_id, src_index=row[0])
        for row_id, row in enumerate(csv_rows)
    ]
    query = f"select row_id, src_index, date, team, opponent, {WIN} from form where {FUTURE}"
    expected = query_form(
        awkward_tables.write_tables(tmp_path, {"match_log": log}), query
    )
    assert_same_rows(result_df.select(result_df.columns[:6]), expected)
    assert_valid_scores(result_df, 0.58)

    pairs = pair_with_opponents(result_df, model_dir)
    agreed = [x for x, y in pairs if x.predicted > y.predicted]
    assert Counter(dict(to_tuples(result_df.select("row_id", "pairs")))) == Counter(
        x.row_id for x, _ in pairs
    )
    assert Counter(
        dict(to_tuples(result_df.select("row_id", "agreed_pairs")))
    ) == Counter(x.row_id for x in agreed)
    assert_same_rows(
        Table(spark, f"{tmp_path}/flow/outcomes").read(),
        Counter(x.actual for x in agreed).items(),
    )


def test_csv_export_scores_same_matches_as_source_log(spark, data_root, tmp_path):
    """With one row per team and date, form does not depend on row order in the exported files."""
    input_dir = str(data_root / "sf0.001")
    log = run_sql(
        input_dir,
        "from match_log where team != '' qualify count(*) over (partition by team, date) = 1",
    )
    tables = {
        "match_log": log.to_pylist(),
        "team_aliases": by_hand.table(input_dir, "team_aliases"),
    }
    input_dir = awkward_tables.write_tables(tmp_path, tables)
    for _ in range(2):
        export_match_csv(spark, input_dir, f"{tmp_path}/export")
    result_df = models.csv_to_agreed_winners(
        spark, input_dir, settings=SMALL_FOREST, csv_dir=f"{tmp_path}/export"
    )
    pair_count_sql = (
        f"(select count(*) from ({FORM_AGAINST_OPPONENT_SQL}) where row_id_x = row_id)"
    )
    expected = query_form(
        input_dir,
        f"select date, team, {WIN}, {pair_count_sql} from form where {FUTURE}",
    )
    assert len(expected) > 100
    assert_same_rows(result_df.select("date", "team", "actual", "pairs"), expected)


def test_walk_forward_backtest(spark, model_dir, tmp_path):
    result_df = models.walk_forward_backtest(spark, model_dir, str(tmp_path))
    period = f"{FUTURE} and date < '2022-05-01' and day(date) > 1"
    expected = query_form(
        model_dir,
        f"select row_id, date_trunc('month', date)::date, {WIN} from form where {period}",
    )
    assert_same_rows(result_df.select("row_id", "cutoff", "actual"), expected)
    assert_scores_by_group(
        "cutoff",
        assert_valid_scores(result_df, 0.58),
        Table(spark, f"{tmp_path}/scores"),
    )


def test_per_competition_backtest(spark, model_dir, tmp_path):
    result_df = models.per_competition_backtest(spark, model_dir, str(tmp_path))
    has_train_rows = f"count(*) filter ({PAST}) over (partition by comp) > 0"
    query = f"select row_id, comp, {WIN}, {has_train_rows} from form where comp is not null qualify {FUTURE}"
    assert_same_rows(
        result_df.drop("predicted", "win_chance"), query_form(model_dir, query)
    )
    assert set(
        to_tuples(result_df.where("not has_model").select("predicted", "win_chance"))
    ) <= {(None, None)}
    assert_scores_by_group(
        "comp",
        assert_valid_scores(result_df.where("has_model"), 0.58),
        Table(spark, f"{tmp_path}/scores"),
    )


def test_predictor_set_comparison(spark, model_dir):
    results = models.predictor_set_comparison(spark, model_dir).collect()
    agg_sql = f"count(*) filter ({PAST}), count(*) filter ({FUTURE}), count(*) filter ({FUTURE} and result = 'W')"
    [expected] = query_form(model_dir, f"select {agg_sql} from form")
    assert sorted(row[:4] for row in results) == [
        ("base", *expected),
        ("with_form", *expected),
    ]
    for row in results:
        misclassified = row.real_wins + row.called_wins - 2 * row.true_wins
        assert row.accuracy == (
            pytest.approx(1 - misclassified / row.test_rows) if row.test_rows else None
        )
        assert row.test_rows < MIN_ROWS or 0.55 < row.roc_area < 0.8


def test_forest_tuning(spark, model_dir):
    results = sorted(models.forest_tuning(spark, model_dir).collect())
    validation = f"date > '2021-07-01' and {PAST}"
    agg_sql = f"count(*) filter (date < '2021-07-01'), count(*) filter ({validation}), avg({WIN}) filter ({validation})"
    [(*expected, win_rate)] = query_form(model_dir, f"select {agg_sql} from form")
    assert [row[:4] for row in results] == [
        (trees, depth, *expected) for trees in (25, 50) for depth in (5, 10)
    ]
    best = min(results, key=lambda row: (-row.win_precision, row.trees, row.max_depth))
    assert [row for row in results if row.chosen] == [best]
    assert best.validation_rows < MIN_ROWS or best.win_precision > win_rate


def test_predictor_importance(spark, model_dir):
    results = sorted(
        models.predictor_importance(spark, model_dir).collect(),
        key=lambda r: (-r.importance, r.predictor),
    )
    [(train_rows,)] = query_form(model_dir, f"select count(*) from form where {PAST}")
    ranks = {row.predictor: row.importance_rank for row in results}
    assert set(ranks) == set(ALL_PREDICTORS) and list(ranks.values()) == list(
        range(1, 13)
    )
    assert all(row.train_rows == train_rows and row.importance >= 0 for row in results)
    assert sum(row.importance for row in results) == pytest.approx(
        1 if train_rows else 0
    )
    assert train_rows < 10_000 or ranks["sh_rolling"] < ranks["pk_rolling"]


def test_win_chance_calibration(spark, model_dir, tmp_path):
    result_df = models.win_chance_calibration(spark, model_dir, str(tmp_path))
    pdf = Table(spark, f"{tmp_path}/predictions").read().toPandas()
    bins = pdf.groupby((pdf["win_chance"] * 10).astype(int).clip(upper=9) * 10)
    assert_same_rows(
        result_df,
        [(pct, len(b), b["win_chance"].mean(), b["actual"].mean()) for pct, b in bins],
    )
    assert all(
        count < MIN_ROWS or abs(prob - win_rate) < 0.05
        for _, count, prob, win_rate in to_tuples(result_df)
    )


def test_upcoming_fixture_scores_and_agreed_winners(spark, model_dir, tmp_path):
    winners_df = models.upcoming_agreed_winners(spark, model_dir, str(tmp_path))
    predictions_df = Table(spark, f"{tmp_path}/predictions").read()
    expected = run_sql(
        model_dir,
        f"select fixture_id, gf_rolling is not null from ({UPCOMING_FIXTURE_FORM_SQL})",
    )
    assert_same_rows(predictions_df.select("fixture_id", "has_form"), expected)
    assert set(
        to_tuples(
            predictions_df.where("not has_form").select("predicted", "win_chance")
        )
    ) <= {(None, None)}
    fixtures_df = read_table(spark, model_dir, "upcoming_fixtures")
    assert_home_is_favoured(
        assert_valid_scores(
            predictions_df.where("has_form").join(fixtures_df, "fixture_id")
        )
    )

    short_names = dict(to_tuples(read_table(spark, model_dir, "team_aliases")))
    fixture_predictions = predictions_df.join(fixtures_df, "fixture_id").collect()
    predicted_non_wins = defaultdict(list)
    for y in fixture_predictions:
        predicted_non_wins[y.date, y.opponent] += [y] if y.predicted == 0 else []
    expected = [
        (x.fixture_id, y.fixture_id, x.date, x.team, y.team, x.win_chance)
        for x in fixture_predictions
        for y in predicted_non_wins[x.date, short_names.get(x.team, x.team)]
        if x.predicted == 1
    ]
    assert_same_rows(winners_df, expected)


def test_stored_predictions_are_settled_by_latest_scrape(spark, data_dir, tmp_path):
    scored_df = models.score_upcoming_fixtures(
        spark, data_dir, str(tmp_path), SMALL_FOREST
    )
    scores = {fixture_id: rest for fixture_id, *rest in to_tuples(scored_df)}
    updates = sorted(
        by_hand.table(data_dir, "match_updates"),
        key=itemgetter("scraped_at", "update_id"),
    )
    match_key = itemgetter("team", "date", "opponent")
    latest = {
        match_key(update): update for update in updates if None not in match_key(update)
    }
    expected = []
    for fixture in by_hand.table(data_dir, "upcoming_fixtures"):
        update, (has_form, predicted, prob) = (
            latest.get(match_key(fixture), {}),
            scores[fixture["fixture_id"]],
        )
        actual = None if update.get("result") is None else int(update["result"] == "W")
        status = (
            "unscored" if not has_form else "pending" if actual is None else "settled"
        )
        correct = predicted == actual if status == "settled" else None
        expected.append(
            (
                fixture["fixture_id"],
                update.get("update_id"),
                status,
                actual,
                predicted,
                prob,
                correct,
            )
        )
    assert_same_rows(
        models.settle_fixture_predictions(spark, data_dir, str(tmp_path)), expected
    )
    settled = [row[-1] for row in expected if row[2] == "settled"]
    metrics_df = (
        Table(spark, f"{tmp_path}/settlement/scores")
        .read()
        .select("test_rows", "accuracy")
    )
    assert_same_rows(
        metrics_df, [(len(settled), sum(settled) / len(settled) if settled else None)]
    )
