"""Tests for job memory and disk usage, with thresholds lowered so that small synthetic inputs count as large."""

import re
import time

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_plan
from touchline.models.forest import fit_forest
from touchline.operators.blocks import BLOCK_ROWS_SETTING
from touchline.operators.layout import TASK_ROWS_SETTING, limit_task_rows
from touchline.queries import calls, form, ingest
from touchline.session import run_concurrently


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def get_shuffle_partition_counts(*plans: str) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle in the plans."""
    return [
        int(count)
        for count in re.findall(
            r"(?m)^Arguments: hashpartitioning\(.*, (\d+)\), ", "".join(plans)
        )
    ]


def test_limit_task_rows_sets_and_restores_shuffle_partitions(spark, configure):
    configure({TASK_ROWS_SETTING: 10})
    original_conf = spark.conf.getAll
    with limit_task_rows(spark.range(995)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    assert spark.conf.getAll == original_conf


def test_large_forests_are_fitted_sequentially(spark, configure, monkeypatch):
    configure({TASK_ROWS_SETTING: 10})
    train_df = spark.range(20).selectExpr("id as row_id", "id as x", "id % 2 as target")
    events = []

    def fake_fit(*_):
        events.append("start")
        time.sleep(0.5)
        events.append("end")

    monkeypatch.setattr(RandomForestClassifier, "fit", fake_fit)
    run_concurrently(spark, lambda _: fit_forest(train_df, ["x"]), range(3))
    assert events == ["start", "end"] * 3


def test_large_upsert_shuffles_stored_matches_once(
    spark, awkward_dir, no_broadcasts, configure, written_plans
):
    configure({BLOCK_ROWS_SETTING: 10})
    assert_same_rows(
        ingest.upsert_match_log(spark, awkward_dir),
        run_sql(awkward_dir, ingest.UPSERT_MATCH_LOG_SQL),
    )
    assert len(get_shuffle_partition_counts(written_plans[-1])) == 1


def test_positions_are_not_joined_back_to_standings(
    spark, awkward_dir, no_broadcasts, written_plans
):
    result_df = form.league_standing_before_match(spark, awkward_dir)
    assert len(get_shuffle_partition_counts(*written_plans, get_plan(result_df))) <= 9
    assert_same_rows(
        result_df, run_sql(awkward_dir, form.LEAGUE_STANDING_BEFORE_MATCH_SQL)
    )


def test_large_form_refresh_joins_table_once(
    spark, awkward_dir, no_broadcasts, monkeypatch, written_plans
):
    monkeypatch.setattr("touchline.plans.form_store.block_rows", lambda _: 1)
    assert_same_rows(
        form.refresh_team_form(spark, awkward_dir),
        run_sql(awkward_dir, form.REFRESH_TEAM_FORM_SQL),
    )
    assert re.findall(r"Join type: (\w+)", "".join(written_plans)) == ["FullOuter"]


def test_calls_join_partitions_scale_with_log_size(
    spark, awkward_dir, no_broadcasts, configure, written_plans
):
    configure({TASK_ROWS_SETTING: 40})
    assert_same_rows(
        calls.paired_calls(spark, awkward_dir),
        run_sql(awkward_dir, calls.PAIRED_CALLS_SQL),
    )
    assert min(get_shuffle_partition_counts(*written_plans)) > 8


def test_group_transform_partitions_scale_with_row_count(spark, awkward_dir, configure):
    configure({TASK_ROWS_SETTING: 2})
    [num_partitions] = get_shuffle_partition_counts(
        get_plan(form.custom_team_form(spark, awkward_dir))
    )
    assert (
        num_partitions
        > spark.read.parquet(f"{awkward_dir}/match_log.parquet").count() // 2
    )


def test_lost_fixtures_are_deduplicated_after_anti_join(
    spark, awkward_dir, no_broadcasts, written_plans
):
    result_df = ingest.lost_fixture_rows(spark, awkward_dir)
    plan = "".join([*written_plans, get_plan(result_df)])
    assert plan.index("HashAggregate") < plan.index("LeftAnti")
    assert_same_rows(result_df, run_sql(awkward_dir, ingest.LOST_FIXTURE_ROWS_SQL))
