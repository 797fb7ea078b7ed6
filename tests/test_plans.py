"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_tuples
from tests.support.plans import get_final_plan, get_plan, get_plan_operators
from touchline.operators.blocks import BLOCK_ROWS_SETTING, find_hot_keys
from touchline.operators.joins import join_aggregates, salted_join
from touchline.plans import audit, calls
from touchline.queries.registry import QUERIES
from touchline.sources.catalog import read_table
from touchline.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
AGGRESSIVE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def hot_log(spark):
    """Return a skewed match log in which most rows share one team and date."""
    team = F.when(F.col("id") % 4 > 0, "Reserves").otherwise(F.col("id").cast("string"))
    return spark.range(20_000, numPartitions=8).select(
        F.col("id").alias("row_id"),
        team.alias("team"),
        (F.col("id") + 4).cast("string").alias("opponent"),
        F.lit("2022-02-05").cast("date").alias("date"),
        F.lit("W").alias("result"),
        F.signum(F.col("id") + 1).alias("gf"),
        F.signum(F.col("id") + 2).alias("ga"),
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("team_form", "row_id date gf ga sh sot dist fk pk pkatt team"),
        ("custom_team_form", "row_id date result gf ga team"),
        ("call_accuracy_precision", "tipster row_id pick result"),
        ("page_links", "page_id html"),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, name, columns):
    schemas = re.findall("ReadSchema: .*", get_plan(QUERIES[name](spark, awkward_dir)))
    assert set(re.findall(r"[<,](\w+):", "".join(schemas))) == set(columns.split())


def test_form_windows_share_one_shuffle_without_python_udfs(spark, awkward_dir):
    operators = get_plan_operators(QUERIES["form_window_lengths"](spark, awkward_dir))
    assert [operators.count(op) for op in ("Exchange", "Sort", "Window")] == [1, 1, 1]
    assert not any(re.search("Python|Pandas|Arrow", op) for op in operators)


@pytest.mark.parametrize("name", ["crawl_frontier", "upcoming_fixture_form"])
def test_latest_row_queries_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, name
):
    assert re.search(
        r"row_number\(\), \d, Partial", get_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "team_history",
        "completeness_audit",
        "match_side_check",
        "agreement_outcomes",
        "precision_by_threshold",
    ],
)
def test_plan_has_no_single_partition_cartesian_or_forced_broadcast(
    spark, configure, awkward_dir, name
):
    configure(NO_BROADCAST_CONF)
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast",
        get_plan(QUERIES[name](spark, awkward_dir)),
    )


def test_join_aggregates_splits_skewed_partitions(configure, hot_log):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    counts_df = hot_log.groupBy("team").count()
    assert "skew=true" not in get_final_plan(hot_log.join(counts_df, "team", "left"))
    assert "skew=true" in get_final_plan(join_aggregates(hot_log, counts_df, ["team"]))


def test_opponent_consistency_check_handles_skew_in_every_join(
    spark, configure, hot_log, awkward_dir
):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    plan = get_final_plan(
        audit.check_opponent_consistency(
            hot_log, read_table(spark, awkward_dir, "team_aliases")
        )
    )
    assert plan.count("skew=true") == plan.count("SortMergeJoin") == 3


def test_salted_join_distributes_hot_key_without_aqe(spark, configure, hot_log):
    configure({"spark.sql.adaptive.enabled": False, BLOCK_ROWS_SETTING: 1000})
    aliases_df = spark.createDataFrame(
        [("Reserves", "II"), ("4", "Four")], "team string, short_name string"
    )
    joined_df = salted_join(
        hot_log, aliases_df, "team", find_hot_keys(hot_log, "team"), "left"
    )
    assert (
        max(
            count
            for _, count in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 0.25 * 20_000
    )
    assert_same_rows(joined_df, hot_log.join(aliases_df, "team", "left"))


def test_valid_calls_use_skew_join_for_popular_match(configure, hot_log):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    row_id = F.when(F.col("team") == "Reserves", 7).otherwise(F.col("row_id"))
    skewed_calls_df = hot_log.select(
        F.col("row_id").alias("call_id"), row_id.alias("row_id"), F.lit(1).alias("pick")
    )
    assert "skew=true" in get_final_plan(
        calls.get_valid_calls(skewed_calls_df, hot_log)
    )
