import random
from math import nan

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_tuples
from touchline.operators import blocks, graph
from touchline.operators.blocks import BLOCK, BLOCK_ROWS_SETTING, BORROWED
from touchline.operators.categories import CategoryCodes
from touchline.operators.grouped import GroupTransform, apply_to_ordered_groups
from touchline.operators.metrics import (
    confusion_matrix,
    compute_prediction_metrics,
    roc_area,
)
from touchline.operators.numbering import with_row_number
from touchline.operators.trailing import with_rolling_means


@pytest.fixture(scope="module")
def history(spark):
    """Return 600 skewed rows: half share one hot key and a sixth have a null key."""
    key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 3 > 0, (F.col("id") % 40).cast("string")
    )
    return spark.range(600).select(
        key.alias("key"), "id", (F.col("id") * 37 % 11).cast("double").alias("value")
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(1000).select(
        "id", F.nullif(F.col("id") * 7 % 13, F.lit(0)).alias("rank")
    )
    sorted_ids = sorted(range(1000), key=lambda id_: (id_ * 7 % 13 or 99, -id_))
    numbered_df = with_row_number(df, ["rank", F.desc("id")], "position", start=1)
    assert_same_rows(
        numbered_df.select("position", "id"), enumerate(sorted_ids, start=1)
    )


def test_missing_value_invalidates_only_next_three_rolling_means(spark):
    values = [1.0, 2.0, 3.0, 4.0, None, 6.0, 7.0, 8.0, nan, 10.0]
    df = spark.createDataFrame(
        [("a", *row) for row in enumerate(values)], "key string, day int, v double"
    )
    means_df = with_rolling_means(df, ["key"], ["day"], {"mean": ("v", 3)}).dropna(
        subset="mean"
    )
    assert_same_rows(means_df.select("day", "mean"), [(3, 2.0), (4, 3.0), (8, 7.0)])


@pytest.mark.parametrize(
    ("block_rows", "listed_groups"), [(25, 100), (2, 100), (25, 1)]
)
def test_splitting_groups_preserves_rolling_means(
    history, configure, monkeypatch, block_rows, listed_groups
):
    mean_specs = {"short": ("value", 1), "long": ("value", 10)}
    expected = to_tuples(with_rolling_means(history, ["key"], ["id"], mean_specs))
    configure({BLOCK_ROWS_SETTING: block_rows})
    monkeypatch.setattr(blocks, "MAX_LISTED_GROUPS", listed_groups)
    assert_same_rows(with_rolling_means(history, ["key"], ["id"], mean_specs), expected)


def test_block_size_is_capped_at_limit_plus_overlap(history, configure):
    configure({BLOCK_ROWS_SETTING: 25})
    blocks_df = blocks.assign_blocks_if_oversized(history, ["key"], ["id"], overlap=3)
    assert (
        blocks_df.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0] == 25 + 3
    )
    assert blocks_df.where(~F.col(BORROWED)).count() == 600


RUNNING_TOTAL = GroupTransform(
    "id bigint, total double",
    run=lambda pdf, offset: pd.DataFrame(
        {"id": pdf["id"], "total": pdf["value"].cumsum() + (offset or 0)}
    ),
    summarise=lambda pdf: float(pdf["value"].sum()),
    combine=lambda left, right: left + right,
)


@pytest.mark.parametrize("block_rows", [1000, 10])
def test_group_transform_processes_full_history_in_order(
    history, configure, block_rows
):
    """With a block size of 10, even the hot key's 30 block summaries exceed a single block."""
    configure(
        {
            BLOCK_ROWS_SETTING: block_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    pdf = history.dropna().toPandas().sort_values("id")
    expected = zip(pdf["id"].tolist(), pdf.groupby("key")["value"].cumsum().tolist())
    assert_same_rows(
        apply_to_ordered_groups(history, ["key"], ["id"], RUNNING_TOTAL), expected
    )


def test_transform_without_summary_receives_oversized_group_unsplit(history, configure):
    configure(
        {BLOCK_ROWS_SETTING: 100, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    middle_row = GroupTransform(
        history.schema, lambda pdf, _: pdf.iloc[[len(pdf) // 2]]
    )
    groups = history.dropna().toPandas().sort_values("id").groupby("key")
    expected = [tuple(group.iloc[len(group) // 2]) for _, group in groups]
    result_df = apply_to_ordered_groups(history, ["key"], ["id"], middle_row)
    assert_same_rows(
        result_df, [(key, int(id_), float(value)) for key, id_, value in expected]
    )


def test_saved_category_codes_encode_unseen_values_as_minus_one(spark, tmp_path):
    train_df = spark.createDataFrame(
        [("Home",), ("Home",), ("Away",), (None,)], "venue string"
    )
    CategoryCodes.learn(train_df, ["venue"]).save(str(tmp_path))
    test_df = spark.createDataFrame(
        [("Home",), ("Away",), ("home",), (None,)], "venue string"
    )
    encoded_df = CategoryCodes.load(spark, str(tmp_path), ["venue"]).encode(
        test_df, {"venue": "code"}
    )
    assert_same_rows(encoded_df, [("Away", 0), ("Home", 1), ("home", -1), (None, -1)])


def test_classification_metrics(spark):
    rows = [
        (1, 1, 0.9),
        (0, 0, 0.2),
        (0, 1, 0.6),
        (0, 0, 0.4),
        (1, 1, 0.6),
        (0, 0, 0.1),
        (1, 0, 0.3),
    ]
    scored_df = spark.createDataFrame(rows, "actual int, predicted int, chance double")
    assert_same_rows(
        compute_prediction_metrics(scored_df), [(7, 3, 3, 2, 5 / 7, 2 / 3)]
    )
    assert_same_rows(confusion_matrix(scored_df), [(0, 3, 1), (1, 1, 2)])
    assert roc_area(scored_df, "chance") == pytest.approx(9.5 / 12)
    assert_same_rows(
        compute_prediction_metrics(scored_df.withColumn("predicted", F.lit(0))),
        [(7, 3, 0, 0, 4 / 7, 0.0)],
    )
    assert_same_rows(
        compute_prediction_metrics(scored_df.limit(0)), [(0, 0, 0, 0, None, 0.0)]
    )
    assert roc_area(scored_df.where("actual = 1"), "chance") is None


def test_long_chains_resolve_in_few_iterations(spark, monkeypatch):
    writes = []
    original = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, label: writes.append(label) or original(df, label),
    )
    edges_df = spark.range(100).select(
        F.col("id").alias("source"), (F.col("id") + 1).alias("target")
    )
    assert_same_rows(
        graph.chain_ends(edges_df), [(node, 100, 100 - node) for node in range(100)]
    )
    assert len(writes) <= 8


def test_bfs_depths_on_random_graph(spark):
    rng = random.Random(3)
    edges = [
        (node, max(0, node + rng.randint(-6, 9)))
        for node in range(80)
        for _ in range(3)
    ]
    depths, queue = {0: 0, 5: 0}, [0, 5]
    for node in queue:
        for target in {target for source, target in edges if source == node} - set(
            depths
        ):
            depths[target] = depths[node] + 1
            queue.append(target)
    seeds_df = spark.createDataFrame([(0,), (5,), (5,)], "node int")
    assert max(depths.values()) > 8
    assert_same_rows(
        graph.compute_bfs_depths(
            seeds_df, spark.createDataFrame(edges, "source int, target int")
        ),
        depths.items(),
    )
