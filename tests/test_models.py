"""Unit tests for the random forest models, using synthetic data with known labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_tuples
from touchline.models.forest import ForestSettings, fit_forest
from touchline.models.group_forests import score_by_group
from touchline.models.small_forest import fit_trees, predict_win_probabilities
from touchline.operators.blocks import BLOCK_ROWS_SETTING
from touchline.plans.features import ALL_PREDICTORS, build_feature_matrix
from touchline.sources.catalog import read_table

SMALL_FOREST = ForestSettings(trees=10, max_depth=4)
FOREST_PARAMS = {
    "trees": 50,
    "max_depth": 10,
    "min_leaf_rows": 5,
    "bins": 32,
    "seed": 1,
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return labelled rows whose target depends only on `signal`."""
    cols = {
        name: F.pmod(F.xxhash64("row_id", F.lit(name)), F.lit(10))
        for name in ("signal", "noise")
    }
    return (
        spark.range(3000)
        .toDF("row_id")
        .withColumns(cols)
        .withColumn("target", (F.col("signal") > 5).cast("int"))
    )


def test_forest_learns_signal_regardless_of_partitioning(rows):
    train = rows.filter("row_id < 2700")
    test = rows.filter("row_id >= 2700")
    forest = fit_forest(train, ["signal", "noise"])
    assert forest.model.getNumTrees == 50 and forest.train_rows == 2700
    assert forest.score(test).filter("predicted != target").isEmpty()
    assert forest.importances()["signal"] > 0.9
    assert_same_rows(
        fit_forest(train.repartition(3), ["signal", "noise"]).score(test),
        forest.score(test),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("kept", "chance"), [("false", 0.0), ("target = 0", 0.0), ("target = 1", 1.0)]
)
def test_forest_handles_empty_or_single_class_training_data(rows, kept, chance):
    forest = fit_forest(rows.filter(kept), ["signal", "noise"], SMALL_FOREST)
    assert set(to_tuples(forest.score(rows).select("win_chance", "predicted"))) == {
        (chance, int(chance))
    }
    assert forest.importances() == {"signal": 0, "noise": 0}


def test_small_forest_learns_feature_interaction():
    features = np.random.default_rng(0).random((2000, 4))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    trees = fit_trees(features[:1500], labels[:1500], **FOREST_PARAMS)
    probs = predict_win_probabilities(trees, features[1500:])
    assert (
        ((probs > 0.5) == labels[1500:]).mean() > 0.95
        and 0 <= probs.min()
        and probs.max() <= 1
    )
    assert (predict_win_probabilities(trees, features[1500:1510]) == probs[:10]).all()


def test_small_forest_does_not_split_nodes_under_ten_rows():
    features = np.arange(9.0).reshape(-1, 1)
    assert (
        len(
            set(
                predict_win_probabilities(
                    fit_trees(features, features[:, 0] > 4, **FOREST_PARAMS), features
                )
            )
        )
        == 1
    )


def test_groups_are_trained_independently_regardless_of_size(rows, configure):
    """One small group inverts the large group's labelling rule, and the last group has no training rows."""
    configure({BLOCK_ROWS_SETTING: 1000})
    group = (
        F.when(F.col("row_id") < 2000, "large")
        .when(F.col("row_id") < 2900, "opposite")
        .otherwise("new")
    )
    target = F.when(group == "opposite", 1 - F.col("target")).otherwise(F.col("target"))
    df = rows.withColumns({"league": group, "target": target})
    is_test = (F.col("row_id") % 5 == 0) | (F.col("league") == "new")
    scored_df = score_by_group(
        df.filter(~is_test),
        df.filter(is_test),
        "league",
        ["signal", "noise"],
        SMALL_FOREST,
    )
    accuracy = F.avg((F.col("predicted") == F.col("target")).cast("int"))
    expected = [("large", 400, 1.0), ("opposite", 180, 1.0), ("new", 100, None)]
    assert_same_rows(scored_df.groupBy("league").agg(F.count("*"), accuracy), expected)


@pytest.mark.parametrize("max_train_rows", [10_000, 500])
def test_group_scores_are_independent_of_block_size_and_test_set(
    rows, configure, max_train_rows
):
    threshold = F.pmod(F.xxhash64("row_id"), F.lit(10))
    df = rows.withColumns(
        {
            "league": F.col("row_id") % 7 > 0,
            "target": (F.col("signal") > threshold).cast("int"),
        }
    )

    def compute_scores(test_filter: str) -> list[tuple]:
        train = df.filter("row_id < 2000")
        test = df.filter(test_filter)
        scored_df = score_by_group(
            train, test, "league", ["signal", "noise"], SMALL_FOREST, max_train_rows
        )
        return to_tuples(scored_df.filter("row_id >= 2700"))

    baseline = compute_scores("row_id >= 2700")
    configure({BLOCK_ROWS_SETTING: 50})
    assert len(baseline) == 300 and len({row[3] for row in baseline}) > 30
    assert_same_rows(compute_scores("row_id >= 2000"), baseline, tolerance=0)


def test_feature_vector_matches_predictor_columns(spark, awkward_dir):
    matrix = build_feature_matrix(read_table(spark, awkward_dir, "match_log")).collect()
    assert matrix and all(
        list(row.features.toArray()) == [row[name] for name in ALL_PREDICTORS]
        for row in matrix
    )
