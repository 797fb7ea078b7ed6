"""Train and apply a separate random forest for each group.

MLlib fits one model per job, which does not scale to millions of groups. Instead, the forests are trained in
parallel inside Spark tasks, using the same algorithm regardless of group size.
"""

import pickle
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.forest import ForestSettings, with_prediction
from touchline.models.small_forest import fit_trees, predict_win_probabilities
from touchline.operators.blocks import BLOCK, block_rows
from touchline.operators.joins import join_aggregates
from touchline.sources.scratch import materialize

MAX_TRAIN_ROWS = 100_000


def score_by_group(
    train: DataFrame,
    test: DataFrame,
    key: str,
    predictors: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Score each test row with a forest fitted only on the training rows that share its non-null `key`.

    Returns `row_id`, the key, `target`, `win_chance` and `predicted`; scores are null for groups with no training
    rows. Training groups larger than `max_train_rows` are downsampled to roughly that size by hashing `row_id`.
    Test rows are never sampled: they are scored in blocks of bounded size and do not affect training.
    """
    columns, predictors = ["row_id", key, "target"], list(predictors)
    train, test = (
        df.select(*columns, *predictors).dropna(subset=key) for df in (train, test)
    )

    def fit_group(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("row_id")
        trees = fit_trees(
            sample[predictors].to_numpy(float),
            sample["target"].to_numpy(),
            trees=settings.trees,
            max_depth=settings.max_depth,
            min_leaf_rows=settings.min_leaf_rows,
            bins=settings.bins,
            seed=settings.seed,
        )
        return sample[[key]].head(1).assign(trees=[pickle.dumps(trees)])

    def score_block(block: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        if block.empty or forest.empty:
            return block[columns].assign(win_chance=np.nan)
        win_probs = predict_win_probabilities(
            pickle.loads(forest["trees"].iloc[0]), block[predictors].to_numpy(float)
        )
        return block[columns].assign(win_chance=win_probs)

    sample = join_aggregates(
        train, train.groupBy(key).agg(F.count("*").alias("_rows")), [key]
    )
    sample = sample.where(F.pmod(F.xxhash64("row_id"), F.col("_rows")) < max_train_rows)
    # Training is expensive relative to a group's size in bytes, so prevent AQE from coalescing these partitions.
    sample = sample.repartition(
        int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )
    forests = sample.groupBy(key).applyInPandas(
        fit_group, train.select(key, F.lit(b"").alias("trees")).schema
    )

    block_counts = test.groupBy(key).agg(
        F.ceil(F.count("*") / block_rows(test.sparkSession)).alias("_blocks")
    )
    blocks = join_aggregates(test, block_counts, [key]).withColumn(
        BLOCK, F.pmod(F.xxhash64("row_id"), F.col("_blocks"))
    )
    forests = materialize(
        join_aggregates(forests, block_counts, [key], "inner"), "forests"
    )
    replicas = forests.withColumn(BLOCK, F.expr("explode(sequence(0L, _blocks - 1))"))
    schema = test.select(
        *columns, F.lit(None).cast("double").alias("win_chance")
    ).schema
    return with_prediction(
        blocks.groupBy(key, BLOCK)
        .cogroup(replicas.groupBy(key, BLOCK))
        .applyInPandas(score_block, schema)
    )
