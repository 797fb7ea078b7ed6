"""Train a single MLlib random forest on a table with a `row_id`, numeric predictors and a binary `target`."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from math import ceil, isqrt
from threading import Lock

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.layout import get_rows_per_task
from touchline.sources.scratch import cached

# Target row count bounds for training partitions; see `_training_partition_count`.
_MIN_PARTITION_ROWS = 2_500
_MAX_PARTITION_ROWS = 250_000
_PARTITION_STEP = 8
_LEVELS_PER_CHECKPOINT = 15

_large_fit_lock = Lock()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. MLlib requires `max_depth` <= 30, and training cost rises steeply with depth."""

    trees: int = 50
    max_depth: int = 10
    min_split_rows: int = 10
    bins: int = 32
    seed: int = 1

    @property
    def min_leaf_rows(self) -> int:
        """Half of `min_split_rows`, rounded up, since MLlib constrains child size rather than parent size."""
        return ceil(self.min_split_rows / 2)


@dataclass(frozen=True)
class Forest:
    """A fitted forest and its predictor order. With no training rows, `model` is None and all predictions are 0."""

    predictors: tuple[str, ...]
    train_rows: int
    model: RandomForestClassificationModel | None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the `win_chance` and binary `predicted` columns. Requires no shuffle and supports streaming."""
        if self.model is None:
            return with_prediction(rows.withColumn("win_chance", F.lit(0.0)))
        scored = self.model.transform(assemble_features(rows, self.predictors))
        return with_prediction(
            scored.select(
                *rows.columns, vector_to_array("probability")[1].alias("win_chance")
            )
        )

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances, or all zeros if no tree has a split."""
        if self.model is None:
            return dict.fromkeys(self.predictors, 0.0)
        return dict(
            zip(self.predictors, self.model.featureImportances.toArray().tolist())
        )


def assemble_features(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Assemble the predictors, in order, into a `features` vector column."""
    return VectorAssembler(inputCols=list(predictors), outputCol="features").transform(
        rows
    )


def with_prediction(rows: DataFrame) -> DataFrame:
    """Add `predicted`: 1 if `win_chance` exceeds 0.5, null if it is null, and 0 otherwise."""
    return rows.withColumn("predicted", (F.col("win_chance") > 0.5).cast("int"))


def fit_forest(
    train: DataFrame,
    predictors: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit a random forest on all training rows. The same data and settings give the same model on any cluster.

    MLlib draws bootstrap samples per partition, so the rows are first repartitioned and sorted by `row_id` to
    make sampling deterministic.

    MLlib also caches every row with a weight per tree. A large fit already saturates the cores, so concurrent
    large fits are serialised with a lock and only one such cache exists at a time.
    """
    train_rows = train.count()
    if train_rows == 0:
        return Forest(tuple(predictors), 0, None)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    partitioned = (
        train.select(
            "row_id",
            *predictors,
            F.col("target").cast("double").alias("label", metadata=label_metadata),
        )
        .repartition(_training_partition_count(train_rows), "row_id")
        .sortWithinPartitions("row_id")
    )
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        featureSubsetStrategy=str(isqrt(len(predictors))),
        seed=settings.seed,
        cacheNodeIds=True,
        checkpointInterval=_LEVELS_PER_CHECKPOINT,
    )
    fit_lock = (
        _large_fit_lock
        if train_rows > get_rows_per_task(train.sparkSession)
        else nullcontext()
    )
    with fit_lock, cached(partitioned):
        return Forest(
            tuple(predictors),
            train_rows,
            classifier.fit(assemble_features(partitioned, predictors)),
        )


def _training_partition_count(rows: int) -> int:
    """Choose a partition count that bounds partition size, rounded up to use cores evenly unless they would be tiny."""
    steps = ceil(rows / (_MAX_PARTITION_ROWS * _PARTITION_STEP))
    return min(steps * _PARTITION_STEP, ceil(rows / _MIN_PARTITION_ROWS))
