"""Apply a user-defined pandas transform to each ordered group."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.values import all_not_null
from touchline.operators.blocks import (
    BLOCK,
    BORROWED,
    assign_blocks,
    split_by_group_size,
)
from touchline.operators.layout import limit_task_rows, get_task_count_by_rows
from touchline.operators.numbering import sort_columns
from touchline.sources.scratch import materialize


@dataclass(frozen=True)
class GroupTransform:
    """A pandas DataFrame transform over the ordered rows of one group.

    `run(rows, prefix)` returns a DataFrame matching `schema`. By default, `rows` is the entire group, regardless of
    size, and `prefix` is None; a Python worker then needs memory for about twice the size of the largest group.
    Setting `reads` prunes the input to those columns plus the key and sort columns before the shuffle.

    To avoid that memory requirement, also provide `summarise(rows)`, which returns a small plain Python value, and
    `combine(first, second)`, which merges the summaries of adjacent blocks. Large groups are then split into
    consecutive blocks that run in parallel, and `prefix` is the summary of all rows before the current block.
    """

    schema: str | StructType
    run: Callable[[pd.DataFrame, Any], pd.DataFrame]
    summarise: Callable[[pd.DataFrame], Any] | None = None
    combine: Callable[[Any, Any], Any] | None = None
    reads: Sequence[str] | None = None


def apply_to_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: GroupTransform,
) -> DataFrame:
    """Apply the transform to each group and union the results. Rows with a null key are dropped.

    If the transform defines `summarise` and `combine`, no task holds more than one block of a group at a time.
    """
    if transform.reads is not None:
        rows = rows.select(*dict.fromkeys([*keys, *order, *transform.reads]))
    unsplit = rows.where(all_not_null(keys))
    oversized = None
    if transform.summarise and transform.combine:
        unsplit, oversized = split_by_group_size(unsplit, keys)
    num_tasks = get_task_count_by_rows(rows)
    result = _map_groups(
        unsplit,
        keys,
        order,
        lambda group: transform.run(group, None),
        transform.schema,
        num_tasks,
    )
    if oversized is None:
        return result
    with limit_task_rows(rows):
        return result.unionByName(_apply_in_blocks(oversized, keys, order, transform))


def _apply_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: GroupTransform,
) -> DataFrame:
    """Run a parallel prefix scan: summarise each block, accumulate the summaries, then transform each block."""
    block_keys = [*keys, BLOCK]
    blocks = assign_blocks(rows, keys, order).drop(BORROWED)
    num_tasks = get_task_count_by_rows(blocks)
    schema = blocks.select(
        *keys,
        F.col(BLOCK).alias("_stretch"),
        F.lit(None).cast("binary").alias("_summary")
    ).schema

    def summarise_block(block: pd.DataFrame) -> pd.DataFrame:
        summary = transform.summarise(block.drop(columns=BLOCK))
        return (
            block[list(keys)]
            .head(1)
            .assign(_stretch=block[BLOCK].iloc[0], _summary=[pickle.dumps(summary)])
        )

    def transform_block(block: pd.DataFrame) -> pd.DataFrame:
        return transform.run(
            block.drop(columns=[BLOCK, "_earlier"]),
            pickle.loads(block["_earlier"].iloc[0]),
        )

    summaries = materialize(
        _map_groups(blocks, block_keys, order, summarise_block, schema, num_tasks),
        "summaries",
    )
    prefixes = apply_to_ordered_groups(
        summaries, keys, ["_stretch"], _make_prefix_scan(transform.combine, schema)
    )
    blocks = blocks.join(prefixes.toDF(*block_keys, "_earlier"), block_keys)
    return _map_groups(
        blocks, block_keys, order, transform_block, transform.schema, num_tasks
    )


def _make_prefix_scan(
    combine: Callable[[Any, Any], Any], schema: StructType
) -> GroupTransform:
    """Build an exclusive prefix scan that replaces each block's summary with that of all preceding blocks."""

    def merge_summary(prefix: Any, pickled: bytes) -> Any:
        return (
            pickle.loads(pickled)
            if prefix is None
            else combine(prefix, pickle.loads(pickled))
        )

    def scan_summaries(summaries: pd.DataFrame, prefix: Any) -> pd.DataFrame:
        prefixes = []
        for pickled in summaries["_summary"]:
            prefixes.append(pickle.dumps(prefix))
            prefix = merge_summary(prefix, pickled)
        return summaries.assign(_summary=prefixes)

    return GroupTransform(
        schema,
        scan_summaries,
        lambda pdf: reduce(merge_summary, pdf["_summary"], None),
        combine,
    )


def _map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str | StructType,
    min_tasks: int,
) -> DataFrame:
    """Apply `func` to ordered groups, like `applyInPandas`, but let small groups share input and output Arrow batches.

    Groups are distributed across at least `min_tasks` tasks, because each task sorts its partition in memory.
    """
    rows = rows.repartition(
        max(min_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
    sort_cols = sort_columns(order)
    is_group_start = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols)) == 1
    )

    def apply_per_group(groups: pd.DataFrame) -> pd.DataFrame:
        bounds = pairwise([*np.flatnonzero(groups["_opens_group"]), len(groups)])
        groups = groups.drop(columns="_opens_group")
        return pd.concat(
            [
                func(groups.iloc[start:stop].reset_index(drop=True))
                for start, stop in bounds
            ]
        )

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            starts = np.flatnonzero(batch["_opens_group"])
            if len(starts) and (buffer or starts[-1]):
                yield apply_per_group(pd.concat([*buffer, batch.iloc[: starts[-1]]]))
                buffer, batch = [], batch.iloc[starts[-1] :]
            buffer.append(batch)
        if buffer:
            yield apply_per_group(pd.concat(buffer))

    flagged = rows.withColumn("_opens_group", is_group_start).sortWithinPartitions(
        *keys, *sort_cols
    )
    return flagged.mapInPandas(map_batches, schema)
