"""Shared similarity-join steps: deduplicate rows into nodes, compare nodes in tiles, and cluster the linked nodes.

Pairs are generated only inside a task, one bounded tile (pair of blocks) at a time. Each tile emits one row per linked
node, so a group of near duplicates is never materialized as a table of all its pairs.
"""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.staging import stage
from touchline.operators.joins import join_aggregates

# Takes a tile and the row indices of its two blocks, which are identical when a block is compared with itself. Yields
# the matching pairs as two arrays of row indices, each pair exactly once.
Comparison = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]

_TILES_PER_PARTITION = 4


def build_distinct_nodes(rows: DataFrame, *payload: str) -> DataFrame:
    """Materialize one row per non-null `digest`, with a `node` id, its row count (`copies`) and the `payload` columns.

    `first` is the minimum (`id`, `key`) among the duplicates, with null ids sorted last.
    """
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "key")).alias("first")
    payload_aggs = [F.first(name).alias(name) for name in payload]
    nodes = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), first, *payload_aggs)
    )
    return stage(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")


def link_by_block_pairs(members: DataFrame, compare: Comparison) -> DataFrame:
    """Hash the members of each `group` into `blocks` blocks and compare them one tile (pair of blocks) at a time.

    Returns a materialized table with one row per tile and linked `node`. `links` is the sum of its neighbours'
    `copies`, and `root` is the smallest node in its connected component within the tile.
    """
    block_id = F.pmod(F.xxhash64("node"), F.col("blocks"))
    replicated = members.withColumns(
        {
            "block": block_id,
            "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    )
    replicated = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def aggregate_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        block_rows = (
            np.flatnonzero(block == tile[name][0].as_py()) for name in ("low", "high")
        )
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left, right in compare(tile, *block_rows):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_components(roots, left, right)
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "links": link_counts[is_linked],
                "root": nodes[roots[is_linked]],
            }
        )

    tiles = replicated.drop("blocks", "other").groupBy("group", "low", "high")
    return stage(
        tiles.applyInArrow(aggregate_links, "node bigint, links bigint, root bigint"),
        "links",
    )


def with_equivalence_classes(
    rows: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each row's `id`, `key` and `n_links`, with its class's first row as `class_id` and `class_key`."""
    components = connected_components(links.select("node", "root"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.join(link_counts, "node", "left").join(components, "node", "left")
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    linked = linked.select(
        "digest", "first", n_links, F.coalesce("component", "node").alias("component")
    )
    linked = stage(linked.filter("n_links > 0"), "linked")
    representatives = linked.groupBy("component").agg(F.min("first").alias("first"))
    classes = join_aggregates(linked.drop("first"), representatives, ["component"])
    return rows.join(classes.hint("merge"), "digest", "left").select(
        "id",
        "key",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("first.id", "id").alias("class_id"),
        F.coalesce("first.key", "key").alias("class_key"),
    )


def compute_block_count(
    spark: SparkSession, group_size: Column, block_size: int, memory_ratio: Column
) -> Column:
    """Return the block count for a group whose memory footprint is `memory_ratio` times the per-block budget.

    Every member is replicated once per block, so blocks target `block_size` members only until there are enough tiles
    to keep the cluster busy. Beyond that, blocks grow until they reach the memory budget.
    """
    target_blocks = isqrt(
        2 * _TILES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return F.greatest(
        F.ceil(memory_ratio),
        F.least(F.ceil(group_size / block_size), F.lit(target_blocks)),
    ).cast("int")


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the pairs with union-find and return, for each index, the smallest index in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
