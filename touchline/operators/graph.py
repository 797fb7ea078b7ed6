"""Graph traversal. Edge tables have `source` and `target` columns; node tables have a `node` column.

Unbounded traversals checkpoint their state to shared storage after every iteration, which truncates lineage
and limits recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import union_by_name
from touchline.session import run_concurrently
from touchline.sources.scratch import reliable_checkpoint, materialize

LEVELS_PER_PASS = 4


def traverse_steps(seeds: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Follow up to `max_hops` edges from each seed, including cycles. Each source must have at most one edge.

    Returns the seed's other columns with each `node` reached and its number of `hops` (0 for the seed itself).
    """
    paths = seeds.withColumn("node", F.array("node"))
    for hop in range(max_hops):
        paths = paths.join(edges, F.col("node")[hop] == F.col("source"), "left")
        paths = paths.withColumn("node", F.array_append("node", F.col("target"))).drop(
            "source", "target"
        )
    other_cols = [name for name in seeds.columns if name != "node"]
    return paths.select(*other_cols, F.posexplode("node").alias("hops", "node")).dropna(
        subset="node"
    )


def traverse_chains(
    seeds: DataFrame, keys: Sequence[str], edges: DataFrame
) -> DataFrame:
    """Follow each seed's chain until it ends or would revisit a node. Each source must have at most one edge.

    Returns the seed's `keys` with every `node` on its chain and its `hops`. Uses pointer jumping: each iteration
    doubles both the visited prefix and the jump length, so a chain of n nodes takes about log2(n) iterations.
    """
    spark = seeds.sparkSession
    chains = seeds.select(*keys, "node", F.lit(0).alias("hops"))
    jumps, jump_length = edges.dropna(), 1
    while True:
        extended = chains.join(jumps, F.col("node") == F.col("source"))
        extended = extended.select(
            *keys,
            F.col("target").alias("node"),
            (F.col("hops") + jump_length).alias("hops"),
        )
        first_visits = (
            chains.unionByName(extended)
            .groupBy(*keys, "node")
            .agg(F.min("hops").alias("hops"))
        )
        next_jumps = (
            jumps.toDF("source", "via")
            .join(jumps.toDF("via", "target"), "via")
            .drop("via")
        )
        chains, jumps = run_concurrently(
            spark, lambda df: materialize(df, "chains"), [first_visits, next_jumps]
        )
        jump_length *= 2
        if chains.filter(F.col("hops") == jump_length - 1).isEmpty():
            return chains


def chain_ends(edges: DataFrame) -> DataFrame:
    """Return each source's terminal node as `target`, with the `hops` to it. Each source must have exactly one edge.

    A terminal node has no outgoing edge or has a self-loop. Both results are null for chains that enter a longer
    cycle. Each iteration doubles the distance covered; once an iteration resolves no chains, only cycles remain.
    """
    is_self_loop = F.col("source") == F.col("target")
    state = edges.select(
        "source",
        "target",
        (~is_self_loop).cast("bigint").alias("hops"),
        is_self_loop.alias("ended"),
    )
    unresolved_count = None
    while unresolved_count != 0:
        successors = state.toDF("target", "next_target", "next_hops", "next_ended")
        advanced = (
            state.filter(~F.col("ended"))
            .join(successors, "target", "left")
            .select(
                "source",
                F.coalesce("next_target", "target").alias("target"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
        )
        state = materialize(state.filter("ended").unionByName(advanced), "chain-ends")
        previous_count = unresolved_count
        unresolved_count = state.filter(~F.col("ended")).count()
        if unresolved_count == previous_count:
            break
    return state.select(
        "source",
        *(
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("target", "hops")
        ),
    )


def compute_bfs_depths(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from the start nodes with its minimum `depth`, using breadth-first search.

    Each iteration expands several levels in one job and then prunes edges to visited nodes, so the long tail
    of the search runs against a much smaller edge table.
    """
    frontier = starts.select("node").distinct().withColumn("depth", F.lit(0))
    results, depth = [], 0
    while True:
        visited = frontier
        for level in range(depth, depth + LEVELS_PER_PASS):
            visited = _expand_frontier(visited, edges, level)
        visited = reliable_checkpoint(visited)
        depth += LEVELS_PER_PASS
        results.append(visited.filter(F.col("depth") < depth))
        frontier = visited.filter(F.col("depth") == depth)
        if frontier.isEmpty():
            return union_by_name(results)
        edges = reliable_checkpoint(
            edges.join(visited, F.col("target") == F.col("node"), "left_anti")
        )


def _expand_frontier(visited: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Add the direct successors of the nodes at depth `level`.

    A shuffle hash join built on the nodes lets all levels of an iteration reuse one edge shuffle without sorting it.
    """
    outgoing = visited.hint("shuffle_hash").join(
        edges, F.expr(f"node = source and depth = {level}"), "left"
    )
    endpoints = outgoing.selectExpr(
        "stack(2, node, depth, target, depth + 1) as (node, depth)"
    )
    return endpoints.dropna().groupBy("node").agg(F.min("depth").alias("depth"))
