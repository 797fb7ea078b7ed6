"""Split oversized groups into blocks so that ordered processing of a hot key is distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.numbering import Order, with_row_number

BLOCK = "_block"
BORROWED = "_borrowed"

BLOCK_ROWS_SETTING = "spark.touchline.blockRows"
DEFAULT_BLOCK_ROWS = 50_000
MAX_LISTED_GROUPS = 10_000


def block_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per block."""
    block_size = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    if block_size < 2:
        raise ValueError(f"{BLOCK_ROWS_SETTING} must be at least 2")
    return block_size


def find_oversized_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups that exceed the block size."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return sizes.filter(F.col("_rows") > block_rows(rows.sparkSession)).select(*keys)


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one block and oversized groups (None if there are none).

    Up to `MAX_LISTED_GROUPS` oversized keys are broadcast. Above that limit, every group is treated as
    oversized, which gives the same results without a broadcast.
    """
    oversized = find_oversized_groups(rows, keys).limit(MAX_LISTED_GROUPS + 1).toArrow()
    if oversized.num_rows == 0:
        return rows, None
    if oversized.num_rows > MAX_LISTED_GROUPS:
        return rows.limit(0), rows
    hot_keys = F.broadcast(rows.sparkSession.createDataFrame(oversized))
    join_condition = [rows[key].eqNullSafe(hot_keys[key]) for key in keys]
    return rows.join(hot_keys, join_condition, "left_anti"), rows.join(
        hot_keys, join_condition, "left_semi"
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return up to `MAX_LISTED_GROUPS` non-null `key` values whose groups exceed the block size, largest first."""
    sizes = rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys = sizes.filter(F.col("_rows") > block_rows(rows.sparkSession)).orderBy(
        F.desc("_rows")
    )
    return [row[key] for row in hot_keys.take(MAX_LISTED_GROUPS)]


def assign_blocks(
    rows: DataFrame, keys: Sequence[str], order: Order, overlap: int = 0
) -> DataFrame:
    """Add a `BLOCK` ID that increases in group order, with at most `max(block_rows, overlap)` rows per block.

    The last `overlap` rows of each block are also copied into the next as lookback rows, flagged `BORROWED`.
    """
    block_size = max(block_rows(rows.sparkSession), overlap)
    numbered = with_row_number(rows, [*keys, *order], "_position")
    in_overlap = F.col("_position") % block_size >= block_size - overlap
    copy_flags = F.when(in_overlap, F.lit([False, True])).otherwise(F.lit([False]))
    return (
        numbered.withColumn(BORROWED, F.explode(copy_flags))
        .withColumn(
            BLOCK,
            F.expr(f"_position div {block_size}") + F.col(BORROWED).cast("bigint"),
        )
        .drop("_position")
    )


def assign_blocks_if_oversized(
    rows: DataFrame, keys: Sequence[str], order: Order, overlap: int
) -> DataFrame:
    """Apply `assign_blocks` to oversized groups only; other groups skip that cost and each form a single block."""
    regular, oversized = split_by_group_size(rows, keys)
    unsplit = regular.withColumns(
        {BORROWED: F.lit(False), BLOCK: F.lit(0).cast("bigint")}
    )
    return (
        unsplit
        if oversized is None
        else unsplit.unionByName(assign_blocks(oversized, keys, order, overlap))
    )
