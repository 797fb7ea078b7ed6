"""Assign globally ordered row numbers without moving all data to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize

Order = Sequence[str | Column]


def sort_columns(order: Order) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions, leaving Column expressions unchanged."""
    return [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]


def with_row_number(
    rows: DataFrame, order: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive bigint row numbers as `output_col`, beginning at `start`. `order` should have no ties.

    Each task sorts and numbers one range partition. The result is materialized to fix the partition boundaries,
    then each partition is offset by the number of preceding rows. Only one summary row per partition is collected.
    """
    sort_cols = sort_columns(order)
    partitioned = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned = partitioned.withColumns(
        {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
    )
    partitioned = materialize(partitioned, "numbered")
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_row_number = start
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        F.col("_range")
    ]
    return partitioned.withColumn(output_col, F.col("_slot") + offset).drop(
        "_range", "_slot"
    )
