"""Rolling means over preceding rows."""

from collections.abc import Mapping, Sequence
from math import nan

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.values import finite_or_null
from touchline.operators.blocks import BLOCK, BORROWED, assign_blocks_if_oversized
from touchline.operators.numbering import Order, sort_columns


def with_rolling_means(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add a rolling mean over the group's previous `size` rows for each `name: (column, size)` entry in `specs`.

    The window excludes the current row. A mean is null unless its window is full and all values are finite.
    Oversized groups are processed in overlapping blocks. The input is read more than once, so pass a table or a
    cheap projection of one.
    """
    window_sizes = [size for _, size in specs.values()]
    if min(window_sizes) < 1:
        raise ValueError("a trailing mean needs at least one row")
    window = Window.partitionBy(*keys, BLOCK).orderBy(*sort_columns(order))
    blocks = assign_blocks_if_oversized(rows, keys, order, overlap=max(window_sizes))

    # Map null and non-finite values to NaN, which propagates through the sum and avoids counting valid values.
    values = {
        f"_{column}_value": F.coalesce(finite_or_null(F.col(column)), F.lit(nan))
        for column, _ in specs.values()
    }
    sums = {
        name: F.sum(f"_{column}_value").over(window.rowsBetween(-size, -1))
        for name, (column, size) in specs.items()
    }
    means = {
        name: F.when(F.col("_step") > size, finite_or_null(F.col(name) / size))
        for name, (_, size) in specs.items()
    }
    return (
        blocks.withColumns(values)
        .withColumns({"_step": F.row_number().over(window), **sums})
        .filter(~F.col(BORROWED))
        .withColumns(means)
        .drop(BLOCK, BORROWED, "_step", *values)
    )
