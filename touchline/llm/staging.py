"""Helpers for materializing intermediate tables, broadcasting by size, and limiting Arrow batch sizes."""

import pickle
from collections.abc import Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from touchline.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.touchline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 4 << 20


def stage(
    rows: DataFrame,
    label: str,
    codec: str = "snappy",
    tasks: int = 1,
    settings: Mapping[str, object] | None = None,
) -> DataFrame:
    """Materialize `rows` to shared storage and return the resulting table, which survives executor loss.

    Shuffle files are cleaned up as soon as the table is written, so a multi-step operator's peak disk usage is that of
    its largest step rather than the sum of all steps. Shuffles use at least `tasks` partitions, which lets a caller
    that knows the data size avoid spills. Additional session `settings` apply to this job only.
    """
    conf = rows.sparkSession.conf
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": codec,
        "spark.sql.shuffle.partitions": str(
            max(tasks, int(conf.get("spark.sql.shuffle.partitions")))
        ),
        **(settings or {}),
    }
    previous_settings = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, str(value))
        return materialize(rows, label)
    finally:
        for name, value in previous_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def broadcast_if_small(table: DataFrame, fallback_hint: str = "merge") -> DataFrame:
    """Mark a materialized table for broadcast if its estimated memory size is at most `spark.touchline.broadcastBytes`.

    Larger tables use a shuffle join, where adaptive query execution splits hot keys. The result is the same.
    `fallback_hint` sets that join's strategy: 'shuffle_hash' avoids sorting and spilling a much larger other side.
    """
    threshold = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _fixed_size_bytes(table.schema)).cast(
        "bigint"
    )
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            element_count = F.zeroifnull(F.array_size(field.name)).cast("bigint")
            row_bytes += element_count * _fixed_size_bytes(field.dataType.elementType)
    estimated_bytes = table.select(F.sum(row_bytes)).first()[0] or 0
    return table.hint("broadcast" if estimated_bytes <= threshold else fallback_hint)


def _fixed_size_bytes(dtype: DataType) -> int:
    """Estimate a value's size in a row, excluding variable-length data such as string contents and array elements."""
    return (
        16 + sum(_fixed_size_bytes(field.dataType) for field in dtype)
        if isinstance(dtype, StructType)
        else 8
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(_ARROW_BYTES))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickledWithClass(value))


class _PickledWithClass:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
