"""Partition sizing for data that is small on disk but expensive to process. Inputs must be scans with no shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.touchline.taskRows"
DEFAULT_TASK_ROWS = 500_000

_MERGED_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLED_ROW_BYTES = 32


def get_task_count(scan: DataFrame) -> int:
    """Return the scan's partition count or the default parallelism, whichever is greater."""
    return max(
        scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(scan: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores; otherwise return it unchanged."""
    num_tasks = get_task_count(scan)
    return (
        scan
        if scan.rdd.getNumPartitions() == num_tasks
        else scan.repartition(num_tasks, id_column)
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_task_count_by_rows(scan: DataFrame) -> int:
    """Return a task count that gives each task at most `get_rows_per_task` rows of the scan."""
    return scan.count() // get_rows_per_task(scan.sparkSession) + 1


@contextmanager
def limit_task_rows(scan: DataFrame) -> Iterator[None]:
    """Size tasks by the scan's row count for jobs run in this context, to keep sorts from spilling.

    Spark sizes tasks by compressed bytes, but match rows are many times larger in memory. This temporarily
    overrides the session configuration, so use it from only one thread.
    """
    spark = scan.sparkSession
    num_tasks = get_task_count_by_rows(scan)
    min_splits = int(
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    overrides = {
        "spark.sql.files.minPartitionNum": max(num_tasks, min_splits),
        "spark.sql.shuffle.partitions": max(
            num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        _MERGED_BYTES_SETTING: get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES,
    }
    original_conf = {
        name: spark.conf.get(name, None) for name in overrides if num_tasks > 1
    }
    try:
        for name in original_conf:
            spark.conf.set(name, str(overrides[name]))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
