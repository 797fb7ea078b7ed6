"""Intermediate results, kept where they outlive any executor: under `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.folders import Folder

_run_folders: dict[str, str] = {}
_run_folders_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, which must be configured except in local mode.

    Local mode falls back to a new temporary folder, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = f"file:{tempfile.gettempdir()}/touchline-{uuid4().hex}"
    Folder(spark, folder).create(temporary=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this run's scratch folder, which is created on first use and deleted on exit."""
    with _run_folders_lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        if checkpoint_folder not in _run_folders:
            run_folder = f"{checkpoint_folder}/touchline-{uuid4().hex}"
            Folder(spark, run_folder).create(temporary=True)
            _run_folders[checkpoint_folder] = run_folder
    return f"{_run_folders[checkpoint_folder]}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch Parquet table and read it back, so they are computed only once.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint, it allows
    downstream column pruning and lets Spark choose join strategies from the table's actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, label)
    with Folder(spark, folder).temporary_child() as name:
        rows.write.parquet(f"{folder}/{name}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/{name}/rows")


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to the shared folder. This is cheaper than `materialize` for small iterative state."""
    sc = rows.sparkSession.sparkContext
    folder = get_checkpoint_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for reuse across several writes, and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
