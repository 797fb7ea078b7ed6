"""Atomic output replacement through a commit log, without deleting existing data.

Every write goes to a new folder under `<output>/data`. Once the write completes, a small numbered commit record
under `<output>/_commits` marks it as current. Readers follow the latest commit, so they see the previous output
until then, and partial writes are never visible. Each output supports one writer at a time.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from touchline.sources.folders import Folder

# The partition key used for unpartitioned outputs.
DEFAULT_PARTITION = "0"


class CommitLog:
    """The numbered commit records of one output. In each, `folders` lists the current data folders by partition."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_commits")
        self._number = 0
        self._catch_up()

    def latest(self) -> dict | None:
        """Return the latest commit record, or None if there are no commits."""
        self._catch_up()
        return (
            json.loads(self._folder.read_text(_record_name(self._number)))
            if self._number
            else None
        )

    def add(self, record: dict) -> None:
        """Commit a record. Fails if another writer has committed since this instance last read the log."""
        self._folder.create_text(_record_name(self._number + 1), json.dumps(record))
        self._number += 1

    def _catch_up(self) -> None:
        """Advance to the latest commit using exponential search, since a stream may have written many commits."""
        step = 1
        while step:
            if self._folder.holds(_record_name(self._number + step)):
                self._number += step
                step *= 2
            else:
                step //= 2


def new_data_folder() -> str:
    """Return a unique data folder path, relative to the output."""
    return f"data/{uuid4().hex}"


@contextmanager
def publish_on_success(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder to write to, and commit it as the current output at `path` if the block succeeds."""
    commit_log = CommitLog(spark, path)
    folder = new_data_folder()
    yield f"{path}/{folder}"
    commit_log.add({"folders": {DEFAULT_PARTITION: [folder]}})


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder most recently published at `path`."""
    record = CommitLog(spark, path).latest()
    if record is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return f"{path}/{record['folders'][DEFAULT_PARTITION][0]}"


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders not referenced by the latest commit at `path`, for a retention job to delete.

    They are safe to delete once their readers have finished and while no write is in progress.
    """
    record = CommitLog(spark, path).latest()
    if record is None:
        raise FileNotFoundError(f"nothing is committed at {path}")
    in_use = {
        folder.split("/")[1]
        for folders in record["folders"].values()
        for folder in folders
    }
    return [
        f"{path}/data/{name}"
        for name in Folder(spark, f"{path}/data").names()
        if name not in in_use
    ]


def _record_name(version: int) -> str:
    return f"{version:010d}.json"
