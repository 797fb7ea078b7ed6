"""Tests for table storage, folder publishing and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import to_tuples
from touchline.sources.commits import (
    CommitLog,
    get_published_folder,
    publish_on_success,
    list_superseded_folders,
)
from touchline.sources.scratch import materialize, get_checkpoint_folder
from touchline.sources.tables import Table


def ids(rows) -> list[int]:
    return sorted(id_ for (id_,) in to_tuples(rows))


@pytest.fixture
def tens(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), "id bigint", partition=F.floor(F.col("id") / 10))


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path, tens):
    assert tens.read().columns == ["id"] and ids(tens.read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_preserves_previous_snapshot_and_unmanaged_files(spark, tmp_path, tens):
    (tmp_path / "notes.txt").write_text("not ours")
    tens.replace(spark.range(15))
    snapshot_df = tens.read()
    tens.replace(spark.range(20, 22))
    assert ids(tens.read()) == [20, 21] and ids(snapshot_df) == list(range(15))
    assert (tmp_path / "notes.txt").exists()
    [superseded] = list_superseded_folders(spark, str(tmp_path))
    assert all(superseded in file for file in snapshot_df.inputFiles())


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, tens):
    tens.replace(spark.range(5, 25))
    unaffected_files = sorted(tens.read([0, 1]).inputFiles())
    updates_df = spark.range(23, 32)
    tens.merge(updates_df, ["id"], lambda rows: rows.distinct())
    assert ids(tens.read()) == list(range(5, 32))
    assert sorted(tens.read([0, 1]).inputFiles()) == unaffected_files
    assert list_superseded_folders(spark, str(tmp_path)) == []


def test_empty_partition_can_be_committed(spark, tens):
    tens.replace(spark.range(12))
    tens.replace(spark.range(0), [0, 7])
    assert ids(tens.read()) == [10, 11] and tens.partitions() == {0, 1, 7}


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, tens):
    tens.replace(spark.range(3))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        tens.replace(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('stopped')) as id"),
            [0],
        )
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 1, 2]


def test_batch_append_is_idempotent(spark, tens):
    for batch_id in (0, 0, 1, 1):
        tens.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(tens.read()) == [0, 1]
    with pytest.raises(ValueError, match="checkpoint"):
        tens.append(spark.range(1), batch_id=0)


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    first_writer.add({"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.add({"writer": 2})
    assert second_writer.latest() == {"writer": 1}


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    with publish_on_success(spark, str(tmp_path)) as first_folder:
        Path(first_folder).mkdir(parents=True)
    with pytest.raises(RuntimeError), publish_on_success(spark, str(tmp_path)):
        raise RuntimeError
    assert get_published_folder(spark, str(tmp_path)) == first_folder


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
