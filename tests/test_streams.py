"""Tests for streaming jobs that fail mid-batch and restart."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from touchline.sources.catalog import read_table
from touchline.streaming.form import CurrentForm
from touchline.streaming.ingest import MatchUpsert


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize("job_type", [CurrentForm, MatchUpsert])
def test_small_batch_does_not_rewrite_large_state(spark, data_root, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    source_df = read_table(spark, str(data_root / "sf0.1"), job_type.source)
    job.apply(job.transform(source_df), 0)
    initial_row_count = count_parquet_rows(tmp_path)
    job.apply(job.transform(source_df.limit(40)), 1)
    assert (
        initial_row_count > 4000
        and 0 < count_parquet_rows(tmp_path) - initial_row_count <= 2 * 40
    )
