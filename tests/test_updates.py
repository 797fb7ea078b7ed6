"""Tests for the stored match and form tables under duplicate, out-of-order and interrupted updates."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, run_sql, to_tuples
from touchline.plans.audit import validate_log
from touchline.plans.form_store import FormStore
from touchline.plans.updates import MatchStore
from touchline.queries.ingest import UPSERT_MATCH_LOG_SQL
from touchline.queries.sql_parts import HAS_MATCH_KEY
from touchline.sources.catalog import read_table, read_tables
from touchline.sources.commits import CommitLog


def interrupt(*_):
    raise InterruptedError


def test_merge_is_atomic_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    log_df, updates_df = read_tables(spark, awkward_dir, "match_log", "match_updates")
    store = MatchStore(spark, str(tmp_path))
    store.load(log_df)
    initial_rows = to_tuples(store.matches.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            store.quarantine,
            "append",
            lambda df: patch.setattr(CommitLog, "add", interrupt),
        )
        store.merge(updates_df)
    assert_same_rows(MatchStore(spark, str(tmp_path)).matches.read(), initial_rows)

    store.merge(updates_df.filter(F.col("update_id") > 80))
    store.merge(updates_df.filter(F.col("update_id") < 150))
    assert_same_rows(
        store.matches.read().drop("scraped_at"),
        run_sql(awkward_dir, UPSERT_MATCH_LOG_SQL),
    )
    missing_key_sql = f"""
        select 'log', row_id from match_log where not ({HAS_MATCH_KEY})
        union select 'update', update_id from match_updates where not ({HAS_MATCH_KEY})"""
    assert_same_rows(
        store.quarantine.read().select("origin", "origin_id"),
        run_sql(awkward_dir, missing_key_sql),
    )


def test_incremental_form_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    log_df, updates_df = read_tables(spark, awkward_dir, "match_log", "match_updates")
    updates_df = updates_df.filter(F.col("team").isin("Reserves", "Beta"))
    store = MatchStore(spark, str(tmp_path))
    refreshed = FormStore(spark, f"{tmp_path}/refreshed")
    rebuilt = FormStore(spark, f"{tmp_path}/rebuilt")
    store.load(log_df)
    refreshed.rebuild(store.matches.read())
    store.merge(updates_df)

    changes_df = refreshed.refresh(store.matches.read(), updates_df)
    assert set(to_tuples(changes_df.select("change_kind"))) == {
        ("added",),
        ("changed",),
        ("removed",),
    }
    rebuilt.rebuild(store.matches.read())
    assert_same_rows(refreshed.table.read(), rebuilt.table.read(), tolerance=0)

    files_before = sorted(refreshed.table.read().inputFiles())
    assert refreshed.refresh(store.matches.read(), updates_df).isEmpty()
    assert sorted(refreshed.table.read().inputFiles()) == files_before


def test_validation_splits_log_into_clean_and_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    log_df = read_table(spark, awkward_dir, "match_log")
    validation = validate_log(log_df, str(tmp_path))
    assert (
        not validation.clean.isEmpty()
        and validation.quarantine.filter(F.size("problems") == 0).isEmpty()
    )
    assert_same_rows(
        validation.clean.union(validation.quarantine.drop("problems")), log_df
    )
