"""Tests that multi-table transactions are atomic and committed data is immutable."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playledger.session import PARQUET_SETTINGS, run_concurrently
from playledger.sources.catalog import read_table, open_seeded_store
from playledger.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_shared_folder,
)
from playledger.sources.store import ConcurrentWriteError, Store
from playledger.streaming import runner
from playledger.tables import FACT_PLAY, LISTENERS, MART, Table
from tests.support.compare import values
from tests.support.tables import play, write_tables

SCORES = Table("scores", MART, {"name": "string", "score": "int"}, key=("name",))
OTHER = Table("other", MART, SCORES.columns, SCORES.key)


@pytest.fixture
def store(spark, store_dir):
    return Store(spark, store_dir)


@pytest.fixture
def scores(spark):
    return lambda **rows: spark.createDataFrame(
        list(rows.items()), SCORES.schema
    ).coalesce(1)


def test_writes_are_visible_to_readers_only_after_commit(store, scores):
    with store.transaction() as txn:
        txn.replace(SCORES, scores(a=1))
        txn.replace(OTHER, scores(b=2))
        assert values(txn.read(SCORES)) == [("a", 1)]
        assert values(store.read(SCORES)) == []
    assert (values(store.read(SCORES)), values(store.read(OTHER))) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_failed_transaction_is_not_visible_to_readers(store, scores):
    with store.transaction() as txn:
        txn.replace(SCORES, scores(a=1))
    with pytest.raises(OSError), store.transaction() as txn:
        txn.append(SCORES, scores(b=2))
        raise OSError
    assert values(store.read(SCORES)) == [("a", 1)]


def test_snapshot_is_isolated_from_later_commits(store, scores):
    with store.transaction() as txn:
        txn.replace(SCORES, scores(a=1))
    snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace(SCORES, scores(a=2))
    assert values(snapshot.read(SCORES)) == [("a", 1)]


@pytest.mark.parametrize(
    ("rule", "combine"),
    [({"newest_by": ("score",)}, max), ({"totals": {"score": "sum"}}, sum)],
)
def test_appended_changes_follow_table_merge_rule(
    store, scores, monkeypatch, rule, combine
):
    monkeypatch.setattr(runner, "FOLD_EVERY", 2)
    table, expected = replace(SCORES, **rule), {}
    for batch in [{"a": 2, "b": 1}, {"a": 1}, {"b": 4, "c": 3}, {"a": 5}]:
        with store.transaction() as txn:
            runner.append_changes(txn, table, scores(**batch))
        expected |= {
            name: combine([expected.get(name, 0), score])
            for name, score in batch.items()
        }
        assert values(store.read(table)) == sorted(expected.items())
        assert len(store.snapshot().parts(table).changes) <= 2


def test_concurrent_writes_to_same_table_fail_on_second_commit(store, scores):
    with pytest.raises(
        ConcurrentWriteError, match="scores"
    ), store.transaction() as outer_txn:
        outer_txn.append(SCORES, scores(a=1))
        with store.transaction() as inner_txn:
            inner_txn.append(SCORES, scores(b=2))
    assert values(store.read(SCORES)) == [("b", 2)]


def test_concurrent_writes_to_different_tables_succeed(store, scores):
    with store.transaction() as outer_txn:
        outer_txn.append(SCORES, scores(a=1))
        with store.transaction() as inner_txn:
            inner_txn.append(OTHER, scores(b=2))
    assert (store.read(SCORES).count(), store.read(OTHER).count()) == (1, 1)


def test_store_is_seeded_without_modifying_source_files(spark, given, tmp_path):
    source = given(fact_play=[play("2025-03-01T10:00")])
    store_dir = str(tmp_path / "my störe")
    original_files = {path: path.read_bytes() for path in Path(source).glob("*/*")}
    with open_seeded_store(spark, source, store_dir, [FACT_PLAY]).transaction() as txn:
        txn.append(FACT_PLAY, txn.read(FACT_PLAY).withColumn("track_id", F.lit("t2")))
    open_seeded_store(spark, source, store_dir, [FACT_PLAY])
    assert values(read_table(spark, store_dir, FACT_PLAY), "track_id") == [
        ("t1",),
        ("t2",),
    ]
    assert {
        path: path.read_bytes() for path in Path(source).glob("*/*")
    } == original_files


def test_new_source_listeners_replace_stored_listeners(spark, tmp_path, store_dir):
    for listener_id in (1, 2):
        source = write_tables(
            tmp_path / str(listener_id), listeners=[{"listener_id": listener_id}]
        )
        store = open_seeded_store(spark, source, store_dir, [LISTENERS])
        assert values(store.read(LISTENERS), "listener_id") == [(listener_id,)]


def test_writes_parquet_timestamp_statistics_without_session_config(
    spark, sample, store_dir
):
    session, (config_key,) = spark.newSession(), PARQUET_SETTINGS
    session.conf.unset(config_key)
    with Store(session, store_dir).transaction() as txn:
        txn.replace(FACT_PLAY, read_table(session, sample, FACT_PLAY).limit(3))
    metadata = pq.read_metadata(next(Path(store_dir).rglob("*.parquet")))
    assert metadata.row_group(0).column(1).statistics.has_min_max
    assert session.conf.get(config_key, None) is None


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table fact_play"):
        read_table(spark, str(tmp_path), FACT_PLAY)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_transaction_cleans_up_only_its_own_scratch_tables(spark, store):
    def write_scratch_table():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    non_txn_path = write_scratch_table()
    with store.transaction():
        txn_paths = [
            write_scratch_table(),
            *run_concurrently(spark, [write_scratch_table]),
        ]
        assert all(path.exists() for path in txn_paths)
    assert non_txn_path.exists()
    assert not any(path.exists() for path in txn_paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
