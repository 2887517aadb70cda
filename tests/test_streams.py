"""Tests that streaming output matches batch output across micro-batch splits and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from playledger.jobs import JOBS
from playledger.plain_sql import get_job_sql
from playledger.plans import load, star
from playledger.plans.landing import scan_top_track_folders
from playledger.reports.charts import top_tracks
from playledger.sources.store import Store
from playledger.streaming import runner
from playledger.streaming.ingest import stream_ingest_top_tracks
from playledger.streaming.load import stream_load_warehouse, stream_refresh
from playledger.streaming.runner import StreamOptions
from playledger.streaming.sessions import SESSIONS, stream_listening_sessions
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_ALBUM,
    DIM_ARTIST,
    FACT_PLAY,
    STAR_TABLES,
)
from tests.support.ahead import running_ahead
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, values
from tests.support.sessions import LARGE_SCALE_SETTINGS, make_isolated_session
from tests.support.tables import (
    parse_utc,
    item,
    write_table_file,
    make_page,
    play,
    track,
    write_tables,
)

STREAMED_TABLES = {
    "stream_ingest_plays": "play_pages",
    "stream_ingest_top_tracks": "top_track_pages",
    "stream_load_warehouse": "stg_recently_played",
    "stream_listening_sessions": "fact_play",
    "stream_plays_per_day": "play_pages",
    "stream_preference_base": "fact_play",
    "stream_refresh": "play_pages",
    "stream_top_artists": "fact_play",
}
FILE_BY_FILE = StreamOptions(files_per_batch=1)


def prepare_stream_batches(folder, streamed_table, parts):
    """Write the static edge-case tables and return the streamed table's rows as random batches."""
    tables = generate_edge_case_tables(seed=3)
    rows = tables.pop(streamed_table)
    Random(parts).shuffle(rows)
    write_tables(folder, **tables)
    return [rows[offset::parts] for offset in range(parts)]


def assert_final_state(result_df, folder, job_name):
    """Assert that the result matches the job's SQL, ignoring the pre-run row counts."""
    final_df = result_df.drop("rows_before")
    sql = f"SELECT {', '.join(final_df.columns)} FROM ({get_job_sql(JOBS[job_name])})"
    assert_matches_sql(final_df, folder, sql)


@pytest.fixture(scope="module")
def streamed_in_parts(request, spark, tmp_path_factory):
    def check_incremental_runs(name):
        folder = str(tmp_path_factory.mktemp(name))
        streamed_table = STREAMED_TABLES[name]
        session = make_isolated_session(spark, LARGE_SCALE_SETTINGS)
        first_batch, *remaining_batches = prepare_stream_batches(
            folder, streamed_table, parts=3
        )
        for new_batches in ([first_batch], remaining_batches, []):
            for rows in new_batches:
                write_table_file(folder, streamed_table, rows)
            result_df = JOBS[name](session, folder, f"{folder}/store", FILE_BY_FILE)
            assert_final_state(result_df, folder, name)

    with running_ahead(request, check_incremental_runs) as wait_for:
        yield wait_for


@pytest.fixture(scope="module")
def crashed(request, spark, tmp_path_factory):
    original_publish = runner.publish_batch
    crash_points = {}

    def publish_with_injected_crash(store, *args):
        crash_point = crash_points.pop(store.root, None)
        if crash_point != "before publishing":
            original_publish(store, *args)
        if crash_point:
            raise OSError("made-up crash")

    def check_crash_recovery(name, moment):
        folder = str(tmp_path_factory.mktemp(name))
        streamed_table = STREAMED_TABLES[name]
        session = make_isolated_session(spark, {})
        first_batch, second_batch = prepare_stream_batches(
            folder, streamed_table, parts=2
        )
        write_table_file(folder, streamed_table, first_batch)
        JOBS[name](session, folder, f"{folder}/store")
        write_table_file(folder, streamed_table, second_batch)
        crash_points[Store(session, f"{folder}/store").root] = moment
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            JOBS[name](session, folder, f"{folder}/store")
        result_df = JOBS[name](session, folder, f"{folder}/store")
        assert_final_state(result_df, folder, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "publish_batch", publish_with_injected_crash)
        with running_ahead(request, check_crash_recovery) as wait_for:
            yield wait_for


def test_late_play_merges_two_existing_sessions(spark, given, store_dir):
    source = given(fact_play=[play("2025-03-01T10:00"), play("2025-03-01T11:00")])
    assert stream_listening_sessions(spark, source, store_dir).count() == 2
    given(fact_play=[play("2025-03-01T10:30"), play("2025-03-01T09:45")])
    assert values(stream_listening_sessions(spark, source, store_dir)) == [
        (1, parse_utc("2025-03-01T09:45"), parse_utc("2025-03-01T11:00"), 4)
    ]


def test_streamed_catalog_matches_batch_merges(spark, tmp_path, store_dir):
    for rows in prepare_stream_batches(tmp_path, "stg_recently_played", parts=3):
        write_table_file(tmp_path, "stg_recently_played", rows)
    stream_load_warehouse(spark, str(tmp_path), store_dir, FILE_BY_FILE)
    for table, merge_job in [
        (DIM_ALBUM, load.merge_dim_album),
        (DIM_ARTIST, load.merge_dim_artist),
        (BRIDGE_TRACK_ARTIST, load.merge_track_artists),
    ]:
        stored_df = Store(spark, store_dir).read(table).drop("last_seen_at")
        sql = f"SELECT {', '.join(stored_df.columns)} FROM ({get_job_sql(merge_job)})"
        assert_matches_sql(stored_df, tmp_path, sql)


def test_streamed_warehouse_is_independent_of_micro_batch_size(spark, tmp_path):
    for rows in prepare_stream_batches(tmp_path, "play_pages", parts=3):
        write_table_file(tmp_path, "play_pages", rows)

    def refresh_and_collect(store_name, options):
        stream_refresh(spark, str(tmp_path), f"{tmp_path}/{store_name}", options)
        table_dfs = map(Store(spark, f"{tmp_path}/{store_name}").read, STAR_TABLES)
        return [values(df.drop("last_seen_at", "ingested_at")) for df in table_dfs]

    assert refresh_and_collect("whole", StreamOptions()) == refresh_and_collect(
        "cut", FILE_BY_FILE
    )


def test_late_arriving_earliest_fetch_updates_play_context(spark, given, store_dir):
    for day, context in [(3, "album"), (2, "playlist"), (4, "artist")]:
        page = make_page(
            [item(context={"type": context})],
            context,
            fetched_at=parse_utc(f"2025-03-0{day}"),
        )
        stream_refresh(spark, given(play_pages=[page]), store_dir)
    assert values(Store(spark, store_dir).read(FACT_PLAY), "context_type") == [
        ("playlist",)
    ]


def test_streaming_load_fails_on_constraint_violation(spark, given, monkeypatch):
    original_fact_rows = star.fact_rows
    monkeypatch.setattr(
        star, "fact_rows", lambda *args: original_fact_rows(*args).replace("t1", "lost")
    )
    with pytest.raises(StreamingQueryException, match="'unknown_keys': 1"):
        stream_refresh(spark, given(play_pages=[make_page([item()])]))


def test_stream_refresh_updates_charts_incrementally(spark, given, store_dir):
    newer_play = item("2025-03-02T10:00:00Z", track(name="Newer"))
    stream_refresh(spark, given(play_pages=[make_page([newer_play])]), store_dir)
    assert values(top_tracks(spark, store_dir)) == [("Newer", 1)]
    report = stream_refresh(
        spark, given(play_pages=[make_page([item(), item()], "late")]), store_dir
    )
    assert ("fact_play", 1, 2) in values(report)
    assert values(top_tracks(spark, store_dir)) == [("Newer", 2)]


def test_json_files_in_time_range_folders_can_be_streamed(spark, given, tmp_path):
    pages = [
        make_page([track("a")]),
        make_page([None, track("b")], time_range="long_term"),
    ]
    scan_top_track_folders(
        spark, given(top_track_pages=pages), str(tmp_path / "landing")
    )
    staging_df = stream_ingest_top_tracks(spark, str(tmp_path / "landing"))
    assert values(staging_df, "track_id", "time_range", "rank") == [
        ("a", "short_term", 1),
        ("b", "long_term", 2),
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, given, store_dir):
    source = given(fact_play=[play("2025-03-01T10:00")])
    session = make_isolated_session(spark, {})
    options = StreamOptions(interval="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_listening_sessions, session, source, store_dir, options
        )
        while not future.done() and not Store(spark, store_dir).snapshot().has(
            SESSIONS
        ):
            time.sleep(0.1)
        (query,) = session.streams.active
        query.processAllAvailable()
        query.stop()
    assert future.result().count() == 1


def test_stream_restart_fails_when_checkpoint_is_missing(spark, given, store_dir):
    with Store(spark, store_dir).transaction() as txn:
        txn.progress[SESSIONS.name] = 4
    with pytest.raises(RuntimeError, match="is gone"):
        stream_listening_sessions(spark, given(), store_dir)
    assert not Path(store_dir, "checkpoints").exists()
