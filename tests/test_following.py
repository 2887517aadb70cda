"""Tests that streams consume exactly the changes committed to a store. All rows are synthetic."""

import pytest

from playledger.plans.load import DEFAULT_RUN_TIME
from playledger.plans.maintenance import compact_tables
from playledger.plans.recovery import RunKilled, CrashOnFactWriteStore
from playledger.plans.refresh import daily_refresh, refresh
from playledger.streaming.changes import follow_store
from playledger.streaming.ingest import stream_ingest_plays
from playledger.streaming.load import stream_load_warehouse
from playledger.streaming.runner import StreamOptions
from playledger.streaming.totals import stream_top_artists
from tests.support.compare import values
from tests.support.tables import item, make_page, play, track, write_tables

TRACK_WITH_ARTIST = track(artists=[{"id": "a1", "name": "A"}])


@pytest.fixture
def landed(tmp_path):
    def write_batch(batch_id, *items, **tables):
        return write_tables(
            tmp_path / batch_id, play_pages=[make_page(list(items), batch_id)], **tables
        )

    return write_batch


def test_streaming_chart_counts_daily_refresh_facts_exactly_once(
    spark, landed, store_dir
):
    first = item(played=TRACK_WITH_ARTIST)
    second = item("2025-03-01T12:00:00Z", TRACK_WITH_ARTIST)
    daily_refresh(spark, landed("one", first), store_dir)
    assert values(stream_top_artists(spark, store_dir, store_dir)) == [("A", 1, 1)]
    daily_refresh(spark, landed("two", second, first), store_dir)
    compact_tables(spark, store_dir, store_dir)
    assert values(stream_top_artists(spark, store_dir, store_dir)) == [("A", 2, 1)]


def test_streaming_load_consumes_streaming_ingest_output(spark, given, store_dir):
    for batch_id, name in [("one", "First"), ("two", "Renamed")]:
        source = given(
            play_pages=[make_page([item(played=track(name=name))], batch_id)]
        )
        stream_ingest_plays(spark, source, store_dir)
        assert values(stream_load_warehouse(spark, store_dir, store_dir)) == [
            ("t1", name, None, 1)
        ]


def test_change_feed_has_all_committed_changes_regardless_of_lag(
    spark, landed, store_dir, tmp_path
):
    def read_change_feed(consumer, options=StreamOptions()):
        changes_df = follow_store(spark, store_dir, str(tmp_path / consumer), options)
        return values(
            changes_df, "run_no", "table_name", "track_id", "change", "context_type"
        )

    seed_tables = {"fact_play": [play("2025-02-01T10:00", "given")]}
    daily_refresh(
        spark, landed("one", item(), item(played=track("t2")), **seed_tables), store_dir
    )
    read_change_feed("prompt")
    second_source = landed(
        "two", item(context={"type": "album"}), item(played=track("unloaded"))
    )
    with pytest.raises(RunKilled):
        refresh(
            CrashOnFactWriteStore(spark, store_dir), second_source, DEFAULT_RUN_TIME
        )
    expected = [
        (0, "fact_play", "given", "insert", None),
        (1, "fact_play", "t1", "insert", None),
        (1, "fact_play", "t2", "insert", None),
        (1, "stg_recently_played", "t1", "insert", None),
        (1, "stg_recently_played", "t2", "insert", None),
        (2, "stg_recently_played", "t1", "update", "album"),
        (2, "stg_recently_played", "unloaded", "insert", None),
    ]
    assert (
        read_change_feed("prompt")
        == read_change_feed("lagging", StreamOptions(files_per_batch=2))
        == expected
    )
