"""Tests for store bootstrap, daily refresh and table maintenance. All data is synthetic."""

import json
from pathlib import Path

import pytest

from playledger.plans import refresh as refresh_module
from playledger.plans.backfill import backfill_catalog
from playledger.plans.bootstrap import bootstrap_tables
from playledger.plans.load import DEFAULT_RUN_TIME, load_warehouse
from playledger.plans.maintenance import compact_tables, expire_staged_plays
from playledger.plans.recovery import RunKilled, CrashOnFactWriteStore
from playledger.plans.refresh import daily_refresh, refresh, with_retries
from playledger.quality.constraints import DataQualityError
from playledger.reports.charts import top_tracks
from playledger.sources.store import Store, day_of_folder
from playledger.tables import (
    DECLARED_TABLES,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    STG_RECENTLY_PLAYED,
)
from tests.support.compare import values
from tests.support.tables import (
    parse_utc,
    dim_artist,
    dim_track,
    item,
    write_table_file,
    make_page,
    play,
    make_staged_play,
    track,
)


class FlakyStep:
    """A stub pipeline step that fails a given number of times before succeeding."""

    __name__ = "flaky step"

    def __init__(self, failures, error=OSError, then=lambda *args: None):
        self.failures = failures
        self.error = error
        self.then = then
        self.calls = 0

    def __call__(self, *args):
        self.calls += 1
        if self.calls <= self.failures:
            raise self.error
        self.then(*args)


def test_bootstrap_creates_all_tables_and_is_idempotent(spark, tmp_path, store_dir):
    first_run, second_run = (
        bootstrap_tables(spark, str(tmp_path), store_dir) for _ in range(2)
    )
    assert values(first_run, "row_count", "created") == [(0, True)] * 8
    assert values(second_run, "row_count", "created") == [(0, False)] * 8
    for table in DECLARED_TABLES:
        (folder,) = Store(spark, store_dir).snapshot().parts(table).folders
        assert spark.read.parquet(folder).dtypes == list(table.columns.items())


def test_daily_refresh_builds_warehouse_incrementally_from_raw_pages(
    spark, tmp_path, store_dir
):
    landing_dir = tmp_path / "landing"
    write_table_file(landing_dir, "top_track_pages", [make_page([track()])])
    write_table_file(landing_dir, "play_pages", [make_page([item()])])
    daily_refresh(spark, str(landing_dir), store_dir)
    assert values(top_tracks(spark, store_dir)) == [("Song", 1)]

    new_play = item("2025-03-02T10:00:00Z", track(name="Renamed"))
    write_table_file(
        landing_dir,
        "play_pages",
        [make_page([new_play, item()], "b2", fetched_at=parse_utc("2025-03-03T00:00"))],
    )
    report = values(daily_refresh(spark, str(landing_dir), store_dir))
    assert {("fact_play", 1, 2), ("dim_track", 1, 1), ("stg_top_tracks", 1, 1)} <= set(
        report
    )
    assert values(top_tracks(spark, store_dir)) == [("Renamed", 2)]


def test_with_retries_stops_after_three_attempts():
    recovering_step = FlakyStep(failures=2)
    failing_step = FlakyStep(failures=3)
    with_retries(0, recovering_step)
    with pytest.raises(OSError):
        with_retries(0, failing_step)
    assert (recovering_step.calls, failing_step.calls) == (3, 3)


def test_data_quality_error_is_not_retried():
    step = FlakyStep(failures=1, error=DataQualityError)
    with pytest.raises(DataQualityError):
        with_retries(0, step)
    assert step.calls == 1


def test_refresh_recovers_from_transient_load_failure(spark, given, monkeypatch):
    monkeypatch.setattr(
        refresh_module, "load", FlakyStep(failures=1, then=refresh_module.load)
    )
    report = daily_refresh(
        spark, given(play_pages=[make_page([item()])]), retry_delay=0
    )
    assert ("fact_play", 0, 1) in values(report)


def test_load_requires_both_ingests_to_succeed(spark, given, store_dir, monkeypatch):
    monkeypatch.setattr(refresh_module, "stage_top_lists", FlakyStep(failures=3))
    with pytest.raises(OSError):
        daily_refresh(
            spark, given(play_pages=[make_page([item()])]), store_dir, retry_delay=0
        )
    store = Store(spark, store_dir)
    assert (store.read(STG_RECENTLY_PLAYED).count(), store.read(FACT_PLAY).count()) == (
        1,
        0,
    )


def test_uncommitted_dimensions_from_killed_load_are_not_visible(
    spark, given, store_dir
):
    source = given(play_pages=[make_page([item()])])
    with pytest.raises(RunKilled):
        refresh(CrashOnFactWriteStore(spark, store_dir), source, DEFAULT_RUN_TIME)
    assert spark.read.parquet(f"{store_dir}/dwh/dim_track").count() == 1
    assert not Path(store_dir, "dwh", "fact_play").exists()
    assert Store(spark, store_dir).read(DIM_TRACK).isEmpty()


def test_staging_expiry_removes_only_old_loaded_plays(spark, given):
    ingest_times = {
        "newest": "2025-03-10T23:00",
        "just recent": "2025-03-04T00:00",
        "old": "2025-03-03T23:59",
        "old but not loaded": "2025-03-01T00:00",
    }
    source = given(
        stg_recently_played=[
            make_staged_play(item(), track_id=track_id, ingested_at=parse_utc(ts))
            for track_id, ts in ingest_times.items()
        ],
        fact_play=[
            play("2025-03-01T10:00", track_id)
            for track_id in ("newest", "just recent", "old")
        ],
    )
    retained_df = expire_staged_plays(spark, source)
    assert values(retained_df, "track_id") == [
        ("just recent",),
        ("newest",),
        ("old but not loaded",),
    ]


def test_late_play_does_not_revert_catalog_after_staging_expiry(
    spark, given, store_dir
):
    def make_play_page(play_date, name, fetch_date):
        fetched_play = item(f"{play_date}T10:00:00Z", track(name=name))
        return make_page(
            [fetched_play], name, fetched_at=parse_utc(f"{fetch_date}T12:00")
        )

    pages = [
        make_play_page("2025-03-01", "Superseded", fetch_date="2025-03-01"),
        make_play_page("2025-03-02", "Current", fetch_date="2025-03-02"),
        make_play_page("2025-01-01", "Late", fetch_date="2025-04-01"),
    ]
    daily_refresh(spark, given(play_pages=pages), store_dir)
    retained_df = expire_staged_plays(spark, store_dir, store_dir)
    assert values(retained_df, "batch_id") == [("Current",), ("Late",)]
    load_warehouse(spark, store_dir, store_dir)
    assert values(top_tracks(spark, store_dir)) == [("Current", 3)]


def test_compaction_preserves_rows_and_leaves_one_folder_per_day(
    spark, awkward, store_dir
):
    daily_refresh(spark, awkward, store_dir)
    before = Store(spark, store_dir).snapshot()
    compact_tables(spark, store_dir, store_dir)
    after = Store(spark, store_dir).snapshot()
    for table in filter(before.has, DECLARED_TABLES):
        folders = after.parts(table).all_folders
        assert len(folders) == len(set(map(day_of_folder, folders)))
        assert all(store_dir in folder for folder in folders)
        assert values(after.read(table)) == values(before.read(table))
    compact_tables(spark, store_dir, store_dir)
    assert Store(spark, store_dir).snapshot().version == after.version


def test_backfill_resolves_orphaned_plays_without_overwriting_dimensions(
    spark, given, store_dir
):
    def make_staged_top_track(rank, day, payload):
        return {
            **make_page([], f"run {day}"),
            "ingested_at": parse_utc(f"2025-03-0{day}T00:00"),
            "rank": rank,
            "track_id": payload["id"],
            "payload_json": json.dumps(payload),
        }

    artists = [{"id": "a1", "name": "Listed"}, {"id": "a2", "name": "Guest"}]
    source = given(
        fact_play=[play("2025-03-01T10:00", "orphan")],
        dim_track=[dim_track("known", "Stored")],
        dim_artist=[dim_artist("a1", "Stored")],
        stg_top_tracks=[
            make_staged_top_track(1, 1, track("orphan", "Older")),
            make_staged_top_track(1, 2, track("orphan", "Newer", artists=artists)),
            make_staged_top_track(2, 2, track("known", "Listed")),
        ],
    )
    backfill_catalog(spark, source, store_dir)
    store = Store(spark, store_dir)
    assert values(store.read(DIM_TRACK), "track_name") == [("Newer",), ("Stored",)]
    assert values(store.read(DIM_ARTIST), "artist_name") == [("Guest",), ("Stored",)]
    bootstrap_tables(spark, source, store_dir)
    assert values(top_tracks(spark, store_dir)) == [("Newer", 1)]
