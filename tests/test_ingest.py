"""Tests for ingesting landed pages into staging, using synthetic valid and malformed pages."""

import json
import logging
from pathlib import Path
from random import Random

import pytest

from playledger.plans.ingest import (
    ingest_recently_played,
    ingest_top_artists,
    ingest_top_tracks,
    stage_plays,
    stage_top_lists,
)
from playledger.plans.landing import (
    explode_play_pages,
    scan_play_page_files,
    scan_top_track_folders,
)
from playledger.sources.catalog import read_table
from playledger.sources.page_files import read_page_files
from playledger.sources.pages import TOP_TRACKS_FEED
from playledger.sources.store import Store
from playledger.tables import PLAY_PAGES, TOP_TRACK_PAGES
from tests.support.compare import collect_records, values
from tests.support.sessions import changed_settings
from tests.support.tables import (
    OLD_TIMESTAMP,
    parse_utc,
    item,
    make_page,
    make_staged_play,
    track,
)
from tests.support.work import watched_work

TRUNCATED_JSON = (
    '{"items": [{"played_at": "2025-03-01T10:00:00Z", "track": {"id": "torn"}}, {"pla'
)


def test_play_keeps_lineage_of_first_fetch_and_payload_of_last(spark, given):
    first = item("2025-03-01T10:00:00Z", context={"type": "album", "uri": "u1"})
    last = item(
        "2025-03-01T07:00:00.000-03:00",
        context=None,
        unknown={"list": [1.5, None, "é🎵"]},
    )
    pages = [
        make_page([first, last], "a", fetched_at=parse_utc("2025-03-03T00:00")),
        make_page([first], "b", fetched_at=parse_utc("2025-03-02T00:00")),
    ]
    (row,) = collect_records(ingest_recently_played(spark, given(play_pages=pages)))
    assert (row["batch_id"], row["ingested_at"]) == ("b", parse_utc("2025-03-02T00:00"))
    assert (row["context_type"], row["context_uri"]) == (None, None)
    assert json.loads(row["payload_json"]) == last


def test_staged_play_keeps_lineage_when_refetched(spark, given):
    source = given(
        stg_recently_played=[make_staged_play(item(), context_type="album")],
        play_pages=[
            make_page(
                [item(context={"type": "playlist"})],
                fetched_at=parse_utc("2020-01-01T00:00"),
            )
        ],
    )
    staging_df = ingest_recently_played(spark, source)
    assert values(staging_df, "batch_id", "ingested_at", "context_type") == [
        ("staged", OLD_TIMESTAMP, "playlist")
    ]


def test_failed_page_invalidates_batch_but_empty_page_does_not(spark, given):
    second_pages = {
        "refused": {"status_code": 429},
        "torn": {"body": TRUNCATED_JSON},
        "no object": {"body": "[]"},
        "null body": {"body": None},
        "empty body": {"body": ""},
        "null items": {"body": '{"items": null}'},
    }
    pages = [make_page([item(played=track(batch))], batch) for batch in second_pages]
    pages += [
        make_page([], batch, page_no=1, **overrides)
        for batch, overrides in second_pages.items()
    ]
    staging_df = ingest_recently_played(spark, given(play_pages=pages))
    assert values(staging_df, "track_id") == [
        ("empty body",),
        ("null body",),
        ("null items",),
    ]


def test_processed_count_includes_duplicate_items_but_not_duplicate_pages(
    spark, given, store_dir
):
    items = [
        item(),
        item(),
        None,
        7,
        item(""),
        item("2025-02-30T00:00:00Z"),
        item(played={}),
    ]
    pages_df = read_table(spark, given(play_pages=[make_page(items)] * 3), PLAY_PAGES)
    assert stage_plays(Store(spark, store_dir), pages_df) == 2


def test_dropped_list_items_leave_rank_gaps(spark, given):
    pages = [make_page([track("a"), None, {"name": "no id"}, track(""), track("a")])]
    staging_df = ingest_top_tracks(spark, given(top_track_pages=pages))
    assert values(staging_df, "rank", "track_id") == [(1, "a"), (5, "a")]


def test_appended_rows_are_reported_per_time_range(spark, given, store_dir):
    pages = [
        make_page([track("a"), track("b")]),
        make_page([track("a")], time_range="long_term"),
    ]
    pages_df = read_table(spark, given(top_track_pages=pages), TOP_TRACK_PAGES)
    counts = stage_top_lists(Store(spark, store_dir), pages_df, TOP_TRACKS_FEED)
    assert counts == {"short_term": 2, "medium_term": 0, "long_term": 1, "total": 3}


@pytest.mark.parametrize(
    "ingest", [ingest_recently_played, ingest_top_tracks, ingest_top_artists]
)
def test_ingest_is_idempotent(spark, awkward, store_dir, ingest):
    first_run_rows = values(ingest(spark, awkward, store_dir))
    assert values(ingest(spark, awkward, store_dir)) == first_run_rows


def test_landed_files_preserve_raw_bodies_and_can_be_ingested(
    spark, given, tmp_path, caplog
):
    pretty_json = json.dumps(
        {"items": [item(played=track("é\t🎵"))]}, indent=2, ensure_ascii=False
    )
    source = given(
        play_pages=[
            make_page([], "a", body=pretty_json),
            make_page([], "b", body=TRUNCATED_JSON),
        ]
    )
    landing_dir = str(tmp_path / "landing")
    with caplog.at_level(logging.INFO, "playledger"):
        assert values(scan_play_page_files(spark, source, landing_dir), "track_id") == [
            ("é\t🎵",)
        ]
    assert "1 malformed pages" in caplog.text
    assert values(read_table(spark, landing_dir, PLAY_PAGES)) == values(
        read_table(spark, source, PLAY_PAGES)
    )
    assert values(ingest_recently_played(spark, landing_dir), "track_id") == [
        ("é\t🎵",)
    ]


def test_landed_top_lists_are_partitioned_by_time_range(spark, given, tmp_path):
    source = given(
        top_track_pages=[
            make_page([track(), None]),
            make_page([], time_range="long_term"),
        ]
    )
    report_df = scan_top_track_folders(spark, source, str(tmp_path / "landing"))
    assert values(report_df, "time_range", "items", "last_rank") == [
        ("long_term", 0, None),
        ("short_term", 2, 1),
    ]
    partition_dirs = {
        path.parent.name for path in Path(tmp_path / "landing").rglob("part-*")
    }
    assert partition_dirs == {"time_range=short_term", "time_range=long_term"}


def test_empty_landing_directory_yields_no_plays(spark, tmp_path):
    assert explode_play_pages(
        read_page_files(spark, PLAY_PAGES, str(tmp_path))
    ).isEmpty()


def test_shuffles_fetched_payloads_once_without_shuffling_staged_payloads(
    spark, given, at_scale
):
    notes = [Random(n).randbytes(10_000).hex() for n in range(150)]
    items = [item(played=track(f"t{n}"), note=note) for n, note in enumerate(notes)]
    source = given(
        play_pages=[make_page([items[n]], f"b{n}") for n in range(100)],
        stg_recently_played=[
            make_staged_play(items[n], track_id=f"t{n}") for n in range(50, 150)
        ],
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        with watched_work(spark) as metrics:
            staging_df = ingest_recently_played(spark, source)
    expected_lineage = [(f"t{n}", f"b{n}" if n < 50 else "staged") for n in range(150)]
    assert values(staging_df, "track_id", "batch_id") == sorted(expected_lineage)
    assert 0 < metrics.shuffled_bytes < 1.3 * sum(map(len, notes[:100]))
