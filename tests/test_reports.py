"""Tests for reports: hand-computed results, sort order and query plans. All data is synthetic."""

from datetime import date

import pytest

from playledger.jobs import JOBS
from playledger.plans.ingest import ingest_top_artists
from playledger.reports.activity import listener_plays_per_day, plays_by_weekday_hour
from playledger.reports.charts import (
    top_artists,
    top_tracks,
    top_tracks_in_period,
    trending_tracks,
)
from playledger.reports.listed_artists import artist_profiles
from playledger.reports.rankings import personal_rank
from playledger.reports.sessions import listening_sessions, track_skip_rates
from tests.support.compare import collect_records, values
from tests.support.plans import get_scanned_columns, get_executed_plan, get_table_scans
from tests.support.tables import (
    parse_utc,
    dim_artist,
    dim_track,
    make_track_artist_link,
    make_page,
    play,
)


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_records(df)]


@pytest.fixture
def namesakes(given):
    """Two releases of one song, and a song by two artists who share a name."""
    track_ids = ["single", "album", "duet", "duet", "other", "unknown"]
    return given(
        fact_play=[
            play(f"2025-03-0{day}T10:00", track_id)
            for day, track_id in enumerate(track_ids, 1)
        ],
        dim_track=[
            *map(dim_track, track_ids[:2]),
            dim_track("duet", "Z"),
            dim_track("other", "song"),
        ],
        dim_artist=[
            dim_artist("a1", "Duo"),
            dim_artist("a2", "Duo"),
            dim_artist("a3", ""),
        ],
        bridge_track_artist=[
            make_track_artist_link("duet", "a1"),
            make_track_artist_link("duet", "a2"),
            make_track_artist_link("unknown", "a3"),
        ],
    )


def test_charts_group_and_break_ties_by_name(spark, namesakes):
    assert collect_tuples(top_tracks(spark, namesakes)) == [
        ("Song", 2),
        ("Z", 2),
        ("song", 1),
    ]
    assert collect_tuples(top_tracks(spark, namesakes, limit=1)) == [("Song", 2)]
    assert collect_tuples(top_artists(spark, namesakes)) == [("Duo", 4), ("", 1)]


def test_period_bounds_are_inclusive(spark, namesakes):
    chart_df = top_tracks_in_period(spark, namesakes, last_day=date(2025, 3, 3), days=2)
    assert collect_tuples(chart_df) == [("Song", 1), ("Z", 1)]


def test_trending_tracks_accepts_custom_end_date(spark, namesakes):
    trending_df = trending_tracks(spark, namesakes, last_day=date(2025, 3, 10))
    assert values(trending_df, "trend_rank", "track_id", "growth") == [
        (1, "other", 1),
        (2, "duet", 0.75),
    ]


def test_personal_rank_separates_releases_and_breaks_ties_by_recency(spark, namesakes):
    ranking = values(personal_rank(spark, namesakes), "personal_rank", "track_id")
    assert ranking == [(1, "duet"), (2, "other"), (3, "album"), (4, "single")]


def test_gap_of_exactly_30_minutes_does_not_split_session(spark, given):
    timestamps = ["2025-03-01T23:45", "2025-03-02T00:15", "2025-03-02T00:45:00.000001"]
    source = given(
        fact_play=[*(play(ts, "b") for ts in timestamps), play(timestamps[0], "a")]
    )
    assert values(listening_sessions(spark, source)) == [
        (1, 1, parse_utc(timestamps[0]), parse_utc(timestamps[1]), 3, 2, "a"),
        (1, 2, parse_utc(timestamps[2]), parse_utc(timestamps[2]), 1, 1, "b"),
    ]


def test_play_of_exactly_half_track_duration_is_not_a_skip(spark, given):
    start_times = ["10:00:00", "10:01:00", "10:01:59.999", "11:00:00"]
    source = given(
        fact_play=[play(f"2025-03-01T{start}") for start in start_times],
        dim_track=[dim_track("t1", duration_ms=120_000)],
    )
    assert values(track_skip_rates(spark, source)) == [("t1", 2, 1, 0.5)]


def test_skip_rates_use_next_distinct_timestamp_for_simultaneous_plays(
    spark, given, at_scale
):
    track_ids = [f"t{n:02d}" for n in range(60)]
    source = given(
        fact_play=[
            *(play("2025-03-01T10:00", track_id) for track_id in track_ids),
            play("2025-03-01T10:01"),
        ],
        dim_track=[dim_track(track_id, duration_ms=100_000) for track_id in track_ids],
    )
    assert values(track_skip_rates(spark, source)) == [
        (track_id, 1, 0, 0.0) for track_id in track_ids
    ]


def test_local_time_follows_daylight_saving(spark, given):
    source = given(
        fact_play=[play("2025-03-09T04:30"), play("2025-03-10T04:30")],
        listeners=[{"listener_id": 1, "time_zone": "America/New_York"}],
    )
    daily_df = listener_plays_per_day(spark, source)
    assert values(daily_df, "play_date", "day_rank") == [
        (date(2025, 3, 8), 2),
        (date(2025, 3, 10), 1),
    ]
    hourly_df = plays_by_weekday_hour(spark, source).filter("total_plays > 0")
    assert values(hourly_df, "weekday", "hour") == [(1, 0), (6, 23)]


def test_artist_profile_uses_latest_non_null_value_per_field(spark, given, store_dir):
    listings = [
        {
            "id": "a1",
            "name": "Old",
            "followers": {"total": 10},
            "genres": ["b", "a", "b", None],
        },
        {"id": "a1", "name": "New", "followers": {"total": 25}, "popularity": 7},
        {"id": "a1", "name": None, "followers": None},
    ]
    pages = [
        make_page(
            [listing], f"run {day}", fetched_at=parse_utc(f"2025-03-0{day}T00:00")
        )
        for day, listing in enumerate(listings, 1)
    ]
    ingest_top_artists(spark, given(top_artist_pages=pages), store_dir)
    assert values(artist_profiles(spark, store_dir)) == [
        ("a1", "New", 7, 25, 15, ["a", "b"], 3, parse_utc("2025-03-03T00:00"))
    ]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("plays_per_day", ["play_date"]),
        ("preference_base", ["total_plays", "last_played_at"]),
        ("top_tracks", ["total_plays"]),
        ("top_tracks_in_period", ["total_plays"]),
        ("top_artists", ["total_plays"]),
        ("top_albums", ["total_plays"]),
    ],
)
def test_rows_are_sorted_descending(spark, sample, name, order):
    sort_keys = [
        [row[column] for column in order]
        for row in collect_records(JOBS[name](spark, sample))
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("top_tracks", ["track_id"]),
        ("top_artists", ["track_id"]),
        ("artist_rank", ["track_id"]),
        ("plays_per_day", ["played_at"]),
        ("personal_rank", ["played_at", "track_id"]),
        ("validate_warehouse", []),
    ],
)
def test_fact_table_is_scanned_once_with_column_pruning(spark, sample, name, needed):
    (scan,) = get_table_scans(JOBS[name](spark, sample), "fact_play.parquet")
    assert get_scanned_columns(scan) == needed


@pytest.mark.parametrize(
    "name", ["top_tracks_in_period", "trending_tracks", "regional_trend_comparison"]
)
def test_period_filter_is_pushed_down_to_scan(spark, sample, name):
    scans = get_table_scans(JOBS[name](spark, sample), "fact_play.parquet")
    assert scans
    assert all("GreaterThanOrEqual(played_at" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["personal_rank", "personal_rank_by_name", "artist_rank"]
)
def test_large_ranking_avoids_single_partition_window(spark, sample, at_scale, name):
    plan = get_executed_plan(JOBS[name](spark, sample))
    windows = [line for line in plan.splitlines() if "Window " in line]
    assert windows
    assert all("_slice" in window for window in windows)
