"""Edge cases of each job, checked against hand-computed results. All rows are synthetic."""

import json
from datetime import date, timedelta

import pytest

from playledger.jobs import JOBS
from playledger.plans.bootstrap import bootstrap_tables
from tests.support.compare import values
from tests.support.tables import (
    OLD_TIMESTAMP,
    parse_utc,
    dim_artist,
    dim_track,
    item,
    make_track_artist_link,
    make_page,
    play,
    make_staged_play,
    track,
)

TEN, ELEVEN, NOON = (parse_utc(f"2025-03-01T{hour}:00") for hour in (10, 11, 12))
MARCH_FIRST = date(2025, 3, 1)


@pytest.fixture
def result(spark, given):
    def run_job(job_name, *columns, **tables):
        return values(JOBS[job_name](spark, given(**tables)), *columns)

    return run_job


def snapshot(time, *track_ids, time_range="short_term", listener_id=1):
    """Build staging rows for a top-tracks snapshot; a ``None`` track ID skips that rank."""
    batch_fields = {
        "listener_id": listener_id,
        "batch_id": f"{listener_id} {time}",
        "ingested_at": parse_utc(time),
    }
    return [
        {
            **batch_fields,
            "time_range": time_range,
            "rank": rank,
            "track_id": track_id,
            "payload_json": json.dumps(
                track(track_id, artists=[None, {"name": "Second"}])
            ),
        }
        for rank, track_id in enumerate(track_ids, start=1)
        if track_id
    ]


def test_flatten_preserves_empty_strings_and_duplicate_artists(result):
    album = {"id": "", "release_date": "1999", "release_date_precision": "year"}
    played_track = track(
        name=None, album=album, artists=[{"id": "a"}, None, {"id": ""}, {"id": "a"}]
    )
    double_encoded = json.dumps(
        json.dumps(item("2025-03-01T12:00:00+01:00", played_track, context={"uri": ""}))
    )
    rows = [
        make_staged_play(double_encoded),
        make_staged_play(item(played=track("")), track_id="no id"),
    ]
    assert result("flatten_staged_payloads", stg_recently_played=rows) == [
        (
            1,
            ELEVEN,
            "t1",
            None,
            None,
            None,
            "",
            None,
            None,
            "year",
            ["a", "a"],
            None,
            "",
        )
    ]


def test_reverted_value_starts_new_version(result):
    names = {"09": "A", "10": "A", "11": "a", "12": "A", "13": None}
    rows = [
        make_staged_play(item(played=track(name=n)), f"2025-03-01T{h}:00")
        for h, n in names.items()
    ]
    columns = "version_no", "track_name", "valid_to", "sightings"
    assert result("track_change_history", *columns, stg_recently_played=rows) == [
        (1, "A", ELEVEN, 2),
        (2, "a", NOON, 1),
        (3, "A", None, 1),
    ]


def test_payload_without_artist_ids_does_not_mark_links_stale(result):
    credits = {10: [{"id": "old"}], 11: [{"id": "new"}], 12: [{"id": ""}]}
    rows = [
        make_staged_play(item(played=track(artists=c)), f"2025-03-01T{h}:00")
        for h, c in credits.items()
    ]
    links = [
        make_track_artist_link("t1", "old", None),
        make_track_artist_link("t1", "new"),
        make_track_artist_link("unstaged", "old"),
    ]
    stale_links = result(
        "stale_artist_links", stg_recently_played=rows, bridge_track_artist=links
    )
    assert stale_links == [("t1", "old", None, 0)]


def test_failed_batch_counts_items_as_fetched_but_not_processed(result):
    valid_page = make_page(
        [item(), item("2025-03-01T11:00:00+01:00"), None, item(played=track("t2"))]
    )
    failed_batch = [
        make_page([item()], "b2"),
        make_page([item()], "b2", page_no=1, status_code=429),
    ]
    tables = {
        "play_pages": [valid_page, valid_page, *failed_batch],
        "stg_recently_played": [make_staged_play(item())],
    }
    assert result("play_batch_metrics", **tables) == [
        ("b1", False, 4, 3, 2, 1),
        ("b2", True, 1, 0, 0, 0),
    ]


def test_payload_profile_counts_null_field_as_present(result):
    tracks = ['{"id": 1, "id": null}', '{"id": 1, "ID": 1}', "{}", "null"]
    rows = [make_staged_play(f'{{"track": {text}}}', track_id=text) for text in tracks]
    assert result("payload_member_profile", stg_recently_played=rows) == [
        (OLD_TIMESTAMP.date(), "ID", 1, 0, 2),
        (OLD_TIMESTAMP.date(), "id", 2, 1, 1),
    ]


def test_lateness_is_measured_in_calendar_days(result):
    times = [
        "2025-03-01T23:58",
        "2025-03-01T23:59",
        "2025-03-02T00:00",
        "2025-03-04T00:00",
    ]
    plays = [play(time, ingested_at=parse_utc("2025-03-03T00:00")) for time in times]
    assert result("late_play_arrivals", fact_play=plays) == [
        (date(2025, 3, 3), 4, 2, 1, 1, 2)
    ]


def test_reconciliation_distinguishes_empty_from_null_context_and_missed_from_pending(
    result,
):
    rows = [
        make_staged_play("{}", track_id="agrees"),
        make_staged_play("{}", track_id="empty", context_uri=""),
        make_staged_play("{}", track_id="in time"),
        make_staged_play(
            "{}",
            track_id="later",
            ingested_at=OLD_TIMESTAMP + timedelta(microseconds=1),
        ),
    ]
    tables = {
        "stg_recently_played": rows,
        "fact_play": [play(TEN, "agrees"), play(TEN, "empty")],
    }
    assert result("reconcile_staging_with_facts", "track_id", "status", **tables) == [
        ("empty", "context_differs"),
        ("in time", "missed"),
        ("later", "pending"),
    ]


def test_duplicate_snapshot_requires_same_ranks_on_same_day(result):
    rows = snapshot("2025-03-01T10:00", "a", "b") + snapshot(
        "2025-03-01T11:00", "b", "a"
    )
    rows += snapshot("2025-03-01T23:59", "a", "b") + snapshot(
        "2025-03-02T00:00", "a", "b"
    )
    columns = "batch_id", "original_batch_id", "row_count"
    assert result("repeated_top_snapshots", *columns, stg_top_tracks=rows) == [
        ("1 2025-03-01T23:59", "1 2025-03-01T10:00", 2)
    ]


def test_listener_track_rank_breaks_ties_by_latest_play_then_smallest_id(result):
    plays = [play(TEN, "a"), play(TEN, "B"), play(ELEVEN, "c"), play(NOON, "unknown")]
    tables = {
        "fact_play": [*plays, play(TEN, "a", 2)],
        "dim_track": list(map(dim_track, "aBc")),
    }
    assert result(
        "listener_track_rank", "listener_id", "personal_rank", "track_id", **tables
    ) == [
        (1, 1, "c"),
        (1, 2, "B"),
        (1, 3, "a"),
        (2, 1, "a"),
    ]


def test_same_name_artists_count_twice_and_shares_include_unlinked_plays(result):
    assert result(
        "listener_top_artists",
        fact_play=[play(TEN), play(TEN, "unlinked")],
        bridge_track_artist=[make_track_artist_link("t1", artist) for artist in "abcd"],
        dim_artist=[
            dim_artist("a", "Twin"),
            dim_artist("b", "Twin"),
            dim_artist("c", ""),
        ],
    ) == [(1, "", 1, 2, 0.5), (1, "Twin", 2, 1, 1.0)]


def test_time_range_boundaries_at_28_days_and_six_calendar_months(result):
    times = ["02-28T23:59", "03-01T00:00", "08-03T23:59", "08-04T00:00", "08-31T00:00"]
    plays = [play(f"2025-{time}") for time in times]
    assert result(
        "time_range_rankings", "time_range", "total_plays", fact_play=plays
    ) == [
        ("long_term", 5),
        ("medium_term", 4),
        ("short_term", 2),
    ]


def test_latest_top_tracks_preserves_rank_gaps_duplicates_and_null_lead_artist(result):
    rows = snapshot("2025-03-01", "old") + snapshot(
        "2025-03-01", "kept", time_range="long_term"
    )
    rows += snapshot("2025-03-02", "a", None, "a")
    columns = "track_id", "rank", "lead_artist_name"
    assert result("latest_top_tracks", *columns, stg_top_tracks=rows) == [
        ("a", 1, None),
        ("a", 3, None),
        ("kept", 1, None),
    ]


def test_rank_moves_ignore_earlier_snapshot_from_same_day(result):
    rows = snapshot("2025-03-01T23:00", *"abcd") + snapshot("2025-03-02T01:00", "x")
    rows += snapshot("2025-03-02T02:00", *"baceb") + snapshot(
        "2025-03-02", "a", listener_id=2
    )
    moves = result("top_track_rank_moves", "track_id", "movement", stg_top_tracks=rows)
    assert moves == list(zip("abcde", ["down", "up", "same", "dropped", "new"]))


def test_four_week_window_includes_start_and_excludes_snapshot_time(result):
    times = ["2025-02-01T09:59:59.999999", "2025-02-01T10:00", "2025-03-01T10:00"]
    assert result(
        "top_tracks_versus_plays",
        "track_id",
        "recent_plays",
        "last_played_at",
        stg_top_tracks=snapshot("2025-03-01T10:00", "t1", "old", "never"),
        fact_play=[
            *map(play, times),
            play(OLD_TIMESTAMP, "old"),
            play(OLD_TIMESTAMP, "never", 2),
        ],
    ) == [("never", 0, None), ("old", 0, OLD_TIMESTAMP), ("t1", 1, parse_utc(times[1]))]


def test_rising_tracks_require_short_and_long_term_snapshots_per_listener(result):
    rows = snapshot("2025-03-01", *"aba") + snapshot(
        "2025-03-01", *"bc", time_range="long_term"
    )
    rows += snapshot("2025-03-01", "c", listener_id=2)
    assert result("rising_top_tracks", stg_top_tracks=rows) == [
        ("a", 1, 0, 0, 1),
        ("b", 0, 0, 1, 2),
        ("c", 0, 1, 0, None),
    ]


def test_null_context_is_distinct_from_empty_and_ranks_last(result):
    plays = [play(TEN), play(ELEVEN, context_uri=""), play(NOON, context_type="")]
    assert result("plays_by_context", fact_play=plays) == [
        (None, None, 1, 1, 1, 0.5, 2),
        (None, "", 1, 1, 1, 0.5, 1),
        ("", None, 1, 1, 1, 1.0, 1),
    ]


def test_play_is_split_among_known_artists_and_null_order_counts_as_guest(result):
    assert result(
        "artist_role_plays",
        fact_play=[play(TEN), play(ELEVEN), play(NOON)],
        bridge_track_artist=[
            make_track_artist_link("t1", "a"),
            make_track_artist_link("t1", "b", None),
            make_track_artist_link("t1", "unknown"),
        ],
        dim_artist=[dim_artist("a", "A"), dim_artist("b", "B")],
    ) == [("a", "A", 3, 0, 1.5), ("b", "B", 0, 3, 1.5)]


def test_rollup_includes_unknown_tracks_and_counts_distinct_listeners(result):
    rows = result(
        "listening_rollup",
        fact_play=[play(TEN), play(TEN, "unknown")],
        dim_track=[dim_track("t1", album_id="al", duration_ms=7, explicit=False)],
        dim_album=[{"album_id": "al", "release_date": date(1999, 12, 31)}],
    )
    assert len(rows) == 14
    assert {
        ("2025-03", "1990", "false", 1, 1, 7),
        ("all", "unknown", "unknown", 1, 1, 0),
        ("all", "all", "all", 2, 1, 7),
    } <= set(rows)


def test_seven_day_moving_average_starts_with_partial_window_and_drops_older_days(
    result,
):
    rows = result(
        "daily_plays_trend", fact_play=[play(TEN), play(NOON), play("2025-03-08")]
    )
    zero_play_rows = [(0, 2 / days, 2) for days in range(2, 8)]
    assert [row[2:] for row in rows] == [(2, 2.0, 2), *zero_play_rows, (1, 1 / 7, 3)]


def test_previous_week_rank_can_exceed_chart_size(result):
    artists = "abcdefghijkl"
    plays = [play("2025-03-02T23:59", name) for name in artists]
    rows = result(
        "weekly_artist_chart",
        fact_play=[
            *plays,
            play("2025-03-03T00:00", "l"),
            play("2025-03-10T00:00", "a"),
        ],
        bridge_track_artist=[make_track_artist_link(name, name) for name in artists],
        dim_artist=[dim_artist(name, "") for name in artists],
    )
    assert rows[10:] == [
        (date(2025, 3, 3), "l", "", 1, 1, 12, 1),
        (date(2025, 3, 10), "a", "", 1, 1, None, 2),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(result):
    plays = [play(f"2025-03-0{day}") for day in (1, 2, 4, 5)] + [
        play("2025-03-06", listener_id=2)
    ]
    assert result("listening_streaks", fact_play=[*plays, play(TEN)]) == [
        (1, 4, 2, 2, MARCH_FIRST, 0),
        (2, 1, 1, 1, date(2025, 3, 6), 1),
    ]


def test_transitions_include_30_minute_gap_and_exclude_same_track(result):
    tracks_by_minute = {0: "a", 30: "c", 31: "a", 32: "a", 33: "b", 64: "a"}
    plays = [
        play(TEN + timedelta(minutes=minute), track_id)
        for minute, track_id in tracks_by_minute.items()
    ]
    assert result("next_track_transitions", fact_play=plays) == [
        ("a", "b", 1, 0.5, 1),
        ("a", "c", 1, 0.5, 2),
        ("c", "a", 1, 1.0, 1),
    ]


def test_discovery_counts_artist_as_new_once_and_omits_months_without_linked_plays(
    result,
):
    assert result(
        "artist_discovery",
        fact_play=[
            play(OLD_TIMESTAMP),
            play("2025-02-01", "unlinked"),
            play(TEN, "duet"),
        ],
        bridge_track_artist=[
            make_track_artist_link("t1", "a"),
            make_track_artist_link("duet", "a"),
            make_track_artist_link("duet", "b"),
        ],
    ) == [(1, date(2025, 1, 1), 1, 1, 1), (1, MARCH_FIRST, 2, 1, 2)]


def test_cohort_retention_includes_weeks_without_plays(result):
    plays = [
        play("2025-02-24"),
        play("2025-03-02T23:59", listener_id=2),
        play("2025-03-10"),
    ]
    assert [row[1:] for row in result("listener_retention", fact_play=plays)] == [
        (0, 2, 2, 1.0),
        (1, 2, 0, 0.0),
        (2, 2, 1, 0.5),
    ]


def test_collaborations_include_unplayed_tracks(result):
    links = [
        make_track_artist_link("t1", "a"),
        make_track_artist_link("t1", "B"),
        *(make_track_artist_link("unplayed", artist_id) for artist_id in "aBc"),
    ]
    assert result(
        "artist_collaborations", bridge_track_artist=links, fact_play=[play(TEN)]
    ) == [
        ("B", "a", 2, 1, TEN),
        ("B", "c", 1, 0, None),
        ("a", "c", 1, 0, None),
    ]


def test_lift_excludes_listeners_with_null_state(result):
    assert result(
        "artist_heatmap_by_state",
        fact_play=[play(TEN), play(NOON), play(TEN, "duet", 2), play(TEN, "duet", 3)],
        bridge_track_artist=[
            make_track_artist_link("t1", "a"),
            make_track_artist_link("duet", "a"),
            make_track_artist_link("duet", "b"),
        ],
        listeners=[
            {"listener_id": n, "state_code": s}
            for n, s in enumerate(["X", "Y", None], 1)
        ],
    ) == [
        ("X", "a", 2, 1, 1.0, pytest.approx(4 / 3)),
        ("Y", "a", 1, 1, 0.5, pytest.approx(2 / 3)),
        ("Y", "b", 1, 1, 0.5, 2.0),
    ]


def test_latest_top_artists_ignores_failed_batch(result):
    artists = [None, {"id": "a", "name": "A", "followers": {"total": 5}}]
    pages = [
        make_page([{"id": "old"}], "b0", fetched_at=TEN),
        make_page(artists, "b1", fetched_at=ELEVEN),
        make_page([{"id": "refused"}], "b2", fetched_at=NOON, status_code=500),
    ]
    assert result("latest_top_artists", top_artist_pages=pages) == [
        (1, "short_term", 2, "a", "A", None, 5, ELEVEN)
    ]


def test_genre_shared_by_two_artists_counts_play_once(result):
    artists = [
        {"id": "a", "genres": ["pop", "folk"]},
        {"id": "b", "genres": ["pop", None]},
    ]
    assert result(
        "monthly_genre_plays",
        top_artist_pages=[make_page(artists)],
        bridge_track_artist=[
            make_track_artist_link("t1", "a"),
            make_track_artist_link("t1", "b"),
        ],
        fact_play=[play(TEN), play(TEN, "unlinked")],
    ) == [(MARCH_FIRST, genre, 1, 1, 0.5) for genre in (None, "folk", "pop")]


def test_genre_report_warns_if_top_artists_were_not_ingested(
    spark, given, store_dir, caplog
):
    bootstrap_tables(spark, given(fact_play=[play(TEN)]), store_dir)
    JOBS["monthly_genre_plays"](spark, store_dir)
    assert "ingest_top_artists has not run" in caplog.text


def test_dimension_preview_reports_value_nulled_by_missing_field(result):
    assert result(
        "preview_dimension_changes",
        dim_track=[dim_track("t1", duration_ms=7)],
        stg_recently_played=[
            make_staged_play(item()),
            make_staged_play(item(played=track("new")), track_id="new"),
        ],
    ) == [("dim_track", "t1", "duration_ms", "7", None)]


def test_first_track_of_next_disc_counts_as_in_order(result):
    positions = {"a": (None, 1), "b": (1, 2), "c": (2, 1), "d": (2, 3)}
    assert result(
        "albums_played_in_order",
        dim_track=[
            dim_track(track_id, album_id="al", disc_number=disc, track_number=number)
            for track_id, (disc, number) in positions.items()
        ],
        fact_play=[
            play(TEN + timedelta(minutes=n), track_id)
            for n, track_id in enumerate("abcdx")
        ],
    ) == [("al", 4, 3, 2, 0.5)]


def test_year_recap_truncates_play_duration_across_years_and_ranks_ties_equally(result):
    last_second = "2024-12-31T23:59:59.000500"
    plays = [
        play(last_second),
        play(last_second, "unknown"),
        play(OLD_TIMESTAMP, "unknown"),
    ]
    assert result(
        "listener_year_recap",
        fact_play=plays
        + [play(last_second, listener_id=listener) for listener in (2, 3)],
        dim_track=[dim_track("t1", duration_ms=5000)],
        bridge_track_artist=[
            make_track_artist_link("t1", "b"),
            make_track_artist_link("t1", "a"),
        ],
    ) == [
        (1, 2024, 2, 999, "a", 999, 3, 3),
        (1, 2025, 1, 0, None, None, None, None),
        (2, 2024, 1, 5000, "a", 5000, 3, 1),
        (3, 2024, 1, 5000, "a", 5000, 3, 1),
    ]
