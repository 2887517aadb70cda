"""Tests that data quality checks detect defects deliberately injected into synthetic data."""

import json
import logging
from datetime import date

import pytest

from playledger.quality.constraints import (
    foreign_key_audit,
    not_null_audit,
    primary_key_audit,
)
from playledger.quality.feeds import (
    REJECTED_PLAY_ITEMS,
    feed_health,
    follow_page_chains,
    rejected_play_items,
)
from playledger.quality.gate import validate_warehouse
from playledger.quality.plausibility import (
    daily_volume_check,
    duplicate_releases,
    implausible_listening,
    play_history_gaps,
)
from playledger.quality.staging import LOAD_VIOLATIONS, load_violations
from playledger.sources.store import Store
from tests.support.compare import values
from tests.support.tables import (
    parse_utc,
    dim_track,
    item,
    make_track_artist_link,
    make_page,
    play,
    make_staged_play,
    track,
)


def test_audits_detect_rows_that_violate_declared_constraints(spark, given):
    source = given(
        fact_play=[play("2025-03-01T10:00", "T1")] * 3,
        dim_track=[dim_track("t1", None, album_id=""), dim_track("t2", "")],
        bridge_track_artist=[make_track_artist_link("t1", "a1")],
    )
    assert values(primary_key_audit(spark, source).filter("NOT passed")) == [
        ("fact_play", 3, 1, 1, False)
    ]
    assert values(not_null_audit(spark, source).filter("NOT passed")) == [
        ("dim_track", "track_name", True, 2, 1, 1, False)
    ]
    assert values(foreign_key_audit(spark, source)) == [
        ("bridge_artist", "a1", 1),
        ("fact_track", "T1", 3),
        ("track_album", "", 1),
    ]


def test_validation_reports_empty_fact_play_before_empty_dim_track(spark, given):
    assert values(validate_warehouse(spark, given())) == [(0, 0, False, "fact_play")]
    source = given(fact_play=[play("2025-03-01T10:00")])
    assert values(validate_warehouse(spark, source)) == [(1, 0, False, "dim_track")]
    source = given(dim_track=[dim_track("other")])
    assert values(validate_warehouse(spark, source)) == [(1, 1, True, None)]


def test_reports_every_pagination_stop_reason(spark, given):
    def make_cursor_page(batch, page_no, items=50, cursor="next", **overrides):
        body = json.dumps({"items": [None] * items, "cursors": {"before": cursor}})
        return make_page(
            [],
            batch,
            page_no=page_no,
            body=body,
            **{"before_cursor": "next", **overrides},
        )

    second_pages = [
        make_cursor_page("empty_page", 1, items=0),
        make_cursor_page("failed", 1, status_code=500),
        make_cursor_page("missing_page", 2),
        make_cursor_page("no_cursor", 1, cursor=""),
        make_cursor_page("short_page", 1, items=49),
        make_cursor_page("wrong_cursor", 1, before_cursor=None, status_code=500),
    ]
    first_pages = [
        make_cursor_page(page["batch_id"], 0, before_cursor=None)
        for page in second_pages
    ]
    pagination_df = follow_page_chains(
        spark, given(play_pages=first_pages * 2 + second_pages)
    )
    items_read = {"no_cursor": 100, "short_page": 99}
    reasons = [page["batch_id"] for page in second_pages]
    assert values(pagination_df) == [
        (reason, 2, 1, reason, items_read.get(reason, 50)) for reason in reasons
    ]


def test_feed_health_counts_each_failed_run_once(spark, given):
    pages = [make_page([], "sound")] * 3 + [
        make_page([], "broken", body="<html>"),
        make_page([], "broken", page_no=1, body="<html>", status_code=503),
    ]
    assert values(feed_health(spark, given(play_pages=pages))) == [
        ("play_pages", date(2025, 3, 2), 2, 1, 3, 1, 1, 2)
    ]


def test_rejected_items_are_quarantined_once_with_their_json(spark, given, store_dir):
    rejects = {
        "null_item": None,
        "no_played_at": {"played_at": "", "track": None},
        "no_track": {"played_at": "never"},
        "no_track_id": item("never", track(None, is_local=True)),
        "bad_played_at": item("never"),
    }
    source = given(play_pages=[make_page([*rejects.values(), item()])] * 2)
    for _ in range(2):
        rejected_play_items(spark, source, store_dir)
    quarantined_rows = values(
        Store(spark, store_dir).read(REJECTED_PLAY_ITEMS), "reason", "payload_json"
    )
    assert [
        (reason, json.loads(payload_json)) for reason, payload_json in quarantined_rows
    ] == sorted(rejects.items())


@pytest.mark.parametrize(
    ("payload", "rules", "verdict"),
    [
        (item(played=track("", None)), ["no_key"], "may go ahead"),
        (
            item("x", track(album={"id": ""})),
            ["bad_played_at", "empty_album_id"],
            "may not go",
        ),
    ],
)
def test_violations_are_quarantined_and_load_decision_is_logged(
    spark, given, store_dir, caplog, payload, rules, verdict
):
    with caplog.at_level(logging.INFO, "playledger"):
        load_violations(
            spark, given(stg_recently_played=[make_staged_play(payload)]), store_dir
        )
    violations_df = Store(spark, store_dir).read(LOAD_VIOLATIONS)
    assert values(violations_df, "rule", "payload_json") == [
        (rule, json.dumps(payload)) for rule in rules
    ]
    assert verdict in caplog.text


def test_gap_requires_existing_history_without_overlap_with_fetched_plays(spark, given):
    source = given(
        play_pages=[make_page([item()], f"run {n}", listener_id=n) for n in (1, 2, 3)],
        fact_play=[play("2025-03-01T08:30", listener_id=n) for n in (1, 2)],
        stg_recently_played=[make_staged_play(item(), listener_id=2)],
    )
    assert values(play_history_gaps(spark, source)) == [
        (1, parse_utc("2025-03-01T08:30"), parse_utc("2025-03-01T10:00"), 1.5)
    ]


def test_volume_check_flags_zero_plays_as_low_and_doubled_plays_as_high(spark, given):
    counts = dict.fromkeys(range(1, 12), 2) | {9: 0, 10: 4, 11: 3}
    plays = [
        play(f"2025-03-{day:02d}T1{n}:00") for day in counts for n in range(counts[day])
    ]
    daily_statuses = values(
        daily_volume_check(spark, given(fact_play=plays)), "play_date", "status"
    )
    assert [status for _, status in daily_statuses] == ["unknown"] * 7 + [
        "normal",
        "low",
        "high",
        "normal",
    ]


def test_detects_gap_between_landed_batches(spark, given):
    march_page = make_page(
        [item("2025-03-01T10:00:00Z"), item("2025-03-02T10:00:00Z")], "march"
    )
    june_pages = [
        make_page([item("2025-06-02T10:00:00Z")], batch)
        for batch in ("june", "june again")
    ]
    source = given(
        play_pages=[march_page, *june_pages], fact_play=[play("2025-03-01T10:00")]
    )
    assert values(play_history_gaps(spark, source)) == [
        (1, parse_utc("2025-03-02T10:00"), parse_utc("2025-06-02T10:00"), 92 * 24)
    ]


def test_volume_check_flags_ongoing_outage_as_low(spark, given):
    source = given(fact_play=[play(f"2025-03-0{day}T10:00") for day in range(1, 9)])
    daily_statuses = values(
        daily_volume_check(spark, source, parse_utc("2025-03-10").date()),
        "play_date",
        "status",
    )
    assert [status for _, status in daily_statuses[7:]] == ["normal", "low", "low"]


def test_implausible_listening_rules_trigger_at_thresholds(spark, given):
    plays = [
        *(play(f"2025-03-01T{hour:02d}:00", f"t{hour}", 1) for hour in range(20)),
        *(play(f"2025-03-01T10:{minute:02d}", "loop", 2) for minute in range(20)),
        *(play("2025-03-01T10:00", name, 3) for name in "ab"),
        *(play(f"2025-03-01T{hour:02d}:00", "almost", 4) for hour in range(19)),
    ]
    anomalies_df = implausible_listening(spark, given(fact_play=plays)).drop(
        "play_date"
    )
    assert values(anomalies_df) == [
        (1, "sleepless", 20),
        (2, "looping", 20),
        (3, "simultaneous", 2),
    ]


def test_duplicate_releases_ignores_case_whitespace_and_unicode_form(
    spark, given, at_scale
):
    name_variants = ["Caf\u00e9", "CAFE\u0301", " caf\u00e9 "] * 10
    tracks = [dim_track(f"t{n:02d}", name) for n, name in enumerate(name_variants)]
    other_tracks = [
        dim_track("no accent", "Cafe"),
        dim_track("blank", ""),
        dim_track("space", " "),
    ]
    source = given(
        dim_track=[*tracks, *other_tracks, dim_track("cover", name_variants[0])],
        bridge_track_artist=[make_track_artist_link("cover", "a2")]
        + [
            make_track_artist_link(row["track_id"], "a1")
            for row in tracks + other_tracks
        ],
        fact_play=[play("2025-03-01T10:00", "t07")],
    )
    assert values(
        duplicate_releases(spark, source), "track_id", "main_track_id", "releases"
    ) == [(row["track_id"], "t07", 30) for row in tracks]
