"""Tests that jobs read and write only the relevant day partitions. All rows are synthetic."""

import pytest

from playledger.plans.daily_totals import TRACK_DAYS, refresh_daily_totals
from playledger.plans.layouts import partition_facts_by_day
from playledger.plans.load import load_warehouse
from playledger.plans.maintenance import compact_tables
from playledger.reports.charts import top_tracks_in_period, trending_tracks
from playledger.sources.store import Snapshot, Store
from playledger.streaming.ingest import stream_ingest_plays
from playledger.streaming.sessions import SESSIONS, stream_listening_sessions
from playledger.tables import FACT_PLAY, STG_RECENTLY_PLAYED
from tests.support.compare import values
from tests.support.plans import get_scanned_days
from tests.support.tables import (
    parse_utc,
    dim_track,
    item,
    make_page,
    play,
    make_staged_play,
)

MONTH_STARTS = [f"2025-0{month}-01" for month in range(1, 8)]
FACTS = [play(f"{day}T10:00") for day in MONTH_STARTS]
ON_TIME_AND_LATE_PLAYS = [
    make_staged_play(item(f"{day}T11:00:00Z"), f"{day}T11:00")
    for day in MONTH_STARTS[::6]
]


@pytest.fixture
def opened(monkeypatch):
    """Record the day partitions scanned inside transactions, keyed by table."""
    scanned_days, original_read = {}, Snapshot.read

    def spy_read(snapshot, table, *args, **kwargs):
        df = original_read(snapshot, table, *args, **kwargs)
        if type(snapshot) is not Snapshot:
            scanned_days.setdefault(table, set()).update(get_scanned_days(df))
        return df

    monkeypatch.setattr(Snapshot, "read", spy_read)
    return scanned_days


def test_load_scans_one_extra_partition_for_play_six_months_late(
    spark, given, store_dir, opened
):
    source = given(fact_play=FACTS, stg_recently_played=ON_TIME_AND_LATE_PLAYS)
    partition_facts_by_day(spark, source, store_dir)
    opened.clear()
    load_warehouse(spark, source, store_dir)
    assert opened[FACT_PLAY] == {"2025-01-01", "2025-07-01"}


def test_reports_prune_partitions_outside_period(spark, given, store_dir):
    compact_tables(
        spark, given(fact_play=FACTS, dim_track=[dim_track("t1")]), store_dir
    )
    assert get_scanned_days(top_tracks_in_period(spark, store_dir)) == MONTH_STARTS[-1:]
    assert get_scanned_days(trending_tracks(spark, store_dir)) == MONTH_STARTS[-2:]


def test_daily_totals_rewrite_only_partitions_with_new_facts(spark, given, store_dir):
    source = given(
        fact_play=FACTS,
        stg_recently_played=[*ON_TIME_AND_LATE_PLAYS, make_staged_play(item())],
    )
    daily_totals = values(refresh_daily_totals(spark, source, store_dir))
    restated = (1, 2, 1, "t1", True)
    unchanged = (1, 1, 1, "t1", False)
    assert [row[1:] for row in daily_totals] == [restated, *[unchanged] * 5, restated]

    store = Store(spark, store_dir)
    after = store.snapshot()
    before = store.snapshot(after.version - 1)
    assert (
        len({*after.parts(TRACK_DAYS).folders} - {*before.parts(TRACK_DAYS).folders})
        == 2
    )
    assert (
        values(refresh_daily_totals(spark, source, store_dir), "restated")
        == [(False,)] * 7
    )
    assert all(
        store.snapshot().parts(t) == after.parts(t) for t in (TRACK_DAYS, FACT_PLAY)
    )


def test_streaming_ingest_scans_only_affected_staging_partition(
    spark, given, store_dir, opened
):
    history_page = make_page([item(f"{day}T10:00:00Z") for day in MONTH_STARTS])
    stream_ingest_plays(spark, given(play_pages=[history_page]), store_dir)
    staging_df = stream_ingest_plays(
        spark, given(play_pages=[make_page([item()], "again")]), store_dir
    )
    assert (staging_df.count(), opened[STG_RECENTLY_PLAYED]) == (7, {"2025-03-01"})


def test_late_play_extends_multi_day_session_and_scans_only_its_partition(
    spark, given, store_dir, opened
):
    times = [f"{hour:02d}:{minute}0" for hour in range(24) for minute in (0, 3)]
    continuous_plays = [
        play(f"2025-03-{day}T{time}") for day in (11, 12, 13) for time in times
    ]
    stream_listening_sessions(
        spark, given(fact_play=FACTS + continuous_plays), store_dir
    )
    source = given(fact_play=[play("2025-03-10T23:45")])
    sessions = values(stream_listening_sessions(spark, source, store_dir))
    assert len(sessions) == 8
    assert (
        1,
        parse_utc("2025-03-10T23:45"),
        parse_utc("2025-03-13T23:30"),
        145,
    ) in sessions
    assert opened[SESSIONS] == {"2025-03-13"}
