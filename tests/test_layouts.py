"""Tests that derived layouts preserve rows and support partition and file pruning."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.functions.calendar import DateRange, is_on_days
from playledger.operators.skew import ROWS_PER_TASK_SETTING
from playledger.plans.layouts import (
    DASHBOARD_PLAYS,
    LINK_BUCKETS,
    LINKS_BY_ARTIST,
    artist_catalog,
    get_track_artists,
    dashboard_extract,
    partition_facts_by_day,
    read_date_range,
    get_artist_tracks,
)
from playledger.plans.maintenance import unused_folders
from playledger.sources.catalog import read_table
from playledger.sources.store import Store
from playledger.tables import BRIDGE_TRACK_ARTIST, FACT_PLAY
from tests.support.compare import values
from tests.support.plans import count_scanned_files
from tests.support.sessions import changed_settings, make_isolated_session
from tests.support.tables import parse_utc, dim_track, play

TWO_DAYS = DateRange(date(2025, 3, 1), date(2025, 3, 2))
DAYS = ["2025-02-28T23:59", "2025-03-01T00:00", "2025-03-02T23:59", "2025-03-03T00:00"]


def write_days(store, plays_df, *day_offsets):
    day_numbers = [TWO_DAYS.days[0] + offset for offset in day_offsets]
    with store.transaction() as txn:
        txn.replace_days(
            FACT_PLAY,
            day_numbers,
            plays_df.filter(is_on_days("played_at", day_numbers)),
        )


def test_partitioning_by_day_preserves_all_facts(spark, awkward, store_dir):
    partition_facts_by_day(spark, awkward, store_dir)
    stored_df = Store(spark, store_dir).read(FACT_PLAY)
    assert values(stored_df, *FACT_PLAY.columns) == values(
        read_table(spark, awkward, FACT_PLAY)
    )


def test_date_range_read_prunes_partitions(spark, given, store_dir):
    partition_facts_by_day(
        spark, given(fact_play=[play(day) for day in DAYS]), store_dir
    )
    date_range_df = (
        Store(spark, store_dir).snapshot().read(FACT_PLAY, days=TWO_DAYS.days)
    )
    assert values(date_range_df, "played_at") == [
        (parse_utc(DAYS[1]),),
        (parse_utc(DAYS[2]),),
    ]
    assert count_scanned_files(date_range_df) == 2


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, given, store_dir):
    source = given(fact_play=[*(play(day) for day in DAYS), play(DAYS[-1], "kept")])
    store = Store(spark, store_dir)
    plays_df = read_table(spark, source, FACT_PLAY)
    write_days(store, plays_df, -1, 0, 1, 2)
    original_dirs = store.snapshot().parts(FACT_PLAY).folders
    write_days(store, plays_df.filter("track_id = 'kept'"), 2)
    assert store.snapshot().parts(FACT_PLAY).folders[:3] == original_dirs[:3]
    assert values(store.read(FACT_PLAY), "track_id") == [("kept",), *[("t1",)] * 3]


def test_directory_is_unused_only_after_all_its_partitions_are_overwritten(
    spark, given, tmp_path
):
    plays_df = read_table(
        spark, given(fact_play=[play(day) for day in DAYS]), FACT_PLAY
    )
    store = Store(spark, str(tmp_path / "my störe"))
    write_days(store, plays_df, -1, 0, 1, 2)
    first_write_dir = store.snapshot().parts(FACT_PLAY).folders[0].rpartition("/")[0]
    write_days(store, plays_df, 0, 1)
    assert values(unused_folders(spark, store.root)) == []
    write_days(store, plays_df, -1, 2)
    assert values(unused_folders(spark, store.root)) == [(first_write_dir,)]


def test_extract_is_fully_overwritten_and_pruned_by_date_range(
    spark, awkward, given, store_dir
):
    dashboard_extract(spark, awkward, store_dir)
    extract_df = dashboard_extract(
        spark, given(fact_play=[play(day) for day in DAYS]), store_dir
    )
    assert values(extract_df, "track_name", "artist_names") == [(None, [])] * 4
    date_range_df = read_date_range(Store(spark, store_dir), DASHBOARD_PLAYS, TWO_DAYS)
    assert values(date_range_df, "play_date") == [(TWO_DAYS.first,), (TWO_DAYS.last,)]
    assert count_scanned_files(date_range_df) == 1


def test_track_artist_lookups_scan_one_file(spark, awkward, store_dir):
    artist_catalog(spark, awkward, store_dir)
    assert Store(spark, store_dir).snapshot().progress[LINK_BUCKETS] == 1
    with changed_settings(spark, {ROWS_PER_TASK_SETTING: "2"}):
        artist_catalog(spark, awkward, store_dir)
    store = Store(spark, store_dir)
    links = values(read_table(spark, awkward, BRIDGE_TRACK_ARTIST))
    track_id, artist_id, _ = links[0]
    by_artist_df = get_artist_tracks(store, artist_id)
    by_track_df = get_track_artists(store, track_id)
    assert values(by_artist_df) == [row for row in links if row[1] == artist_id]
    assert values(by_track_df) == [row for row in links if row[0] == track_id]
    assert (count_scanned_files(by_artist_df), count_scanned_files(by_track_df)) == (
        1,
        1,
    )
    assert count_scanned_files(store.read(LINKS_BY_ARTIST)) > 5


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_extract_sort_limits_partition_skew(spark, given, store_dir, broadcast_up_to):
    plays = [play(DAYS[1], f"t{n % 500 if n % 3 else 0}", n) for n in range(6000)]
    source = given(fact_play=plays, dim_track=[dim_track(f"t{n}") for n in range(400)])
    settings = {
        ROWS_PER_TASK_SETTING: "300",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_up_to,
    }
    dashboard_extract(make_isolated_session(spark, settings), source, store_dir)
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in Path(store_dir).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == len(plays)
    assert max(rows_per_file) < 3 * 300
