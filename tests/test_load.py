"""Tests for loading staging into the star schema, using synthetic valid and malformed payloads."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playledger.plain_sql import get_job_sql
from playledger.plans import load, star
from playledger.plans.load import UNUSABLE_PAYLOADS, load_warehouse, rebuild_warehouse
from playledger.quality.constraints import DataQualityError, foreign_key_audit
from playledger.sources.store import Store
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    STAR_TABLES,
)
from tests.support.compare import assert_matches_sql, values
from tests.support.sessions import make_isolated_session
from tests.support.tables import (
    OLD_TIMESTAMP,
    parse_utc,
    dim_track,
    item,
    make_track_artist_link,
    play,
    make_staged_play,
    track,
)
from tests.support.work import watched_work

ALBUM = {
    "id": "al1",
    "name": "LP",
    "release_date": "1999-02-28",
    "release_date_precision": "day",
}
FULL_TRACK = track(album=ALBUM, artists=[{"id": "a1", "name": "A"}])


def test_load_is_idempotent_and_matches_per_table_merge_sql(spark, awkward, store_dir):
    load_warehouse(spark, awkward, store_dir, load.DEFAULT_RUN_TIME)
    merges = {
        DIM_ALBUM: load.merge_dim_album,
        DIM_TRACK: load.merge_dim_track,
        DIM_ARTIST: load.merge_dim_artist,
        BRIDGE_TRACK_ARTIST: load.merge_track_artists,
        FACT_PLAY: load.append_fact_plays,
    }
    rerun_report_df = load_warehouse(spark, awkward, store_dir, load.DEFAULT_RUN_TIME)
    assert values(rerun_report_df, "rows_inserted") == [(0,)] * 5
    for table, merge in merges.items():
        assert_matches_sql(
            Store(spark, store_dir).read(table), awkward, get_job_sql(merge)
        )


def test_dimensions_and_facts_share_run_timestamp(spark, given, store_dir):
    source = given(stg_recently_played=[make_staged_play(item(played=FULL_TRACK))])
    load_warehouse(spark, source, store_dir, datetime(2030, 1, 2, 3))
    store = Store(spark, store_dir)
    run_time = parse_utc("2030-01-02T03:00")
    assert values(store.read(DIM_ALBUM)) == [
        ("al1", "LP", date(1999, 2, 28), "day", run_time)
    ]
    assert values(store.read(DIM_ARTIST)) == [("a1", "A", run_time)]
    assert values(store.read(DIM_TRACK), "album_id", "last_seen_at") == [
        ("al1", run_time)
    ]
    assert values(store.read(FACT_PLAY), "ingested_at") == [(run_time,)]


def test_latest_valid_payload_overwrites_all_track_attributes(spark, given):
    source = given(
        dim_track=[dim_track("t1", "Stored", explicit=True), dim_track("t2", "Other")],
        stg_recently_played=[
            make_staged_play(
                item(played=track(name=None, duration_ms=3)), "2025-03-03T00:00"
            ),
            make_staged_play(item(played=track(name="New")), "2025-03-02T00:00"),
            make_staged_play(
                item(played=track(name="Old", duration_ms=1)), "2025-03-01T00:00"
            ),
        ],
    )
    assert values(
        load.merge_dim_track(spark, source), "track_name", "duration_ms", "explicit"
    ) == [
        ("New", None, None),
        ("Other", None, None),
    ]


def test_skipped_artists_leave_order_gaps_and_existing_links_are_kept(spark, given):
    a1 = {"id": "a1", "name": "A"}
    a2 = {"id": "a2", "name": ""}
    artists = [a1, None, {"name": "no id"}, {"id": "no name"}, a2, a1]
    source = given(
        stg_recently_played=[make_staged_play(item(played=track(artists=artists)))],
        bridge_track_artist=[
            make_track_artist_link("t1", "dropped"),
            make_track_artist_link("t1", "a2", None),
        ],
    )
    links_df = load.merge_track_artists(spark, source)
    assert values(links_df, "artist_id", "artist_order") == [
        ("a1", 5),
        ("a2", 4),
        ("dropped", 0),
    ]


def test_existing_facts_are_immutable_and_late_arriving_plays_are_appended(
    spark, given
):
    source = given(
        fact_play=[play("2025-03-01T10:00", context_type="album")],
        stg_recently_played=[
            make_staged_play(item(context={"type": "playlist"})),
            make_staged_play(item("1999-01-01T00:00:00Z"), "2025-03-02T00:00"),
        ],
    )
    facts_df = load.append_fact_plays(spark, source)
    assert values(facts_df, "played_at", "context_type", "ingested_at") == [
        (parse_utc("1999-01-01T00:00"), None, load.DEFAULT_RUN_TIME),
        (parse_utc("2025-03-01T10:00"), "album", OLD_TIMESTAMP),
    ]


def test_unusable_payloads_are_quarantined(spark, given, store_dir):
    rows = [
        make_staged_play(item()),
        make_staged_play("{}", track_id="empty"),
        make_staged_play('"text"', track_id="text"),
    ]
    load_warehouse(spark, given(stg_recently_played=rows), store_dir)
    quarantined_df = Store(spark, store_dir).read(UNUSABLE_PAYLOADS)
    assert values(quarantined_df, "track_id", "payload_json") == [
        ("empty", "{}"),
        ("text", '"text"'),
    ]


def test_strict_load_tolerates_only_missing_key_violations(spark, given):
    source = given(
        stg_recently_played=[
            make_staged_play(item()),
            make_staged_play("{}", track_id="keyless"),
        ]
    )
    load_warehouse(spark, source, strict=True)
    given(
        stg_recently_played=[
            make_staged_play(item(played=track(album=None)), track_id="t2")
        ]
    )
    with pytest.raises(DataQualityError, match="null_member"):
        load_warehouse(spark, source, strict=True)


@pytest.mark.parametrize(
    ("damage", "finding"),
    [
        (lambda df: df.union(df), "'repeated_keys': 1"),
        (lambda df: df.withColumn("track_id", F.lit("lost")), "'unknown_keys': 1"),
        (
            lambda df: df.withColumn("ingested_at", F.expr("timestamp(NULL)")),
            "_rows': 1",
        ),
    ],
    ids=["key twice", "dangling reference", "required value missing"],
)
def test_load_with_constraint_violation_publishes_no_tables(
    spark, given, store_dir, monkeypatch, damage, finding
):
    original_fact_rows = star.fact_rows
    monkeypatch.setattr(
        star, "fact_rows", lambda *args: damage(original_fact_rows(*args))
    )
    source = given(stg_recently_played=[make_staged_play(item(played=FULL_TRACK))])
    with pytest.raises(DataQualityError, match=finding):
        load_warehouse(spark, source, store_dir)
    assert all(Store(spark, store_dir).read(table).isEmpty() for table in STAR_TABLES)


def test_load_without_staging_table_fails_and_publishes_nothing(
    spark, tmp_path, store_dir
):
    with pytest.raises(FileNotFoundError, match="stg_recently_played"):
        load_warehouse(spark, str(tmp_path / "misspelled"), store_dir)
    assert Store(spark, store_dir).snapshot().version == 0


def test_rebuild_keeps_referential_integrity_and_rejects_existing_warehouse(
    spark, awkward, store_dir
):
    rebuild_warehouse(spark, awkward, store_dir)
    assert foreign_key_audit(spark, store_dir).isEmpty()
    with pytest.raises(ValueError, match="holds a warehouse already"):
        rebuild_warehouse(spark, awkward, store_dir)


def test_facts_absent_from_staging_are_not_shuffled(spark, given):
    source = given(
        fact_play=[play("2025-03-01T10:00", f"t{n}") for n in range(5000)],
        stg_recently_played=[
            make_staged_play(item(played=track(t)), track_id=t) for t in ("t1", "new")
        ],
    )
    session = make_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with watched_work(spark) as metrics:
        assert ("fact_play", 5000, 1, 1, 5001) in values(
            load_warehouse(session, source)
        )
    assert 0 < metrics.shuffled_rows < 500
