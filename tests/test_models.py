"""Tests that models beat simple baselines on holdout days. Hand-built rows are synthetic."""

import json
import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from playledger.models.affinity import artist_region_affinity
from playledger.models.concerts import concert_chances
from playledger.models.forecast import forecast_daily_plays
from playledger.models.hype import COMPONENT_POINTS, hype_score
from playledger.models.returning import predict_listener_return
from playledger.models.segments import DAYPART_SHARE_COLUMNS, listener_segments
from tests.support.compare import (
    collect_records,
    approx_row,
    run_sql,
    fetch_sql_rows,
    values,
)
from tests.support.tables import (
    OLD_TIMESTAMP,
    parse_utc,
    make_track_artist_link,
    make_page,
    play,
    track,
    write_tables,
)

HISTORY_PREDICATE = (
    "played_at::DATE <= (SELECT max(played_at)::DATE - 28 FROM fact_play)"
)


def copy_tables_with_plays(source, output_dir, plays_query):
    """Copy the bridge and listener tables from ``source``, with plays from ``plays_query``."""
    queries = {name: f"FROM {name}" for name in ("bridge_track_artist", "listeners")}
    queries["fact_play"] = plays_query
    rows_by_table = {
        name: run_sql(source, query).to_pylist() for name, query in queries.items()
    }
    return write_tables(output_dir, **rows_by_table)


def get_artists_by_listener(source, condition):
    query = f"""
        SELECT listener_id, list(DISTINCT artist_id)
        FROM fact_play JOIN bridge_track_artist USING (track_id) WHERE {condition} GROUP BY ALL
    """
    return {
        listener: set(artists) for listener, artists in fetch_sql_rows(source, query)
    }


def compute_auc(labels, scores):
    """Return the ROC AUC: the fraction of positive-negative pairs the scores rank correctly."""
    labels, scores = np.array(labels), np.array(scores)
    negative_scores = np.sort(scores[~labels])
    negatives_below = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return np.mean(negatives_below) / len(negative_scores)


def make_library_tables(given, libraries):
    """Create tables where listener ``n`` has one play per artist entry in ``libraries[n]``."""
    plays = [
        play(OLD_TIMESTAMP + timedelta(minutes=minute), artist, listener)
        for listener, artists in enumerate(libraries)
        for minute, artist in enumerate(artists)
    ]
    links = [make_track_artist_link(name, name) for name in set().union(*libraries)]
    return given(fact_play=plays, bridge_track_artist=links)


@pytest.mark.parametrize(
    ("model", "arguments", "outcome"),
    [
        (predict_listener_return, {}, "returned"),
        (forecast_daily_plays, {"days": 28}, "actual_plays"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample, tmp_path, model, arguments, outcome
):
    last_play_predicate = "played_at = (SELECT max(played_at) FROM fact_play)"
    masked_source = copy_tables_with_plays(
        sample,
        tmp_path,
        f"FROM fact_play WHERE {HISTORY_PREDICATE} OR {last_play_predicate}",
    )
    full_rows, masked_rows = (
        values(model(spark, source, **arguments).drop(outcome))
        for source in (sample, masked_source)
    )
    assert full_rows == [approx_row(row, rel=1e-4) for row in masked_rows]


def test_return_probabilities_are_discriminative_and_calibrated(spark, large_sample):
    rows = values(predict_listener_return(spark, large_sample))
    _, _, returned, probabilities = zip(*rows)
    assert compute_auc(returned, probabilities) >= 0.85
    assert np.mean(probabilities) == pytest.approx(np.mean(returned), abs=0.1)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_every_listener_in_history_gets_return_probability(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected_query = f"""
        SELECT listener_id, count(*) FILTER ({HISTORY_PREDICATE}) AS plays, bool_or(NOT {HISTORY_PREDICATE})
        FROM fact_play GROUP BY ALL HAVING plays > 0 ORDER BY ALL
    """
    rows = values(predict_listener_return(spark, source))
    assert [row[:3] for row in rows] == fetch_sql_rows(source, expected_query)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_return_probability_defaults_to_half_with_insufficient_history(spark, given):
    source = given(fact_play=[play("2025-03-01T10:00")])
    assert values(predict_listener_return(spark, source, ahead=True)) == [
        (1, 1, False, 0.5)
    ]


def count_daily_state_plays(source):
    query = """
        SELECT state_code, played_at::DATE, count(*) FROM fact_play JOIN listeners
        USING (listener_id) WHERE state_code IS NOT NULL GROUP BY ALL
    """
    return Counter(
        {(state, day): plays for state, day, plays in fetch_sql_rows(source, query)}
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    counts = count_daily_state_plays(large_sample)
    rows = values(forecast_daily_plays(spark, large_sample))
    first_day = min(day for _, day, _, _ in rows)
    error = baseline_error = 0
    for state, day, actual, forecast in rows:
        same_weekday = first_day + timedelta(days=(day - first_day).days % 7 - 7)
        error += abs(forecast - actual)
        baseline_error += abs(counts[state, same_weekday] - actual)
    assert error <= 0.85 * baseline_error


def test_forecast_covers_full_horizon_for_every_state_in_history(spark, awkward):
    counts = count_daily_state_plays(awkward)
    ((last_day,),) = fetch_sql_rows(
        awkward, "SELECT max(played_at)::DATE FROM fact_play"
    )
    days = [last_day - timedelta(days=offset) for offset in range(13, -1, -1)]
    states = sorted({state for state, day in counts if day < days[0]})
    rows = values(forecast_daily_plays(spark, awkward))
    assert [row[:3] for row in rows] == [
        (s, day, counts[s, day]) for s in states for day in days
    ]
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_extrapolates_weekly_seasonality(spark, given):
    monday = parse_utc("2025-01-06T00:00")
    plays = [
        play(monday + timedelta(days=day, seconds=n))
        for day in range(28)
        for n in range(60 if day % 7 == 5 else 20)
    ]
    source = given(fact_play=plays, listeners=[{"listener_id": 1, "state_code": "S1"}])
    forecast_df = forecast_daily_plays(spark, source, days=7, ahead=True)
    assert values(forecast_df, "play_date", "forecast_plays") == [
        (date(2025, 2, 3 + day), pytest.approx(60 if day == 5 else 20, rel=0.05))
        for day in range(7)
    ]


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, request, tables):
    rows = np.array(values(listener_segments(spark, request.getfixturevalue(tables))))
    shares = rows[:, 1:5]
    segments = rows[:, 5].astype(int)
    assert set(segments) == set(range(5))
    assert shares.sum(axis=1) == pytest.approx(1)
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert ((shares - centroids[segments]) ** 2).sum() <= 0.35 * len(
        shares
    ) * shares.var(axis=0).sum()


@pytest.mark.parametrize("habits", [1, 3, 5])
def test_few_distinct_listening_patterns_each_get_a_segment(spark, given, habits):
    patterns = [["00:00"], ["06:00"], ["17:59"], ["23:59"], ["05:59", "18:00"]][:habits]
    plays = [
        play(f"2025-03-01T{play_time}", listener_id=listener)
        for listener, pattern in enumerate([patterns[0]] * 40 + patterns)
        for play_time in pattern
    ]
    segments_df = listener_segments(spark, given(fact_play=plays))
    profiles = values(segments_df.select("segment", *DAYPART_SHARE_COLUMNS).distinct())
    assert [profile[0] for profile in profiles] == list(range(habits))


def test_hype_score_is_weighted_sum_for_every_played_or_top_track(
    spark, awkward, at_scale
):
    expected_query = """
        SELECT listener_id, track_id FROM fact_play UNION
        SELECT listener_id, track_id FROM stg_top_tracks QUALIFY rank() OVER (
            PARTITION BY listener_id, time_range ORDER BY ingested_at DESC, batch_id DESC
        ) = 1
    """
    rows = collect_records(hype_score(spark, awkward))
    assert sorted((r["listener_id"], r["track_id"]) for r in rows) == sorted(
        fetch_sql_rows(awkward, expected_query)
    )
    for row in rows:
        assert all(0 <= row[component] <= 1 for component in COMPONENT_POINTS)
        total = sum(
            row[component] * points for component, points in COMPONENT_POINTS.items()
        )
        assert row["hype_score"] == pytest.approx(total)


def test_hype_components_match_hand_calculated_values(spark, given):
    def make_top_track_row(track_id, rank):
        entry = {
            "rank": rank,
            "track_id": track_id,
            "payload_json": json.dumps(track(track_id)),
        }
        return {**make_page([]), "ingested_at": OLD_TIMESTAMP, **entry}

    source = given(
        fact_play=[
            *(play(f"2025-03-29T1{hour}:00", "hit") for hour in range(3)),
            play("2025-03-01T10:00", "faded"),
            play("2025-03-29T10:00", "hit", listener_id=2),
        ],
        stg_top_tracks=[
            make_top_track_row("hit", 1),
            make_top_track_row("unplayed", 26),
        ],
        listeners=[{"listener_id": 1, "state_code": "S1"}],
    )
    assert values(
        hype_score(spark, source), "listener_id", "track_id", *COMPONENT_POINTS
    ) == [
        approx_row((1, "faded", 0.5, 0.25, 0, 0)),
        approx_row((1, "hit", 1, 1, 0.5, 0.8)),
        approx_row((1, "unplayed", 0, 0, 0.25, 0)),
        approx_row((2, "hit", 1, 1, 0, 0)),
    ]


def test_affinity_predicts_holdout_plays_by_other_listeners_in_state(
    spark, large_sample, tmp_path
):
    history_source = copy_tables_with_plays(
        large_sample, tmp_path, f"FROM fact_play WHERE {HISTORY_PREDICATE}"
    )
    holdout_query = f"""
        SELECT state_code, artist_id, list(DISTINCT listener_id)
        FROM fact_play JOIN bridge_track_artist USING (track_id) JOIN listeners USING (listener_id)
        WHERE NOT {HISTORY_PREDICATE} GROUP BY ALL
    """
    audiences = {
        (state, artist): set(listener_ids)
        for state, artist, listener_ids in fetch_sql_rows(large_sample, holdout_query)
    }
    rows = collect_records(artist_region_affinity(spark, history_source))
    labels = [
        bool(
            audiences.get((row["state_code"], row["artist_id"]), set())
            - {row["listener_id"]}
        )
        for row in rows
    ]
    probabilities = [row["probability"] for row in rows]
    assert compute_auc(labels, probabilities) >= 0.85
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_affinity_covers_favourite_artists_of_all_listeners_with_known_state(
    spark, awkward, at_scale
):
    favourites_query = """
        SELECT listener_id, artist_id, state_code, count(*) AS plays
        FROM fact_play JOIN bridge_track_artist USING (track_id) JOIN listeners USING (listener_id)
        WHERE state_code IS NOT NULL GROUP BY ALL HAVING plays >= 3 ORDER BY ALL
    """
    rows = values(artist_region_affinity(spark, awkward))
    assert [row[:4] for row in rows] == fetch_sql_rows(awkward, favourites_query)
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_old_plays_contribute_to_affinity_with_decayed_weight(spark, given):
    plays = [
        play(f"2025-07-01T1{n}:00", name)
        for name in ("old", "new", "none")
        for n in range(3)
    ]
    source = given(
        fact_play=[
            *plays,
            play(OLD_TIMESTAMP, "old", 2),
            play("2025-07-01T10:00", "new", 2),
        ],
        bridge_track_artist=[
            make_track_artist_link(name, name) for name in ("old", "new", "none")
        ],
        listeners=[{"listener_id": n, "state_code": "S1"} for n in (1, 2)],
    )
    probabilities = dict(
        values(artist_region_affinity(spark, source), "artist_id", "probability")
    )
    assert probabilities["none"] < probabilities["old"] < probabilities["new"]


def test_single_day_of_history_yields_constant_forecast(spark, given):
    plays = [play(f"2025-03-01T1{n}:00") for n in range(5)]
    source = given(fact_play=plays, listeners=[{"listener_id": 1, "state_code": "S1"}])
    forecasts = values(
        forecast_daily_plays(spark, source, days=3, ahead=True), "forecast_plays"
    )
    assert forecasts == [(pytest.approx(5),)] * 3


def test_concert_probabilities_predict_next_three_months(spark, large_sample):
    holdout_query = """
        SELECT artist_id, state_code FROM concerts
        WHERE concert_date BETWEEN '2025-05-01' AND '2025-07-29' AND cancelled IS NOT true
    """
    holdout_concerts = set(fetch_sql_rows(large_sample, holdout_query))
    rows = collect_records(
        concert_chances(spark, large_sample, last_day=date(2025, 4, 30))
    )
    labels = [(row["artist_id"], row["state_code"]) in holdout_concerts for row in rows]
    probabilities = [row["probability"] for row in rows]
    assert compute_auc(labels, probabilities) >= 0.8
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_cancelled_concerts_are_excluded_and_listings_are_deduplicated(spark, given):
    listings = [(1, None), (1, False), (2, None), (2, True), (3, True)]
    base_concert = {"artist_id": "a1", "state_code": "S1"}
    source = given(
        fact_play=[play(f"2025-03-01T1{n}:00") for n in range(3)],
        bridge_track_artist=[
            make_track_artist_link("t1", "a1"),
            make_track_artist_link("t1", "a2"),
        ],
        listeners=[{"listener_id": 1, "state_code": "S1"}],
        concerts=[
            base_concert
            | {"concert_date": date(2025, month, 1), "cancelled": cancelled}
            for month, cancelled in listings
        ],
    )
    (*_, a1_count, a1_probability), (*_, a2_count, a2_probability) = values(
        concert_chances(spark, source)
    )
    assert (a1_count, a2_count) == (1, 0) and 0 < a2_probability < a1_probability < 1
