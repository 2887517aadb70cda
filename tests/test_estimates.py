"""Tests that approximate aggregates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from playledger.functions.calendar import DateRange
from playledger.quality.lateness import approx_ingest_delay
from playledger.reports.estimates import (
    approx_artist_reach,
    approx_heavy_tracks,
    approx_rolling_reach,
    estimate_reach,
)
from playledger.sources.store import Store
from tests.support.compare import fetch_sql_rows, values
from tests.support.tables import make_track_artist_link, write_tables


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write plays whose listener and track counts exceed sketch capacity, heavy hitters first."""
    links = [make_track_artist_link(f"heavy{n}", f"a{n % 3}") for n in range(300)]
    folder = write_tables(tmp_path_factory.mktemp("crowded"), bridge_track_artist=links)
    spark.range(300_000, numPartitions=5).selectExpr(
        "id DIV 2 AS listener_id",
        "timestamp_seconds(1740000000 + id * 11) AS played_at",
        "IF(id < 90000, 'heavy' || id % 300, 'rare' || id % 70000) AS track_id",
        "string(NULL) AS context_type",
        "string(NULL) AS context_uri",
        "timestamp_seconds(1740000000 + id * 11 + hash(id) % 500000) AS ingested_at",
    ).write.mode("append").parquet(f"{folder}/fact_play.parquet")
    return folder


@pytest.fixture(params=["large_sample", "awkward", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_artist_reach(spark, folder):
    exact_sql = """
        SELECT artist_id, count(*), count(DISTINCT listener_id)
        FROM fact_play JOIN bridge_track_artist USING (track_id) GROUP BY ALL ORDER BY ALL
    """
    assert values(approx_artist_reach(spark, folder)) == [
        (artist, plays, approx_count(listeners))
        for artist, plays, listeners in fetch_sql_rows(folder, exact_sql)
    ]


def test_rolling_reach_covers_every_day(spark, folder):
    exact_sql = """
        WITH plays AS (SELECT *, played_at::DATE AS day FROM fact_play),
        days AS (
            SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS last
            FROM plays
        )
        SELECT last, count(day), count(DISTINCT listener_id), count(DISTINCT track_id)
        FROM days LEFT JOIN plays ON day BETWEEN last - 27 AND last GROUP BY ALL ORDER BY ALL
    """
    assert values(approx_rolling_reach(spark, folder)) == [
        (day, plays, approx_count(listeners), approx_count(tracks))
        for day, plays, listeners, tracks in fetch_sql_rows(folder, exact_sql)
    ]


def test_stored_sketches_estimate_any_period_without_double_counting(
    spark, sample, store_dir
):
    for _ in range(2):
        approx_rolling_reach(spark, sample, store_dir)
    exact_sql = """
        SELECT count(*), count(DISTINCT listener_id), count(DISTINCT track_id) FROM fact_play
        WHERE played_at::DATE BETWEEN '2025-02-10' AND '2025-05-20'
    """
    ((plays, listeners, tracks),) = fetch_sql_rows(sample, exact_sql)
    period = DateRange(date(2025, 2, 10), date(2025, 5, 20))
    reach_df = estimate_reach(Store(spark, store_dir), period)
    assert values(reach_df) == [(plays, approx_count(listeners), approx_count(tracks))]
    assert all(store_dir in path for path in reach_df.inputFiles())


def test_heavy_tracks(spark, folder):
    exact_counts = dict(
        fetch_sql_rows(folder, "SELECT track_id, count(*) FROM fact_play GROUP BY ALL")
    )
    total = sum(exact_counts.values())
    estimates = dict(values(approx_heavy_tracks(spark, folder)))
    assert estimates.keys() >= {
        track for track, count in exact_counts.items() if count * 1000 >= total
    }
    for track, estimate in estimates.items():
        assert exact_counts[track] * 2000 >= total
        assert abs(estimate - exact_counts[track]) * 2000 <= total


def test_ingest_delay_percentiles(spark, folder):
    exact_sql = """
        SELECT date_trunc('month', played_at)::DATE,
            list_sort(list(floor((epoch_us(ingested_at) - epoch_us(played_at)) / 1e6)))
        FROM fact_play GROUP BY ALL
    """
    delays_by_month = dict(fetch_sql_rows(folder, exact_sql))
    estimates = values(approx_ingest_delay(spark, folder))
    assert [row[:3] for row in estimates] == [
        (month, percentile, len(delays_by_month[month]))
        for month in sorted(delays_by_month)
        for percentile in (50, 90, 99)
    ]
    for month, percentile, total, delay in estimates:
        assert (
            bisect_right(delays_by_month[month], delay)
            >= total * (percentile - 0.5) / 100
        )
        assert (
            bisect_left(delays_by_month[month], delay)
            < total * (percentile + 0.5) / 100
        )
