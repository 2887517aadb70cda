"""Tests that salted and tiled joins return the same rows as standard joins."""

import pytest
from pyspark.sql import functions as F

from playledger.operators.sieve import apply_bloom_filter, bloom_anti_join
from playledger.operators.skew import is_small, lookup_join, tiled_join
from playledger.reports.counts import join_plays_to_dimension
from playledger.sources.catalog import read_table
from playledger.tables import FACT_PLAY
from tests.support.compare import values
from tests.support.plans import get_max_partition_share
from tests.support.sessions import LARGE_SCALE_SETTINGS, make_isolated_session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, at_scale, how):
    keys = ["hot"] * 90 + ["hot and unknown"] * 40 + [None] * 40 + ["rare", "unknown"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), ("rare", 3), ("unused", 4), (None, 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    expected_df = df.join(lookup_df, "key", how)
    salted_df = lookup_join(df, lookup_df, "key", how, spread_by=["id"])
    assert values(salted_df, *expected_df.columns) == values(expected_df)


def test_lookup_join_spreads_hot_key_across_partitions(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert get_max_partition_share(hot_rows.join(counts_df, "key")) > 1 / 3
    assert (
        get_max_partition_share(
            lookup_join(hot_rows, counts_df, "key", spread_by=["id"])
        )
        < 0.15
    )


def test_left_join_spreads_hot_null_key_across_partitions(hot_rows):
    df = hot_rows.replace(-1, None, "key")
    joined_df = lookup_join(
        df, df.groupBy("key").count(), "key", "left", spread_by=["id"]
    )
    assert get_max_partition_share(joined_df.filter(F.col("count").isNull())) < 0.25


def test_bridge_join_spreads_hot_track_across_partitions(hot_rows):
    plays_df = hot_rows.toDF("listener_id", "track_id").withColumn("played_at", F.now())
    links_df = hot_rows.selectExpr("key AS track_id", "'a1' AS artist_id").distinct()
    assert (
        get_max_partition_share(
            join_plays_to_dimension(plays_df, links_df, "listener_id")
        )
        < 0.15
    )


def test_tiled_join_spreads_hot_key_matches_across_partitions(spark):
    left_df = spark.range(5000).select(F.lit("key").alias("key"), "id")
    right_df = spark.range(3).select(
        F.lit("key").alias("key"), F.col("id").alias("other")
    )
    joined_df = tiled_join(left_df, right_df, "key", spread_by="id")
    assert values(joined_df, "id", "other") == [
        (n, other) for n in range(5000) for other in range(3)
    ]
    assert get_max_partition_share(joined_df) < 1 / 3


def test_is_small_requires_known_size_below_threshold(spark, sample):
    assert is_small(read_table(spark, sample, FACT_PLAY))
    assert not is_small(
        read_table(
            make_isolated_session(spark, LARGE_SCALE_SETTINGS), sample, FACT_PLAY
        )
    )
    assert not is_small(spark.range(1))


@pytest.mark.parametrize(("announced", "most"), [(1000, 3000), (0, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, announced, most
):
    filtered_rows = values(
        apply_bloom_filter(spark.range(20_000), spark.range(0, 20_000, 20), announced)
    )
    assert {(n,) for n in range(0, 20_000, 20)} <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most


@pytest.mark.parametrize("announced", [0, 500])
def test_bloom_anti_join_keeps_null_keys_duplicates_and_false_positives(
    spark, announced
):
    df = spark.range(6000).selectExpr("id", "id % 3000 AS a", "nullif(id % 3, 1) AS b")
    keys_df = df.filter("a < 500").select("a", "b")
    expected_df = df.join(keys_df, ["a", "b"], "left_anti")
    assert values(bloom_anti_join(df, keys_df, announced), "id") == values(
        expected_df, "id"
    )
