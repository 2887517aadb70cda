"""Jaccard similarity of artists by shared fans and of listeners by shared favourite artists."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.similarity import find_nearest_sets, find_similar_set_pairs
from playledger.reports.counts import get_favourite_artists
from playledger.sources.catalog import read_tables
from playledger.tables import BRIDGE_TRACK_ARTIST, FACT_PLAY

# Minimum support: a single shared fan is noise, and a taste profile needs several favourites.
MIN_SHARED_FANS = 2
MIN_FAVOURITES = 5
TASTE_SIMILARITY_THRESHOLD = Fraction(1, 2)


def similar_artists(spark: SparkSession, source: str, limit: int = 5) -> DataFrame:
    """Return each artist's most similar artists by Jaccard similarity of their fan sets.

    A fan is a listener with at least three plays of the artist. Pairs need at least two shared
    fans. The result is exact regardless of library size.
    """
    fans = get_favourite_artists(
        *read_tables(spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST)
    )
    memberships = fans.select("artist_id", "listener_id").toDF("owner", "member")
    return find_nearest_sets(memberships, limit, MIN_SHARED_FANS).toDF(
        "artist_id", "similar_artist_id", "shared_fans", "similarity", "similar_rank"
    )


def approx_similar_listeners(spark: SparkSession, source: str) -> DataFrame:
    """Find listener pairs whose favourite artists have a Jaccard similarity of at least 0.5.

    A favourite has at least three plays, and listeners with fewer than five favourites are
    excluded. Reported metrics are exact, and pairs with identical favourites are always found.
    For other pairs, the false negative rate is at most 0.1%.
    """
    favourites = get_favourite_artists(
        *read_tables(spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST)
    )
    memberships = favourites.select("listener_id", "artist_id").toDF("owner", "member")
    return find_similar_set_pairs(
        memberships, TASTE_SIMILARITY_THRESHOLD, MIN_FAVOURITES
    ).toDF("listener_a", "listener_b", "shared_artists", "similarity")
