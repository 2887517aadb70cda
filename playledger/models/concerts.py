"""Estimate how likely a listener's favourite artists are to perform in the listener's state."""

from __future__ import annotations

from datetime import date
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import EPOCH
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.reports.counts import get_favourite_artists, filter_listeners_with_state
from playledger.sources.catalog import read_tables
from playledger.sources.scratch import materialize, materialize_with_metrics
from playledger.tables import BRIDGE_TRACK_ARTIST, CONCERTS, FACT_PLAY, LISTENERS

# Half-life of the exponential decay applied to past concerts.
HALF_LIFE_DAYS = 365

# Pseudo-counts that smooth each artist's concert total and shrink their state shares towards the
# global distribution, respectively.
PRIOR_CONCERTS = 0.5
PRIOR_STOPS = 3.0


def concert_chances(
    spark: SparkSession, source: str, days: int = 90, last_day: date | None = None
) -> DataFrame:
    """Estimate the probability that each favourite performs in a listener's state within ``days``.

    An artist's concerts are modelled as a Poisson process at their recent rate. The rate is split
    across states by the artist's own history, shrunk towards that of all artists when it is sparse.
    Cancelled concerts are excluded and listings are deduplicated. History ends on ``last_day``,
    which defaults to the latest listed concert date. Listeners without a state are excluded.
    """
    plays, track_artists, listeners, concerts = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, LISTENERS, CONCERTS
    )
    first_date, last_date = concerts.agg(
        F.min("concert_date"), F.max("concert_date")
    ).first()
    last_date = last_day or last_date or EPOCH
    age = F.datediff(F.lit(last_date), "concert_date")
    concert_counts, metrics = materialize_with_metrics(
        concerts.filter(age >= 0)
        .groupBy("artist_id", "state_code", "concert_date")
        .agg(F.bool_or("cancelled").alias("cancelled"))
        .filter(~F.col("cancelled").eqNullSafe(True))
        .groupBy("artist_id", "state_code")
        .agg(
            F.count("*").alias("past_concerts"),
            F.sum(F.pow(0.5, age / HALF_LIFE_DAYS)).alias("here"),
        ),
        everyone=F.coalesce(F.sum("here"), F.lit(0.0)),
    )
    favourites = materialize_if_costly(get_favourite_artists(plays, track_artists))
    listener_states = filter_listeners_with_state(listeners)
    joined = fans = materialize(
        lookup_join(favourites, listener_states, "listener_id", spread_by=["artist_id"])
    )
    lookups = {
        ("artist_id", "state_code"): concert_counts,
        ("artist_id",): concert_counts.groupBy("artist_id").agg(
            F.sum("here").alias("anywhere")
        ),
        ("state_code",): concert_counts.groupBy("state_code").agg(
            F.sum("here").alias("anyone")
        ),
    }
    for join_keys, lookup in lookups.items():
        joined = lookup_join(
            joined, lookup, join_keys, "left", spread_by=fans.columns, skewed_like=fans
        )

    observed_days = max((last_date - (first_date or last_date)).days, 0) + 1
    exposure = HALF_LIFE_DAYS / log(2) * (1 - 0.5 ** (observed_days / HALF_LIFE_DAYS))
    prior_share = (F.col("anyone") + PRIOR_CONCERTS) / (metrics["everyone"] + 1)
    state_share = (F.col("here") + PRIOR_STOPS * prior_share) / (
        F.col("anywhere") + PRIOR_STOPS
    )
    expected_concerts = (
        (F.col("anywhere") + PRIOR_CONCERTS) * state_share * days / exposure
    )
    return joined.fillna(0).select(
        "listener_id",
        "artist_id",
        "state_code",
        "past_concerts",
        (1 - F.exp(-expected_concerts)).alias("probability"),
    )
