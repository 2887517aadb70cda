"""Estimate how likely a listener's favourite artists are to be played in their region.

The target event is a play of the artist by another listener in the same state, which can be both
predicted and validated from play history alone. For live appearances, see ``concert_chances``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_date
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.reports.counts import (
    MIN_FAN_PLAYS,
    join_plays_to_dimension,
    get_play_period,
    filter_listeners_with_state,
)
from playledger.sources.catalog import read_tables
from playledger.sources.scratch import materialize
from playledger.tables import BRIDGE_TRACK_ARTIST, FACT_PLAY, LISTENERS

# Half-life of the exponential decay applied to sightings.
HALF_LIFE_WEEKS = 8
HORIZON_WEEKS = 4

# Prior strength: an artist's global rate carries the weight of this many in-state sightings.
PRIOR_SIGHTINGS = 1.0


def artist_region_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how likely others in a listener's state are to play each favourite within four weeks.

    A sighting is one listener playing an artist in one week. Sightings are modelled as a Poisson
    process per active listener-week. Each state's rate has a gamma prior centred on the global
    rate, which prevents extreme estimates for small states. All weeks are used, with exponential
    time decay. The listener's own plays and those of listeners without a state are excluded.
    """
    plays, track_artists, listeners = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, LISTENERS
    )
    period = get_play_period(plays)
    ages = range((period.last - period.first).days // 7 + 1)
    observed_weeks = sum(0.5 ** (age / HALF_LIFE_WEEKS) for age in ages)

    # The size of each collected set is bounded by the number of weeks in the history.
    age = F.floor(F.datediff(F.lit(period.last), utc_date("played_at")) / 7).alias(
        "age"
    )
    decayed_weeks = F.aggregate(
        F.sort_array(F.collect_set("age")),
        F.lit(0.0),
        lambda acc, age: acc + F.pow(0.5, age / HALF_LIFE_WEEKS),
    )
    listener_activity = materialize(
        plays.select("listener_id", age)
        .groupBy("listener_id")
        .agg(decayed_weeks.alias("own_weeks"))
        .join(filter_listeners_with_state(listeners), "listener_id")
    )
    artist_activity = (
        join_plays_to_dimension(plays, track_artists, "listener_id", age)
        .groupBy("listener_id", "artist_id")
        .agg(
            F.sum("total_plays").alias("listener_plays"),
            decayed_weeks.alias("own_sightings"),
        )
    )
    listener_artists = materialize(
        lookup_join(
            artist_activity,
            listener_activity,
            "listener_id",
            spread_by=["artist_id"],
            skewed_like=plays,
        )
    )
    favourites = listener_artists.filter(F.col("listener_plays") >= MIN_FAN_PLAYS)
    state_sightings = materialize_if_costly(_count_sightings(listener_artists))
    with_sightings = lookup_join(
        favourites,
        state_sightings,
        ["state_code", "artist_id"],
        spread_by=["listener_id"],
    )
    with_exposure = with_sightings.join(
        materialize_if_costly(_compute_exposure(listener_activity)), "state_code"
    )

    sightings = F.col("state_sightings") - F.col("own_sightings")
    exposure = F.col("state_weeks") - F.col("own_weeks")
    global_rate = (F.col("all_sightings") - F.col("own_sightings") + 0.5) / (
        F.col("all_weeks") - F.col("own_weeks") + 1
    )
    posterior_beta = PRIOR_SIGHTINGS / global_rate + exposure
    future_exposure = exposure * HORIZON_WEEKS / observed_weeks
    return with_exposure.select(
        "listener_id",
        "artist_id",
        "state_code",
        "listener_plays",
        sightings.alias("regional_sightings"),
        (
            1
            - F.pow(
                posterior_beta / (posterior_beta + future_exposure),
                PRIOR_SIGHTINGS + sightings,
            )
        ).alias("probability"),
    )


def _count_sightings(listener_artists: DataFrame) -> DataFrame:
    """Sum each artist's sightings per state and overall. Window partitions have one row per state."""
    per_state = listener_artists.groupBy("state_code", "artist_id").agg(
        F.sum("own_sightings").alias("state_sightings")
    )
    total_sightings = F.sum("state_sightings").over(Window.partitionBy("artist_id"))
    return per_state.withColumn("all_sightings", total_sightings)


def _compute_exposure(listener_activity: DataFrame) -> DataFrame:
    """Sum the active listener-weeks per state and overall."""
    per_state = listener_activity.groupBy("state_code").agg(
        F.sum("own_weeks").alias("state_weeks")
    )
    return per_state.withColumn(
        "all_weeks", F.sum("state_weeks").over(Window.partitionBy())
    )
