"""Parse the raw play payloads in staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import documents
from playledger.functions.documents import instant, has_id_and_name, parse, unwrapped
from playledger.functions.evaluation import evaluate_once


def parse_payloads(
    staging_df: DataFrame,
    schema: str = documents.PLAY_ITEM_SCHEMA,
    output_col: str = "item",
) -> DataFrame:
    """Parse each staged payload once and add the result as ``output_col``."""
    return staging_df.withColumn(
        output_col, evaluate_once(parse(unwrapped(F.col("payload_json")), schema))
    )


def has_required_fields() -> Column:
    """Check whether a parsed payload has the fields required for a fact row and its track."""
    return instant(F.col("item.played_at")).isNotNull() & has_id_and_name(
        F.col("item.track")
    )


def extract_track_observations(staging_df: DataFrame) -> DataFrame:
    """Extract the track and context from each staged payload, flagging valid ones as ``usable``.

    ``sighting`` holds the staging key and orders payloads for deduplication: the most recently
    played payload for a track, album or artist takes precedence, regardless of row order. If the
    input has a ``last_fetch`` column, it breaks ties between payloads of the same play.
    """
    fetch_cols = (
        [F.col("last_fetch").alias("fetch")]
        if "last_fetch" in staging_df.columns
        else []
    )
    return parse_payloads(staging_df).select(
        F.struct("played_at", "track_id", "listener_id", *fetch_cols).alias("sighting"),
        instant(F.col("item.played_at")).alias("played_at"),
        "item.track",
        "item.context",
        has_required_fields().alias("usable"),
        F.when(~has_required_fields(), F.col("payload_json")).alias("unusable_payload"),
    )
