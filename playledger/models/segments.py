"""Segment listeners by the time of day at which they listen."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_hour
from playledger.sources.catalog import read_table
from playledger.sources.scratch import materialize_with_metrics
from playledger.tables import FACT_PLAY

HOURS_PER_DAYPART = 6
DAYPART_SHARE_COLUMNS = {
    f"share_{start:02d}": start for start in range(0, 24, HOURS_PER_DAYPART)
}


def listener_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster listeners with k-means on their share of plays in each six-hour UTC daypart.

    Listeners are weighted equally regardless of play count. The shares are returned along with the
    segment id, which is an arbitrary label.
    """
    hour = utc_hour("played_at")
    shares = [
        (
            F.count_if(hour.between(start, start + HOURS_PER_DAYPART - 1))
            / F.count("*")
        ).alias(name)
        for name, start in DAYPART_SHARE_COLUMNS.items()
    ]
    profiles = read_table(spark, source, FACT_PLAY).groupBy("listener_id").agg(*shares)
    profiles, metrics = materialize_with_metrics(profiles, listeners=F.count("*"))
    if not metrics["listeners"]:
        return profiles.withColumn("segment", F.lit(0))
    return profiles.withColumn(
        "segment", _nearest_centroid(_fit_centroids(profiles, segments))["segment"]
    )


def _fit_centroids(profiles: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means centroids, reseeding empty clusters at the profile farthest from its centroid."""
    features = profiles.select(
        array_to_vector(F.array(*DAYPART_SHARE_COLUMNS)).alias("features")
    )
    model = KMeans(k=segments, maxIter=100, tol=1e-3, seed=1).fit(features)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        farthest = F.max(
            F.struct(
                "nearest.distance", F.array(*DAYPART_SHARE_COLUMNS).alias("shares")
            )
        ).alias("worst")
        assignments = profiles.withColumn("nearest", _nearest_centroid(centroids))
        nonempty_clusters = sorted(
            assignments.groupBy("nearest.segment").agg(farthest).collect()
        )
        centroids = [centroids[row.segment] for row in nonempty_clusters]
        outlier = max(row.worst for row in nonempty_clusters)
        if len(centroids) == segments or outlier.distance == 0:
            return centroids
        centroids.append(outlier.shares)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""

    def build_candidate(segment: int, centroid: list[float]) -> Column:
        distance = sum(
            (F.col(name) - coord) ** 2
            for name, coord in zip(DAYPART_SHARE_COLUMNS, centroid)
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(
        F.array(
            [
                build_candidate(segment, centroid)
                for segment, centroid in enumerate(centroids)
            ]
        )
    )
