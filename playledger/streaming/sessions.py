"""Incremental sessionization in which late-arriving plays can extend or merge sessions.

Spark's session windows must either drop data behind the watermark or emit every session on every
trigger, so the sessions table serves as the state instead. It is partitioned by session end date,
and each micro-batch reads and rewrites only the partitions that its plays can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import epoch_day
from playledger.reports.sessions import SESSION_GAP, is_same_session
from playledger.sources.catalog import open_store
from playledger.sources.scratch import materialize_with_metrics, observe_metrics
from playledger.sources.store import Transaction
from playledger.streaming.runner import StreamOptions, run_table_stream
from playledger.tables import FACT_PLAY, MART, Table

SESSIONS = Table(
    name="sessions",
    area=MART,
    columns={
        "listener_id": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "total_plays": "bigint",
    },
    key=("listener_id", "started_at"),
    day_of="ended_at",
)

# Progress key for the maximum number of day boundaries that any session has crossed.
_LONGEST_SESSION_DAYS_KEY = "longest_session_days"


def stream_listening_sessions(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally update the stored listening sessions as plays arrive, in any order.

    A late play can start a session, extend one or merge two, and superseded sessions are removed.
    Returns all stored sessions, including open ones.
    """
    store = open_store(spark, store_dir)
    run_table_stream(source, FACT_PLAY, store, SESSIONS.name, merge_plays, pace)
    return store.read(SESSIONS)


def merge_plays(changes: Transaction, plays: DataFrame) -> None:
    """Merge new plays with the stored sessions in the surrounding day partitions.

    Plays in the same half-hour bucket always share a session, so they are pre-aggregated. This
    leaves at most 48 intervals per listener per day, regardless of play count.
    """
    time_bucket = F.floor(F.unix_seconds("played_at") / SESSION_GAP.total_seconds())
    incoming_df, metrics = materialize_with_metrics(
        plays.groupBy("listener_id", time_bucket)
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("ended_at"),
            F.count("*").alias("total_plays"),
        )
        .select(*SESSIONS.columns),
        days=F.collect_set(epoch_day("started_at")),
    )
    max_session_days = changes.progress.get(_LONGEST_SESSION_DAYS_KEY, 0)
    affected_days = {
        day + offset
        for day in metrics["days"]
        for offset in range(-1, max_session_days + 2)
    }
    intervals_df = incoming_df.union(changes.read(SESSIONS, days=affected_days))

    listener_window = Window.partitionBy("listener_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        listener_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions_df, observation = observe_metrics(
        intervals_df.withColumn(
            "opens", ~is_same_session(max_previous_end, "started_at")
        )
        .withColumn("session_no", F.count_if("opens").over(listener_window))
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("total_plays").alias("total_plays"),
        ),
        days=F.max(epoch_day("ended_at") - epoch_day("started_at")),
    )
    if affected_days:
        changes.replace_days(SESSIONS, affected_days, sessions_df)
        changes.progress[_LONGEST_SESSION_DAYS_KEY] = max(
            max_session_days, observation.get["days"]
        )
