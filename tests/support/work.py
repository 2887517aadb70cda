"""Collect shuffle and result size metrics for the Spark jobs run in a ``with`` block."""

from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4


@dataclass
class WorkMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    sent_to_driver: int = 0


@contextmanager
def watched_work(spark):
    """Yield a ``WorkMetrics`` object that is populated when the block exits."""
    sc = spark.sparkContext
    metrics = WorkMetrics()
    job_group_id = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages from the status store first, so some may be missing.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.sent_to_driver += stage.resultSize()
