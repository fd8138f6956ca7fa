"""Helpers for collecting Spark stage metrics on input, shuffle, memory and output."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError


@contextmanager
def measured(spark):
    """Yield an object populated on exit with the block's I/O, shuffle and memory metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = list(
        _recorded_stages(status_store, {id_ for job in jobs for id_ in job.stageIds})
    )
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.bytes_buffered = sum(stage.peakExecutionMemory() for stage in stages)
    metrics.bytes_written = sum(stage.outputBytes() for stage in stages)


def _recorded_stages(status_store, stage_ids: set[int]):
    """Yield the last attempt of each stage that is still in the status store.

    Spark retains 1,000 stages and evicts skipped stages first; those add nothing to the metrics.
    """
    for stage_id in stage_ids:
        try:
            yield status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
