"""Helpers for collecting per-stage shuffle read and write metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    tasks: int
    rows_received: int
    rows_shuffled: int


@contextmanager
def recorded_stages(
    spark: SparkSession, broadcast_bytes: int = -1
) -> Iterator[list[Stage]]:
    """Yield a list that is filled with stage metrics on exit. `broadcast_bytes` sets the broadcast join threshold."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        yield stages
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        sid
        for job in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job).stageIds
    }:
        # In a long-running session, Spark evicts skipped stages from the status store immediately.
        if (
            tracker.getStageInfo(stage_id)
            and (stage := store.lastStageAttempt(stage_id)).numCompleteTasks()
        ):
            stages.append(
                Stage(
                    stage.numCompleteTasks(),
                    stage.shuffleReadRecords(),
                    stage.shuffleWriteRecords(),
                )
            )


def max_mean_rows_per_task(stages: list[Stage]) -> float:
    """Return the mean rows per task for the stage with the most shuffle read records."""
    largest = max(stages, key=lambda stage: stage.rows_received)
    return largest.rows_received / largest.tasks
