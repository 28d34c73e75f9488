"""Measure a workload's shuffle write records and bytes using Spark task metrics."""

from collections.abc import Callable
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle(spark: SparkSession, workload: Callable[[], Any]) -> ShuffleMetrics:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        workload()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages from the status store first, so some may be missing.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
    assert stages
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )
