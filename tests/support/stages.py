"""Capture stage-level metrics, such as shuffle and memory usage, from Spark jobs."""

import uuid
from contextlib import contextmanager

_JOB_GROUP_PROPERTY = "spark.jobGroup.id"


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run inside the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty(_JOB_GROUP_PROPERTY, job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty(_JOB_GROUP_PROPERTY, None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
