"""Helpers for overriding Spark session configuration and inspecting query plans."""

import uuid
from contextlib import contextmanager

from fleetwake.operators.joins import BROADCAST_LIMIT_SETTING
from fleetwake.operators.slices import MIN_SLICE_ROWS_SETTING

# The tests run thousands of tiny jobs, so code compilation and file I/O dominate the runtime.
SMALL_JOBS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# Force the large-table code paths on small inputs: many slices and no broadcast joins.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS_SETTING: "2",
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# A session time zone in which 2025-03-09T02:30 falls in the DST gap.
DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_last_write_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    latest_first = map(executions.apply, reversed(range(executions.size())))
    plans = (execution.physicalPlanDescription() for execution in latest_first)
    return next(plan for plan in plans if "WriteFiles" in plan)


@contextmanager
def new_job_group(spark):
    """Run the enclosed Spark jobs in a new job group and yield its ID."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def count_records_read(spark, job_group):
    """Count the records a job group (e.g. one streaming query run) read from files or caches."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
