"""Helpers for inspecting Spark query plans and execution metrics."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockstats.session import settings_applied


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncation."""
    explain_conf = {
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with (
        settings_applied(df.sparkSession, explain_conf),
        redirect_stdout(io.StringIO()) as output,
    ):
        df.explain()
    return output.getvalue()


def count_files_read(scan_df: DataFrame) -> int:
    """Execute a simple filtered scan and return the number of files read."""
    scan_df.collect()
    scan_node = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan_node.metrics().apply("numFiles").value()


def run_and_count_jobs[Result](func: Callable[[], Result]) -> tuple[Result, int]:
    """Call `func` and return its result and the number of Spark jobs it triggered."""
    result, job_ids = _run_and_track_jobs(func)
    return result, len(job_ids)


def get_stage_task_counts(func: Callable[[], object]) -> list[int]:
    """Call `func` and return the task count of each Spark stage it triggered."""
    tracker = SparkSession.active().sparkContext.statusTracker()
    _, job_ids = _run_and_track_jobs(func)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        info.numTasks
        for stage_id in sorted(stage_ids)
        if (info := tracker.getStageInfo(stage_id))
    ]


def _run_and_track_jobs[Result](func: Callable[[], Result]) -> tuple[Result, list[int]]:
    sc = SparkSession.active().sparkContext
    job_group_id = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return result, sc.statusTracker().getJobIdsForGroup(job_group_id)
