"""Test helpers for inspecting Spark physical plans and execution metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@contextmanager
def checked_writes() -> Iterator[list[str]]:
    """Assert that each Parquet write in the context has a scalable plan; yield the output paths."""
    original_write = DataFrameWriter.parquet
    output_paths = []

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        output_paths.append(path)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield output_paths


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read by its Parquet scans. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of task metric totals for stages run in the context."""
    sc, metrics = spark.sparkContext, Counter()

    def run_marker_stage() -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        spark.range(0, 1, 1, 1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for name in (
                "shuffleWriteRecords",
                "numCompleteTasks",
                "peakExecutionMemory",
            ):
                metrics[name] += getattr(stage, name)()
