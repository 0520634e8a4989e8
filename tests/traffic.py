"""Collect shuffle metrics for a block of code from the Spark event log."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ShuffleMetrics:
    """Shuffle totals and per-task maximums.

    Attributes:
        rows: Total shuffle records written.
        size: Total shuffle bytes written.
        most_received: Maximum shuffle records read by a single task.
        most_passed_on: Maximum shuffle records written by a task that also read shuffle records.
    """

    rows: int
    size: int
    most_received: int
    most_passed_on: int


def measure_traffic(
    spark: SparkSession, folder: Path, job: Callable[[], object]
) -> ShuffleMetrics:
    """Run `job` and return its shuffle metrics.

    Writes a dedicated event log to `folder`, which must be empty.
    """
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        task_end_events = [
            json.loads(line)
            for line in event_log
            if '"SparkListenerTaskEnd"' in line[:40]
        ]
    task_metrics = [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]
    rows_read = [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]
    rows_written = [
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    ]
    total_bytes = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
    return ShuffleMetrics(
        sum(rows_written),
        total_bytes,
        max(rows_read),
        max(w for w, r in zip(rows_written, rows_read) if r),
    )
