"""Collect Spark I/O and shuffle metrics for a code block from a dedicated event log."""

import contextlib
import json
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Metrics aggregated over all tasks. ``rows_read`` includes reads of intermediate results."""

    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    largest_shuffle_read: int = 0
    largest_sorted_scan: int = 0
    largest_sorted_write: int = 0

    def add(self, event: dict) -> None:
        self.jobs += event["Event"] == "SparkListenerJobEnd"
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_written += metrics["Output Metrics"]["Records Written"]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            self.largest_shuffle_read = max(
                self.largest_shuffle_read, shuffle_rows_read
            )
            if any(
                acc.get("Name") == "sort time"
                for acc in event["Task Info"]["Accumulables"]
            ):
                input_rows = metrics["Input Metrics"]["Records Read"]
                self.largest_sorted_scan = max(self.largest_sorted_scan, input_rows)
                output_rows = metrics["Output Metrics"]["Records Written"]
                self.largest_sorted_write = max(self.largest_sorted_write, output_rows)


@contextlib.contextmanager
def work_of(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for the ``with`` block. They are populated only when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        app_attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", app_attempt_id, log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir) / "events", encoding="utf-8") as log_file:
            for line in log_file:
                if "End" in line[:40]:
                    metrics.add(json.loads(line))
