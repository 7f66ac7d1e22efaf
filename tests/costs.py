"""Measure input and shuffle record counts using the Spark event log."""

import json
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    read: int
    shuffled: int


def measure_job_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> JobMetrics:
    """Run `action`, logging to `log_dir`, and return its input and shuffle write record counts."""
    task_metrics = collect_event_log_values(spark, log_dir, "Task Metrics", action)
    return JobMetrics(
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
    )


def collect_event_log_values(
    spark: SparkSession, log_dir: Path, field: str, action: Callable[[], object]
) -> list:
    """Run `action`, logging to `log_dir`, and return `field` from each event that contains it."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        context.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / log_name).read_text().splitlines())
    return [event[field] for event in events if field in event]
