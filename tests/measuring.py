"""Measure a job's total shuffle and spill using a Spark event log enabled only while it runs."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_rows(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run the job and return the total shuffle records written. ``log_dir`` must not exist."""
    return _measure_shuffle_metric(spark, job, log_dir, "Shuffle Records Written")


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run the job and return the total shuffle bytes written. ``log_dir`` must not exist."""
    return _measure_shuffle_metric(spark, job, log_dir, "Shuffle Bytes Written")


def measure_spill_bytes(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run the job and return the total bytes spilled to disk. ``log_dir`` must not exist."""
    return sum(
        task["Disk Bytes Spilled"]
        for task in _collect_task_metrics(spark, job, log_dir)
    )


def _measure_shuffle_metric(
    spark: SparkSession, job: Callable[[], object], log_dir: Path, metric: str
) -> int:
    task_metrics = _collect_task_metrics(spark, job, log_dir)
    return sum(task["Shuffle Write Metrics"][metric] for task in task_metrics)


def _collect_task_metrics(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> list[dict]:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
