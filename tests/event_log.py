"""Collect per-task record counts from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Stage:
    """A stage's job ``properties`` and per-task input, shuffle read and output record counts."""

    properties: dict[str, str]
    scanned: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)
    saved: list[int] = field(default_factory=list)


@contextmanager
def recorded_stages(spark: SparkSession, folder: Path) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with the stages that ran in the ``with`` block."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    stages: list[Stage] = []
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield stages
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    stages += _parse_stages(folder / "events")


def _parse_stages(log_path: Path) -> list[Stage]:
    stages = {}
    with log_path.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                stages[event["Stage Info"]["Stage ID"]] = Stage(
                    event.get("Properties", {})
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                stage, metrics = stages[event["Stage ID"]], event["Task Metrics"]
                stage.scanned.append(metrics["Input Metrics"]["Records Read"])
                stage.shuffled.append(
                    metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                stage.saved.append(metrics["Output Metrics"]["Records Written"])
    return list(stages.values())
