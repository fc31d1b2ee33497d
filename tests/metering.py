"""Collect Spark input and shuffle metrics from an event log scoped to a single action."""

import json
import re
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

BROADCAST_DIMENSIONS_ONLY_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10k"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@dataclass(frozen=True)
class ExecutionMetrics:
    events: list[dict]

    @property
    def rows_read(self) -> int:
        return self._total("Input Metrics", "Records Read")

    @property
    def rows_shuffled(self) -> int:
        return self._total("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def columns_shuffled(self) -> set[str]:
        """The names of all input columns to an Exchange in any physical plan."""
        plans = "\n".join(self._values("physicalPlanDescription"))
        return set(
            re.findall(
                r"(\w+)#", " ".join(re.findall(r"\(\d+\) Exchange\nInput.*", plans))
            )
        )

    def rows_read_from(self, path_fragment: str) -> int:
        """Return the total output row count of the Parquet scans whose location contains `path_fragment`."""
        accumulator_ids = {
            metric["accumulatorId"]
            for plan in self._values("sparkPlanInfo")
            for node in _steps(plan)
            if node["nodeName"].startswith("Scan parquet")
            and path_fragment in node["metadata"]["Location"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._values("Task Info")
            for update in task["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def _total(self, group: str, metric: str) -> int:
        return sum(metrics[group][metric] for metrics in self._values("Task Metrics"))

    def _values(self, key: str) -> Iterator:
        return (event[key] for event in self.events if key in event)


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    context = spark.sparkContext._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")))
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "action",
        context.applicationAttemptId(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    [log_file] = log_dir.glob("action*")
    return ExecutionMetrics(
        [json.loads(line) for line in log_file.read_bytes().splitlines()]
    )


def _steps(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _steps(child)
