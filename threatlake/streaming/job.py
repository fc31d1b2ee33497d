"""Base class for streaming jobs: a directory for checkpoints, state and output, and two trigger modes."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State never expires and would outgrow the heap, so use RocksDB unless the session configures another provider.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing speeds up commits but slows down restarts, so it only suits long-running queries.
_CHANGELOG_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint in its `folder` without losing or duplicating output."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir
        self.output = f"{job_dir}/output"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger; it runs until stopped."""
        return self._start(
            self.writer(*streams).trigger(processingTime=every),
            _ROCKSDB_SETTINGS | _CHANGELOG_SETTINGS,
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data and then stop. Intended for scheduled runs."""
        self._start(
            self.writer(*streams).trigger(availableNow=True), _ROCKSDB_SETTINGS
        ).awaitTermination()

    def _start(
        self, writer: DataStreamWriter, default_conf: dict[str, str]
    ) -> StreamingQuery:
        """Start the query with temporary config defaults, which is safe because it copies the session config on start."""
        with _START_LOCK:
            unset_keys = [
                key for key in default_conf if self.spark.conf.get(key, None) is None
            ]
            for key in unset_keys:
                self.spark.conf.set(key, default_conf[key])
            try:
                return writer.option(
                    "checkpointLocation", f"{self.folder}/checkpoint"
                ).start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)
