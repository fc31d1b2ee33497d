"""Monitoring of collector runs for missing or late payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threatlake.ingest.runs import RUN_KEY
from threatlake.operators.skew import prepare_for_skew_join
from threatlake.scratch import checkpoint
from threatlake.store.derived import UpsertTable
from threatlake.streaming.job import StreamJob
from threatlake.vocabulary import BUILT_IN_SOURCES


class RunMonitorJob(StreamJob):
    """Classifies each collector run as `silent`, `slow` or `on_time` from the `collector_runs` and `payloads` streams.

    Either stream may lag the other by any amount, so a stream-stream join could never evict state or report
    a silent collector. Instead, both streams are appended to one narrow event log, and each micro-batch
    recomputes the status of the affected runs from the log entries within their id range.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        sources: Sequence[str] = BUILT_IN_SOURCES,
        allowed_minutes: int = 10,
    ):
        super().__init__(spark, job_dir)
        self.sources = sources
        self.allowed_minutes = allowed_minutes
        self.log = f"{job_dir}/events"
        schema = "run_id bigint, source_name string, responses bigint, overdue bigint, state string"
        self.states = UpsertTable(spark, self.output, schema, RUN_KEY)

    def writer(self, run_starts: DataFrame, payloads: DataFrame) -> DataStreamWriter:
        """Build a writer over the union of both streams. A run start is an event with a null `payload_id`."""
        events = payloads.selectExpr(*RUN_KEY, "payload_id", "fetched_at AS at").union(
            run_starts.selectExpr(*RUN_KEY, "NULL", "started_at")
        )
        return events.where(
            F.col("source_name").isin(*self.sources)
        ).writeStream.foreachBatch(self.process)

    def process(self, events: DataFrame, _batch_id: int) -> None:
        """Log the events and upsert run statuses. A retried batch is logged twice, but is deduplicated on read."""
        events = checkpoint(events.distinct())
        min_run_id, max_run_id = events.agg(F.min("run_id"), F.max("run_id")).first()
        if min_run_id is None:
            return
        events.write.mode("append").parquet(self.log)
        log_df = (
            self.spark.read.schema(events.schema)
            .parquet(self.log)
            .where(F.col("run_id").between(min_run_id, max_run_id))
        )
        run_starts = (
            log_df.where("payload_id IS NULL")
            .groupBy(*RUN_KEY)
            .agg(F.min("at").alias("started_at"))
        )
        run_starts = checkpoint(
            run_starts.join(events.select(*RUN_KEY).distinct(), RUN_KEY)
        )
        is_overdue = F.expr(
            f"at > started_at + INTERVAL {self.allowed_minutes} MINUTES"
        )
        # Spark can split a skewed run in an inner join but not an outer one, so silent runs are unioned in afterwards.
        run_counts = (
            prepare_for_skew_join(run_starts)
            .join(log_df.where("payload_id IS NOT NULL").distinct(), RUN_KEY)
            .unionByName(run_starts, allowMissingColumns=True)
            .groupBy(*RUN_KEY)
            .agg(
                F.count("payload_id").alias("responses"),
                F.count_if(is_overdue).alias("overdue"),
            )
        )
        state_sql = "CASE WHEN responses = 0 THEN 'silent' WHEN overdue > 0 THEN 'slow' ELSE 'on_time' END"
        self.states.upsert(run_counts.withColumn("state", F.expr(state_sql)))

    def result(self) -> DataFrame:
        return self.states.read()
