"""Streaming deduplication and aggregation jobs over `incoming_records`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threatlake.functions.expressions import with_pushdown_barrier
from threatlake.functions.identity import identity_key
from threatlake.functions.tagging import keyword_tags
from threatlake.functions.text import report_text
from threatlake.ingest.dedupe import with_content_hash
from threatlake.operators.skew import deduplicate_within_batches
from threatlake.sources.tables import read_or_empty
from threatlake.store.derived import UpsertTable
from threatlake.streaming.job import StreamJob
from threatlake.vocabulary import KEYWORDS


class ItemDeduplicationJob(StreamJob):
    """Emits each item on its first occurrence. The deduplication state never expires.

    Only the identity columns are emitted, because the record kept among a micro-batch's duplicates is arbitrary.
    """

    def writer(self, records: DataFrame) -> DataStreamWriter:
        identities = with_content_hash(records).select(
            "content_hash", "source_name", identity_key().alias("basis")
        )
        deduplicated_df = deduplicate_within_batches(
            identities, "content_hash"
        ).dropDuplicates(["content_hash"])
        return deduplicated_df.writeStream.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        return read_or_empty(
            self.spark,
            "content_hash string, source_name string, basis string",
            self.output,
        )


class _CountUpsertJob(StreamJob):
    """Upserts the groups updated by each micro-batch. The rows hold running totals, so writes are idempotent."""

    table: UpsertTable

    def _upserting(self, counts: DataFrame) -> DataStreamWriter:
        return counts.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class SourceVolumeJob(_CountUpsertJob):
    """Counts total and tagged records per source and six-hour tumbling window of collection time."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = (
            "source_name string, slot_start timestamp, records bigint, tagged bigint"
        )
        self.table = UpsertTable(
            spark, self.output, schema, ["source_name", "slot_start"]
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return self._upserting(
            records.selectExpr(
                "record_id",
                "source_name",
                "collected_at",
                "array_max(tags) IS NOT NULL AS has_tag",
            )
            .dropDuplicates(["record_id"])
            .groupBy("source_name", F.window("collected_at", "6 hours"))
            .agg(F.count("*").alias("records"), F.count_if("has_tag").alias("tagged"))
            .withColumn("slot_start", F.col("window.start"))
        )


class KeywordWindowJob(_CountUpsertJob):
    """Counts records per threat keyword over 24-hour windows that slide every six hours."""

    def __init__(
        self, spark: SparkSession, job_dir: str, keywords: Sequence[str] = KEYWORDS
    ):
        super().__init__(spark, job_dir)
        self.keywords = keywords
        schema = "window_start timestamp, keyword string, records bigint"
        self.table = UpsertTable(
            spark, self.output, schema, ["window_start", "keyword"]
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a writer that tags records first, so only the ids of matches are shuffled and kept in state."""
        return self._upserting(
            with_pushdown_barrier(
                records, "keywords", keyword_tags(report_text(), self.keywords)
            )
            .where("size(keywords) > 0")
            .select("record_id", "collected_at", "keywords")
            .dropDuplicates(["record_id"])
            .withColumn("keyword", F.explode("keywords"))
            .groupBy(F.window("collected_at", "24 hours", "6 hours"), "keyword")
            .agg(F.count("*").alias("records"))
            .withColumn("window_start", F.col("window.start"))
        )
