"""Streaming alerts for watched infrastructure: verdict changes and new hosts.

Both jobs keep their state in tables rather than the state store, which would cause skew by sending
all of a hot domain's rows in a micro-batch to one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threatlake.analytics.domains import known_hosts
from threatlake.operators.history import SMALL_PAGES, prefilter_history
from threatlake.operators.ordered import with_preceding_max
from threatlake.operators.skew import first_per_key
from threatlake.scratch import as_table, checkpoint, short_lived_tables
from threatlake.sources.certificates import explode_log_hosts
from threatlake.sources.data_files import ProcessedFileLog, is_from_files
from threatlake.sources.reputation import lookups
from threatlake.sources.tables import read_or_empty
from threatlake.sources.watchlist import join_watched_domains
from threatlake.store import Store
from threatlake.store.derived import UpsertTable, append_missing
from threatlake.streaming.job import StreamJob


def filter_in_order_lookups(incoming_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Keep incoming lookups that are newer than all prior lookups of their domain, and add `previous_verdict`.

    `latest_df` holds the last accepted lookup of each known domain and is ordered before the incoming rows.
    The last accepted lookup before a row is the one with the latest timestamp, with ties going to the earliest
    arrival, so a single running maximum both detects stale rows and provides the previous verdict.
    """
    history = latest_df.withColumn("arriving", F.lit(False)).unionByName(
        incoming_df.withColumn("arriving", F.lit(True))
    )
    precedence = F.struct(
        "fetched_at", F.bitwise_not("payload_id").alias("earliness"), "verdict"
    )
    return (
        with_preceding_max(
            history, ["domain"], ["arriving", "payload_id"], precedence, "previous"
        )
        .where("arriving AND (previous IS NULL OR fetched_at > previous.fetched_at)")
        .selectExpr(
            "payload_id",
            "domain",
            "fetched_at",
            "previous.verdict AS previous_verdict",
            "verdict",
        )
    )


class VerdictAlertJob(StreamJob):
    """Emits an alert for each change of a domain's verdict in a stream of `payloads`; stale lookups are ignored."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = (
            "payload_id bigint, domain string, fetched_at timestamp, verdict string"
        )
        self.latest = UpsertTable(spark, f"{job_dir}/latest", schema, ["domain"])

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        return payloads.writeStream.foreachBatch(self.process)

    def process(self, payloads: DataFrame, _batch_id: int) -> None:
        """Write alerts before upserting the state, so a failure between the two steps loses no alerts."""
        with short_lived_tables():
            incoming_df = as_table(lookups(payloads))
            latest_df = self.latest.read(around=incoming_df).join(
                incoming_df.select("domain").distinct(), "domain", "left_semi"
            )
            accepted_df = checkpoint(filter_in_order_lookups(incoming_df, latest_df))
        append_missing(
            accepted_df.where("verdict != previous_verdict"),
            self.output,
            ["payload_id"],
        )
        self.latest.upsert(
            first_per_key(accepted_df, ["domain"], [F.desc("fetched_at")])
        )

    def result(self) -> DataFrame:
        schema = "payload_id bigint, domain string, fetched_at timestamp, previous_verdict string, verdict string"
        return read_or_empty(self.spark, schema, self.output)


class CertificateAlertJob(StreamJob):
    """Alerts once on each host in a stream of `cert_entries` that is under a watched domain and not in the store.

    The store is not clustered by host, so the job maintains its own sorted copy of the stored hosts and updates it
    incrementally from the store's new files. Hosts are never removed from this copy.
    """

    def __init__(self, store: Store, watchlist: DataFrame, job_dir: str):
        super().__init__(store.spark, job_dir)
        self.store, self.watchlist = store, watchlist
        self.known = f"{job_dir}/known_hosts"
        self.ledger = ProcessedFileLog(store.spark, f"{job_dir}/known_hosts-files")

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        return entries.writeStream.foreachBatch(self.process)

    def process(self, entries: DataFrame, _batch_id: int) -> None:
        self.learn_stored_hosts()
        with short_lived_tables():
            watched_hosts = as_table(
                join_watched_domains(
                    explode_log_hosts(entries).select("host").distinct(), self.watchlist
                )
            )
            stored_hosts = prefilter_history(
                read_or_empty(self.spark, "host string", self.known),
                watched_hosts,
                ["host"],
            )
            append_missing(
                as_table(watched_hosts.join(stored_hosts, "host", "left_anti")),
                self.output,
                ["host", "domain"],
            )

    def learn_stored_hosts(self) -> None:
        if new_files := self.ledger.unread(self.store.files("observations")):
            hosts = known_hosts(self.store, "file").where(
                is_from_files([file.uri for file in new_files], "file")
            )
            sorted_hosts = hosts.select("host").sortWithinPartitions("host")
            sorted_hosts.write.mode("append").options(**SMALL_PAGES).parquet(self.known)
            self.ledger.note(new_files)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, "domain string, host string", self.output)
