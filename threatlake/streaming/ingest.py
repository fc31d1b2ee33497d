"""Streaming ingestion of response payloads and plug-in records, with optional store maintenance between batches."""

import logging
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threatlake.ingest import runs
from threatlake.ingest.merge import add_records, read_observations_from_id
from threatlake.scratch import short_lived_tables
from threatlake.sources.collector import Collector
from threatlake.sources.payloads import BUILT_IN_COLLECTORS
from threatlake.store import Store
from threatlake.store.compaction import compact
from threatlake.store.lease import StoreBusy
from threatlake.streaming.job import StreamJob
from threatlake.warehouse.facts import FactTables

log = logging.getLogger(__name__)

COMPACTION_INTERVAL_BATCHES = 64


@dataclass(frozen=True)
class Upkeep:
    """Compacts the store every `compact_every` micro-batches and refreshes `facts`, if set, after each one.

    Each batch adds small files and a sorted run of keys that all later lookups must probe, so a job slows down
    without compaction. Both steps are idempotent, so replaying a batch is safe. A step that another job is already
    running is skipped, and its next run catches up.
    """

    facts: FactTables | None = None
    compact_every: int | None = COMPACTION_INTERVAL_BATCHES

    def after(self, batch_id: int, store: Store) -> None:
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            _run_unless_busy(compact, store)
        if self.facts:
            _run_unless_busy(self.facts.refresh, store)


class StoreIngest(StreamJob):
    """Runs a batch ingest on each micro-batch. The store is the state: deduplication by hash makes replays idempotent."""

    def __init__(self, store: Store, name: str, maintenance: Upkeep | None):
        super().__init__(store.spark, f"{store.path}/{name}")
        self.store, self.upkeep = store, maintenance

    @abstractmethod
    def ingest(self, batch_df: DataFrame) -> None:
        """Write the new records in one micro-batch to the store."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            self.ingest(batch_df)
        if self.upkeep:
            self.upkeep.after(batch_id, self.store)

    def result(self) -> DataFrame:
        """Return the observations added on top of the base store, excluding base rows copied in by a rewrite."""
        local_observations = Store(self.spark, self.store.path).observations
        first_id = local_observations.agg(F.min("id")).first()[0]
        if self.store.base and first_id is not None:
            # Unless a rewrite copied base rows, the base has no id this high and Parquet statistics skip all of it.
            base_keys = (
                Store(self.spark, self.store.base).keys().where(F.col("id") >= first_id)
            )
            if (max_base_id := base_keys.agg(F.max("id")).first()[0]) is not None:
                first_id = (
                    local_observations.where(F.col("id") > max_base_id)
                    .agg(F.min("id"))
                    .first()[0]
                )
        return read_observations_from_id(self.store, first_id)


class PayloadIngestJob(StoreIngest):
    """Ingests `payloads` and records each run's counts and errors in the store's `run_stats`.

    All of a source's responses in a run must arrive together, because they fail as a unit. Watchlist changes take
    effect when the job is recreated.
    """

    def __init__(
        self,
        store: Store,
        watchlist: DataFrame,
        collectors: Sequence[Collector] = BUILT_IN_COLLECTORS,
        maintenance: Upkeep | None = None,
    ):
        super().__init__(store, "payload_stream", maintenance)
        self.watchlist = watchlist
        self.collectors = collectors

    def ingest(self, batch_df: DataFrame) -> None:
        runs.ingest(
            self.store,
            runs.build_batch_from_payloads(
                batch_df, self.watchlist, collectors=self.collectors
            ),
        )

    def result(self) -> DataFrame:
        return super().result().drop("raw_json")


class RecordIngestJob(StoreIngest):
    """Ingests `incoming_records` independently of each other, so a run may span any number of micro-batches.

    Deduplication keeps the first record to arrive, with ties within a batch going to the lowest `record_id`.
    Records without a title are written to the store's `rejected_records`, once each.
    """

    def __init__(self, store: Store, maintenance: Upkeep | None = None):
        super().__init__(store, "record_stream", maintenance)

    def ingest(self, batch_df: DataFrame) -> None:
        add_records(self.store, batch_df)


def _run_unless_busy(step: Callable[[Store], None], store: Store) -> None:
    try:
        step(store)
    except StoreBusy as exc:
        log.info("%s is left to a later batch: %s", step.__name__, exc)
