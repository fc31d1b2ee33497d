"""Streaming reads of landing directories, and backfills of streaming jobs from historical tables."""

import math
from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import files
from threatlake.functions.identity import row_hash
from threatlake.operators import history
from threatlake.operators.ordered import compute_range_bounds
from threatlake.schemas import TABLES
from threatlake.scratch import as_table
from threatlake.sources.data_files import (
    ProcessedFileLog,
    get_input_files,
    is_from_files,
)
from threatlake.streaming.job import StreamJob

# Small row groups let multiple tasks parse a single landed file in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024
_MIN_ROWS_PER_FILE = 256


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream, using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(TABLES[table_name])
        .options(**options)
        .parquet(landing_dir)
    )


def replay(
    job: StreamJob, *inputs: tuple[DataFrame, str], batches: int = 3
) -> DataFrame:
    """Replay historical tables through a job in roughly equal batches and return the job's result.

    Each input feeds one of the job's streams. It pairs a DataFrame (a filter or projection of a file-based table)
    with the id column that determines arrival order. Rows with the same id go into the same batch. The job stops
    after each batch and resumes from its checkpoint. A later replay reads only new or modified files and writes
    any of their rows that have not landed yet, regardless of how low their ids are.
    """
    backlogs = [
        ReplayBacklog(df, id_column, f"{job.folder}/landing-{i}")
        for i, (df, id_column) in enumerate(inputs)
    ]
    streams = [backlog.stream() for backlog in backlogs]
    pending_batches = [backlog.batches(batches) for backlog in backlogs]
    if not any(pending_batches):
        job.catch_up(*streams)
    for batch_filters in zip_longest(*pending_batches):
        for batch_filter, backlog in zip(batch_filters, backlogs):
            if batch_filter is not None:
                backlog.land(batch_filter)
        job.catch_up(*streams)
    for backlog in backlogs:
        backlog.close()
    return job.result()


class ReplayBacklog:
    """Tracks historical rows not yet written to the landing directory. Only ids and row hashes are ever shuffled.

    A processed-file log records the files that have fully landed. Any other file may still contain landed rows,
    because it was rewritten or a replay was interrupted, so its rows are compared with landed rows of the same ids.
    """

    def __init__(self, df: DataFrame, id_column: str, landing_dir: str):
        self.spark = df.sparkSession
        self.column = id_column
        self.landing = landing_dir
        files.make_directory(self.spark, landing_dir)
        self.ledger = ProcessedFileLog(self.spark, f"{landing_dir}-files")
        input_files = get_input_files(df)
        self.unread = self.ledger.unread(input_files)
        self.rows = (
            df
            if self.unread == input_files
            else df.where(is_from_files(file.uri for file in self.unread))
        )
        self.digest = row_hash(df.columns).alias("_digest")
        self.wanted = self._not_landed()

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.rows.schema).parquet(self.landing)

    def batches(self, num_batches: int) -> list[Column]:
        """Return filters for consecutive id ranges with roughly equal numbers of pending rows."""
        id_col = F.col(self.column)
        bounds = compute_range_bounds(self._waiting(), self.column, num_batches)
        lower_filters = [F.lit(True), *(id_col > bound for bound in bounds)]
        return [
            lower_filter & (id_col <= bound)
            for lower_filter, bound in zip(lower_filters, bounds)
        ]

    def land(self, batch_filter: Column) -> None:
        """Write one of the `batches` as enough files to keep all cores busy, even if it comes from a single file."""
        row_count = self._waiting().where(batch_filter).count()
        rows_per_file = max(
            math.ceil(row_count / self.spark.sparkContext.defaultParallelism),
            _MIN_ROWS_PER_FILE,
        )
        for chunk_df in self._parts(batch_filter, row_count):
            writer = chunk_df.write.mode("append").option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self.landing)

    def close(self) -> None:
        self.ledger.note(self.unread)

    def _waiting(self) -> DataFrame:
        return self.rows if self.wanted is None else self.wanted

    def _not_landed(self) -> DataFrame | None:
        """Return the ids and hashes of pending rows, or None if all are pending, which ids alone usually show."""
        landed_df, join_keys = self.spark.read.schema(self.rows.schema).parquet(
            self.landing
        ), [self.column]
        if not landed_df.inputFiles():
            return None
        landed_df = history.prefilter_history(landed_df, self.rows, join_keys)
        if (
            landed_df.select(join_keys)
            .distinct()
            .join(self.rows.select(join_keys).distinct(), join_keys)
            .isEmpty()
        ):
            return None
        input_hashes, landed_hashes = (
            df.select(self.column, self.digest).distinct()
            for df in (self.rows, landed_df)
        )
        return as_table(
            input_hashes.join(landed_hashes, input_hashes.columns, "left_anti")
        )

    def _parts(self, batch_filter: Column, row_count: int) -> Iterator[DataFrame]:
        """Yield the batch's pending rows in chunks whose hashes are small enough to broadcast, avoiding a shuffle."""
        batch_df = self.rows.where(batch_filter)
        if self.wanted is None:
            yield batch_df
            return
        num_chunks = math.ceil(row_count / history.MAX_BROADCAST_KEYS)
        for chunk_index in range(num_chunks):
            keys_df = F.broadcast(
                self.wanted.where(
                    batch_filter & (F.pmod("_digest", num_chunks) == chunk_index)
                )
            )
            yield batch_df.select("*", self.digest).join(
                keys_df, keys_df.columns, "left_semi"
            ).select(batch_df.columns)
