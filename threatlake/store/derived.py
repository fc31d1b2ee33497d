"""Idempotent writes to the plain Parquet tables that jobs maintain alongside the store. Files are never overwritten."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlake import files
from threatlake.operators.history import SMALL_PAGES, prefilter_history
from threatlake.operators.skew import first_per_key
from threatlake.session import run_concurrently
from threatlake.sources.tables import read_or_empty, table_path
from threatlake.store.lease import Lease, staged


def write_tables(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the results concurrently as new tables under `output_dir`, and return them read back from storage."""
    spark = next(iter(results.values())).sparkSession
    paths = {name: table_path(output_dir, name) for name in results}
    run_concurrently(
        spark, *[partial(df.write.parquet, paths[name]) for name, df in results.items()]
    )
    return {
        name: spark.read.schema(df.schema).parquet(paths[name])
        for name, df in results.items()
    }


def append_missing(
    rows: DataFrame, path: str, key: Sequence[str], lease: Lease | None = None
) -> None:
    """Append only rows whose key is not in the table, so a replayed or partially written batch adds no duplicates.

    Files are sorted by key so that later batches can skip most of the data. With a `lease`, the append is fenced.
    """
    existing_keys_df = prefilter_history(
        read_or_empty(rows.sparkSession, rows.select(*key).schema, path), rows, key
    )
    new_df = rows.join(existing_keys_df, list(key), "left_anti").select(*rows.columns)
    parent_dir, _, name = path.rpartition("/")
    with (
        staged(rows.sparkSession, parent_dir, lease)
        if lease
        else nullcontext(parent_dir)
    ) as target_dir:
        new_df.sortWithinPartitions(*key).write.mode("append").options(
            **SMALL_PAGES
        ).parquet(f"{target_dir}/{name}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, stored in `revision=N` directories.

    An upsert writes only the changed rows as a new revision, and a read returns each key's row from
    the latest revision containing it. A snapshot is a revision that contains the full table. Reads start
    at the latest snapshot, so older directories can be expired by the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    revisions_per_snapshot: int = 32

    def exists(self) -> bool:
        return bool(self._live_revisions())

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If a batch is passed as `around`, keys absent from it may be filtered out."""
        revision_dirs = self._live_revisions()
        if not revision_dirs:
            return read_or_empty(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, revision bigint").option(
            "basePath", self.path
        )
        history_df = reader.parquet(*revision_dirs)
        if around is not None:
            history_df = prefilter_history(history_df, around, self.key)
        return (
            first_per_key(history_df, self.key, [F.desc("revision")])
            if revision_dirs[1:]
            else history_df
        ).drop("revision")

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing `rows` as a new snapshot."""
        self._write(rows, "_SNAPSHOT")

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows`, which must be unique by key."""
        self._write(rows, "_CHANGES")
        if len(self._live_revisions()) > self.revisions_per_snapshot:
            self.replace(self.read())

    def _write(self, rows: DataFrame, marker: str) -> None:
        revision_dir = f"{self.path}/revision={max(self._revisions(), default=0) + 1}"
        rows.to(StructType.fromDDL(self.schema)).write.parquet(revision_dir)
        files.touch(self.spark, f"{revision_dir}/{marker}")

    def _revisions(self) -> list[int]:
        names = files.children(self.spark, self.path)
        return [
            int(name.removeprefix("revision="))
            for name in names
            if name.startswith("revision=")
        ]

    def _live_revisions(self) -> list[str]:
        """Return revision directories back to the latest snapshot, skipping uncommitted ones (no marker file)."""
        live_dirs = []
        for revision in sorted(self._revisions(), reverse=True):
            revision_dir = f"{self.path}/revision={revision}"
            if files.exists(self.spark, f"{revision_dir}/_SNAPSHOT"):
                return [*live_dirs, revision_dir]
            if files.exists(self.spark, f"{revision_dir}/_CHANGES"):
                live_dirs.append(revision_dir)
        return live_dirs
