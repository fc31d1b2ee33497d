"""Atomically replace data files across multiple tables of a store."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from threatlake import files
from threatlake.sources.data_files import is_from_files, get_input_uris
from threatlake.store import layout
from threatlake.store.layout import DAY, KEYS, REWRITES, RewriteLog
from threatlake.store.lease import claimed, staged
from threatlake.store.tables import Store


@dataclass
class RewriteTransaction:
    """Tracks the files to replace and stages new ones. Changes are invisible to readers until commit."""

    store: Store
    purpose: str
    staging: str
    added: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)

    def take(self, table_name: str, uris: Sequence[str]) -> DataFrame:
        """Mark the given files of a table as replaced and return their rows in the schema that `put` expects."""
        self.replaced += uris
        return self._rows(table_name, uris)

    def put(self, table_name: str, df: DataFrame) -> DataFrame:
        """Stage rows without repartitioning and return a DataFrame that reads the written files.

        The rows must match the schema produced by `layout.conform_to_storage_schema`.
        """
        path = f"{self.staging}/{REWRITES}/{table_name}/rewrite={self.purpose}-{uuid.uuid4().hex}"
        layout.write(table_name, df, path)
        written_df = self.store.spark.read.schema(df.schema).parquet(path)
        self.added += get_input_uris(written_df)
        return written_df.select(df.columns)

    def missing_keys(self, uris: Sequence[str]) -> DataFrame | None:
        """Return the keys to `put` when rewriting these observation files: those of unpartitioned files, if any."""
        flat_uris = [uri for uri in uris if not is_day_partitioned(uri)]
        return (
            layout.conform_to_storage_schema(
                KEYS, self._rows("observations", flat_uris)
            )
            if flat_uris
            else None
        )

    def _rows(self, table_name: str, uris: Sequence[str]) -> DataFrame:
        date_columns = layout.DATES if table_name == "observations" else ()
        return (
            self.store.table(table_name, *date_columns, "file")
            .where(is_from_files(uris, "file"))
            .drop("file")
        )


def is_day_partitioned(uri: str) -> bool:
    return uri.split("/")[-2].startswith(f"{DAY}=")


@contextmanager
def rewriting(store: Store, purpose: str) -> Iterator[RewriteTransaction]:
    """Open a rewrite transaction that commits if the `with` block succeeds.

    It locks out other rewrites, but not reads or appends. A failure before the commit leaves the store unchanged,
    apart from orphaned files that readers ignore.
    """
    spark = store.spark
    with claimed(spark, store.path, "rewriter") as lease:
        with staged(spark, store.path, lease) as staging_dir:
            yield (rewrite := RewriteTransaction(store, purpose, staging_dir))
        staging_uri, root_uri, base_uri = (
            path and files.uri(spark, path)
            for path in (staging_dir, store.path, store.base)
        )
        log_entries = [
            RewriteLog.line(uri, staging_uri, None, live=True) for uri in rewrite.added
        ]
        log_entries += [
            RewriteLog.line(uri, root_uri, base_uri, live=False)
            for uri in rewrite.replaced
        ]
        if log_entries:
            with staged(spark, store.path, lease) as staging_dir:
                RewriteLog.add(spark, staging_dir, purpose, log_entries)
