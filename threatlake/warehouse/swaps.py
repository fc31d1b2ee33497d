"""Crash-safe file replacement for plain Parquet tables, which any tool can read without a transaction log.

The new files and a manifest of the old ones are first staged in a directory under `_swaps`. From that point the swap
is committed: any writer that finds the directory can complete it. In each partition, the old files are moved out
before the new ones are moved in, so a plain Parquet reader may briefly miss rows but never sees duplicates.
The old files are retained under `_replaced`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from threatlake import files
from threatlake.sources.data_files import (
    append_log_entry,
    is_from_files,
    read_log_entries,
)
from threatlake.sources.tables import read_or_empty, table_path
from threatlake.store.lease import Lease, staged


@contextmanager
def swapping(path: str, lease: Lease, old: Sequence[str]) -> Iterator[str]:
    """Yield a staging directory with the same layout as `path`. On success, its files replace the `old` URIs."""
    spark = lease.spark
    root_uri = files.uri(lease.spark, path)
    with staged(spark, path, lease) as staging_dir:
        swap_dir = files.unique_path(f"{staging_dir}/_swaps", "swap")
        yield f"{swap_dir}/new"
        append_log_entry(
            spark,
            swap_dir,
            "old",
            sorted(uri.removeprefix(f"{root_uri}/") for uri in old),
        )
    complete_pending_swap(path, lease)


def complete_pending_swap(path: str, lease: Lease) -> None:
    """Apply the remaining file moves of any pending swap."""
    spark = lease.spark
    for swap_dir in _list_pending_swaps(spark, path):
        for partition, old_files in groupby(
            map(unquote, read_log_entries(spark, swap_dir)),
            lambda file: file.rpartition("/")[0],
        ):
            lease.check()
            for old_file in old_files:
                _move_if_exists(
                    spark, f"{path}/{old_file}", f"{swap_dir}/old/{old_file}"
                )
            _move_if_exists(spark, f"{swap_dir}/new/{partition}", f"{path}/{partition}")
        _move_if_exists(spark, f"{swap_dir}/new", path)
        files.move(spark, swap_dir, files.unique_path(f"{path}/_replaced", "swap"))


def read(spark: SparkSession, path: str, table_name: str, schema: str) -> DataFrame:
    """Read a table as if any interrupted swap had already completed."""
    df = read_or_empty(spark, schema, table_path(path, table_name))
    for swap_dir in _list_pending_swaps(spark, path):
        if df.inputFiles():
            df = df.where(
                ~is_from_files(
                    f"{files.uri(spark, path)}/{old_file}"
                    for old_file in read_log_entries(spark, swap_dir)
                )
            )
        df = df.union(
            read_or_empty(spark, schema, table_path(f"{swap_dir}/new", table_name))
        )
    return df


def _list_pending_swaps(spark: SparkSession, path: str) -> list[str]:
    """List pending swap directories. There is at most one, as a writer completes it before starting another."""
    return [f"{path}/_swaps/{name}" for name in files.children(spark, f"{path}/_swaps")]


def _move_if_exists(spark: SparkSession, source: str, target: str) -> None:
    if files.exists(spark, source):
        files.move(spark, source, target)
