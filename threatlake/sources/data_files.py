"""List a table's data files and track which ones a job has processed, so that it can read incrementally.

Spark already keeps each table's file listing on the driver. These lists hold the same file names, never row data.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import files
from threatlake.functions.text import sql_literal

FILE_PATH = "_metadata.file_path"


class DataFile(NamedTuple):
    """Identifies a file by URI, size and modification time, so an overwritten file counts as a new one."""

    uri: str
    size: int
    modified: int


def get_input_uris(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files, in the format used by `FILE_PATH`."""
    return [uri.replace(":///", ":/", 1) for uri in df.inputFiles()]


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> list[DataFile]:
    """Recursively list the files at or under `paths` without opening them."""
    if not paths:
        return []
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    metadata_df = files_df.selectExpr(
        FILE_PATH, "length", "unix_millis(modificationTime)"
    )
    return sorted(map(DataFile._make, metadata_df.collect()))


def get_input_files(df: DataFrame) -> list[DataFile]:
    return list_data_files(
        df.sparkSession, [unquote(uri) for uri in get_input_uris(df)]
    )


def is_from_files(uris: Iterable[str], column: str = FILE_PATH) -> Column:
    """Build a predicate for rows from these files. Spark uses it to prune the listing, so no other file is opened."""
    uri_literals = ", ".join(map(sql_literal, uris))
    return F.expr(f"{column} IN ({uri_literals})" if uri_literals else "false")


def read_log_entries(spark: SparkSession, log_dir: str) -> list:
    """Read all JSON lines that `append_log_entry` has written to `log_dir`."""
    file_names = [
        name for name in files.children(spark, log_dir) if name.endswith(".json")
    ]
    return [
        line
        for name in file_names
        for line in _read_json_lines(spark, f"{log_dir}/{name}")
    ]


def append_log_entry(
    spark: SparkSession, log_dir: str, label: str, lines: Iterable
) -> None:
    """Atomically write a new, immutable JSON Lines file to `log_dir`."""
    content = "".join(f"{json.dumps(line)}\n" for line in lines)
    files.write_atomically(
        spark, f"{files.unique_path(log_dir, label)}.json", content.encode()
    )


@lru_cache(maxsize=4096)
def _read_json_lines(spark: SparkSession, path: str) -> list:
    return [json.loads(line) for line in files.read(spark, path).splitlines()]


@dataclass(frozen=True)
class ProcessedFileLog:
    """Tracks processed files. They are logged after processing (at-least-once), so jobs must be idempotent."""

    spark: SparkSession
    folder: str

    def unread(self, current_files: Iterable[DataFile]) -> list[DataFile]:
        return sorted(
            set(current_files)
            - set(map(DataFile._make, read_log_entries(self.spark, self.folder)))
        )

    def note(self, processed_files: Sequence[DataFile]) -> None:
        if processed_files:
            append_log_entry(self.spark, self.folder, "read", processed_files)
