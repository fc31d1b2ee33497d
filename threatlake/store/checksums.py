"""Verify that two tables contain the same rows, including duplicates, without shuffling either table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.identity import row_hash
from threatlake.session import run_concurrently


class ChecksumMismatchError(RuntimeError):
    """Raised when the written rows do not match the source rows."""


class Checksum(NamedTuple):
    """Row count and sum of row hashes, independent of row order and file layout."""

    rows: int
    total: int


def checksum(df: DataFrame) -> Checksum:
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash(df.columns).cast("decimal(28, 0)"))
    ).first()
    return Checksum(row_count, int(hash_sum or 0))


def verify_checksums(name: str, source_df: DataFrame, written_df: DataFrame) -> None:
    expected, actual = run_concurrently(
        source_df.sparkSession,
        lambda: checksum(source_df),
        lambda: checksum(written_df),
    )
    if expected != actual:
        raise ChecksumMismatchError(
            f"the {actual.rows} rows written for {name} are not the {expected.rows} that were read"
        )
