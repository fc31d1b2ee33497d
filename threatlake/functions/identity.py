"""Identity keys and hashes for deduplicating and comparing records."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.text import non_empty, null_to_empty


def identity_key() -> Column:
    """Return a record's deduplication key within its source: the external ID, falling back to `title|url`."""
    return F.coalesce(
        non_empty("external_id"), F.concat("title", F.lit("|"), null_to_empty("url"))
    )


def content_hash() -> Column:
    """Return the SHA-256 of `source_name|identity_key`. It hashes identity, not content, so it is stable across edits."""
    return F.sha2(F.concat("source_name", F.lit("|"), identity_key()), 256)


def row_hash(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit hash of the columns, for comparing rows without shuffling their full contents."""
    return F.xxhash64(
        *(col for name in columns for col in (F.isnull(name), F.col(name)))
    )
