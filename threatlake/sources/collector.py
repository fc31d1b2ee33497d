"""The interface between a source of landed responses and the ingest job."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.schemas import ITEM_SCHEMA

SUCCESS_CONDITION = "fetch_error IS NULL AND status < 400"


@dataclass(frozen=True)
class Collector:
    """A source whose responses land as rows in `payloads`.

    `parse(body, request_key)` returns a response's items in document order, as an array of `item`
    structs, or null if the body is unusable. `is_usable(body)` validates the body without building items.
    Responses with a status in `skipped_statuses` are neither parsed nor counted as errors. A `watched_only`
    source performs domain lookups and produces items only for domains on the watchlist. The HTML `format`
    is processed in Python, as is the rare XML body with a DOCTYPE.
    """

    name: str
    type: str
    url: str
    parse: Callable[[Column, Column], Column]
    is_usable: Callable[[Column], Column]
    format: Literal["json", "xml", "html"] = "json"
    unusable_outcome: str = "malformed"
    skipped_statuses: tuple[int, ...] = ()
    watched_only: bool = False

    def limited_to(self, max_items: int) -> "Collector":
        """Return a copy of this collector that keeps only the first `max_items` items of each response."""
        return replace(
            self,
            parse=lambda body, request_key: F.slice(
                self.parse(body, request_key), 1, max_items
            ),
        )


def item(**fields: Column) -> Column:
    """Build a struct matching `schemas.ITEM_SCHEMA`. Missing fields default to null, and tags to an empty array."""
    unknown_fields = fields.keys() - set(ITEM_SCHEMA.names)
    if unknown_fields:
        raise ValueError(f"not fields of a record: {sorted(unknown_fields)}")
    empty_tags = F.expr("CAST(array() AS array<string>)")
    tags = (
        F.coalesce(fields["tags"].cast("array<string>"), empty_tags)
        if "tags" in fields
        else empty_tags
    )
    text_cols = [
        fields.get(name, F.lit(None)).cast("string").alias(name)
        for name in ITEM_SCHEMA.names
        if name != "tags"
    ]
    return F.struct(*text_cols, tags.alias("tags"))


def filter_successful_responses(payloads_df: DataFrame, source_name: str) -> DataFrame:
    """Return the given source's responses that have no fetch error or HTTP error."""
    return payloads_df.where(F.col("source_name") == source_name).where(
        SUCCESS_CONDITION
    )
