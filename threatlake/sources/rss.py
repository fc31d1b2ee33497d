"""News feeds in RSS 2.0: one keyword-tagged item per `rss/channel/item`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once
from threatlake.functions.tagging import keyword_tags
from threatlake.functions.text import (
    first_non_empty,
    non_empty,
    null_to_empty,
    report_text,
    strip,
)
from threatlake.functions.times import feed_time_to_iso
from threatlake.sources.collector import Collector, item
from threatlake.vocabulary import KEYWORDS, NEWS_FEED

_TEXT_FIELDS = ("title", "link", "guid", "description", "summary", "pubDate")
ITEM_FIELDS = (*_TEXT_FIELDS, "category")
ITEM_SCHEMA = ", ".join(f"{name} array<string>" for name in ITEM_FIELDS)
XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_broken",
}

# Patterns for what XML allows around the root element: a declaration, a DOCTYPE, and `_MISC` (whitespace,
# comments and processing instructions).
_DECLARATION = (
    r"""<\?xml\s+version\s*=\s*(["'])[\w.-]*\1(?:\s+encoding\s*=\s*(["'])[A-Za-z][\w.-]*\2)?"""
    r"""(?:\s+standalone\s*=\s*(["'])(?:yes|no)\3)?\s*\?>"""
)
_DOCTYPE = r"<!DOCTYPE\s[^\[>]*+(?:\[.*?\]\s*)?>"
_MISC = r"(?:\s++|(?><!--.*?--)>|(?><\?(?!xml[\s?])[A-Za-z_][\w.:-]*+(?:\s.*?)??\?>))*+"
_PROLOG = rf"(?s)\A﻿?(?:{_DECLARATION})?{_MISC}(?:{_DOCTYPE}{_MISC})?<rss[\s>]"
_EPILOG = rf"(?s)</rss\s*>{_MISC}\z"
_ILLEGAL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def create_feed_collector(
    name: str, url: str, keywords: Sequence[str] = KEYWORDS
) -> Collector:
    """Create a collector for an RSS 2.0 feed."""
    return Collector(
        name,
        "rss",
        url,
        lambda body, _: parse_feed(body, keywords),
        is_feed,
        format="xml",
    )


def is_feed(body: Column) -> Column:
    """Return whether the entire body is well-formed XML with an `rss` root that contains a channel."""
    return _parse_entries(body, "guid array<string>").isNotNull()


def parse_feed(body: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Parse a feed into items. Return an empty array if it has none, or null if it is malformed."""
    entries = F.transform(_parse_entries(body, ITEM_SCHEMA), _strip_text_fields)
    return F.transform(entries, lambda entry: _build_item(entry, keywords))


def parse_item(element: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Build an item from a single element that was read with `ITEM_SCHEMA`."""
    return bind_once(
        _strip_text_fields(element), lambda entry: _build_item(entry, keywords)
    )


def _parse_entries(body: Column, item_schema: str) -> Column:
    """Parse the feed inside a wrapper element, since `from_xml` ignores the root's name and any content after it."""
    prolog = F.regexp_substr(body, F.lit(_PROLOG))
    passes_precheck = body.rlike(_EPILOG) & ~body.rlike(_ILLEGAL_CHARACTER)
    root = F.when(passes_precheck, F.substr(body, F.length(prolog) - len("<rss")))
    schema = f"rss array<struct<channel array<struct<item array<struct<{item_schema}>>>>>>, _broken string"

    def flatten_channels(document: Column) -> Column:
        channels = F.get(document["rss"], 0)["channel"]
        items_per_channel = F.transform(
            channels, lambda channel: F.coalesce(channel["item"], F.array())
        )
        return F.when(
            document["_broken"].isNull() & (F.size(document["rss"]) == 1),
            F.flatten(items_per_channel),
        )

    return bind_once(
        F.from_xml(
            F.concat(F.lit("<body>"), root, F.lit("</body>")), schema, XML_OPTIONS
        ),
        flatten_channels,
    )


def _strip_text_fields(entry: Column) -> Column:
    text_cols = [strip(F.get(entry[name], 0)).alias(name) for name in _TEXT_FIELDS]
    return F.struct(*text_cols, entry["category"].alias("category"))


def _build_item(entry: Column, keywords: Sequence[str]) -> Column:
    summary = first_non_empty(entry["description"], entry["summary"])
    return item(
        title=null_to_empty(entry["title"]),
        url=non_empty(entry["link"]),
        summary=null_to_empty(summary),
        published_at=feed_time_to_iso(entry["pubDate"]),
        external_id=first_non_empty(entry["guid"], entry["link"]),
        raw_json=F.to_json(entry),
        tags=keyword_tags(report_text(entry["title"], summary), keywords),
    )


COLLECTOR = create_feed_collector(NEWS_FEED, "https://isc.sans.edu/rssfeed.xml")
