"""Parse HTML listing pages into one untagged item per entry link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once
from threatlake.functions.text import url_origin, remove_first_occurrence
from threatlake.sources.collector import Collector, item
from threatlake.sources.html_links import extract_entry_links, has_entry_link
from threatlake.sources.tables import spread
from threatlake.vocabulary import LISTINGS

# Prefix patterns for the `href` of a listing entry and of any root-relative link, respectively.
FILE_LINK_PATTERN = r"/files/[0-9]+/"
SITE_LINK_PATTERN = r"/(?!/)"

# Characters that separate a link from its description: spaces, hyphens and em dashes.
_SEPARATORS = " -—"


def create_listing_collector(name: str, url: str, href_pattern: str) -> Collector:
    """Create a collector for a site whose entry links are root-relative and start with `href_pattern`.

    A page without entries counts as a failure, since it indicates a site redesign or a consent wall.
    """
    return Collector(
        name,
        "scrape",
        url,
        parse=lambda html, page_url: parse_listing(html, page_url, href_pattern),
        is_usable=lambda html: has_entry_link(html, href_pattern),
        format="html",
        unusable_outcome="no_entries",
    )


def parse_listing(html: Column, page_url: Column, href_pattern: str) -> Column:
    """Parse a page's entries into items with absolute URLs, or return null if it has none."""

    def build_item(link: Column, origin: Column) -> Column:
        url = F.concat(origin, link["href"])
        return item(
            title=link["title"],
            url=url,
            summary=_extract_description(link),
            external_id=url,
        )

    def build_items(links: Column) -> Column:
        items = bind_once(
            url_origin(page_url),
            lambda origin: F.transform(links, lambda link: build_item(link, origin)),
        )
        return F.when(F.size(links) > 0, items)

    return bind_once(extract_entry_links(html, href_pattern), build_items)


def extract_page_entries(
    pages_df: DataFrame, href_pattern: str = SITE_LINK_PATTERN
) -> DataFrame:
    """Extract the entries from a `(page_id, url, html)` table of web pages, numbered in page order."""
    valid_df = spread(
        pages_df.where(F.col("html").isNotNull() & F.col("url").rlike(r"\Ahttps?://"))
    )
    entries = F.posexplode(
        parse_listing(F.col("html"), F.col("url"), href_pattern)
    ).alias("item_pos", "item")
    return valid_df.select("page_id", entries).select(
        "page_id", "item_pos", "item.title", "item.url", "item.summary"
    )


def _extract_description(link: Column) -> Column:
    surrounding_text = F.btrim(
        remove_first_occurrence(link["container_text"], link["title"]),
        F.lit(_SEPARATORS),
    )
    return F.coalesce(surrounding_text, link["definition_text"], F.lit(""))


COLLECTOR = create_listing_collector(
    LISTINGS, "https://packetstormsecurity.com/files/", FILE_LINK_PATTERN
)
