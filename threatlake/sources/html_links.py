"""Extract links and their surrounding text from HTML, which Spark's XML functions cannot parse."""

import re
import sys
from collections import Counter
from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.text import WHITE_SPACE

# Pickle this module by value, so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(["li", "div", "p"])
_LINK_FIELDS = ("href", "title", "container_text", "definition_text")

# Truncate references to eight digits, which is already beyond any code point; thousands would make the decoder raise.
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


def extract_entry_links(html: Column, href_pattern: str) -> Column:
    """Return the first link with non-empty text for each `href` that starts with the pattern, in page order.

    Each link includes the text of its nearest `li`, `div` or `p` ancestor or, if there is none, the text
    of the `dd` that follows its `dt`.
    """
    href_regex = re.compile(href_pattern)

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name} string' for name in _LINK_FIELDS)}>>"
    )
    def extract_links_udf(pages: pa.Array) -> pa.Array:
        links_per_page = [
            _parse_links(page, href_regex) if page else [] for page in pages.to_pylist()
        ]
        return pa.array(
            links_per_page,
            pa.list_(pa.struct([(name, pa.string()) for name in _LINK_FIELDS])),
        )

    return extract_links_udf(html)


def has_entry_link(html: Column, href_pattern: str) -> Column:
    """Return whether `extract_entry_links` would find a link. Parsing stops at the page's first entry."""
    href_regex = re.compile(href_pattern)

    @F.arrow_udf("boolean")
    def has_link_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                bool(page) and _FirstEntryParser(href_regex).is_in(page)
                for page in pages.to_pylist()
            ],
            pa.bool_(),
        )

    return has_link_udf(html)


class _Element:
    """An HTML element, stored as a range of the page's text fragments plus the context needed to describe its links."""

    __slots__ = (
        "tag",
        "start",
        "end",
        "container",
        "term",
        "definition",
        "undefined_terms",
    )

    def __init__(self, tag: str, start: int, parent: "_Element | None"):
        self.tag, self.start, self.end = tag, start, None
        self.container = self if tag in _CONTAINER_TAGS else parent and parent.container
        self.term = self if tag == "dt" else parent and parent.term
        self.definition = None
        self.undefined_terms = []


class _PageParser(HTMLParser):
    """A single-pass HTML parser. Unclosed elements end with their parent, and unmatched end tags are ignored."""

    def __init__(self, href_regex: re.Pattern):
        super().__init__()
        self.wanted = href_regex
        self.pieces = []
        self.pending = []
        self.anchors = []
        self.stack = [_Element("", 0, None)]
        self.open_tags = Counter()

    def read(self, page: str) -> None:
        self.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", page))
        self.close()
        self.end_piece()

    def text(self, element: _Element | None, separator: str) -> str | None:
        return element and separator.join(self.pieces[element.start : element.end])

    def end_piece(self, _markup: str = "") -> None:
        if self.pending:
            if fragment := "".join(self.pending).strip(WHITE_SPACE):
                self.pieces.append(fragment)
            self.pending.clear()

    handle_comment = handle_decl = handle_pi = unknown_decl = end_piece

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag not in ("script", "style"):
            self.pending.append(data)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.end_piece()
        if tag in _VOID_TAGS:
            return
        parent = self.stack[-1]
        element = _Element(tag, len(self.pieces), parent)
        self.stack.append(element)
        self.open_tags[tag] += 1
        if tag == "a" and self.wanted.match(href := dict(attrs).get("href") or ""):
            self.anchors.append((href, element))
        elif tag == "dt":
            parent.undefined_terms.append(element)
        elif tag == "dd":
            while parent.undefined_terms:
                parent.undefined_terms.pop().definition = element

    def handle_endtag(self, tag: str) -> None:
        self.end_piece()
        while self.open_tags[tag]:
            element = self.stack.pop()
            element.end = len(self.pieces)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


class _StopParsing(Exception):
    """Raised to stop parsing a page early."""


class _FirstEntryParser(_PageParser):
    def is_in(self, page: str) -> bool:
        with suppress(_StopParsing):
            self.read(page)
        return any(self.text(anchor, "") for _, anchor in self.anchors)

    def handle_endtag(self, tag: str) -> None:
        super().handle_endtag(tag)
        if self.anchors and self.text(self.anchors[-1][1], ""):
            raise _StopParsing


def _parse_links(page: str, href_regex: re.Pattern) -> list[tuple]:
    parser = _PageParser(href_regex)
    parser.read(page)
    links = {}
    for href, anchor in parser.anchors:
        if href not in links and (title := parser.text(anchor, "")):
            definition = (
                None if anchor.container else anchor.term and anchor.term.definition
            )
            links[href] = (
                href,
                title,
                parser.text(anchor.container, " "),
                parser.text(definition, " "),
            )
    return list(links.values())
