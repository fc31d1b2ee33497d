"""XML parsing that `from_xml` does not support: recovering items from malformed feeds and expanding DTD entities."""

import sys
from collections.abc import Callable
from xml.parsers import expat
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEM_PATH = ["rss", "channel", "item"]
_FIELDS = ("title", "link", "guid")


def parse_items_before_error(body: Column) -> Column:
    """Return `(title, link, guid)` for each complete item before the first parse error; empty for well-formed XML."""

    @F.arrow_udf(f"array<struct<{', '.join(f'{name} string' for name in _FIELDS)}>>")
    def recover_items(bodies: pa.Array) -> pa.Array:
        recovered_items = [
            _recover_complete_items(text or "") for text in bodies.to_pylist()
        ]
        return pa.array(
            recovered_items,
            pa.list_(pa.struct([(name, pa.string()) for name in _FIELDS])),
        )

    return recover_items(body)


def expand_doctype_entities(body: Column) -> Column:
    """Return the XML's elements and text with declared entities expanded, or null if it is malformed.

    External entities are never fetched, and the parser rejects excessive entity expansion (billion laughs).
    """

    @F.arrow_udf("string")
    def expand_entities(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(_expand_entities, bodies.fill_null("").to_pylist()), pa.string()
        )

    return expand_entities(body)


def _read(body: str, start: Callable, end: Callable, text: Callable) -> bool:
    """Call the tag and text handlers up to the first parse error, and return whether parsing succeeded.

    External entity references are treated as errors because their content is never loaded.
    """
    parser = expat.ParserCreate()
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (start, end, text)
    parser.ExternalEntityRefHandler = lambda *_: False
    parser.buffer_text = True
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return False
    return True


def _expand_entities(body: str) -> str | None:
    parts = []
    is_well_formed = _read(
        body,
        start=lambda tag, _attributes: parts.append(f"<{tag}>"),
        end=lambda tag: parts.append(f"</{tag}>"),
        text=lambda text: parts.append(escape(text, {"\r": "&#13;"})),
    )
    return "".join(parts) if is_well_formed else None


def _recover_complete_items(body: str) -> list[dict]:
    tag_stack = []
    text_buffer = []
    fields = {}
    items = []

    def handle_start(tag: str, _attributes: dict) -> None:
        if tag_stack == _ITEM_PATH:
            text_buffer.clear()
        tag_stack.append(tag)

    def handle_end(tag: str) -> None:
        if tag_stack == _ITEM_PATH:
            items.append(fields.copy())
            fields.clear()
        tag_stack.pop()
        if tag_stack == _ITEM_PATH and tag in _FIELDS:
            fields.setdefault(tag, "".join(text_buffer))

    return [] if _read(body, handle_start, handle_end, text_buffer.append) else items
