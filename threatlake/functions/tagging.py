"""Extract, format and rank tags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once
from threatlake.functions.keyword_search import find_keywords
from threatlake.vocabulary import KEYWORDS

# Up to this many keywords, a separate search for each is faster than the single-pass trie. Results are identical.
SMALL_KEYWORD_LIST_THRESHOLD = 32


def keyword_tags(text: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Return the keywords that are substrings of the lowercased text, in list order; "laptop" matches `apt`."""
    if len(keywords) > SMALL_KEYWORD_LIST_THRESHOLD:
        return find_keywords(F.lower(text), keywords)
    return bind_once(
        F.lower(text),
        lambda lowered: F.filter(
            F.lit(list(keywords)), lambda keyword: lowered.contains(keyword)
        ),
    )


def cve_ids(text: Column) -> Column:
    """Extract the distinct CVE IDs mentioned in the text, uppercased."""
    matches = F.regexp_extract_all(text, F.lit(r"(?i)CVE-[0-9]{4}-[0-9]{4,}"), 0)
    return F.array_distinct(F.transform(matches, lambda cve_id: F.upper(cve_id)))


def distinct_tags(tags: Column | str) -> Column:
    """Remove nulls and duplicates from a tag array. Comparison is exact, and the empty string is a valid tag."""
    return F.array_distinct(F.array_compact(tags))


def format_tags(tags: Column | str) -> Column:
    """Join tags with commas, returning null rather than an empty string if there are none."""
    return F.when(F.size(tags) > 0, F.array_join(tags, ", "))


def level_number(name: Column | str, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a name in ordered `levels`, such as the severities, or null if it is absent."""
    return F.nullif(
        F.array_position(
            F.lit(list(levels)), F.col(name) if isinstance(name, str) else name
        ),
        F.lit(0),
    )


def level_name(position: Column, levels: Sequence[str]) -> Column:
    """Return the name at a 1-based position in `levels`; the inverse of `level_number`."""
    return F.try_element_at(F.lit(list(levels)), position.cast("int"))
