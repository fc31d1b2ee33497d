"""Single-pass substring matching for thousands of keywords, evaluated in the JVM.

The keywords are compiled into a trie-based regex that matches the longest keyword at each position. Any other
keyword starting at that position is a prefix of the match and is resolved through a lookup table. Cost scales with
the text length and the number of matches, and barely with the number of keywords. As a native column expression,
it also works in streaming queries and inside `transform`, where Python UDFs are not supported.
"""

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trie nodes with more branches than this use a binary search over character ranges instead of a linear scan.
_MAX_LINEAR_BRANCHES = 4


def find_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return the keywords that are substrings of the text, in list order; null for null text. `keywords` must not be empty."""
    keyword_indices = defaultdict(list)
    for index, keyword in enumerate(keywords):
        keyword_indices[keyword].append(index)
    # Spark map lookups are linear scans, so hash the keywords into an array of small maps.
    buckets = [{} for _ in keyword_indices]
    for keyword in keyword_indices:
        prefix_indices = [
            index
            for end in range(len(keyword) + 1)
            for index in keyword_indices.get(keyword[:end], ())
        ]
        buckets[zlib.crc32(keyword.encode()) % len(buckets)][keyword] = prefix_indices
    prefix_table = _json_literal(buckets, "array<map<string, array<int>>>")
    keyword_array = _json_literal(list(keywords), "array<string>")

    longest_matches = F.array_distinct(
        F.regexp_extract_all(
            text, F.lit(f"(?=({_build_trie_pattern(sorted(keyword_indices))}))"), 1
        )
    )
    matched_indices = F.transform(
        longest_matches,
        lambda keyword: F.get(
            prefix_table, (F.crc32(keyword) % len(buckets)).cast("int")
        )[keyword],
    )
    return F.transform(
        F.sort_array(F.array_distinct(F.flatten(matched_indices))),
        lambda index: F.get(keyword_array, index),
    )


def _json_literal(value: list, schema: str) -> Column:
    """Build an array literal from a single JSON string; `lit` would send each element to the JVM separately."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a regex that finds the longest match among `words`, which must be sorted and distinct."""
    prefix = os.path.commonprefix(words)
    suffixes = [word[len(prefix) :] for word in words if word != prefix]
    branches = [
        (first_char, _build_trie_pattern(list(group)))
        for first_char, group in groupby(suffixes, lambda suffix: suffix[0])
    ]
    return _escape_regex(prefix) + (
        f"(?:{_build_alternation(branches)}{'|' if words[0] == prefix else ''})"
        if branches
        else ""
    )


def _build_alternation(branches: Sequence[tuple[str, str]]) -> str:
    """Build a regex alternation from `(first_char, pattern)` pairs."""
    if len(branches) <= _MAX_LINEAR_BRANCHES:
        return "|".join(pattern for _, pattern in branches)
    halves = branches[: len(branches) // 2], branches[len(branches) // 2 :]
    return "|".join(
        f"(?=[{_escape_regex(half[0][0])}-{_escape_regex(half[-1][0])}])(?:{_build_alternation(half)})"
        for half in halves
    )


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)
