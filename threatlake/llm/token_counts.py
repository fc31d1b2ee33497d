"""Compute exact token counts for every prefix of a text in a single dynamic programming pass.

A token sequence is a valid byte-pair encoding if and only if every adjacent pair of tokens, encoded in isolation,
yields the same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The last token of a prefix
is therefore the unique token ending there that can follow the last token of the remaining shorter prefix, and the
token count is that of the shorter prefix plus one. Once the counts are stored, length, truncation and token budget
queries are array lookups in the JVM.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile
from operator import eq, sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threatlake.llm import tokenizing
from threatlake.llm.batches import to_flat_bytes, cache_per_worker, text_slices

_CACHE_ENTRIES = 2**19
# The only pre-tokenizer pieces that split in two when truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def with_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a `prefix_tokens` array whose element i (0-based) is the token count of the first i characters of `text`.

    Requires a byte-level BPE tokenizer. No special tokens are added; any that appear in the text count as one token
    each. Null or empty text yields `[0]`, and text is never truncated. Rows are processed independently, so duplicate
    rows and null ids pass through, and empty input yields empty output. An existing `prefix_tokens` column is
    replaced; all other columns are preserved.
    """
    tokenizer_json = tokenizing.read_tokenizer(tokenizer_file)
    _require_byte_level(tokenizer_json)
    get_counter = cache_per_worker(docs.sparkSession, PrefixCounter, tokenizer_json)

    @F.arrow_udf("array<int>")
    def prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                get_counter().tables(texts[rows]) for rows in text_slices(texts)
            )

    return docs.withColumn("prefix_tokens", prefix_tokens("text"))


def token_count(prefix_counts: Column, max_chars: Column | None = None) -> Column:
    """Return the token count of the full text, or of its first `max_chars` characters if given."""
    return (
        F.element_at(prefix_counts, -1)
        if max_chars is None
        else F.get(prefix_counts, F.least(max_chars, F.size(prefix_counts) - 1))
    )


def max_prefix_length(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix that fits the token budget.

    Counts are not monotonic (appending a character can lower the count), so every prefix is checked.
    """
    return F.array_max(
        F.transform(
            prefix_counts, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
        )
    )


def truncate_to_budget(
    text: Column | str, prefix_counts: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of the text that fits the token budget."""
    return F.left(text, max_prefix_length(prefix_counts, budget))


def _require_byte_level(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        not tokenizing.preserves_special_tokens(Tokenizer.from_str(tokenizer_json)),
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError(
            "prefix counts need a plain byte-level BPE tokenizer with the standard split pattern"
        )


class PrefixCounter:
    """Computes prefix token counts. The tokenizer maps each byte to a character, so pieces and tokens are strings."""

    def __init__(self, tokenizer_json: str):
        tokenizer = tokenizing.load_tokenizer(tokenizer_json)
        self._spell = tokenizing.make_plain_word_normalizer(tokenizer)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._encode = tokenizer.model.tokenize
        self._tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self._beginnings = {
            token[:end] for token in self._tokens for end in range(1, len(token) + 1)
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, tokenizing.get_special_tokens(tokenizer))) or '(?!)'})"
        )
        self._endings = lru_cache(_CACHE_ENTRIES)(self._endings)
        self._may_follow = lru_cache(_CACHE_ENTRIES)(self._may_follow)
        self._piece, self._state = "", ([0], [""], [""])
        self._steps = tokenizing.WordCache(self._word_steps)

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count at every character boundary of each text, starting with the empty prefix."""
        data, offsets = to_flat_bytes(texts)
        deltas, _ = self._steps(texts)
        cumulative = np.zeros(len(data) + 1, np.int32)
        np.cumsum(deltas.view(np.int16), dtype=np.int32, out=cumulative[1:])
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        prefix_counts = [
            cumulative[start : end + 1][is_char_boundary[start : end + 1]]
            - cumulative[start]
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, prefix_counts)], dtype=np.int32),
            np.concatenate(prefix_counts),
        )

    def _word_steps(self, word: str) -> bytes:
        """Return the token count delta for each byte of a word, packed as int16."""
        if piece := self._spell(word):
            counts = self._piece_counts(piece)
        else:
            self._extend_with_specials(counts := [0], word)
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend_with_specials(self, counts: list[int], word: str) -> None:
        """Append the token count after each byte, treating incomplete special tokens as ordinary text."""
        *parts, remainder = self._specials.split(word)
        for text, special_token in zip(parts[::2], parts[1::2]):
            text_end = len(counts) - 1 + len(text.encode())
            self._extend(counts, text + special_token)
            counts[-1] = counts[text_end] + 1
        self._extend(counts, remainder)

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count after each byte of ordinary text.

        A prefix pre-tokenizes into the same pieces as the full text, except in two cases that are recounted
        separately: trailing whitespace is a single piece, and an incomplete contraction is two pieces.
        """
        corrections = []
        prev_text = ""
        prev_base_count = 0
        for piece, (start, end) in self._split(text):
            position, base_count = len(counts) - 1, counts[-1]
            if prev_text.isspace() and text[start].isspace():
                corrections.append(
                    (
                        position + len(text[start].encode()),
                        prev_base_count,
                        prev_text + text[start],
                    )
                )
            elif piece in _LONG_CONTRACTIONS:
                corrections.append((position + 2, base_count, piece[:2]))
            counts += [base_count + count for count in self._piece_counts(piece)[1:]]
            prev_text = text[start:end]
            prev_base_count = base_count
        for position, base_count, suffix in corrections:
            counts[position] = base_count + sum(
                self._piece_counts(piece)[-1] for piece, _ in self._split(suffix)
            )

    def _piece_counts(self, piece: str) -> list[int]:
        """Compute the token count of each prefix of a piece by dynamic programming. Tokens never span pieces.

        Reuses the state for the prefix shared with the previous piece, since `WordCache` computes new words in sorted
        order. The returned list is only valid until the next call.
        """
        common_length = sum(takewhile(bool, map(eq, piece, self._piece)))
        counts, last_tokens, suffixes = self._state
        del (
            counts[common_length + 1 :],
            last_tokens[common_length + 1 :],
            suffixes[common_length + 1 :],
        )
        self._piece, match_suffixes, may_follow = piece, self._endings, self._may_follow

        for byte in piece[common_length:]:
            suffix, candidates = match_suffixes(suffixes[-1] + byte)
            for token, prev_index in candidates:
                if may_follow(last_tokens[prev_index], token):
                    break
            counts.append(counts[prev_index] + 1)
            last_tokens.append(token)
            suffixes.append(suffix)
        return counts

    def _endings(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest suffix that is a token prefix, and `(token, negative start index)` per suffix token."""
        suffixes = [
            text[start:]
            for start in range(len(text))
            if text[start:] in self._beginnings
        ]
        return suffixes[0], [
            (suffix, -len(suffix)) for suffix in suffixes if suffix in self._tokens
        ]

    def _may_follow(self, left: str, right: str) -> bool:
        return [token.value for token in self._encode(left + right)] == (
            [left, right] if left else [right]
        )
