"""Vectorized hashing of the context patterns around text spans.

A context pattern is a placeholder for the span plus its adjacent tokens, such as `me at _` or `number : _`. Tokens are
runs of letters, runs of digits and single symbols. Patterns are case-insensitive, treat all numbers as the same token,
and must contain at least one word.
"""

import sys
from collections.abc import Sequence

import numpy as np

from threatlake.llm.batches import mix64

# The (before, after) token counts of each context pattern, and the tokens' maximum character distance from the span.
CONTEXT_SHAPES = ((2, 0), (3, 0), (1, 1), (0, 2))
MAX_CONTEXT_CHARS = 64
NO_PATTERN = 0

_SPACE, _SIGN, _JOINER, _LETTER, _DIGIT = range(5)
_TOKEN_CONNECTORS = "@./+-"
_HASH_BASE = 0x9E3779B97F4A7C15
_NUMBER, _GAP = np.uint64(1), np.uint64(2)


class CharacterTable:
    """Lookup tables of the character class (`kinds`) and lowercase form (`lower`) of every code point."""

    def __init__(self):
        self.lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self.lower.copy().view("U1")
        self.kinds = np.full(len(characters), _SIGN, np.uint8)
        for kind, predicate in (
            (_SPACE, np.strings.isspace),
            (_LETTER, np.strings.isalnum),
            (_DIGIT, np.strings.isdecimal),
        ):
            self.kinds[predicate(characters)] = kind
        self.kinds[ord("_")], self.kinds[list(_TOKEN_CONNECTORS.encode())] = (
            _LETTER,
            _JOINER,
        )
        uppercase = np.flatnonzero(np.strings.istitle(characters))
        self.lower[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        self.lower[ord("ς")] = ord("σ")


class TextBuffer:
    """Concatenated texts, padded so that no context pattern crosses between them. Spans are offsets into the buffer."""

    def __init__(self, texts: Sequence[str], char_table: CharacterTable):
        padding = " " * (MAX_CONTEXT_CHARS + 1)
        self.offsets = np.cumsum(
            [len(padding), *(len(text) + len(padding) for text in texts)]
        )[:-1]
        self._points = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._kinds = kinds = char_table.kinds[self._points]
        self._powers = np.cumprod(np.full(len(kinds), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(self._powers * char_table.lower[self._points])

        boundaries = (
            np.flatnonzero(
                (kinds[1:] != kinds[:-1])
                | (kinds[1:] == _SIGN)
                | (kinds[1:] == _JOINER)
            )
            + 1
        )
        self.token_starts = boundaries[kinds[boundaries] != _SPACE]
        self._token_ends = boundaries[kinds[boundaries - 1] != _SPACE]
        self._is_word = kinds[self.token_starts] == _LETTER
        self._tokens = self.hashes(self.token_starts, self._token_ends)
        self._tokens[kinds[self.token_starts] == _DIGIT] = _NUMBER

    def rows(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent rolling hash of each span's lowercased text."""
        inverse_power = np.uint64(pow(_HASH_BASE, -len(self._powers), 2**64))
        return mix64(
            (self._sums[ends - 1] - self._sums[starts - 1])
            * self._powers[-starts]
            * inverse_power
        )

    def stretches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all spans of `length` characters that do not begin or end mid-word."""
        starts = self.token_starts[self.token_starts + length < len(self._kinds)]
        mid_word = [
            np.minimum(self._kinds[offset - 1], self._kinds[offset]) >= _LETTER
            for offset in (starts, starts + length)
        ]
        starts = starts[~(mid_word[0] | mid_word[1])]
        return starts, starts + length

    def compounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all words, merging those joined by `@./+-` and keeping a leading `@`."""
        starts, ends = (
            (np.flatnonzero(np.diff(self._kinds >= _LETTER)) + 1).reshape(-1, 2).T
        )
        ends_compound = np.minimum.reduceat(self._kinds, starts) < _JOINER
        starts = starts[np.roll(ends_compound, 1)]
        return starts - (self._points[starts - 1] == ord("@")), ends[ends_compound]

    def wordings(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one row per span with its context pattern hash for each of `CONTEXT_SHAPES`, or `NO_PATTERN`."""
        before = np.searchsorted(self._token_ends, starts, "right")
        after = np.searchsorted(self.token_starts, ends)
        patterns = np.empty((len(starts), len(CONTEXT_SHAPES)), np.uint64)
        for shape_index, (left, right) in enumerate(CONTEXT_SHAPES):
            pattern_hash = np.zeros(len(starts), np.uint64)
            has_word = False
            for offset in range(-left, right + 1):
                token_indices = before + offset if offset < 0 else after + offset - 1
                pattern_hash = mix64(
                    pattern_hash
                    + (
                        self._tokens.take(token_indices, mode="clip")
                        if offset
                        else _GAP
                    )
                )
                has_word = (
                    has_word | self._is_word.take(token_indices, mode="clip")
                    if offset
                    else has_word
                )
            is_valid = (
                has_word & (before >= left) & (after + right <= len(self._tokens))
            )
            if left:
                is_valid &= (
                    self.token_starts.take(before - left, mode="clip")
                    >= starts - MAX_CONTEXT_CHARS
                )
            if right:
                is_valid &= (
                    self._token_ends.take(after + right - 1, mode="clip")
                    <= ends + MAX_CONTEXT_CHARS
                )
            patterns[:, shape_index] = np.where(is_valid, pattern_hash, NO_PATTERN)
        return patterns
