"""A bidirectional FM-index over word ids, for enumerating the distinct phrases of a text without scanning it.

The Burrows-Wheeler transform (BWT) sorts all suffixes of a text and records the word preceding each. The occurrences
of a phrase then form one interval, whose length is the phrase count and whose words are its left extensions. The BWT
of the reversed text gives the right extensions in the same way. A phrase is represented by two intervals of equal
length, and extending it on either side narrows both (Lam et al., "High throughput short read alignment via
bi-directional BWT", 2009).

Phrases are short, so suffixes are sorted only by their first `depth` words (Schindler, "A fast block-sorting algorithm
for lossless data compression", 1997). This makes the cost independent of how repetitive the text is.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np

from threatlake.llm.batches import positions_within_groups

# Terminates a text segment. Never part of a phrase.
SEPARATOR_ID = 0


class Side(IntEnum):
    LEFT = 0
    RIGHT = 1

    @property
    def opposite(self) -> "Side":
        return Side(1 - self)


@dataclass(frozen=True)
class PhraseBatch:
    """Phrases of equal length: one row of word ids each, their counts, and their interval starts indexed by `Side`."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Extensions:
    """Phrases that extend a parent phrase by one word on the given `side`. `parents` are row indices into `shorter`.

    `skipped` is the number of the parent's occurrences that have a smaller word id on that side.
    """

    shorter: PhraseBatch
    side: Side
    parents: np.ndarray
    added: np.ndarray
    counts: np.ndarray
    skipped: np.ndarray

    @cached_property
    def words(self) -> np.ndarray:
        parts = [self.added[:, None], self.shorter.words[self.parents]]
        return np.hstack(
            parts if self.side is Side.LEFT else parts[::-1], dtype=np.int32
        )

    def where(self, mask: np.ndarray) -> "Extensions":
        columns = (self.parents, self.added, self.counts, self.skipped)
        return Extensions(
            self.shorter, self.side, *(column[mask] for column in columns)
        )


class Index:
    """The BWTs of a text and of its reverse, indexed by `Side`. Phrases of up to `depth` words can be extended."""

    def __init__(self, transforms: tuple[np.ndarray, np.ndarray], depth: int):
        self.transforms = transforms
        self.depth = depth
        self._size = len(transforms[0])
        self._occurrences = {}

    @classmethod
    def of(cls, text: np.ndarray, depth: int) -> "Index":
        """Index word ids ending in `SEPARATOR_ID`. The text is cyclic, so that separator also precedes it."""
        return cls(
            tuple(
                np.roll(ids, 1)[_build_suffix_array(ids, depth)]
                for ids in (text, text[::-1])
            ),
            depth,
        )

    def empty_phrase(self) -> PhraseBatch:
        return PhraseBatch(
            np.zeros((1, 0), np.int32),
            np.array([self._size]),
            np.zeros((2, 1), np.int64),
        )

    def extensions(self, phrases: PhraseBatch, side: Side) -> Extensions:
        """Return each phrase's one-word extensions on `side` by counting the distinct ids in its interval."""
        if phrases.words.shape[1] > self.depth:
            raise ValueError(
                f"the index extends only phrases of up to {self.depth} words"
            )
        positions = np.repeat(
            phrases.starts[side], phrases.counts
        ) + positions_within_groups(phrases.counts)
        keys = (
            np.repeat(np.arange(len(phrases.counts)) << 32, phrases.counts)
            | self.transforms[side][positions]
        )
        keys.sort()
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        parents = keys[group_starts] >> 32
        added = keys[group_starts] & 0xFFFFFFFF
        counts = np.diff(group_starts, append=len(keys))
        skipped = group_starts - (np.cumsum(phrases.counts) - phrases.counts)[parents]
        return Extensions(phrases, side, parents, added, counts, skipped).where(
            added != SEPARATOR_ID
        )

    def located(self, extensions: Extensions) -> PhraseBatch:
        """Compute both intervals of each extension, so that it can be extended further on either side.

        On the side of the new word, this is one backward search step. On the opposite side, the extensions of a
        phrase partition its interval in word id order.
        """
        side = extensions.side
        starts = extensions.shorter.starts[:, extensions.parents]
        starts[side] = np.searchsorted(
            self._occurrences_in(side), extensions.added << 32 | starts[side]
        )
        starts[side.opposite] += extensions.skipped
        return PhraseBatch(extensions.words, extensions.counts, starts)

    def find(self, words: list[int]) -> PhraseBatch:
        """Look up a phrase by its word ids. Return an empty batch if it does not occur in the text."""
        phrase = self.empty_phrase()
        for word in words:
            extensions = self.extensions(phrase, Side.RIGHT)
            phrase = self.located(extensions.where(extensions.added == word))
        return phrase

    def _occurrences_in(self, side: Side) -> np.ndarray:
        """Return the sorted (id, position) keys of one BWT, cached for LF mapping.

        A binary search counts all smaller ids plus the occurrences of the given id before the given position.
        """
        if side not in self._occurrences:
            self._occurrences[side] = np.sort(
                self.transforms[side].astype(np.int64) << 32 | np.arange(self._size)
            )
        return self._occurrences[side]


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Radix sort all positions by their next `depth` ids, packing as many ids per pass as fit in a 64-bit key."""
    id_bits = max(int(text.max()).bit_length(), 1)
    position_bits = len(text).bit_length()
    ids_per_pass = (64 - position_bits) // id_bits
    order = np.arange(len(text))
    ids = text.astype(np.uint64)
    for end in range(depth, 0, -ids_per_pass):
        keys = np.zeros_like(ids)
        for offset in range(max(end - ids_per_pass, 0), end):
            keys = keys << id_bits | np.roll(ids, -offset)
        keys = keys[order] << position_bits | np.arange(len(text), dtype=np.uint64)
        keys.sort()
        order = order[(keys & (1 << position_bits) - 1).view(np.int64)]
    return order
