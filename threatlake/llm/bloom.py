"""A size-bounded Bloom filter, built with Spark and queried inside Python workers.

It lets a task drop most rows that cannot match a table too large to broadcast. It has no false negatives, so the
downstream join or count stays exact: a saturated filter only produces more false positives.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 32 * 1024 * 1024
BITS_PER_KEY = 32

# Each key sets four bits in one 64-bit word. Four 6-bit fields of the key select the bits; the rest selects the word.
_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24
# The extra words use little memory and nearly eliminate false positives for small key sets.
_SPARE_WORDS = 8191


@dataclass(frozen=True, eq=False)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_BYTES) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of well-distributed 64-bit hashes. Scans the input twice."""
        keys = keys.toDF("key")
        words = np.zeros(
            min(
                keys.count() * BITS_PER_KEY // 64 + _SPARE_WORDS, max(max_bytes // 8, 1)
            ),
            np.int64,
        )
        mask = reduce(
            Column.bitwiseOR,
            (F.expr(f"shiftleft(1L, int(key >> {shift} & 63))") for shift in _SHIFTS),
        )
        word_index = F.shiftrightunsigned("key", _WORD_SHIFT) % len(words)
        word_masks = (
            keys.groupBy(word_index.cast("int").alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        mask = reduce(
            np.bitwise_or, (np.uint64(1) << (keys >> shift & 63) for shift in _SHIFTS)
        )
        return self.words[(keys >> _WORD_SHIFT) % len(self.words)] & mask == mask
