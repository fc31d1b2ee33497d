"""Index a corpus as a table of FM-indexes, one per shard, and aggregate phrase counts across shards.

Shards are built as the input is read, so no text is shuffled. Each shard has its own word ids, and the same word in
two languages gets two ids. Across shards, a phrase is identified by a 64-bit hash of its words, so with
n distinct phrases the probability that a collision inflates a given count is n / 2^64.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.batches import split_batches, from_flat_bytes, to_flat_bytes, mix64
from threatlake.llm.bloom import MAX_BYTES, BloomFilter
from threatlake.llm.fm_index import SEPARATOR_ID, Extensions, Index, Side
from threatlake.llm.hashed_counts import PACKED_SCHEMA, HashRanges, frequent_hashes
from threatlake.scratch import as_table

MAX_WORDS = 5
SHORT_WORDS = 3
SHARD_BYTES = 4 * 1024 * 1024
UNDETERMINED_LANGUAGE = "und"

# Punctuation and line breaks delimit segments (pieces), and phrases never span them. Spaces and tabs only delimit words.
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_WORD_ENDS = b" \t"
_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(_PIECE_ENDS))
_ARRAY_DTYPES = {
    "word_langs": "i4",
    "word_lengths": "i4",
    "letters": "u1",
    "left": "i4",
    "right": "i4",
}
_SHARD_SCHEMA = ", ".join(
    [
        "langs array<string>, lang_words array<bigint>",
        *(f"{name} binary" for name in _ARRAY_DTYPES),
    ]
)
_PHRASE_SCHEMA = "lang string, phrase string"
# Each row holds an entire shard, so write one row per row group to read shards one at a time.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}
_ROWS_PER_BATCH = 65_536


@dataclass(frozen=True)
class PhraseIndex:
    """A sharded index that supports queries on phrases of up to `max_words` words."""

    shards: DataFrame
    max_words: int

    @classmethod
    def of(
        cls, docs: DataFrame, max_words: int = MAX_WORDS, shard_bytes: int = SHARD_BYTES
    ) -> "PhraseIndex":
        """Index the full `text` of each row under its `lang`, lowercasing ASCII letters only.

        A null language becomes `und`. Null and empty texts add no words, and duplicate rows each count. Long texts
        are split across shards at segment boundaries only. Empty input produces no shards. Other columns are ignored.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = (
                _Shard.of(batch, max_words - 1)
                for batch in _rebatch_by_size(batches, shard_bytes)
            )
            return (shard.as_row() for shard in shards if len(shard.spellings))

        texts = docs.select(
            F.ifnull(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE)).alias(
                "lang"
            ),
            "text",
        )
        shards_df = texts.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
            "number", F.xxhash64(F.monotonically_increasing_id())
        )
        return cls(as_table(shards_df, _SHARD_WRITE_OPTIONS), max_words)

    def save(self, folder: str, part: str) -> None:
        """Write the shards as a new partition of the index in `folder`, e.g. one month of a growing corpus."""
        self.shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(
            f"{folder}/max_words={self.max_words}/part={quote(part, '')}"
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, max_words: int = MAX_WORDS
    ) -> "PhraseIndex":
        """Load all partitions saved with this `max_words` as one index, equivalent to indexing their texts together."""
        shards = spark.read.schema(
            f"{_SHARD_SCHEMA}, number bigint, part string"
        ).parquet(f"{folder}/max_words={max_words}")
        return cls(
            shards.withColumn("number", F.xxhash64("part", "number")).drop("part"),
            max_words,
        )

    def word_totals(self) -> DataFrame:
        """Return the total word count per language as `(lang, n)`."""
        per_shard = self.shards.select(F.inline(F.arrays_zip("langs", "lang_words")))
        return per_shard.groupBy(F.col("langs").alias("lang")).agg(
            F.sum("lang_words").alias("n")
        )

    def frequent_phrases(
        self, min_count: int, filter_bytes: int = MAX_BYTES
    ) -> DataFrame:
        """Return `(lang, phrase, words, count)` for phrases and single words that occur at least `min_count` times.

        The first pass counts the hashes of all phrases of up to `SHORT_WORDS` words. A phrase cannot be more frequent
        than its subphrases, so the second pass only counts longer phrases whose short subphrases are all frequent.
        Each frequent phrase is then decoded by a single shard. Frequent hashes are broadcast as Bloom filters of at
        most `filter_bytes`; the count threshold and a join remove false positives.
        """
        depth = self.max_words - 1

        def broadcast_bloom_filter(keys: DataFrame) -> Broadcast:
            return self.shards.sparkSession.sparkContext.broadcast(
                BloomFilter.of(keys, filter_bytes)
            )

        frequent = self._frequent_hashes(1, min(SHORT_WORDS, self.max_words), min_count)
        if self.max_words > SHORT_WORDS:
            subphrase_filter = broadcast_bloom_filter(frequent.select("hash"))
            frequent = frequent.union(
                self._frequent_hashes(
                    SHORT_WORDS + 1, self.max_words, min_count, subphrase_filter
                )
            )
        phrase_filter = broadcast_bloom_filter(
            frequent.selectExpr("explode(array(hash, hash ^ shard))")
        )

        def decode_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _Shard.read(batches, depth):
                for phrases, hashes in shard.phrases(phrase_filter.value.may_hold):
                    assigned = np.flatnonzero(
                        phrase_filter.value.may_hold(
                            (hashes := hashes.view(np.int64)) ^ shard.number
                        )
                    )
                    yield from shard.spelled(
                        phrases.words[assigned],
                        hash=hashes[assigned],
                        shard=np.full(len(assigned), shard.number),
                    )

        decoded = self.shards.mapInArrow(
            decode_phrases, f"{_PHRASE_SCHEMA}, hash bigint, shard bigint"
        )
        phrase_counts = decoded.join(frequent, ["hash", "shard"])
        return as_table(
            phrase_counts.select(
                "lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "count"
            )
        )

    def extensions(self, phrase: str) -> DataFrame:
        """Return `(lang, side, word, count)` for the words immediately to the `left` and `right` of a phrase."""
        words = _words(pa.array([phrase]))[0]
        depth = self.max_words - 1
        if not 1 <= len(words) <= depth:
            raise ValueError(f"the index extends phrases of 1 to {depth} words")

        def count_extensions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _Shard.read(batches, depth):
                for lang in shard.langs:
                    matches = shard.index.find(shard.ids(lang, words))
                    for side in Side:
                        extensions = shard.index.extensions(matches, side)
                        sides = np.full(len(extensions.counts), side.name.lower())
                        yield from shard.spelled(
                            extensions.added[:, None],
                            count=extensions.counts,
                            side=sides,
                        )

        counts = self.shards.mapInArrow(
            count_extensions, f"{_PHRASE_SCHEMA}, count bigint, side string"
        )
        return counts.groupBy("lang", "side", F.col("phrase").alias("word")).agg(
            F.sum("count").alias("count")
        )

    @cached_property
    def _word_count(self) -> int:
        return (
            self.shards.select(F.explode("lang_words").alias("n"))
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )

    def _frequent_hashes(
        self,
        min_words: int,
        max_words: int,
        min_count: int,
        subphrase_filter: Broadcast | None = None,
    ) -> DataFrame:
        """Return `frequent_hashes` for phrases of `min_words` to `max_words` words, pruned by any `subphrase_filter`."""
        depth = self.max_words - 1
        ranges = HashRanges.sized_for(self._word_count * (max_words - min_words + 1))

        def emit_hash_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _Shard.read(batches, depth):
                by_length = (
                    shard.phrases(subphrase_filter.value.may_hold, SHORT_WORDS)
                    if subphrase_filter
                    else shard.phrases()
                )
                hash_counts = (
                    (keys, phrases.counts.astype(np.uint32))
                    for phrases, keys in islice(by_length, min_words - 1, max_words)
                )
                hashes, counts = map(np.concatenate, zip(*hash_counts))
                if len(hashes):
                    yield ranges.pack(shard.number, hashes, counts)

        return as_table(
            frequent_hashes(
                self.shards.mapInArrow(emit_hash_counts, PACKED_SCHEMA), min_count
            )
        )


@dataclass(frozen=True)
class _Shard:
    """An FM-index and its vocabulary. Word id n maps to position n - 1 in the vocabulary arrays."""

    langs: pa.Array
    word_langs: np.ndarray
    spellings: pa.Array
    index: Index
    number: int | None = None

    @classmethod
    def of(cls, batch: pa.RecordBatch, depth: int) -> "_Shard":
        words, row_indices, is_segment_end = _words(batch["text"])
        langs = batch["lang"].dictionary_encode()
        words = words.dictionary_encode()
        pairs = (
            langs.indices.to_numpy().astype(np.int64)[row_indices] << 32
            | words.indices.to_numpy()
        )
        pairs = pa.array(pairs).dictionary_encode()
        word_ids = np.insert(
            pairs.indices.to_numpy() + 1,
            np.append(np.flatnonzero(is_segment_end) + 1, len(pairs)),
            SEPARATOR_ID,
        )

        word_langs, word_indices = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        return cls(
            langs.dictionary,
            word_langs,
            words.dictionary.take(word_indices),
            Index.of(word_ids, depth),
        )

    def as_row(self) -> pa.RecordBatch:
        word_bytes, offsets = to_flat_bytes(self.spellings)
        occurrences = np.bincount(self.index.transforms[Side.LEFT])[1:]
        totals = np.bincount(self.word_langs, occurrences, len(self.langs)).astype(
            np.int64
        )
        arrays = zip(
            _ARRAY_DTYPES.items(),
            (self.word_langs, np.diff(offsets), word_bytes, *self.index.transforms),
        )
        list_columns = {"langs": [self.langs.to_pylist()], "lang_words": [totals]}
        return pa.record_batch(
            list_columns
            | {
                name: [values.astype(dtype).tobytes()]
                for (name, dtype), values in arrays
            }
        )

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch], depth: int) -> Iterator["_Shard"]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            arrays = (
                np.frombuffer(row[name].as_buffer(), dtype)
                for name, dtype in _ARRAY_DTYPES.items()
            )
            langs, lengths, word_bytes, *transforms = arrays
            vocabulary = from_flat_bytes(
                word_bytes, np.append(0, np.cumsum(lengths)), pa.large_string()
            )
            yield cls(
                row["langs"].values,
                langs,
                vocabulary,
                Index(tuple(transforms), depth),
                row["number"].as_py(),
            )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The hash of each (language, word) pair, consistent across shards."""
        return mix64(_hash_texts(self.langs))[self.word_langs] + _hash_texts(
            self.spellings
        )

    def ids(self, lang: pa.Scalar, words: pa.Array) -> list[int]:
        """Look up word ids in one language. Unknown words map to `SEPARATOR_ID`, which matches no phrase."""
        vocab_indices = np.flatnonzero(
            self.word_langs == self.langs.index(lang).as_py()
        )
        positions = pc.index_in(words, self.spellings.take(vocab_indices)).to_pylist()
        return [
            SEPARATOR_ID if position is None else vocab_indices[position] + 1
            for position in positions
        ]

    def hashed(self, word_ids: np.ndarray) -> np.ndarray:
        """Hash each row of word ids."""
        return reduce(
            lambda acc, ids: mix64(acc + self.word_hashes[ids - 1]),
            word_ids.T,
            np.uint64(0),
        )

    def phrases(
        self, hash_filter: Callable | None = None, subphrase_words: int | None = None
    ) -> Iterator[tuple[Extensions, np.ndarray]]:
        """Yield phrases and their hashes by increasing length, extending on alternating sides.

        Phrases whose hash fails the optional `hash_filter` are neither yielded nor extended. A phrase longer than
        `subphrase_words` is filtered on the one subphrase of that length that its parent does not contain.
        """
        parents = self.index.empty_phrase()
        for length in range(self.index.depth + 1):
            extensions = self.index.extensions(parents, Side(length % 2))
            filter_keys = hashes = self.hashed(extensions.words)
            if subphrase_words is not None and length >= subphrase_words:
                subphrase_slice = (
                    slice(subphrase_words)
                    if extensions.side is Side.LEFT
                    else slice(-subphrase_words, None)
                )
                filter_keys = self.hashed(extensions.words[:, subphrase_slice])
            if hash_filter is not None:
                extensions, hashes = (
                    extensions.where(mask := hash_filter(filter_keys)),
                    hashes[mask],
                )
            yield extensions, hashes
            if length < self.index.depth:
                parents = self.index.located(extensions)

    def spelled(
        self, word_ids: np.ndarray, **columns: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Decode rows of word ids into batches of `_PHRASE_SCHEMA`, appending the extra `columns`."""
        for start in range(0, len(word_ids), _ROWS_PER_BATCH):
            vocab_indices = word_ids[start : start + _ROWS_PER_BATCH].T - 1
            phrases = pc.binary_join_element_wise(
                *map(self._short_spellings.take, vocab_indices), " "
            )
            langs = self.langs.take(self.word_langs[vocab_indices[0]])
            extra_columns = {
                name: values[start : start + _ROWS_PER_BATCH]
                for name, values in columns.items()
            }
            yield pa.record_batch({"lang": langs, "phrase": phrases, **extra_columns})

    @cached_property
    def _short_spellings(self) -> pa.Array:
        return self.spellings.cast(pa.string())


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer consecutive rows and emit a batch whenever the buffer reaches `shard_bytes`."""
    buffer, chunk_bytes = [], max(shard_bytes // 8, 1)
    for batch in split_batches(
        (
            _split_long_texts(rows, chunk_bytes)
            for rows in split_batches(batches, chunk_bytes)
        ),
        chunk_bytes,
    ):
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _split_long_texts(batch: pa.RecordBatch, chunk_bytes: int) -> pa.RecordBatch:
    """If any text exceeds `chunk_bytes`, split rows at the first segment boundary in each window of that size."""
    data, offsets = to_flat_bytes(batch["text"])
    if np.diff(offsets).max(initial=0) <= chunk_bytes:
        return batch
    segment_ends = np.flatnonzero(_IS_PIECE_DELIMITER[data]) + 1
    split_offsets = np.union1d(
        offsets, segment_ends[np.diff(segment_ends // chunk_bytes, prepend=0) > 0]
    )
    langs = batch["lang"].take(
        np.searchsorted(offsets, split_offsets[:-1], "right") - 1
    )
    return pa.record_batch(
        [
            langs,
            from_flat_bytes(data, split_offsets, pa.large_string()).cast(
                batch["text"].type
            ),
        ],
        batch.schema,
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercased words, their row indices, and an end-of-segment flag for all but the last word."""
    data, offsets = to_flat_bytes(texts)
    is_word_byte = ~np.isin(np.arange(256), list(_PIECE_ENDS + _WORD_ENDS))[data]
    can_start_word = np.append(True, ~is_word_byte)
    can_start_word[offsets] = True
    is_word_start = is_word_byte & can_start_word[:-1]
    word_bytes = np.frombuffer(data[is_word_byte].tobytes().lower(), np.uint8)
    words = from_flat_bytes(
        word_bytes,
        np.flatnonzero(np.append(is_word_start[is_word_byte], True)),
        pa.large_string(),
    )

    word_starts = np.flatnonzero(is_word_start)
    first_word_indices = np.searchsorted(word_starts, offsets)
    is_segment_start = np.zeros(len(word_starts) + 1, bool)
    is_segment_start[first_word_indices] = True
    is_segment_start[
        np.searchsorted(word_starts, np.flatnonzero(_IS_PIECE_DELIMITER[data]))
    ] = True
    return (
        words,
        np.repeat(np.arange(len(texts)), np.diff(first_word_indices)),
        is_segment_start[1:-1],
    )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))
