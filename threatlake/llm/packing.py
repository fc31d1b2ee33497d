"""Pack documents into training sequences using first-fit decreasing bin packing within independent random groups.

    pieces = tokenize_and_split(docs, "tokenizer.json", end_id=1)
    sequences = assemble_sequences(pack(pieces), pad_id=0)

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format data loaders memory-map.
"""

import math
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlake.llm.batches import (
    split_batches,
    from_flat_bytes,
    to_flat_bytes,
    cache_per_worker,
    positions_within_groups,
)
from threatlake.llm.tokenizing import (
    WordCache,
    preserves_special_tokens,
    load_tokenizer,
    make_plain_word_normalizer,
    read_tokenizer,
)
from threatlake.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 8192
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, draw bigint"
# Detects tokenizers that let whitespace affect the preceding tokens or that mark the start of a text.
_TOKENIZER_PROBE_TEXT = (
    'It is one of the\nlines.\n\nOf the  12 345 words:\n\t- "a b", (c);\nend '
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into pieces that fit in a sequence.

    Returns `(doc_id, start, length, ids, doc_tokens, group)`. A document is split only if it is longer than a
    sequence. Pieces are randomly assigned to groups of at most about `pieces_per_group`, so no source, long document
    or duplicate row can skew the group sizes.

    A null or empty text produces only the end id. Every row is treated as a document: duplicates are not removed,
    and a null `doc_id` stays null. An empty input returns no pieces. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    max_pieces = texts.agg(
        F.sum(1 + F.floor(F.zeroifnull(F.octet_length("text")) / sequence_tokens))
    ).first()[0]
    num_groups = math.ceil((max_pieces or 1) / pieces_per_group)
    get_encoder = cache_per_worker(
        docs.sparkSession, CachingEncoder, read_tokenizer(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_counts = Counter()
        partition_id = TaskContext.get().partitionId()

        def salt_hash(row_hash: int) -> int:
            """Give duplicate rows distinct hashes. A task retry produces the same hashes regardless of row order."""
            hash_counts[row_hash] += 1
            return (
                row_hash
                if hash_counts[row_hash] == 1
                else hash((row_hash, hash_counts[row_hash], partition_id))
            )

        for batch in split_batches(batches):
            ids, offsets = get_encoder()(batch["text"])
            doc_idx, columns = _split_into_pieces(
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                sequence_tokens,
            )
            salted_hashes = np.fromiter(
                map(salt_hash, batch["row_hash"].to_pylist()), np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    **columns,
                    "draw": salted_hashes[doc_idx],
                }
            )

    pieces = texts.withColumn("row_hash", F.xxhash64("doc_id", "text")).mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )
    group = F.pmod(F.xxhash64(F.lit(seed), "draw", "start"), num_groups).cast("int")
    return pieces.withColumn("group", group).drop("draw")


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, and drop `group`. Pieces are laid out contiguously from 0.

    Pieces of equal length are placed in order of `doc_id` and `start`. Other columns are passed through, so drop
    `ids` first if only the layout is needed. Existing `sequence_id` and `offset` columns are replaced.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(group["length"].to_pylist(), sequence_tokens)
        sequence_ids = (group["group"][0].as_py() << 32) + np.array(bins, np.int64)
        packed = group.drop_columns("group").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType([*pieces.drop("group").schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    repartitioned = pieces.repartitionById(
        get_shuffle_partitions(pieces.sparkSession), "group"
    )
    return repartitioned.groupBy("group").applyInArrow(pack_group, schema)


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into padded sequences, as `(sequence_id, ids, n_tokens, offsets, doc_ids)`.

    `offsets` holds the start of each piece. A sequence whose length is a power of two is not padded.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
            sequence_tokens
        )
        * _TOKEN_ID_DTYPE.itemsize
    )
    return grouped.select(
        "sequence_id",
        F.rpad(
            concatenated_ids,
            num_bytes.cast("int"),
            F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in, and return the bin indices and offsets.

    Uses a tournament tree whose leaves hold each bin's remaining capacity and whose internal nodes hold the maximum
    of their children, so one top-down pass finds the bin and one bottom-up pass updates the tree.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than a sequence of {capacity} tokens")
    num_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


class CachingEncoder:
    """Encodes texts to token ids, using a per-word cache if the tokenizer allows it and encoding directly otherwise."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._spell, self._merge = (
            make_plain_word_normalizer(self._tokenizer),
            self._tokenizer.model.tokenize,
        )
        self._memo = WordCache(self._encode)
        probe_matches = self._memo(pa.array([_TOKENIZER_PROBE_TEXT]))[
            0
        ].tobytes() == self._encode(_TOKENIZER_PROBE_TEXT)
        self._by_word = probe_matches and preserves_special_tokens(self._tokenizer)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text in it."""
        if self._by_word:
            data, byte_offsets = self._memo(texts)
        else:
            data, byte_offsets = to_flat_bytes(
                pa.array([self._encode(text or "") for text in texts.to_pylist()])
            )
        return data.view(np.uint32), byte_offsets // _TOKEN_ID_DTYPE.itemsize

    def _encode(self, text: str) -> bytes:
        if normalized := self._spell(text):
            return array("I", [token.id for token in self._merge(normalized)]).tobytes()
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _split_into_pieces(
    ids: np.ndarray, doc_tokens: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, dict]:
    """Split concatenated documents into pieces, and return each piece's source row index and the piece columns."""
    piece_counts = -(-doc_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = positions_within_groups(piece_counts) * max_tokens
    length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
    pieces = from_flat_bytes(
        ids.astype(_TOKEN_ID_DTYPE),
        np.append(0, np.cumsum(length)) * _TOKEN_ID_DTYPE.itemsize,
        pa.large_binary(),
    )
    return doc_idx, {
        "start": start,
        "length": length,
        "ids": pieces.cast(pa.binary()),
        "doc_tokens": doc_tokens[doc_idx],
    }
