"""Test sequence packing against naive first-fit bin packing, and check that token ids survive a round trip."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import documents, random_text
from tests.support import read_rows, rows
from threatlake.llm import packing, queries
from threatlake.llm.recipe import PACKING_TOKENIZER
from threatlake.llm.tokenizing import WordCache, read_tokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validated_sequence_lengths(pieces: list, max_length: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and fit within `max_length`."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= max_length - piece.length
            < max_length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        first_bin = next(
            bin_id for bin_id, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((first_bin, bin_loads[first_bin]))
        bin_loads[first_bin] += length
    assert list(zip(*packing.first_fit(lengths, 20))) == expected


def test_packs_longest_pieces_first_and_breaks_ties_by_doc_id_and_start(spark):
    pieces = [(9, 0, 2), (5, 4, 4), (5, 0, 4), (3, 8, 4), (7, 0, 6)]
    pieces_df = spark.createDataFrame(
        pieces, "doc_id bigint, start bigint, length bigint"
    ).selectExpr("*", "0 AS group")
    placements = rows(
        packing.pack(pieces_df, 10), "sequence_id", "offset", "doc_id", "start"
    )
    assert placements == [
        (0, 0, 7, 0),
        (0, 6, 3, 8),
        (1, 0, 5, 0),
        (1, 4, 5, 4),
        (1, 8, 9, 0),
    ]


@pytest.mark.parametrize(
    "kind", [PACKING_TOKENIZER, "byte_bpe_50k.json", "marks the start"]
)
def test_caching_encoder_matches_full_text_tokenization(kind):
    tokenizer = Tokenizer.from_str(
        read_tokenizer(kind if kind.endswith(".json") else "byte_bpe_50k.json")
    )
    if kind == "marks the start":
        tokenizer.normalizer = normalizers.Prepend("_")
    rng = random.Random(1)
    fragments = [
        *" " * 4,
        *"\n\t\r\xa0\x85\u2003\x1c\u0301ΣİßÉ中😀.1",
        "'re",
        "word",
        "ΟΔΟΣ",
        "<|endoftext|>",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=12)) for _ in range(2000))]
    encoder = packing.CachingEncoder(tokenizer.to_str())
    ids, offsets = encoder(pa.array(texts))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert encoder._by_word == kind.endswith(".json")


def test_word_cache_evicts_when_full_and_returns_correct_results():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or word.upper().encode(), max_bytes=2000
    )
    for seed in range(20):
        text = f"common {random_text(30, seed)}"
        assert cache(pa.array([text]))[0].tobytes().decode() == text.upper()
    assert cache_misses.count("common") == 1 and len(cache._words) < 100


def test_sequences_round_trip_all_rows_including_edge_cases(spark, ids_of):
    texts = [(i, random_text(i % 30, i)) for i in range(200)]
    texts += [
        (200, None),
        (None, "no id"),
        (201, random_text(20_000, 1)),
        (202, "a " * 63),
        *[(203, "same row")] * 3,
    ]
    pieces_df = packing.tokenize_and_split(
        documents(spark, texts), PACKING_TOKENIZER, 1, 64, pieces_per_group=500
    )
    packed_df = packing.pack(pieces_df, 64).cache()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 7, 64).collect()
    }
    assert sorted(validated_sequence_lengths(pieces, 64)) == sorted(
        row.n_tokens for row in sequences.values()
    )

    unpacked_tokens = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        unpacked_tokens.update(
            (piece.doc_id, piece.doc_tokens, *pos_and_id)
            for pos_and_id in enumerate(ids.tolist(), piece.start)
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in texts]
    assert unpacked_tokens == Counter(
        (doc_id, len(ids), *pos_and_id)
        for doc_id, ids in encoded
        for pos_and_id in enumerate(ids)
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_duplicate_rows_and_long_documents_do_not_skew_groups(spark):
    docs = documents(spark, [*[(1, "same row")] * 2000, (2, "a " * 16_000)])
    pieces_df = packing.tokenize_and_split(
        docs, PACKING_TOKENIZER, 1, 16, pieces_per_group=200
    )
    assert max(size for _, size in rows(pieces_df.groupBy("group").count())) < 250


def test_empty_input_produces_no_sequences(spark):
    packed_df = packing.pack(
        packing.tokenize_and_split(documents(spark, []), PACKING_TOKENIZER, 1)
    )
    assert rows(packing.assemble_sequences(packed_df, 0)) == []


def test_job_packs_every_token_once_with_little_padding(spark, sample_dir, ids_of):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    encoded = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_rows(sample_dir, "documents")
    }
    packed_token_counts = defaultdict(int)
    for piece in sorted(pieces):
        ids = encoded[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert np.mean(validated_sequence_lengths(pieces, 2048)) > 0.99 * 2048
