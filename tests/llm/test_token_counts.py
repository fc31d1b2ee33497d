"""Test prefix token-count tables against encoding each prefix separately with the `tokenizers` library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import conflicting_columns_preserved, documents, random_text
from tests.support import read_rows, rows
from threatlake.llm import queries
from threatlake.llm.queries import COUNTING_TOKENIZER
from threatlake.llm.token_counts import (
    PrefixCounter,
    max_prefix_length,
    token_count,
    truncate_to_budget,
    with_prefix_tokens,
)
from threatlake.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_str(read_tokenizer(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter(read_tokenizer(COUNTING_TOKENIZER))


def test_prefix_counts_are_exact_around_whitespace_contractions_and_special_tokens(
    counter, count
):
    rng = random.Random(1)
    parts = [
        *"   \n\n\t\r\xa0\x85\u2003\u3000\x1c'.<|1é中😀",
        "'re",
        "'ll",
        "'s",
        "v",
        "e",
        "the",
        "ing",
    ]
    parts += ["<|endoftext|>", "<|endof", "international", "2024", "-" * 9]
    texts = ["".join(rng.choices(parts, k=10)) for _ in range(1500)] + [
        "-" * 200,
        "a" * 200,
        " " * 70,
    ]
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.tables(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(text=st.text(max_size=30))
def test_prefix_counts_are_exact_for_arbitrary_text(counter, count, text):
    assert counter.tables(pa.array([text])).to_pylist() == [
        [count(text[:end]) for end in range(len(text) + 1)]
    ]


def test_token_budget_lookups_use_stored_prefix_table(spark, count, tmp_path):
    text = "An international agreement, 😀 signed."
    with_prefix_tokens(documents(spark, [(1, text)]), COUNTING_TOKENIZER).write.parquet(
        f"{tmp_path}/tables"
    )
    prefix_table = F.col("prefix_tokens")
    budget = F.col("budget")
    result_df = (
        spark.read.parquet(f"{tmp_path}/tables")
        .withColumn("budget", F.explode(F.lit([0, 1, 2, 5, 99])))
        .select(
            budget,
            token_count(prefix_table, budget),
            max_prefix_length(prefix_table, budget),
            truncate_to_budget("text", prefix_table, budget),
        )
    )
    for limit, n_tokens, prefix_length, truncated in result_df.collect():
        assert n_tokens == count(text[:limit])
        assert prefix_length == max(
            end for end in range(len(text) + 1) if count(text[:end]) <= limit
        )
        assert truncated == text[:prefix_length]
    assert count("An internation") > count("An international")


def test_edge_case_rows(spark, count):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, random_text(100_000, 1)),
        (None, "x" * 100_000),
    ]
    prefix_df = with_prefix_tokens(documents(spark, edge_cases), COUNTING_TOKENIZER)
    counts_df = prefix_df.select(
        "doc_id", F.size("prefix_tokens"), token_count(F.col("prefix_tokens"))
    )
    assert rows(counts_df) == [
        (doc_id, len(text or "") + 1, count(text)) for doc_id, text in edge_cases
    ]
    assert conflicting_columns_preserved(prefix_df.where("doc_id < 4"))
    assert rows(with_prefix_tokens(documents(spark, []), COUNTING_TOKENIZER)) == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_tokens(documents(spark, []), "word_bpe_49k.json")


def test_job_matches_tokenizer_library(spark, sample_dir, count):
    doc_rows = read_rows(sample_dir, "documents")
    sizes = [
        (row["doc_id"], len(row["text"].encode()), count(row["text"]))
        for row in doc_rows
    ]
    assert rows(queries.document_tokens(spark, sample_dir)) == sorted(
        (*size, size[2] > 512) for size in sizes
    )
