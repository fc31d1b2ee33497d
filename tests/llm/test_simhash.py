"""Test SimHash fingerprints against a bitwise reference, and vantage-point search against brute-force Hamming distances."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import conflicting_columns_preserved, documents, random_text
from tests.support import configured, read_rows, rows
from threatlake.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def close(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return (
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= max_distance
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Two WORDS",
        "a b c d",
        "É\xa0é\x1cx \x0b\x0cy z",
        "a a a a b",
    ]
    texts.append(random_text(200_000, 1))
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert [value % 2**64 for _, value in rows(fingerprints_df)] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(("distance", "shard_size"), [(2, 400), (3, 10**6), (6, 37)])
def test_every_close_pair_is_found_once_across_shards(
    spark, monkeypatch, distance, shard_size
):
    monkeypatch.setattr(simhash, "_VISITORS_AT_ONCE", 150)
    rng = np.random.default_rng(1)
    values = rng.integers(-(2**63), 2**63, 1500)[
        np.maximum(rng.integers(-700, 1500, 5000), 0)
    ]
    for _ in range(3):
        values = values ^ (rng.integers(2, size=5000) << rng.integers(64, size=5000))
    values = np.unique(values)
    expected = [
        (values[a], values[b])
        for a, b in np.argwhere(np.triu(close(values, distance), 1))
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        pairs = simhash.find_close_pairs(
            spark.createDataFrame(pa.table({"value": values})), distance, shard_size
        ).toArrow()
    assert (
        sorted(map(tuple, np.sort(np.column_stack(pairs.columns)).tolist())) == expected
    )


def test_edge_case_rows(spark):
    text = random_text(3000, 1)
    other_text = random_text(50, 2)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " "),
        (5, text),
        (4, f"{text} more"),
        (None, text.title()),
        *[(6, other_text)] * 2,
    ]
    docs = documents(spark, [*edge_cases, (None, random_text(50, 3))])
    assert rows(simhash.near_duplicates(docs), "doc_id", "component_id") == [
        *[(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (6, 6)],
        *[(None, 4), (None, None)],
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert rows(deduplicated_df, "doc_id") == [(1,), (4,), (6,), (None,), (None,)]
    assert deduplicated_df.columns == docs.columns and conflicting_columns_preserved(
        deduplicated_df
    )
    assert rows(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_job_matches_brute_force(spark, sample_dir):
    doc_rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ids = component_ids = np.array([row["doc_id"] for row in doc_rows])
    fingerprints = np.array(
        [reference_fingerprint(row["text"]) for row in doc_rows], np.uint64
    )
    while not np.array_equal(
        component_ids,
        propagated_ids := np.where(
            close(fingerprints, 2), component_ids, ids.max()
        ).min(axis=1),
    ):
        component_ids = propagated_ids
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in zip(ids, fingerprints, component_ids)
    ]
    assert (
        len(set(component_ids)) < len(ids)
        and rows(queries.simhash_near_duplicates(spark, sample_dir)) == expected
    )
