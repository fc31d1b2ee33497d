"""Test that deduplication removes any number of duplicates and avoids shuffling rows with unique keys."""

import pytest
from pyspark.sql import DataFrame

from tests.metering import NO_BROADCAST_CONF, measure_execution
from tests.support import JOBS, configured, rows
from threatlake.operators import history, sieve
from threatlake.operators.copies import deduplicate_by_key

NUM_KEYS = 20_000
# Both rows of each duplicated key, plus headroom for one hot-key row per task and for false positives.
MAX_DUPLICATE_CANDIDATES = 2 * NUM_KEYS // 100 + 100


@pytest.fixture
def landed(spark) -> DataFrame:
    """Return rows where every 100th key is duplicated, one hot key has a third of all rows, and two keys are null."""
    key_dfs = [
        spark.range(NUM_KEYS),
        spark.range(0, NUM_KEYS, 100),
        spark.range(NUM_KEYS // 2).selectExpr("7L"),
    ]
    keys_df = (
        key_dfs[0]
        .union(key_dfs[1])
        .union(key_dfs[2])
        .union(spark.range(2).selectExpr("bigint(NULL)"))
    )
    return keys_df.selectExpr("'body ' || id AS body", "id")


@pytest.mark.parametrize(
    ("keys", "words", "moved"),
    [
        (1000, 1, 0),
        (10, 1000, MAX_DUPLICATE_CANDIDATES),
        (10, 1, NUM_KEYS + MAX_DUPLICATE_CANDIDATES),
    ],
)
def test_removes_duplicates_regardless_of_count_or_filter_saturation(
    spark, landed, monkeypatch, keys, words, moved
):
    monkeypatch.setattr(history, "MAX_BROADCAST_KEYS", keys)
    monkeypatch.setattr(sieve, "MAX_BROADCAST_WORDS", words)
    with configured(spark, NO_BROADCAST_CONF):
        deduplicated_df = deduplicate_by_key(landed, "id")
        assert measure_execution(spark, deduplicated_df.collect).rows_shuffled <= moved
    assert rows(deduplicated_df) == [
        *sorted((f"body {key}", key) for key in range(NUM_KEYS)),
        (None, None),
        (None, None),
    ]


def test_records_are_unchanged_when_duplicate_ids_cannot_be_broadcast(
    spark, sample_dir, monkeypatch
):
    expected = rows(JOBS["cve_records"](spark, sample_dir))
    monkeypatch.setattr(history, "MAX_BROADCAST_KEYS", -1)
    assert rows(JOBS["cve_records"](spark, sample_dir)) == expected != []
