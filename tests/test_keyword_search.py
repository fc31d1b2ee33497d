"""Tests for multi-keyword search, using a naive loop as the reference implementation."""

import random
import time

from pyspark.sql import functions as F

from tests import bodies
from tests.support import rows
from threatlake.functions.tagging import keyword_tags
from threatlake.operators.sieve import build_bloom_filter
from threatlake.sources import rss


def words(count: int, alphabet: str, max_length: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(max_length // 4, max_length)))
        for _ in range(count)
    ]


def test_keyword_tags_matches_naive_loop_for_ten_thousand_keywords(spark):
    alphabet = "aaabbc .*|\\(]-^\né漢😀B"
    keywords = ["", *words(10_000, alphabet, 7, 1)]
    texts = ["", *words(200, alphabet, 80, 2)]
    texts_df = spark.createDataFrame(
        list(enumerate([*texts, None])), "id int, text string"
    )
    expected = [
        [keyword for keyword in keywords if keyword in text.lower()] for text in texts
    ]
    tagged_df = texts_df.coalesce(1).withColumn(
        "tags", keyword_tags(F.col("text"), keywords)
    )
    assert rows(tagged_df, "id", "tags") == list(enumerate([*expected, None]))


def test_runtime_scales_sublinearly_with_keyword_count(spark):
    texts_df = spark.range(0, 500, 1, 1).select(
        F.repeat(F.sha2(F.col("id").cast("string"), 512), 30).alias("text")
    )

    def measure_runtime(num_keywords: int) -> float:
        tagged_df = texts_df.select(
            keyword_tags(
                F.col("text"), words(num_keywords, "0123456789abcdef", 24, 3)
            ).alias("tags")
        )
        start_time = time.perf_counter()
        tagged_df.collect()
        return time.perf_counter() - start_time

    assert min(measure_runtime(10_000), measure_runtime(10_000)) < 15 * measure_runtime(
        100
    )


def test_parse_feed_supports_long_keyword_list(spark):
    items = rss.parse_feed(
        F.lit(bodies.feed("<title>Wiper 17</title>")),
        [f"wiper {n}" for n in range(100, 0, -1)],
    )
    assert rows(spark.range(1).select(items[0]["tags"])) == [(["wiper 17", "wiper 1"],)]


def test_list_exceeding_max_keywords_is_matched_in_multiple_passes(lake, monkeypatch):
    monkeypatch.setattr("threatlake.analytics.keywords.MAX_KEYWORDS", 2)
    for entity_id, name in enumerate([" Ab ", "ab", "b", "c d", "x", ""]):
        lake.add("entity_names", entity_id=entity_id, kind="malware", name=name)
    lake.observation("news", title="ABC", summary="def")
    assert rows(lake.run("listed_name_tags"), "tag") == [("ab",), ("b",), ("c d",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_bloom_filter(spark.range(1000))(F.col("id"))
    assert spark.range(1000).where(might_contain).count() == 1000
    assert spark.range(1000, 21_000).where(might_contain).count() < 300
