"""Test the FM-index and collocation mining against a reference n-gram counter."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import read_rows, rows
from threatlake.llm import collocations, hashed_counts, queries
from threatlake.llm.bloom import BloomFilter
from threatlake.llm.fm_index import SEPARATOR_ID, Index, Side
from threatlake.llm.phrase_index import PhraseIndex

TEXT_SCHEMA = "lang string, text string"
OUTPUT_COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def reference_ngram_counts(texts: list[tuple], max_words: int = 5) -> Counter:
    """Count n-grams of up to `max_words` words, keyed by (language, word tuple)."""
    counts = Counter()
    for lang, text in texts:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                phrases = zip(*(words[start:] for start in range(length)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(
    texts: list[tuple], min_count: int, top: int = 2000, percent: int = 100
) -> list[tuple]:
    counts = reference_ngram_counts(texts)
    totals = Counter()
    max_superphrase_count = Counter()
    ranked = {}
    candidates = [
        (lang, words, freq)
        for (lang, words), freq in counts.items()
        if len(words) > 1 and freq >= min_count
    ]
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    for lang, words, freq in candidates:
        for subphrase in {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        } - {words}:
            max_superphrase_count[lang, subphrase] = max(
                max_superphrase_count[lang, subphrase], freq
            )
    for lang, words, freq in candidates:
        if 100 * max_superphrase_count[lang, words] < percent * freq:
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * freq * totals[lang] // (x * y), k, x, y) for k, x, y in splits
            )
            ranked.setdefault(lang, []).append(
                (" ".join(words), freq, left, right, totals[lang], score)
            )
    for lang_rows in ranked.values():
        lang_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [
        (lang, rank, *row)
        for lang in sorted(ranked)
        for rank, row in enumerate(ranked[lang][:top], 1)
    ]


def random_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    fragments = [
        *["a ", "A ", "b\t", "é ", "É "] * 4,
        "new york city hall ",
        "😀",
        "Ａ ",
        "\xa0",
        "\0",
        " ",
        ".",
        "\v",
        ",!",
    ]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200))
    return [(rng.choice(["en", "de", "", "und", None]), text) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_bidirectional_extension_counts_every_phrase_in_any_order(seed):
    rng = random.Random(seed)
    word_ids = [SEPARATOR_ID, *rng.sample(range(1, 2 ** (4 + seed)), 3) * 3]
    text = [*rng.choices(word_ids, k=rng.randrange(400)), SEPARATOR_ID]
    index = Index.of(np.array(text, np.int32), depth=4)
    phrases = index.empty_phrase()
    for length in range(1, 6):
        extended = index.extensions(phrases, rng.choice(list(Side)))
        expected = Counter(
            words
            for words in zip(*(text[n:] for n in range(length)))
            if SEPARATOR_ID not in words
        )
        assert sorted(
            zip(map(tuple, extended.words.tolist()), extended.counts.tolist())
        ) == sorted(expected.items())
        phrases = index.located(extended)
    with pytest.raises(ValueError, match="up to 4 words"):
        index.extensions(phrases, Side.LEFT)


@pytest.mark.parametrize(("shard_bytes", "filter_bytes"), [(300, 2**20), (2**20, 8)])
def test_counts_are_exact_with_small_shards_or_saturated_bloom_filter(
    spark, monkeypatch, shard_bytes, filter_bytes
):
    monkeypatch.setattr("threatlake.llm.hashed_counts.HASHES_PER_RANGE", 2000)
    index = PhraseIndex.of(
        documents(spark, random_corpus(1), TEXT_SCHEMA), shard_bytes=shard_bytes
    )
    counts = reference_ngram_counts(random_corpus(1)).items()
    expected = sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts
        if count >= 4
    )
    assert rows(index.frequent_phrases(4, filter_bytes)) == expected
    assert (index.shards.count() > 30) == (shard_bytes == 300)


@pytest.mark.parametrize("max_words", [3, 7])
def test_long_phrases_are_pruned_unless_their_subphrases_are_frequent(
    spark, monkeypatch, max_words
):
    rng, hashes_per_pass = random.Random(4), []
    fillers = (" ".join(map(str, rng.choices(range(300), k=60))) for _ in range(100))
    texts = [
        ("en", f"{filler} all rights of this page are reserved {n}")
        for n, filler in enumerate(fillers)
    ]

    def spy_frequent_hashes(packed_df, min_count):
        hashes_per_pass.append(
            packed_df.selectExpr("sum(length(high)) div 2").first()[0]
        )
        return hashed_counts.frequent_hashes(packed_df, min_count)

    monkeypatch.setattr(
        "threatlake.llm.phrase_index.frequent_hashes", spy_frequent_hashes
    )
    index = PhraseIndex.of(documents(spark, texts, TEXT_SCHEMA), max_words)
    counts = reference_ngram_counts(texts, max_words)
    expected = sorted(
        (" ".join(words), count) for (_, words), count in counts.items() if count >= 5
    )
    assert rows(index.frequent_phrases(5), "phrase", "count") == expected
    assert (
        len(hashes_per_pass) == 1 + (max_words > 3)
        and sum(hashes_per_pass[1:]) < hashes_per_pass[0] / 50
    )


def test_extensions_returns_left_and_right_context_words(spark):
    index = PhraseIndex.of(
        documents(spark, random_corpus(2), TEXT_SCHEMA), shard_bytes=2000
    )
    expected = []
    for (lang, words), count in reference_ngram_counts(random_corpus(2), 3).items():
        sides = (("left", words[0], words[1:]), ("right", words[-1], words[:-1]))
        expected += [
            (lang, side, word, count)
            for side, word, rest in sides
            if rest == ("a", "é")
        ]
    assert expected and rows(index.extensions("A é")) == sorted(expected)
    assert rows(index.extensions("a stranger")) == []


@pytest.mark.parametrize(("top", "percent"), [(2000, 100), (7, 40)])
def test_collocations_match_reference(spark, top, percent):
    result_df = collocations.mine_collocations(
        documents(spark, random_corpus(3), TEXT_SCHEMA),
        min_count=3,
        top=top,
        subsumed_percent=percent,
    )
    assert rows(result_df, *OUTPUT_COLUMNS) == reference_collocations(
        random_corpus(3), 3, top, percent
    )


def test_long_text_is_split_across_shards_without_losing_phrases(spark):
    long_text = " ".join(text for _, text in random_corpus(5))
    texts = [
        ("de", "a b"),
        ("de", None),
        ("en", long_text),
        ("fr", ""),
        ("fr", "a b. a b"),
    ]
    index = PhraseIndex.of(
        documents(spark, texts, TEXT_SCHEMA).coalesce(1), shard_bytes=1000
    )
    expected = sorted(
        (lang, " ".join(words), count)
        for (lang, words), count in reference_ngram_counts(texts).items()
    )
    assert rows(index.frequent_phrases(1), "lang", "phrase", "count") == expected
    assert index.shards.count() > len(long_text.encode()) // 2000


def test_saved_index_partitions_are_mined_as_one_corpus(spark, tmp_path):
    for seed, partition in ((6, "2026/01"), (7, "2026/02")):
        PhraseIndex.of(documents(spark, random_corpus(seed), TEXT_SCHEMA)).save(
            str(tmp_path), partition
        )
    result_df = collocations.mine_collocations_from_index(
        PhraseIndex.load(spark, str(tmp_path)), min_count=5
    )
    assert rows(result_df, *OUTPUT_COLUMNS) == reference_collocations(
        random_corpus(6) + random_corpus(7), 5
    )


def test_drops_phrases_subsumed_by_a_longer_phrase(spark):
    texts = [("en", "New York City. In New York! York")] * 3
    result_df = collocations.mine_collocations(
        documents(spark, texts, TEXT_SCHEMA), min_count=3
    )
    assert rows(
        result_df, "rank", "phrase", "a", "score", "left_extension", "right_extension"
    ) == [
        (1, "new york city", 3, 3500, 0, 0),
        (2, "new york", 6, 2333, 3, 3),
        (3, "in new york", 3, 2333, 0, 0),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**12 + 1
    left = 3 * 10**12 + 7
    right = 10**12 + 3
    total_words = 9 * 10**14 + 11
    phrase_counts = [
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, freq),
    ]
    phrases_df = spark.createDataFrame(
        phrase_counts, "lang string, phrase string, words int, count bigint"
    )
    totals_df = spark.createDataFrame([("en", total_words)], "lang string, n bigint")
    assert rows(collocations.score_phrases(phrases_df, totals_df), "score") == [
        (1000 * freq * total_words // (left * right),)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    bloom = BloomFilter.of(keys_df.where("id < 10000").select("key"))
    might_contain = bloom.may_hold(keys_df.orderBy("id").toArrow()["key"].to_numpy())
    assert might_contain[:10_000].all() and might_contain[10_000:].mean() < 0.01


def test_edge_case_rows(spark):
    long_text = f"{random_text(5000, 1)} {'ha ' * 200_000} at the very end"
    texts = [
        (None, None),
        ("en", ""),
        ("fr", " .\n"),
        (None, "b a"),
        ("und", "b a. a b,a b"),
        *[("en", long_text)] * 2,
    ]
    result_df = collocations.mine_collocations(
        documents(spark, texts, TEXT_SCHEMA), min_count=2, top=50
    )
    assert rows(result_df, *OUTPUT_COLUMNS) == reference_collocations(texts, 2, 50)
    for empty_corpus in ([], texts[:3]):
        assert (
            rows(
                collocations.mine_collocations(
                    documents(spark, empty_corpus, TEXT_SCHEMA), max_words=2
                )
            )
            == []
        )


def test_job_matches_reference(spark, sample_dir):
    texts = [(row["lang"], row["text"]) for row in read_rows(sample_dir, "documents")]
    result_df = queries.phrase_collocations(spark, sample_dir)
    assert rows(result_df, *OUTPUT_COLUMNS) == reference_collocations(texts, 100) != []
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
