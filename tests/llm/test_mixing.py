"""Test mixing targets against worked examples and reference SQL, and copy counts against the sampling rates."""

from collections import Counter

import duckdb
import pytest
import xxhash

from tests.llm.corpus import conflicting_columns_preserved, documents, random_text
from tests.support import assert_same_rows, rows
from threatlake.llm import mixing, queries, queries_sql, recipe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_WEIGHT_SCHEMA = "source string, source_size bigint, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "Ａ", "😀", None]
    sources_df = spark.createDataFrame(
        [(name, 1) for name in reversed(names)], "source string, source_size bigint"
    )
    assert rows(
        mixing.assign_cyclic_weights(sources_df, (5, 2, 1)), "source", "weight"
    ) == list(zip(names, [5, 2, 1] * 3))


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    source_weights = [
        ("a", 10, 5.0),
        ("b", 150, 2.0),
        ("c", 840, 1.0),
        ("empty", 0, 5.0),
        ("unwanted", 0, None),
    ]
    sources_df = spark.createDataFrame(source_weights, SOURCE_WEIGHT_SCHEMA)
    targets = rows(
        mixing.compute_repetition_rates(sources_df, 1.5, 2), "source", "target"
    )
    assert [target for _, target in targets] == [20, 300, 1180, 0, 0]
    assert [
        row[1]
        for row in rows(
            mixing.compute_repetition_rates(sources_df, 9, 2), "source", "rate"
        )
    ] == [2, 2, 2, 0, 0]


def test_resampling_replicates_integer_rate_and_samples_fraction_deterministically(
    spark,
):
    rate_by_source = {"thinned": 0.25, "whole": 2.0, "repeated": 2.6}
    docs = documents(
        spark,
        [(n, "same text", [*rate_by_source, "unlisted"][n % 4]) for n in range(8000)],
        DOCUMENT_SCHEMA,
    )
    schema = "source string, source_size bigint, target double, rate double"
    rates_df = spark.createDataFrame(
        [(name, 4000, 4000 * rate, rate) for name, rate in rate_by_source.items()],
        schema,
    )
    mixed_rows = rows(mixing.resample_documents(docs, rates_df), "source", "doc_id")
    for name, rate in rate_by_source.items():
        copy_counts = Counter(doc_id for source, doc_id in mixed_rows if source == name)
        assert set(copy_counts.values()) <= {int(rate), int(rate) + 1}
        assert copy_counts.total() / 2000 == pytest.approx(rate, abs=0.04)
    assert {source for source, _ in mixed_rows} == set(rate_by_source)
    assert (
        rows(
            mixing.resample_documents(docs.repartition(5), rates_df), "source", "doc_id"
        )
        == mixed_rows
    )
    assert (
        rows(mixing.resample_documents(docs, rates_df, seed=1), "source", "doc_id")
        != mixed_rows
    )


def test_edge_case_rows(spark):
    edge_cases = [
        (1, None, "a"),
        (2, "", "empty"),
        (None, "x\xa0y\x0bz", "a"),
        *[(3, "p q", None)] * 2,
    ]
    edge_cases.append((4, random_text(200_000, 1), "b"))
    docs = documents(spark, edge_cases, DOCUMENT_SCHEMA)
    rates_df = recipe.compute_mix_rates(docs)
    expected_targets = [
        ("a", 2, 4),
        ("b", 200_000, 299_997),
        ("empty", 0, 0),
        (None, 4, 8),
    ]
    assert rows(rates_df, "source", "source_size", "target") == expected_targets
    mixed_df = mixing.resample_documents(docs, rates_df)
    assert (
        rows(mixed_df.where("source IS DISTINCT FROM 'b'"), "doc_id")
        == [(1,)] * 2 + [(3,)] * 4 + [(None,)] * 2
    )
    assert mixed_df.columns == docs.columns and conflicting_columns_preserved(mixed_df)
    empty_df = documents(spark, [], DOCUMENT_SCHEMA)
    assert (
        rows(mixing.resample_documents(empty_df, recipe.compute_mix_rates(empty_df)))
        == []
    )


def test_job_meets_targets_from_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    connection = duckdb.connect()
    connection.read_parquet(f"{sf_dir}/documents.parquet").create_view("documents")
    mixed_rows = queries.source_mix(spark, sf_dir).collect()
    assert_same_rows(
        [row[:4] for row in mixed_rows],
        connection.sql(queries_sql.MIX_TARGETS_SQL).fetchall(),
    )
    sampled_words = Counter()
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())
    for row in mixed_rows:
        row_hash = 42
        for part in (
            bytes(4),
            row.doc_id.to_bytes(8, "little"),
            texts[row.doc_id].encode(),
        ):
            row_hash = xxhash.xxh64_intdigest(part, row_hash)
        base_copies, fraction = divmod(row.target / row.source_size, 1)
        assert row.taken == row.size * (base_copies + (row_hash / 2**64 < fraction))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source_size, row.target] += row.taken
    assert all(
        word_count == pytest.approx(target, rel=0.2)
        for (_, target), word_count in sampled_words.items()
    )
    assert sampled_words.total() == pytest.approx(
        1.5 * sum(row.size for row in mixed_rows), rel=0.02
    )
