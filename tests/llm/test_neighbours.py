"""Test vantage-point tree search against brute-force inner product search."""

from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import embeddings
from tests.support import read_rows, rows
from threatlake.llm import neighbours, queries
from threatlake.llm.neighbours import nearest_neighbours, recall


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_stride: int, k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            other_id: [*accumulate(map(mul, vectors[query_id], vectors[other_id]))][-1]
            for other_id in vectors
        }
        top_k = sorted(
            scores.keys() - {query_id},
            key=lambda other_id: (-scores[other_id], other_id),
        )[:k]
        results += [
            (query_id, rank, other_id, scores[other_id])
            for rank, other_id in enumerate(top_k, 1)
        ]
    return results


def clustered_unit_vectors(count: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.standard_normal((8, dimension))[rng.integers(8, size=count)]
    points += 0.5 * rng.standard_normal(points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("shape", ["unit", "any length", "ties and copies"])
def test_pruning_factor_one_is_exact_across_shards_and_blocks(spark, shape):
    points = clustered_unit_vectors(2500, 4)
    if shape == "any length":
        points *= np.random.default_rng(2).lognormal(0, 2, (len(points), 1))
    if shape == "ties and copies":
        points = np.round(points * 8)
        points[::3] = points[0]
    df = embeddings(spark, enumerate(points))
    result_df = nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), 25, factor=1, shard_components=3500
    )
    assert rows(result_df) == brute_force_neighbours(
        dict(enumerate(points.tolist())), 20, 25
    )


@pytest.mark.parametrize("spread", [0, 1e-3, 0.5])
def test_larger_pruning_factor_scans_fewer_vectors_regardless_of_norms(
    monkeypatch, spread
):
    points = clustered_unit_vectors(20_000, 6) * np.random.default_rng(2).lognormal(
        0, spread, (20_000, 1)
    )
    shard = pa.table({"vec_id": np.arange(20_000), "embedding": list(points)})
    original_scan = neighbours._BatchSearch._scan
    comparisons = {}

    def spy_scan(search, leaf, active_queries):
        comparisons[search.factor] = comparisons.get(search.factor, 0) + len(
            leaf
        ) * len(active_queries)
        original_scan(search, leaf, active_queries)

    monkeypatch.setattr(neighbours._BatchSearch, "_scan", spy_scan)
    for factor in (1, 1.5, 10):
        neighbours._search_shard(shard[:200], shard, 20, factor)
    assert comparisons[10] < comparisons[1.5] < comparisons[1] < 200 * 20_000 / 3


def test_results_are_independent_of_query_batch_size(monkeypatch):
    shard = pa.table(
        {"vec_id": np.arange(2000), "embedding": list(clustered_unit_vectors(2000, 6))}
    )
    single_batch_result = neighbours._search_shard(
        shard[:50], shard, 20, factor=1
    ).drop_columns("bar")
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 7)
    assert (
        neighbours._search_shard(shard[:50], shard, 20, factor=1).drop_columns("bar")
        == single_batch_result
    )


def test_default_factor_maintains_recall_under_heavy_pruning(spark):
    df = embeddings(spark, enumerate(clustered_unit_vectors(8000, 6)))
    query_df = df.where("vec_id % 100 = 0")
    exact_df, default_df, aggressive_df = (
        nearest_neighbours(df, query_df, 20, f)
        for f in (1, neighbours.PRUNING_FACTOR, 1000)
    )
    assert recall(aggressive_df, exact_df) < 0.9 < 0.95 <= recall(default_df, exact_df)


@pytest.mark.parametrize("dimension", [6, 64])
@pytest.mark.parametrize("lengths", ["one long", "one a little longer", "log-normal"])
def test_recall_with_unequal_norms_is_perfect_at_factor_one_and_high_by_default(
    lengths, dimension
):
    points = clustered_unit_vectors(6000, dimension)
    if lengths == "log-normal":
        points *= np.random.default_rng(2).lognormal(0, 0.5, (len(points), 1))
    else:
        points[-1] *= 3 if lengths == "one long" else 1.2
    inner_products = points[:100] @ points.T
    np.fill_diagonal(inner_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in enumerate(inner_products)
        for vec_id in np.argsort(-row)[:20]
    }

    shard = pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    for factor, min_recall in ((1, 1), (neighbours.PRUNING_FACTOR, 0.95)):
        actual = neighbours._search_shard(shard[:100], shard, 20, factor).to_pydict()
        assert len(
            expected.intersection(zip(actual["query_id"], actual["vec_id"]))
        ) >= min_recall * len(expected)


def test_queries_skip_most_shards_and_maintain_recall(spark, monkeypatch):
    points = clustered_unit_vectors(16_000, 6) * np.random.default_rng(2).lognormal(
        0, 0.2, (16_000, 1)
    )
    df = embeddings(spark, enumerate(points))
    original_search = neighbours._search_cells
    queries_per_cell = []

    def spy_search_cells(query_df, indexed_df, *args):
        queries_per_cell.append(
            query_df.count() / indexed_df.select("cell").distinct().count()
        )
        return original_search(query_df, indexed_df, *args)

    monkeypatch.setattr(neighbours, "_search_cells", spy_search_cells)
    result_df = nearest_neighbours(
        df, df.where("vec_id < 100"), 20, shard_components=3000
    )
    inner_products = points[:100] @ points.T
    np.fill_diagonal(inner_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in enumerate(inner_products)
        for vec_id in np.argsort(-row)[:20]
    }
    assert len(
        expected.intersection(rows(result_df, "query_id", "vec_id"))
    ) >= 0.95 * len(expected)
    assert sum(queries_per_cell) < 100 / 3


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    base_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [-2.0, 5.0]),
        (3, None),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = embeddings(
        spark, [*base_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert rows(nearest_neighbours(df, df.where("vec_id != 2"), 5)) == [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (3, 1, 2, 9.0),
        (3, 2, 1, -2.0),
    ]
    empty_df = embeddings(spark, [])
    assert (
        rows(nearest_neighbours(empty_df, df, 5))
        == rows(nearest_neighbours(df, empty_df, 5))
        == []
    )


def test_job_meets_recall_target_with_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(vectors, 20, 20)
    }
    actual = rows(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)
