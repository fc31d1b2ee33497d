"""Test spherical-cap filters against exhaustive decoding, and near-duplicate search against all-pairs cosines."""

import itertools

import numpy as np
import pytest

from tests.llm.corpus import embeddings
from tests.support import read_rows, rows
from threatlake.llm import queries
from threatlake.llm.cap_filters import FilterBank, ProductCode, find_near_duplicates
from threatlake.llm.vectors import normalize_rows

LABELLED_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_near_duplicates(points: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(points)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(points))
    while not np.array_equal(
        component, propagated := np.where(adjacency, component, len(points)).min(axis=1)
    ):
        component = propagated
    return [
        (row, adjacency[row].sum() - 1, component[row], component[row] == row)
        for row in range(len(points))
    ]


def test_decode_returns_exactly_the_directions_above_threshold():
    rng = np.random.default_rng(1)
    code = ProductCode(3, 7, 4, rng)
    unit_vectors = normalize_rows(rng.standard_normal((50, 12)))
    codewords = code.scores(np.eye(12))
    directions = np.array(
        [
            codewords[[0, 1, 2], :, choice].sum(axis=0)
            for choice in itertools.product(range(7), repeat=3)
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    expected = np.argwhere(unit_vectors @ directions.T >= 0.5)
    assert (
        len(expected) > 100
        and np.column_stack(code.decode(unit_vectors, 0.5)).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    ("dimension", "filters"), [(2, 10**4), (64, 10**7), (64, 10**12), (300, 10**7)]
)
def test_pairs_at_threshold_share_a_filter_at_any_bank_size(dimension, filters):
    angles = np.random.default_rng(2).uniform(0, 2 * np.pi, 1000)
    axes = np.random.default_rng(3).permuted(
        np.tile(np.arange(dimension), (1000, 1)), axis=1
    )[:, :2]
    bank = FilterBank(dimension, filters, 0.98, 1e-4, seed=0)
    filter_hits = []
    for theta in (angles, angles + np.arccos(0.98)):
        sparse_vectors = np.zeros((1000, dimension))
        np.put_along_axis(
            sparse_vectors,
            axes,
            np.column_stack([np.cos(theta), np.sin(theta)]),
            axis=1,
        )
        filter_hits.append(set(zip(*bank.decode(sparse_vectors))))
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 998


def test_unrelated_vectors_rarely_share_a_filter():
    unit_vectors = normalize_rows(np.random.default_rng(4).standard_normal((4000, 64)))
    _, filter_ids = FilterBank(64, 256 * 4000, 0.98, 1e-4, seed=0).decode(unit_vectors)
    assert len(filter_ids) - len(np.unique(filter_ids)) < len(unit_vectors)


def test_edges_in_dense_clusters_chains_and_duplicates_are_counted_once_across_blocks(
    spark,
):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((150, 32))
    dense_cluster = centres[0] + 0.13 * rng.standard_normal((200, 32))
    chain = [
        np.cos(0.15 * step) * centres[1] + np.sin(0.15 * step) * centres[2]
        for step in range(12)
    ]
    pairs = centres[3:60] + 0.2 * rng.standard_normal((57, 32))
    points = rng.permutation(
        np.vstack(
            [
                centres,
                dense_cluster,
                chain,
                pairs,
                [dense_cluster[0]] * 100,
                3 * centres[60:70],
            ]
        )
    )
    labels = (rng.random(len(points)) < 0.1).astype(int)
    df = embeddings(
        spark, zip(range(len(points)), points, labels.tolist()), LABELLED_VECTOR_SCHEMA
    )
    assert rows(
        find_near_duplicates(df, within="label", block_size=40)
    ) == brute_force_near_duplicates(points, labels)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    singletons = [(vector, 1) for vector in [*invalid_vectors * 2, [1.0, 2.0, 0.0]]]
    singletons += [([1.0, 2.0], label) for label in (None, None, 2)]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    edge_cases = [
        *duplicates,
        (None, [1.0, 2.0], 1),
        *((vec_id, *row) for vec_id, row in enumerate(singletons, 10)),
    ]
    assert rows(
        find_near_duplicates(
            embeddings(spark, edge_cases, LABELLED_VECTOR_SCHEMA), within="label"
        )
    ) == [
        *((vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)),
        *((vec_id, 0, vec_id, True) for vec_id, _ in enumerate(singletons, 10)),
    ]
    assert rows(find_near_duplicates(embeddings(spark, []))) == []


def test_job_matches_brute_force(spark, sample_dir):
    records = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    points, labels = (
        np.array([row[name] for row in records]) for name in ("embedding", "label")
    )
    assert rows(
        queries.embedding_near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(points, labels)
