"""Test dual-tree assignment and product quantization against Lloyd's algorithm in pure Python integer arithmetic."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import conflicting_columns_preserved, embeddings
from tests.support import read_rows, rows, sha256
from threatlake.llm import dual_tree, queries, vector_codes

LABELLED_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and that centroid's index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_lloyd(
    vectors: list[list[float]],
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
) -> tuple[list, list, list]:
    """Return the codebooks, codes and quantization errors for the vectors, which must be sorted by ID."""
    subspace_dim = len(vectors[0]) // num_subspaces
    codebooks = []
    assignments = []
    for start in range(0, num_subspaces * subspace_dim, subspace_dim):
        points = [
            [math.floor(256 * x) for x in vector[start : start + subspace_dim]]
            for vector in vectors
        ]
        codebook = points[:num_centroids]
        for _ in range(num_iterations):
            cluster_ids = [nearest(point, codebook)[1] for point in points]
            clusters = [
                [
                    point
                    for point, cluster_id in zip(points, cluster_ids)
                    if cluster_id == n
                ]
                for n in range(len(codebook))
            ]
            codebook = [
                [sum(axis) // len(cluster) for axis in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append([nearest(point, codebook) for point in points])
    per_vector = list(zip(*assignments))
    return (
        codebooks,
        [bytes(n for _, n in matches) for matches in per_vector],
        [sum(d for d, _ in matches) for matches in per_vector],
    )


@pytest.mark.parametrize("seed", range(40))
def test_dual_tree_assignment_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    bound = (1, 3, 100, 2**61)[seed % 4]
    dim = rng.integers(1, 5)
    points, centroids = (
        rng.integers(-bound, bound, (rng.integers(1, max_size), dim))
        for max_size in (300, 40)
    )
    result = dual_tree.assign(points, centroids, leaf_points=(1, 4, 16)[seed % 3])
    expected = np.array(
        [nearest(point, centroids.tolist())[1] for point in points.tolist()]
    )
    assert result.nearest.tolist() == expected.tolist()
    for index in range(len(centroids)):
        cluster = points[expected == index].astype(object)
        assert (
            result.counts[index] == len(cluster)
            and result.sums[index].tolist() == cluster.sum(axis=0).tolist()
        )


def test_bounds_prune_most_distance_computations_and_all_for_tight_clusters():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-10_000, 10_000, (64, 4))
    assert (
        dual_tree.assign(rng.integers(-10_000, 10_000, (10_000, 4)), centroids).compared
        < 10_000 * 64 / 3
    )
    collinear_centroids = np.arange(64)[:, None] * [1000, 0]
    assert (
        dual_tree.assign(
            np.repeat(collinear_centroids, 64, 0) + rng.integers(0, 9, (4096, 2)),
            collinear_centroids,
        ).compared
        == 0
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_codebooks_and_codes_match_reference_regardless_of_partitioning(
    spark, partitions
):
    vectors = (np.random.default_rng(2).integers(-6, 6, (300, 6)) / 200).tolist()
    df = embeddings(spark, list(enumerate(vectors))[::-1]).repartition(partitions)
    codebooks = vector_codes.train(df, parts=3, entries=10, rounds=3)
    centroids, codes, errors = reference_lloyd(vectors, 3, 10, 3)
    assert codebooks.entries.tolist() == centroids
    assert rows(vector_codes.encode(df, codebooks), "vec_id", "code", "error") == [
        *zip(range(300), codes, errors)
    ]


def test_refining_saved_codebooks_matches_uninterrupted_training(spark, tmp_path):
    vectors = (np.random.default_rng(3).integers(-60, 60, (200, 4)) / 200).tolist()
    df = embeddings(spark, enumerate(vectors))
    vector_codes.train(df, parts=2, entries=5, rounds=1).save(
        spark, f"{tmp_path}/codebooks"
    )
    refined = vector_codes.refine_codebooks(
        df, vector_codes.Codebooks.load(spark, f"{tmp_path}/codebooks"), rounds=2
    )
    assert (
        refined.entries.tolist()
        == reference_lloyd(vectors, 2, 5, 3)[0]
        != reference_lloyd(vectors, 2, 5, 1)[0]
    )
    assert (
        vector_codes.refine_codebooks(df.where("false"), refined, rounds=10**6).sha256()
        == refined.sha256()
    )

    spark.read.parquet(f"{tmp_path}/codebooks").where("part = 1").write.parquet(
        f"{tmp_path}/half"
    )
    with pytest.raises(ValueError, match="complete"):
        vector_codes.Codebooks.load(spark, f"{tmp_path}/half")


def test_empty_codebooks_round_trip(spark, tmp_path):
    vector_codes.train(embeddings(spark, []), parts=3, scale=4).save(
        spark, f"{tmp_path}/codebooks"
    )
    loaded = vector_codes.Codebooks.load(spark, f"{tmp_path}/codebooks")
    assert (loaded.entries.shape, loaded.scale) == ((3, 0, 0), 4)


def test_decode_returns_quantization_bin_midpoints(spark):
    df = embeddings(spark, [(1, [0.5, -0.001]), (2, [0.25, 1.0])])
    codebooks = vector_codes.train(df, parts=2, scale=4)
    decoded_df = vector_codes.encode(df, codebooks).select("vec_id", codebooks.decode())
    assert rows(decoded_df) == [(1, [0.625, -0.125]), (2, [0.375, 1.125])]


def test_skewed_label_is_salted(spark, monkeypatch):
    monkeypatch.setattr("threatlake.operators.skew.ROWS_PER_SALT", 10)
    encoded_df = spark.range(90).selectExpr(
        "id AS vec_id", "X'00' AS code", "2L AS error", "if(id < 85, NULL, 7) AS label"
    )
    actual = rows(vector_codes.with_label_errors(encoded_df), "label", "label_error")
    assert Counter(actual) == {(None, 170): 85, (7, 10): 5}


def test_handles_invalid_vectors_nulls_duplicates_and_overflow(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
        [1.0] * 4,
    ]
    valid_rows = [
        (5, [0.0, 0.0], None),
        *[(6, [1.0, 0.5], "null")] * 2,
        (7, [-1.0, 0.25], None),
        (None, [2.0, 2.0], ""),
    ]
    df = embeddings(
        spark,
        [
            *((-n, vector, "a") for n, vector in enumerate(invalid_vectors)),
            *valid_rows[::-1],
        ],
        LABELLED_VECTOR_SCHEMA,
    )
    encoded_df = vector_codes.encode(df, vector_codes.train(df, parts=2, entries=2))
    _, codes, errors = reference_lloyd([vector for _, vector, _ in valid_rows], 2, 2, 2)
    label_errors = [
        errors[0] + errors[3],
        *[errors[1] + errors[2]] * 2,
        errors[0] + errors[3],
        errors[4],
    ]
    actual = rows(
        vector_codes.with_label_errors(encoded_df),
        "vec_id",
        "code",
        "error",
        "label_error",
    )
    assert actual == list(zip([5, 6, 6, 7, None], codes, errors, label_errors))
    assert conflicting_columns_preserved(encoded_df)

    overflow_df = embeddings(
        spark,
        [(1, [1e300], "a"), (2, [-1e300], "a"), (3, [0.0], "b")],
        LABELLED_VECTOR_SCHEMA,
    )
    encoded_df = vector_codes.with_label_errors(
        vector_codes.encode(
            overflow_df, vector_codes.train(overflow_df, parts=1, entries=1)
        )
    )
    assert rows(encoded_df, "vec_id", "error", "label_error") == [
        (1, None, None),
        (2, None, None),
        (3, 0, 0),
    ]

    empty_vector_df = embeddings(spark, [(1, [], "a")], LABELLED_VECTOR_SCHEMA)
    codebooks = vector_codes.train(empty_vector_df)
    assert (
        rows(
            vector_codes.with_label_errors(
                vector_codes.encode(empty_vector_df, codebooks)
            )
        )
        == []
    )
    assert codebooks.sha256() == sha256("")


def test_compressed_vectors_job_matches_reference(spark, sample_dir):
    input_rows = sorted(
        read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    centroids, codes, errors = reference_lloyd(
        [row["embedding"] for row in input_rows], 16, 64, 2
    )
    digest = sha256(",".join(map(str, np.ravel(centroids))))
    label_errors = Counter()
    for row, error in zip(input_rows, errors):
        label_errors[row["label"]] += error
    expected = [
        (r["vec_id"], code.hex(), e, label_errors[r["label"]], digest)
        for r, code, e in zip(input_rows, codes, errors)
    ]
    assert rows(queries.compressed_vectors(spark, sample_dir)) == expected


def test_decode_returns_null_for_invalid_codes(spark):
    codebooks = vector_codes.Codebooks(np.arange(12).reshape(2, 3, 2), scale=2)
    codes = [b"\x02\x00", None, b"", b"\x00\x01\x02", b"\x00\x03", b"\x00\x01"]
    encoded_df = spark.createDataFrame(
        list(enumerate(codes)), "n int, code binary"
    ).coalesce(1)
    decoded = [vector for _, vector in rows(encoded_df.select("n", codebooks.decode()))]
    assert decoded == [
        [2.25, 2.75, 3.25, 3.75],
        None,
        None,
        None,
        None,
        [0.25, 0.75, 4.25, 4.75],
    ]
