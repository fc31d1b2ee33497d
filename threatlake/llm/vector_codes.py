"""Product quantization of embeddings to one byte per subvector, with codebooks trained by k-means (Lloyd's algorithm).

    codebooks = train(vectors_df)
    encoded_df = encode(vectors_df, codebooks)
    codebooks.save(spark, "/data/codebooks")

Components are converted to fixed point and all arithmetic uses integers, so the codebooks do not depend on
partitioning or summation order. Each iteration is one pass over all vectors: a task assigns its batches with
`dual_tree.assign` and emits only a count and a sum per centroid. Vectors are never shuffled.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm import dual_tree
from threatlake.llm.batches import from_flat_bytes, to_flat_bytes
from threatlake.llm.tables import temp_column_name
from threatlake.llm.vectors import as_matrix, is_finite
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table

DEFAULT_SUBVECTORS = 16
DEFAULT_CODEBOOK_SIZE = 64
DEFAULT_ROUNDS = 2
DEFAULT_SCALE = 256

_MAX_CODEBOOK_SIZE = 256
_MAX_INTEGER = 2**62
_WIDE_DECIMAL_TYPE = pa.decimal128(38, 0)
_CODEBOOK_SCHEMA = "part int, entries array<array<bigint>>, scale bigint, sha256 string"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subvector. `entries[part, entry]` is a fixed-point centroid, scaled by `scale`."""

    entries: np.ndarray
    scale: int = DEFAULT_SCALE

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def can_encode(self, embedding: Column | str = "embedding") -> Column:
        return _has_dimension(embedding, self.dimension)

    def sha256(self) -> str:
        """Return a checksum of the centroids. Store it with the codes, which are only valid for these codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per subvector, so that later jobs can encode and decode vectors."""
        digest = self.sha256()
        rows = [
            (part, entries, self.scale, digest)
            for part, entries in enumerate(self.entries.tolist())
        ]
        spark.createDataFrame(rows, _CODEBOOK_SCHEMA).repartition(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load saved codebooks. Raise `ValueError` if the table is empty or does not match its stored checksum."""
        rows = sorted(spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).collect())
        if rows:
            entries = np.array([row.entries for row in rows], np.int64)
            codebooks = cls(
                entries if entries.size else entries.reshape(len(rows), 0, 0),
                rows[0].scale,
            )
            if {row.sha256 for row in rows} == {codebooks.sha256()}:
                return codebooks
        raise ValueError(f"{path} does not hold one complete set of codebooks")

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code, mapping each integer to the midpoint of its quantization interval.

        Return null if the code is null, or if it comes from other codebooks and has the wrong length or an
        out-of-range centroid index.
        """
        parts, entries, _ = self.entries.shape

        @F.arrow_udf("array<double>")
        def reconstruct(codes: pa.Array) -> pa.Array:
            data, byte_offsets = to_flat_bytes(codes)
            is_valid = np.diff(byte_offsets) == parts
            centroid_ids = data[byte_offsets[:-1][is_valid, None] + np.arange(parts)]
            is_valid[np.flatnonzero(is_valid)] = in_range = (
                centroid_ids < entries
            ).all(axis=1)
            components = (
                self.chosen(centroid_ids[in_range]).ravel() + 0.5
            ) / self.scale
            offsets = pa.array(
                np.append(0, np.cumsum(is_valid)) * self.dimension, pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, components, mask=pa.array(~is_valid)
            )

        return reconstruct(code)

    def chosen(self, codes: np.ndarray) -> np.ndarray:
        """Look up the centroids for a single code, or for each row of a code matrix."""
        return self.entries[np.arange(len(self.entries)), codes]

    def assignments(self, fixed_point: np.ndarray) -> Iterator[dual_tree.Assignment]:
        """Yield the nearest-centroid assignments of a batch of fixed-point vectors, one subvector at a time."""
        return map(
            dual_tree.assign,
            np.split(fixed_point, len(self.entries), axis=1),
            self.entries,
        )


def train(
    vectors_df: DataFrame,
    parts: int = DEFAULT_SUBVECTORS,
    entries: int = DEFAULT_CODEBOOK_SIZE,
    rounds: int = DEFAULT_ROUNDS,
    scale: int = DEFAULT_SCALE,
) -> Codebooks:
    """Train a codebook for each of `parts` contiguous, equal-sized subvectors of the rows `(vec_id, embedding)`.

    Each component x is converted to floor(scale * x), clipped to [-2^62, 2^62]. Centroids are initialized from the
    vectors with the smallest ids, so there are fewer than `entries` centroids if there are fewer vectors. Each
    iteration assigns every subvector to its nearest centroid, breaking ties by lowest index, and updates each centroid
    to the floor of its cluster mean. Centroids of empty clusters are unchanged.

    A vector is excluded if it is null or empty, has a null or non-finite component, or does not have the most common
    dimension divisible by `parts` (ties go to the larger dimension). All other rows are used, including duplicates.
    Null ids sort last and equal ids are ordered by embedding. If there are no valid vectors, the codebooks are empty.
    Other columns are ignored.
    """
    if min(parts, entries, scale) < 1 or entries > _MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"parts, entries and scale must be positive, with at most {_MAX_CODEBOOK_SIZE} entries"
        )
    dimension = _most_common_dimension(vectors_df, parts)
    if not dimension:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    valid_df = vectors_df.select("vec_id", "embedding").where(
        _has_dimension("embedding", dimension)
    )
    seed_vectors = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()["embedding"]
    )
    codebooks = Codebooks(
        np.stack(np.split(_to_fixed_point(seed_vectors, scale), parts, axis=1)), scale
    )
    return refine_codebooks(valid_df, codebooks, rounds)


def refine_codebooks(
    vectors_df: DataFrame, codebooks: Codebooks, rounds: int = DEFAULT_ROUNDS
) -> Codebooks:
    """Continue training existing codebooks on the vectors they can encode, for example after data drift.

    Training stops early once an iteration changes no centroid. If no vector can be encoded, the codebooks are
    unchanged. Previously encoded vectors must be re-encoded.
    """
    embeddings_df = vectors_df.select("embedding").where(codebooks.can_encode())
    for _ in range(rounds if codebooks.dimension else 0):
        previous = codebooks
        codebooks = _update_codebooks(codebooks, embeddings_df)
        if np.array_equal(previous.entries, codebooks.entries):
            break
    return codebooks


def encode(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the rows whose `embedding` can be encoded, adding `code` (one byte per subvector) and `error`.

    The quantization error is the squared distance between the fixed-point vector and its centroids, or null if it
    overflows 64 bits. Duplicate rows are preserved and empty input gives empty output. All input columns are kept,
    except that existing `code` and `error` columns are overwritten.
    """

    @F.arrow_udf("code binary, error bigint")
    def quantize(embeddings: pa.Array) -> pa.Array:
        fixed_point = _to_fixed_point(embeddings, codebooks.scale)
        codes = np.column_stack(
            [assignment.nearest for assignment in codebooks.assignments(fixed_point)]
        ).astype(np.uint8)
        actual, decoded = dual_tree.cast_overflow_safe(
            fixed_point, codebooks.chosen(codes).reshape(fixed_point.shape)
        )
        errors = [
            error if error < 2**63 else None
            for error in dual_tree.squared_norms(actual - decoded).tolist()
        ]
        packed = from_flat_bytes(
            codes.ravel(),
            np.arange(0, codes.size + 1, codes.shape[1]),
            pa.large_binary(),
        )
        return pa.StructArray.from_arrays(
            [packed.cast(pa.binary()), pa.array(errors, pa.int64())], ["code", "error"]
        )

    temp_col = temp_column_name()
    encoded_df = vectors_df.where(codebooks.can_encode()).withColumn(
        temp_col, quantize("embedding")
    )
    return encoded_df.withColumns(
        {"code": F.col(temp_col).code, "error": F.col(temp_col).error}
    ).drop(temp_col)


def with_label_errors(encoded_df: DataFrame) -> DataFrame:
    """Return `(vec_id, code, error, label, label_error)`, where `label_error` is the total error of the row's label.

    This shows which classes of vectors are quantized poorly. Null labels form one group. A total is null if it
    overflows 64 bits.
    """
    keyed_df = as_table(
        encoded_df.select(
            "vec_id",
            "code",
            "error",
            "label",
            F.to_json(F.struct("label")).alias("class"),
        )
    )
    total_error = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    totals_df = keyed_df.groupBy("class").agg(
        total_error.alias("label_error"), F.count("*").alias("rows")
    )
    return salted_join(keyed_df, totals_df, "class", "rows").drop("class", "rows")


def _has_dimension(embedding: Column | str, dimension: int) -> Column:
    return (
        F.lit(dimension > 0) & (F.size(embedding) == dimension) & is_finite(embedding)
    )


def _most_common_dimension(vectors_df: DataFrame, parts: int) -> int:
    length = F.size("embedding")
    counts_df = (
        vectors_df.where((length > 0) & (length % parts == 0) & is_finite())
        .groupBy(length.alias("length"))
        .count()
    )
    return counts_df.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0


def _to_fixed_point(embeddings: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    limit = _MAX_INTEGER / scale
    return np.floor(np.clip(as_matrix(embeddings), -limit, limit) * scale).astype(
        np.int64
    )


def _update_codebooks(codebooks: Codebooks, embeddings_df: DataFrame) -> Codebooks:
    """Run one k-means iteration. The driver collects at most one row per centroid component, whatever the input size."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(codebooks.entries.shape, np.int64)
        sums = np.zeros(codebooks.entries.shape, object)
        for batch in filter(len, batches):
            for part, assignment in enumerate(
                codebooks.assignments(
                    _to_fixed_point(batch["embedding"], codebooks.scale)
                )
            ):
                counts[part] += assignment.counts[:, None]
                sums[part] += assignment.sums.astype(object)
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": cells,
                "count": counts.flat[cells],
                "sum": pa.array(sums.flat[cells], _WIDE_DECIMAL_TYPE),
            }
        )

    partial_sums_df = embeddings_df.mapInArrow(
        aggregate_partition, "cell bigint, count bigint, sum decimal(38, 0)"
    )
    centroids = codebooks.entries.copy()
    for cell, count, total in (
        partial_sums_df.groupBy("cell").agg(F.sum("count"), F.sum("sum")).collect()
    ):
        centroids.flat[cell] = int(total) // count
    return replace(codebooks, entries=centroids)
