"""Store token ids as Arrow files of fixed-length sequences for memory-mapped random access during training.

    write(docs, "tokenizer.json", end_id=1, folder="/data/tokens")
    ids, mask = TokenDataset("/data/tokens")[123_456]

Documents are concatenated in `doc_id` order and split into sequences. Files use the Arrow IPC file format (a stream
of record batches plus a footer with their offsets) and have one row per sequence:

    input_ids       fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them
    attention_mask  fixed-size list of bit-packed booleans: true for tokens, false for padding at the end of the file
    documents       list of (doc_id, offset, n_tokens) for the documents that start in the sequence

Documents never span files. The `manifest` Parquet table lists the files in order. Each task attempt uses unique file
names and only successful attempts are recorded in the manifest, so files orphaned by a lost executor are never read.
The manifest also stores each file's size and checksum, which `verify_files` uses to validate a copy of the folder.
"""

import io
import math
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import files
from threatlake.llm.batches import split_batches, from_flat_bytes, cache_per_worker
from threatlake.llm.packing import SEQUENCE_TOKENS, CachingEncoder
from threatlake.llm.tokenizing import load_tokenizer, read_tokenizer
from threatlake.operators.ordered import with_preceding_sum
from threatlake.scratch import as_table

DEFAULT_SEQUENCES_PER_BATCH = 256
DEFAULT_TOKENS_PER_FILE = 64 * 1024 * 1024
TEXT_BYTES_PER_TASK = 32 * 1024 * 1024
MAX_OPEN_FILES = 256

_FILE_STATS_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_sequences bigint, n_bytes bigint, crc32 bigint"
_WRITTEN = f"task int, number int, {_FILE_STATS_SCHEMA}"
_MANIFEST = f"{_FILE_STATS_SCHEMA}, first_token bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary, file string, sequence bigint, offset int"
_DOCUMENT_START_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int32(), "n_tokens": pa.int64()}
)
_WIDE_ID_DTYPE = np.dtype("<u4")
# Per-row shuffle overhead excluding the text, so that large numbers of empty texts are also spread across tasks.
_ROW_BYTES = 64
_READ_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TokenFileLayout:
    """Layout options for token files. A file is closed after the document that brings it to `file_tokens` or more."""

    sequence_tokens: int = SEQUENCE_TOKENS
    sequences_per_batch: int = DEFAULT_SEQUENCES_PER_BATCH
    file_tokens: int = DEFAULT_TOKENS_PER_FILE
    pad_id: int = 0

    def __post_init__(self):
        if min(self.sequence_tokens, self.sequences_per_batch, self.file_tokens) < 1:
            raise ValueError(
                "sequences, batches and files must hold at least one token"
            )


def write(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, write the ids to a new folder, and return its `manifest`.

    The folder must be accessible to all executors, on a file system that Arrow supports: a local mount, HDFS,
    S3 or GCS. Texts are range-partitioned by `doc_id` in a single shuffle, then encoded and written as a stream.

    Null or empty text produces only `end_id`, and long text spans as many sequences as needed. Every row is
    a document, including duplicates. Null ids sort last, and rows with the same id are ordered by text hash. Empty
    input yields an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_directory(spark, folder)
    folder_uri = files.qualify_path(spark, folder)
    tokenizer_json = read_tokenizer(tokenizer_file)
    max_token_id = max(
        *load_tokenizer(tokenizer_json).get_vocab().values(), end_id, layout.pad_id
    )
    id_dtype = np.promote_types(np.uint16, np.min_scalar_type(max_token_id))
    get_encoder = cache_per_worker(spark, CachingEncoder, tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
        for batch in split_batches(batches):
            ids, offsets = get_encoder()(batch["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield _Run(
                batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, runs in groupby(
            _assign_runs_to_files(encode_batches(batches), layout.file_tokens),
            lambda pair: pair[0],
        ):
            file_name = (
                f"tokens-{partition_id:06}-{file_index:03}-{uuid.uuid4().hex}.arrow"
            )
            filesystem, path = _resolve_filesystem(f"{folder_uri}/{file_name}")
            with filesystem.open_output_stream(path) as sink:
                checksum_writer = _ChecksumWriter(sink)
                stats = _FileWriter(checksum_writer, layout, id_dtype).write(
                    run for _, run in runs
                )
            stats |= {
                "n_bytes": checksum_writer.n_bytes,
                "crc32": checksum_writer.crc32,
            }
            key_columns = {
                "task": pa.array([partition_id], pa.int32()),
                "number": pa.array([file_index], pa.int32()),
                "file": [file_name],
            }
            yield pa.record_batch(
                key_columns | {column: [value] for column, value in stats.items()}
            )

    file_stats_df = as_table(
        _range_partition(docs).mapInArrow(write_partition, _WRITTEN)
    )
    manifest_df = with_preceding_sum(
        file_stats_df, [], ["task", "number"], F.col("n_tokens"), "first_token"
    )
    manifest_df.drop("task", "number").hint("rebalance").write.parquet(
        f"{folder}/manifest"
    )
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(file, n_documents, n_tokens, n_sequences, n_bytes, crc32, first_token)` for each file.

    `crc32` is the checksum of the entire file, and `first_token` is the total token count of all preceding files.
    """
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(doc_id, start, n_tokens, ids, file, sequence, offset)` for each document from the token files.

    `start` is the total token count of all preceding documents, and `ids` holds little-endian uint32 values. The
    last three columns locate the document's first token. Each task keeps one record batch in memory at a time, plus
    the buffered part of any document that spans batches.
    """

    def read_documents(
        entry: dict, filesystem: fs.FileSystem, path: str
    ) -> Iterator[pa.RecordBatch]:
        with filesystem.open_input_file(path) as file:
            yield from _read_document_batches(
                pa.ipc.open_file(file), entry["file"], entry["first_token"]
            )

    return _map_manifest_files(spark, folder, read_documents, _DOCUMENTS_SCHEMA)


def verify_files(spark: SparkSession, folder: str) -> DataFrame:
    """`(file, state)` for each file of the manifest: `intact`, `missing`, `wrong size` or `wrong checksum`.

    Arrow files have no checksums of their own, so a trainer would take a damaged id for another token.
    """

    def check_file(entry: dict, filesystem: fs.FileSystem, path: str) -> str:
        if not (file_info := filesystem.get_file_info(path)).is_file:
            return "missing"
        if file_info.size != entry["n_bytes"]:
            return "wrong size"
        crc32 = 0
        with filesystem.open_input_stream(path) as file:
            while data := file.read(_READ_BYTES):
                crc32 = zlib.crc32(data, crc32)
        return "intact" if crc32 == entry["crc32"] else "wrong checksum"

    def report_state(
        entry: dict, filesystem: fs.FileSystem, path: str
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"file": [entry["file"]], "state": [check_file(entry, filesystem, path)]}
        )

    return _map_manifest_files(spark, folder, report_state, "file string, state string")


class TokenDataset(Sequence):
    """Random-access training dataset over token files on a mounted file system. Does not require a Spark session.

    `dataset[n]` returns a sequence's ids and attention mask as zero-copy Arrow views of the memory-mapped file.
    `ids.to_numpy()` is also zero-copy. Each process keeps only the `MAX_OPEN_FILES` most recently used files open.
    The dataset itself holds no file handles, so it can be pickled for data loader workers.
    """

    def __init__(self, folder: str):
        manifest_table = pq.read_table(Path(folder, "manifest")).sort_by("first_token")
        self._files = [
            str(Path(folder, name).absolute())
            for name in manifest_table["file"].to_pylist()
        ]
        self._firsts = [
            0,
            *np.cumsum(manifest_table["n_sequences"].to_numpy()).tolist(),
        ]

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, sequence: int) -> tuple[pa.Array, pa.BooleanArray]:
        batch, row = self._place(sequence)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def segments(self, sequence: int) -> np.ndarray:
        """Return each token's segment id: the 1-based index of its document in the sequence, or 0 for padding.

        Trainers can prevent cross-document attention by restricting attention to tokens with the same segment id.
        """
        batch, row = self._place(sequence)
        mask = batch["attention_mask"][row].values.to_numpy(zero_copy_only=False)
        is_start = np.zeros(len(mask), np.int32)
        is_start[0] = is_start[
            batch["documents"][row].values.field("offset").to_numpy()
        ] = 1
        return np.cumsum(is_start, dtype=np.int32) * mask

    def _place(self, sequence: int) -> tuple[pa.RecordBatch, int]:
        sequence = range(len(self))[sequence]
        file_index = bisect_right(self._firsts, sequence) - 1
        reader, sequences_per_batch = _open_memory_mapped(self._files[file_index])
        batch_index, row = divmod(
            sequence - self._firsts[file_index], sequences_per_batch
        )
        return reader.get_batch(batch_index), row


@lru_cache(maxsize=MAX_OPEN_FILES)
def _open_memory_mapped(path: str) -> tuple[pa.RecordBatchFileReader, int]:
    """Return a file's reader and batch size. File names are never reused, so cached entries cannot go stale."""
    reader = pa.ipc.open_file(pa.memory_map(path))
    return reader, len(reader.get_batch(0))


def _map_manifest_files(
    spark: SparkSession, folder: str, process_file: Callable, schema: str
) -> DataFrame:
    """Apply `process_file(entry, filesystem, path)` to each manifest entry, using one task per file."""
    folder_uri = files.qualify_path(spark, folder)
    manifest_df = manifest(spark, folder)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from process_file(
                entry, *_resolve_filesystem(f"{folder_uri}/{entry['file']}")
            )

    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        process_partition, schema
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _range_partition(docs: DataFrame) -> DataFrame:
    """Range-partition and sort `(doc_id, text)`. The input partition id acts as a salt to spread duplicate rows."""
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    total_bytes = (
        texts_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[
            0
        ]
        or 1
    )
    num_partitions = max(
        math.ceil(total_bytes / TEXT_BYTES_PER_TASK),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    keyed_df = texts_df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
    return (
        keyed_df.repartitionByRange(num_partitions, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


@dataclass(frozen=True)
class _Run:
    """Consecutive documents, stored as concatenated token ids with per-document offsets in `bounds`."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def part(self, start: int, stop: int) -> "_Run":
        offsets = self.bounds[start : stop + 1]
        return _Run(
            self.doc_ids[start:stop],
            self.ids[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


def _assign_runs_to_files(
    runs: Iterator[_Run], file_tokens: int
) -> Iterator[tuple[int, _Run]]:
    """Yield `(file_index, run)` pairs, splitting runs after each document that fills a file."""
    file_index, remaining_tokens = 0, file_tokens
    for run in runs:
        while len(run.ids) >= remaining_tokens:
            split_index = int(np.searchsorted(run.bounds, remaining_tokens))
            yield file_index, run.part(0, split_index)
            file_index = file_index + 1
            remaining_tokens = file_tokens
            run = run.part(split_index, len(run.doc_ids))
        if len(run.ids):
            yield file_index, run
            remaining_tokens -= len(run.ids)


class _ChecksumWriter(io.RawIOBase):
    """Wraps an output stream and tracks the byte count and CRC-32 of the data written."""

    def __init__(self, sink: pa.NativeFile):
        self._sink, self.n_bytes, self.crc32 = sink, 0, 0

    def writable(self) -> bool:
        return True

    def write(self, data: bytes | pa.Buffer) -> int:
        self.n_bytes, self.crc32 = self.n_bytes + len(data), zlib.crc32(
            data, self.crc32
        )
        return self._sink.write(data)


class _FileWriter:
    """Packs runs of documents into sequences and flushes a record batch whenever enough are buffered."""

    def __init__(self, sink: io.RawIOBase, layout: TokenFileLayout, id_dtype: np.dtype):
        self._layout = layout
        self._batch_tokens = layout.sequence_tokens * layout.sequences_per_batch
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_dtype), layout.sequence_tokens
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_tokens),
                "documents": pa.list_(_DOCUMENT_START_TYPE),
            }
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        # Write buffers: pending token ids and the documents that start within them.
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = self._lengths = np.empty(0, np.int64)

    def write(self, runs: Iterator[_Run]) -> dict[str, int]:
        """Write the entire file and return its document, token and sequence counts."""
        n_documents = n_tokens = 0
        for run in runs:
            n_documents = n_documents + len(run.doc_ids)
            n_tokens = n_tokens + len(run.ids)
            self._starts = np.append(self._starts, len(self._ids) + run.bounds[:-1])
            self._lengths = np.append(self._lengths, np.diff(run.bounds))
            self._ids, self._doc_ids = np.append(self._ids, run.ids), pa.concat_arrays(
                [self._doc_ids, run.doc_ids]
            )
            while len(self._ids) >= self._batch_tokens:
                self._write_batch(self._batch_tokens)
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()
        return {
            "n_documents": n_documents,
            "n_tokens": n_tokens,
            "n_sequences": -(-n_tokens // self._layout.sequence_tokens),
        }

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_tokens
        n_started = int(np.searchsorted(self._starts, n_tokens))
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self._layout.pad_id,
        )
        mask = np.pad(np.ones(n_tokens, bool), (0, -n_tokens % seq_len))
        fields = [
            self._doc_ids[:n_started],
            (self._starts[:n_started] % seq_len).astype(np.int32),
            self._lengths[:n_started],
        ]
        doc_starts = pa.StructArray.from_arrays(fields, type=_DOCUMENT_START_TYPE)
        list_offsets = np.searchsorted(
            self._starts[:n_started], np.arange(0, len(ids) + 1, seq_len)
        ).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(values, seq_len) for values in (ids, mask)
        ]
        self._writer.write(
            pa.record_batch(
                [*columns, pa.ListArray.from_arrays(list_offsets, doc_starts)],
                self._schema,
            )
        )
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_started:]
        self._starts, self._lengths = (
            self._starts[n_started:] - n_tokens,
            self._lengths[n_started:],
        )


def _read_document_batches(
    reader: pa.RecordBatchFileReader, file_name: str, first_token: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in each record batch, as rows matching `_DOCUMENTS_SCHEMA`."""
    seq_len = reader.schema.field("input_ids").type.list_size
    pending_docs = pa.array([], _DOCUMENT_START_TYPE)
    buffered_ids = []
    n_emitted_tokens = 0
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        pending_docs = pa.concat_arrays([pending_docs, batch["documents"].flatten()])
        buffered_ids.append(
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        offsets = np.append(0, np.cumsum(pending_docs.field("n_tokens").to_numpy()))
        offsets = offsets[offsets <= sum(map(len, buffered_ids))]
        if n_complete := len(offsets) - 1:
            ids = np.concatenate(buffered_ids, dtype=_WIDE_ID_DTYPE)
            starts = n_emitted_tokens + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": pending_docs.field("doc_id")[:n_complete],
                    "start": first_token + starts,
                    "n_tokens": np.diff(offsets),
                    "ids": from_flat_bytes(
                        ids, offsets * _WIDE_ID_DTYPE.itemsize, pa.large_binary()
                    ).cast(pa.binary()),
                    "file": pa.repeat(file_name, n_complete),
                    "sequence": starts // seq_len,
                    "offset": pending_docs.field("offset")[:n_complete],
                }
            )
            pending_docs = pending_docs[n_complete:]
            buffered_ids = [ids[offsets[-1] :]]
            n_emitted_tokens = n_emitted_tokens + offsets[-1]
