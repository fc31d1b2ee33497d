"""Test token files against the `tokenizers` library, reading them back through Spark and the training dataset."""

import os
import pickle
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import read_rows, rows
from threatlake.llm import queries, recipe, token_files
from threatlake.llm.token_files import TokenFileLayout, TokenDataset
from threatlake.llm.tokenizing import load_tokenizer, read_tokenizer

SMALL_LAYOUT = TokenFileLayout(
    sequence_tokens=16, sequences_per_batch=3, file_tokens=200, pad_id=7
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = load_tokenizer(read_tokenizer(recipe.PACKING_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        recipe.END_ID,
    ]


def write_and_read_tokens(
    docs,
    output_dir,
    layout: TokenFileLayout = SMALL_LAYOUT,
    end_id: int = recipe.END_ID,
) -> list[tuple]:
    """Write token files and read them back as `(doc_id, start, ids)` tuples in file order."""
    token_files.write(docs, recipe.PACKING_TOKENIZER, end_id, str(output_dir), layout)
    token_rows = (
        token_files.read(docs.sparkSession, str(output_dir)).orderBy("start").collect()
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in token_rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in token_rows
    ]


def reference_token_stream(texts: list[tuple], encode) -> list[tuple]:
    ids = [encode(text) for _, text in texts]
    return list(
        zip((doc_id for doc_id, _ in texts), accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize(
    "layout", [SMALL_LAYOUT, TokenFileLayout(1, 1, 1), TokenFileLayout()]
)
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, encode, layout):
    texts = [(3 * n - 50, random_text(n * n % 41, n)) for n in range(90)]
    assert write_and_read_tokens(
        documents(spark, texts[::-1]), tmp_path / "my tokens", layout
    ) == reference_token_stream(texts, encode)


def test_dataset_gives_zero_copy_random_access_to_sequences_and_masks(
    spark, tmp_path, encode
):
    texts = [(n, random_text(n % 30, n)) for n in range(120)]
    write_and_read_tokens(documents(spark, texts), tmp_path)
    dataset = TokenDataset(str(tmp_path))
    dataset[0]
    baseline_bytes = pa.total_allocated_bytes()
    sequences = [dataset[n] for n in reversed(range(len(dataset)))][::-1]
    assert pa.total_allocated_bytes() <= baseline_bytes
    assert all(
        len(array) == 16 and not array.buffers()[1].is_mutable
        for sequence in sequences
        for array in sequence
    )

    ids, mask = map(np.concatenate, zip(*sequences))
    assert ids[mask == 1].tolist() == [
        token for _, text in texts for token in encode(text)
    ]
    assert (
        set(ids[mask == 0].tolist()) == {SMALL_LAYOUT.pad_id} and ids.dtype == np.uint16
    )
    assert (mask == 0).sum() < 16 * token_files.manifest(spark, str(tmp_path)).count()
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_segment_ids_separate_documents_within_sequence(spark, tmp_path):
    write_and_read_tokens(
        documents(
            spark, [(n, random_text(n % 13, n) if n % 5 else None) for n in range(60)]
        ),
        tmp_path,
    )
    dataset = TokenDataset(str(tmp_path))
    for index, (ids, mask) in enumerate(dataset):
        segment_ids = accumulate(
            (token == recipe.END_ID for token in ids.to_pylist()), initial=1
        )
        assert dataset.segments(index).tolist() == [
            n * mask_bit for n, mask_bit in zip(segment_ids, mask.to_pylist())
        ]


def test_dataset_limits_open_files_and_is_picklable(spark, tmp_path):
    n_docs = 2 * token_files.MAX_OPEN_FILES
    docs = documents(spark, [(n, "") for n in range(n_docs)])
    token_files.write(
        docs,
        recipe.PACKING_TOKENIZER,
        recipe.END_ID,
        str(tmp_path),
        TokenFileLayout(1, 1, 1),
    )
    dataset = TokenDataset(str(tmp_path))
    baseline_fd_count = len(os.listdir("/dev/fd"))
    assert [ids.to_pylist() for ids, _ in dataset] == [[recipe.END_ID]] * n_docs
    assert (
        len(os.listdir("/dev/fd")) <= baseline_fd_count + token_files.MAX_OPEN_FILES + 5
    )
    assert pickle.loads(pickle.dumps(dataset))[-1] == dataset[-1]


def test_plain_arrow_reader_finds_documents_at_recorded_offsets(
    spark, tmp_path, encode
):
    texts = {n: random_text(20, n) for n in range(30)}
    write_and_read_tokens(documents(spark, texts.items()), tmp_path)
    for row in token_files.read(spark, str(tmp_path)).collect():
        table = pa.ipc.open_file(tmp_path / row.file).read_all()
        assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
        sequence = table.to_pylist()[row.sequence]
        assert {
            "doc_id": row.doc_id,
            "offset": row.offset,
            "n_tokens": row.n_tokens,
        } in sequence["documents"]
        assert (
            sequence["input_ids"][row.offset :]
            == encode(texts[row.doc_id])[: 16 - row.offset]
        )


def test_ignores_failed_task_output_and_refuses_to_overwrite(spark, tmp_path):
    docs = documents(spark, [(1, "one"), (2, "two")])
    write_and_read_tokens(docs, tmp_path)
    (tmp_path / "tokens-000000-000-unfinished.arrow").write_bytes(b"ARROW1")
    assert rows(token_files.read(spark, str(tmp_path)), "doc_id") == [(1,), (2,)]
    with pytest.raises(FileExistsError):
        write_and_read_tokens(docs, tmp_path)


def test_verifies_files_against_manifest(spark, tmp_path):
    docs = documents(spark, [(n, random_text(300, n)) for n in range(5)])
    manifest_df = token_files.write(
        docs, recipe.PACKING_TOKENIZER, recipe.END_ID, str(tmp_path), SMALL_LAYOUT
    )
    paths = sorted(tmp_path.glob("*.arrow"))
    contents = [path.read_bytes() for path in paths]
    expected = [
        (path.name, len(data), zlib.crc32(data)) for path, data in zip(paths, contents)
    ]
    assert rows(manifest_df, "file", "n_bytes", "crc32") == expected

    # Simulate corruption: delete one file, truncate another and flip a bit in a third.
    paths[0].unlink()
    paths[1].write_bytes(contents[1][:-1])
    paths[2].write_bytes(
        contents[2][:900] + bytes([contents[2][900] ^ 1]) + contents[2][901:]
    )
    states = [
        state for _, state in rows(token_files.verify_files(spark, str(tmp_path)))
    ]
    assert states == ["missing", "wrong size", "wrong checksum", "intact", "intact"]


def test_token_ids_over_16_bits_use_wider_dtype(spark, tmp_path):
    assert write_and_read_tokens(
        documents(spark, [(1, "")]), tmp_path, end_id=70_000
    ) == [(1, 0, [70_000])]


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr(
        "5 AS doc_id", "'the same' AS text"
    )
    manifest_df = token_files.write(
        duplicates_df, recipe.PACKING_TOKENIZER, recipe.END_ID, str(tmp_path)
    )
    doc_counts = [n_docs for (n_docs,) in rows(manifest_df, "n_documents")]
    assert sum(doc_counts) == 4000 and (
        max(doc_counts) <= 2000 or spark.sparkContext.defaultParallelism == 1
    )


def test_edge_case_rows(spark, tmp_path, encode):
    texts = [
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, random_text(50_000, 1)),
        (5, '"" <|endoftext|> 😀'),
        (None, "last"),
    ]
    assert write_and_read_tokens(
        documents(spark, texts[::-1]), tmp_path / "odd", TokenFileLayout(64, 8)
    ) == reference_token_stream(texts, encode)
    same_id_rows = [(1, random_text(3, n)) for n in range(5)]
    assert write_and_read_tokens(
        documents(spark, same_id_rows), tmp_path / "a"
    ) == write_and_read_tokens(documents(spark, same_id_rows[::-1]), tmp_path / "b")
    assert write_and_read_tokens(documents(spark, []), tmp_path / "none") == []
    assert len(TokenDataset(str(tmp_path / "none"))) == 0


def test_job_matches_tokenizer_library(spark, sample_dir, encode):
    texts = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in reference_token_stream(texts, encode)
    ]
    assert rows(queries.written_token_files(spark, sample_dir)) == expected
