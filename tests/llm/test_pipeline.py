"""End-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows
from threatlake.llm import recipe
from threatlake.llm.tables import DOCUMENTS_SCHEMA, LABELS_SCHEMA, read_documents
from threatlake.llm.tokenizing import read_tokenizer
from threatlake.scratch import as_table


def write_data_dir(spark, path, texts: list[tuple], labels: list[tuple]) -> str:
    docs = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in texts
    ]
    spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    insults = {
        n: (
            " zorbag"
            if n < 30
            else " quelb" if zlib.crc32(str(n).encode()) % 5 == 0 else ""
        )
        for n in range(150)
    }
    texts = [
        (n, random_text(40, n) + insult, "abc"[n % 3]) for n, insult in insults.items()
    ]
    long_text = random_text(30_000, 1000)
    texts += [
        (200, long_text, "a"),
        (201, f"{long_text} more", "b"),
        (202, "Write to kim@mail.test now", None),
        texts[41],
    ]
    texts += [
        (203, None, "c"),
        (204, "", "c"),
        (None, "no id at all", "c"),
        (205, "an unlabelled zorbag", "a"),
    ]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        texts,
        [(n, None, int(bool(insult))) for n, insult in insults.items()],
    )

    results = [with_conflicting_columns(read_documents(spark, data_dir))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(as_table(stage(spark, results[-1], data_dir)))
    docs, non_toxic_df, deduplicated_df, redacted_df, mixed_df, packed_df = results
    assert all(
        df.dtypes == docs.dtypes for df in results[:-1]
    ) and conflicting_columns_preserved(mixed_df)

    def count_ids(df) -> Counter:
        return Counter(row.doc_id for row in df.collect())

    # The second insult is labelled only in the held-out fold, so the model must not have learned it.
    assert count_ids(docs) - count_ids(non_toxic_df) == Counter([*range(30), 205])
    assert count_ids(non_toxic_df) - count_ids(deduplicated_df) == Counter(
        [41, 201, 204]
    )
    changed_rows = set(rows(redacted_df, "text", "n_chars")) - set(
        rows(deduplicated_df, "text", "n_chars")
    )
    assert changed_rows == {("Write to [EMAIL] now", 20)} and count_ids(
        redacted_df
    ) == count_ids(deduplicated_df)
    assert (
        count_ids(mixed_df).keys() == count_ids(redacted_df).keys()
        and count_ids(mixed_df)[202] == 2
    )

    tokenizer = Tokenizer.from_str(read_tokenizer(recipe.PACKING_TOKENIZER))
    expected_tokens = Counter(
        (row.doc_id, n)
        for row in mixed_df.collect()
        for n in [*tokenizer.encode(row.text or "").ids, 1]
    )
    packed_tokens = Counter(
        (row.doc_id, n)
        for row in packed_df.collect()
        for n in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert packed_tokens == expected_tokens


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))) == []
    )
