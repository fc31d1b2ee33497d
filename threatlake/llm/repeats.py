"""Deduplicate text across the corpus by hashing lines or paragraphs.

A passage pasted into the middle of a line changes that line's hash, so sentences are hashed in the same pass and
sufficiently long runs of duplicate sentences are removed too. Long unpunctuated text is split by content-defined
chunking, which gives the same boundaries wherever the text appears. The first occurrence is always kept.
"""

import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm.batches import split_batches
from threatlake.llm.tables import join_as_struct
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table

MIN_WORDS = 5
PASSAGE_WORDS = 20

# Each unit includes its trailing delimiter, so concatenating the units reproduces the text.
_UNIT_DELIMITERS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*+\n)++"),
}
_SENTENCE_END = re.compile(r"[.!?\n。！？](?:(?<![.!?])|(?=\s))\s*")
# Scripts without spaces between words: Han and kana (about two characters per word), and Thai, Lao, Tibetan,
# Burmese and Khmer (about four).
_IDEOGRAPHIC = r"\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
_SYLLABIC = r"\u0e00-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_IDEOGRAPHIC}{_SYLLABIC}]")
_UNSPACED_WORD = re.compile(f"[{_IDEOGRAPHIC}]{{1,2}}|[{_SYLLABIC}]{{1,4}}")
_WORD = re.compile(rf"([^\s{_IDEOGRAPHIC}]+|\S)\s*")
# Thresholds in characters. Shorter sentences are merged with the next on the same line; longer ones are split further.
_SHORT_SENTENCE, _LONG_SENTENCE = 20, 200
_AVG_WORDS_PER_SPLIT = 5
_UNIT_DTYPE = np.dtype(
    [
        ("digest", "u8"),
        ("words", "i4"),
        ("start", "i4"),
        ("end", "i4"),
        ("whole", "?"),
        ("again", "?"),
    ]
)
_UNIT_SCHEMA = "rank bigint, version bigint, digest bigint, words int, start int, end int, whole boolean, again boolean"
_CLEANED_SCHEMA = "text string, removed array<struct<start: int, end: int, words: int, first_doc_id: bigint>>"
_REMOVED_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "words": pa.int32(),
        "first_doc_id": pa.int64(),
    }
)
_MAX_RANK = 2**63 - 1


def remove_duplicate_spans(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = MIN_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Remove duplicate spans from `text`, keeping the first by `doc_id` then offset, and list them in `removed`.

    A `unit` ("line" or "paragraph") is removed if it has at least `min_words` words and matches an earlier one after
    case, whitespace and NFKC normalization. Runs of duplicate sentences with at least `passage_words` words are also
    removed; pass None to disable this. Shorter units can match by chance, so they are kept unless every unit in the
    text is a duplicate, in which case the entire text is removed. `removed` is an array of
    `(start, end, words, first_doc_id)`, where offsets are code points in the original text and `first_doc_id` is the
    document in which the start of the span first occurred. For scripts without spaces, such as Chinese, Japanese and
    Thai, word counts are estimated from character counts.

    All rows are returned, even if their text ends up empty. Null and empty texts are unchanged, and long texts are
    not truncated. A null `doc_id` sorts last. Rows that share an id, including duplicate rows, tie and are not
    deduplicated against each other. Empty input gives empty output. Other columns are preserved, except that an
    existing `removed` column is overwritten.
    """

    @F.arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        cleaned_texts, removed_spans = [], []
        for text, doc_duplicates in zip(texts.to_pylist(), duplicates):
            units = (
                zip(*(field.to_pylist() for field in doc_duplicates.values.flatten()))
                if doc_duplicates.is_valid
                else ()
            )
            removed_spans.append(
                spans := _find_spans_to_remove(
                    text, sorted(units), min_words, passage_words
                )
            )
            cleaned_texts.append(_remove_spans(text, spans) if spans else text)
        columns = [
            pa.array(cleaned_texts, pa.string()),
            pa.array(removed_spans, pa.list_(_REMOVED_SPAN_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "removed"])

    duplicates = (
        _find_duplicate_units(docs, _UNIT_DELIMITERS[unit], passage_words is not None)
        .groupBy("rank", "version")
        .agg(
            F.collect_set(F.struct("start", "end", "words", "whole", "first")).alias(
                "units"
            ),
            (F.bool_or("whole") | (F.sum("words") >= (passage_words or 0))).alias(
                "enough"
            ),
        )
        .where("enough")
    )
    joined, struct_col = join_as_struct(docs, duplicates, **_document_key_columns())
    cleaned = joined.withColumn(
        struct_col, clean_texts("text", F.col(struct_col).units)
    )
    return cleaned.withColumns(
        {"text": F.col(struct_col).text, "removed": F.col(struct_col).removed}
    ).drop(struct_col)


def _document_key_columns() -> dict[str, Column]:
    """Return the document join keys: its rank, and a text hash that distinguishes texts with the same rank."""
    return {
        "rank": F.ifnull(F.col("doc_id").cast("bigint"), F.lit(_MAX_RANK)),
        "version": F.xxhash64("text"),
    }


def _find_duplicate_units(
    docs: DataFrame, delimiter: re.Pattern, include_sentences: bool
) -> DataFrame:
    """Return units and sentences whose digest occurred earlier, with the rank of the earliest occurrence as `first`."""

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            units_per_text = []
            for text in batch["text"].to_pylist():
                whole_units = _hash_units(
                    text,
                    (match.end() for match in delimiter.finditer(text)),
                    whole=True,
                )
                sentences = (
                    _hash_units(text, _sentence_boundaries(text), whole=False)
                    if include_sentences
                    else ()
                )
                units_per_text.append(np.array([*whole_units, *sentences], _UNIT_DTYPE))
            units = np.concatenate(units_per_text)
            row_indices = np.repeat(
                np.arange(len(units_per_text)),
                [len(text_units) for text_units in units_per_text],
            )
            columns = {
                name: batch[name].take(row_indices) for name in ("rank", "version")
            }
            columns |= {name: units[name].copy() for name in _UNIT_DTYPE.names}
            yield pa.record_batch(
                columns | {"digest": columns["digest"].view(np.int64)}
            )

    texts = docs.select(
        *(value.alias(name) for name, value in _document_key_columns().items()), "text"
    ).where("text != ''")
    units = as_table(texts.mapInArrow(hash_units, _UNIT_SCHEMA))
    digest_stats = units.groupBy("digest").agg(
        F.min("rank").alias("first"), F.count("*").alias("occurrences")
    )
    return salted_join(
        units, digest_stats.where("occurrences > 1"), "digest", "occurrences"
    ).where("again OR first < rank")


def _sentence_boundaries(text: str) -> Iterator[int]:
    for start, end in pairwise(
        [0, *(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]
    ):
        if end - start > _LONG_SENTENCE:
            words = _WORD.finditer(text, start, end)
            yield from (
                b.end() for a, b in pairwise(words) if _is_split_point(a[1], b[1])
            )
        if end - start >= _SHORT_SENTENCE or "\n" in text[start:end]:
            yield end


def _is_split_point(first: str, second: str) -> bool:
    return (
        zlib.crc32(f"{first} {second}".casefold().encode()) % _AVG_WORDS_PER_SPLIT == 0
    )


def _hash_units(text: str, boundaries: Iterable[int], whole: bool) -> Iterator[tuple]:
    """Yield `_UNIT_DTYPE` rows. `again` flags duplicates within the same text, and `whole` seeds the hash."""
    seen = set()
    has_unspaced = not text.isascii() and _UNSPACED.search(text)
    for start, end in pairwise([0, *boundaries, len(text)]):
        if words := unicodedata.normalize("NFKC", text[start:end]).casefold().split():
            unit = " ".join(words)
            digest = xxhash.xxh3_64_intdigest(unit.encode(), whole)
            yield digest, (
                _word_count(unit) if has_unspaced else len(words)
            ), start, end, whole, digest in seen
            seen.add(digest)


def _word_count(text: str) -> int:
    """Count whitespace-delimited words, estimating from character counts for scripts without spaces."""
    if text.isascii() or not _UNSPACED.search(text):
        return len(text.split())
    return sum(len(_UNSPACED_WORD.findall(word)) or 1 for word in text.split())


def _find_spans_to_remove(
    text: str, duplicates: list[tuple], min_words: int, passage_words: int | None
) -> list[tuple]:
    """Return merged `_REMOVED_SPAN_TYPE` rows: the full text if no unit is new, else long units and sentence runs."""
    units = [
        (start, end, words, first_rank)
        for start, end, words, whole, first_rank in duplicates
        if whole
    ]
    if units and not _remove_spans(text, units).strip():
        to_remove = [(0, len(text), *units[0][2:])]
    else:
        to_remove = [
            (start, end, words, first_rank)
            for start, end, words, first_rank in units
            if words >= min_words
        ]
    sentences = [
        (start, end, words, first_rank)
        for start, end, words, whole, first_rank in duplicates
        if not whole
    ]
    for start, end, words, first_rank in _merge_adjacent_spans(sentences):
        if words >= passage_words:
            to_remove.append((start, end, words, first_rank))
    spans = []
    for start, end, _, first_rank in _merge_adjacent_spans(sorted(to_remove)):
        passage = text[start:end]
        if (
            start
            and text[start - 1] != "\n"
            and (line_break := passage.find("\n", len(passage.rstrip()))) >= 0
        ):
            end = start + line_break
        spans.append(
            (
                start,
                end,
                _word_count(passage),
                None if first_rank == _MAX_RANK else first_rank,
            )
        )
    return spans


def _merge_adjacent_spans(spans: list[tuple]) -> list[list]:
    merged = []
    for start, end, words, first_rank in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1:3] = max(end, merged[-1][1]), merged[-1][2] + words
        else:
            merged.append([start, end, words, first_rank])
    return merged


def _remove_spans(text: str, spans: list[tuple]) -> str:
    offsets = [0, *(offset for span in spans for offset in span[:2]), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
