"""Detect and redact personal data (PII) using patterns bootstrapped from the corpus.

Identifiers with a format that can be validated are the seeds. Their surrounding contexts are patterns, and patterns
and the values they surround form a bipartite graph. A pattern is trusted if its known values are of one kind. Its
other values are then labelled with that kind too, and provide evidence for more patterns in the next iteration
(based on Agichtein and Gravano, "Snowball", 2000).

Seeds and trusted patterns stay in tables, regardless of their number. Only a Bloom filter is broadcast to the
workers, and its matches are confirmed by a join with the table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.llm import identifiers
from threatlake.llm.batches import split_batches, cache_per_worker
from threatlake.llm.bloom import BloomFilter
from threatlake.llm.contexts import NO_PATTERN, CharacterTable, TextBuffer
from threatlake.llm.identifiers import Span
from threatlake.llm.tables import join_as_struct, temp_column_name
from threatlake.operators.skew import make_skew_joiner
from threatlake.scratch import as_table

LIKELY_PREFIX = "likely_"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_MENTION_SCHEMA = "doc_id bigint, digest bigint, kind string, start int, end int, value string, patterns array<bigint>"
_TRUSTED_PATTERN_SCHEMA = (
    "pattern bigint, kind string, evidence double, doubt double, confidence double"
)
# Placeholder kind for a span that may be a supplied seed, until a join with the seeds table confirms it.
_SEED_CANDIDATE_KIND = "?"
_SLICE_BYTES = 256 * 1024

# Takes a batch of texts, both as strings and as a `TextBuffer`, and yields `(row index, span)` pairs.
type _Finder = Callable[[list[str], TextBuffer], Iterator[tuple[int, Span]]]


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the maximum number of bootstrap iterations.

    A pattern's confidence is the summed confidence of its distinct values of one kind, divided by its total value
    count plus one. A value of unknown kind adds only `unknown_weight` to that count, since it may be an undiscovered
    true positive. A value takes the confidence of its best pattern, and a seed has confidence 1.
    """

    min_confidence: float = 0.8
    min_support: int = 5
    unknown_weight: float = 0.2
    iterations: int = 3


def with_pii_spans(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a `spans` column, an array of `(kind, start, end)` with code point offsets into the full `text`.

    Spans from `identifiers.checked_spans` come first. They are followed by all other mentions of known and
    discovered values, sorted by kind and start, with kinds such as `likely_phone`. `seeds` `(value, kind)` supplies
    additional known identifiers, which may have new kinds and any format.

    A discovered token of six or more characters with a digit or an `@` is reported everywhere and counts as evidence
    for more patterns. Any other token may be an ordinary word elsewhere, so it is reported only where it occurs in a
    pattern that is still trusted when all such tokens are counted among its values.

    A null or empty text has no spans. All rows are returned, including duplicates and null ids, and a value counts
    once per pattern no matter how often it is repeated. Ties between kinds go to the name that sorts last. An empty
    input returns no rows. Other columns are preserved, but an existing `spans` column is replaced.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def find_validated_spans(texts: pa.Array) -> pa.Array:
        spans = (
            [*map(tuple, identifiers.checked_spans(text.as_py() or ""))]
            for text in texts
        )
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    validated_col = temp_column_name()
    joined, struct_col = _with_discovered_spans(
        docs.withColumn(validated_col, find_validated_spans("text")), seeds, settings
    )
    return joined.withColumn(
        "spans",
        F.ifnull(F.concat(validated_col, F.col(struct_col).spans), validated_col),
    ).drop(validated_col, struct_col)


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace the spans that `with_pii_spans` detects with tags such as `[EMAIL]`.

    All rows and columns are preserved. A null text stays null.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, discovered: pa.Array) -> pa.Array:
        extra_spans = (
            [Span(**span) for span in spans or ()] for spans in discovered.to_pylist()
        )
        return pa.array(
            map(identifiers.masked, (text.as_py() for text in texts), extra_spans),
            pa.string(),
        )

    joined, struct_col = _with_discovered_spans(docs, seeds, settings)
    return joined.withColumn("text", mask("text", F.col(struct_col).spans)).drop(
        struct_col
    )


def find_mentions(docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Return `(doc_id, digest, kind, start, end, value, patterns)` for every validated span and candidate.

    Candidates have a null `kind`. The `seeds` are candidates regardless of format, unless they are part of a word or
    of a validated span. Values and patterns are hashed so that no personal data is written to intermediate tables.
    """
    if seeds is None:
        return as_table(
            _extract_spans(docs.where(F.col("text").rlike("[0-9@]")), _find_by_format)
        )
    seed_values = seeds.select(F.col("value").cast("string")).where("value != ''")
    mentions = as_table(_extract_spans(docs, _make_format_or_value_finder(seed_values)))
    is_seed_candidate = F.col("kind").eqNullSafe(_SEED_CANDIDATE_KIND)
    seed_hashes = seed_values.select(_value_hash("value").alias("value"))
    confirmed = make_skew_joiner(
        mentions.where(is_seed_candidate).drop("kind"), "value"
    )(seed_hashes.distinct())
    return as_table(
        mentions.where(~is_seed_candidate).unionByName(
            confirmed, allowMissingColumns=True
        )
    )


def _find_by_format(texts: list[str], _: TextBuffer) -> Iterator[tuple[int, Span]]:
    return (
        (row, span)
        for row, text in enumerate(texts)
        for span in identifiers.mentions(text)
    )


def _make_format_or_value_finder(values: DataFrame) -> _Finder:
    """Build a finder that matches spans by format or against a Bloom filter of `values`.

    Only the distinct value lengths are collected to the driver; their count is bounded by the longest value's length.
    """
    spark = values.sparkSession
    lengths = values.agg(F.collect_set(F.length("value"))).first()[0]
    get_char_table = cache_per_worker(spark, CharacterTable)

    @F.arrow_udf("bigint")
    def hash_as_span(strings: pa.Array) -> pa.Array:
        buffer = TextBuffer(texts := strings.to_pylist(), get_char_table())
        return pa.array(
            buffer.hashes(buffer.offsets, buffer.offsets + [*map(len, texts)]).view(
                np.int64
            )
        )

    bloom_filter = spark.sparkContext.broadcast(
        BloomFilter.of(values.select(hash_as_span("value")))
    )

    def find_spans(texts: list[str], buffer: TextBuffer) -> Iterator[tuple[int, Span]]:
        yield from _find_by_format(texts, buffer)
        for starts, ends in map(buffer.stretches, lengths):
            is_candidate = bloom_filter.value.may_hold(buffer.hashes(starts, ends))
            yield from _uncovered_spans(
                texts,
                buffer,
                _SEED_CANDIDATE_KIND,
                starts[is_candidate],
                ends[is_candidate],
                identifiers.checked_spans,
            )

    return find_spans


def _make_context_finder(trusted_patterns: DataFrame) -> _Finder:
    bloom_filter = trusted_patterns.sparkSession.sparkContext.broadcast(
        BloomFilter.of(trusted_patterns.select("pattern"))
    )

    def find_spans(texts: list[str], buffer: TextBuffer) -> Iterator[tuple[int, Span]]:
        starts, ends = buffer.compounds()
        pattern_hashes = buffer.wordings(starts, ends)
        is_candidate = (
            bloom_filter.value.may_hold(pattern_hashes) & (pattern_hashes != NO_PATTERN)
        ).any(axis=1)
        return _uncovered_spans(
            texts,
            buffer,
            None,
            starts[is_candidate],
            ends[is_candidate],
            identifiers.mentions,
        )

    return find_spans


def _uncovered_spans(
    texts: list[str],
    buffer: TextBuffer,
    kind: str | None,
    starts: np.ndarray,
    ends: np.ndarray,
    find_existing: Callable,
) -> Iterator[tuple[int, Span]]:
    """Yield the ranges that lie within a single text and are not fully covered by the spans from `find_existing`."""
    rows = buffer.rows(starts)
    coverage = {
        row: identifiers.coverage_mask(texts[row], find_existing(texts[row]))
        for row in set(rows.tolist())
    }
    for row, start, end in np.column_stack(
        [rows, starts - buffer.offsets[rows], ends - buffer.offsets[rows]]
    ).tolist():
        if end <= len(texts[row]) and coverage[row].find(0, start, end) >= 0:
            yield row, Span(kind, start, end)


def _extract_spans(docs: DataFrame, find_spans: _Finder) -> DataFrame:
    get_char_table = cache_per_worker(docs.sparkSession, CharacterTable)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            buffer = TextBuffer(texts := batch["text"].to_pylist(), get_char_table())
            if matches := [
                (row, *span, texts[row][span.start : span.end])
                for row, span in find_spans(texts, buffer)
            ]:
                rows, kinds, starts, ends, values = map(list, zip(*matches))
                pattern_hashes = buffer.wordings(
                    buffer.offsets[rows] + starts, buffer.offsets[rows] + ends
                ).view(np.int64)
                list_offsets = np.append(
                    0, np.cumsum((pattern_hashes != NO_PATTERN).sum(axis=1))
                )
                columns = {
                    name: batch[name].take(rows) for name in ("doc_id", "digest")
                }
                for (name, dtype), field_values in zip(
                    _SPAN_FIELDS, (kinds, starts, ends)
                ):
                    columns[name] = pa.array(field_values, dtype)
                patterns = pa.ListArray.from_arrays(
                    list_offsets, pattern_hashes[pattern_hashes != NO_PATTERN]
                )
                yield pa.record_batch(columns | {"value": values, "patterns": patterns})

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("digest"), "text"
    )
    return (
        texts.where("text != ''")
        .mapInArrow(scan_partition, _MENTION_SCHEMA)
        .withColumn("value", _value_hash("value"))
    )


def bootstrap_patterns(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return `(value, kind, confidence)` for the seeds and all discovered values, along with the trusted patterns."""
    seed_values = mentions.select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(
            seeds.where("value IS NOT NULL").select(_value_hash("value"), "kind")
        )
    known_values = seed_values = as_table(
        _select_best_kind(
            seed_values.where("kind IS NOT NULL").withColumn("confidence", F.lit(1.0))
        )
    )

    edges = as_table(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    value_counts = as_table(
        edges.groupBy("pattern").count().where(F.col("count") >= settings.min_support)
    )
    join_on_value = make_skew_joiner(edges, "value")
    join_on_pattern = make_skew_joiner(edges, "pattern", value_counts)
    denominator = (
        1 + F.col("known") + settings.unknown_weight * (F.col("count") - F.col("known"))
    )

    trusted_patterns = mentions.sparkSession.createDataFrame(
        [], _TRUSTED_PATTERN_SCHEMA
    )
    for _ in range(settings.iterations):
        trusted_patterns = as_table(
            join_on_value(known_values)
            .groupBy("pattern", "kind")
            .agg(
                F.round(F.sum("confidence"), 9).alias("evidence"),
                F.count("*").alias("support"),
            )
            .groupBy("pattern")
            .agg(
                F.max(F.struct("evidence", "kind", "support")).alias("best"),
                F.sum("support").alias("known"),
            )
            .where(F.col("best.support") >= settings.min_support)
            .join(value_counts, "pattern")
            .select("pattern", "best.kind", "best.evidence", denominator.alias("doubt"))
            .withColumn("confidence", F.col("evidence") / F.col("doubt"))
            .where(F.col("confidence") >= settings.min_confidence)
        )
        previous_values = known_values
        known_values = as_table(
            _select_best_kind(
                seed_values.unionByName(
                    join_on_pattern(trusted_patterns).select(*seed_values.columns)
                )
            )
        )
        if known_values.count() == previous_values.count():
            break
    return known_values, trusted_patterns


def _find_context_tokens(
    docs: DataFrame,
    mentions: DataFrame,
    trusted_patterns: DataFrame,
    settings: BootstrapConfig,
) -> DataFrame:
    """Return `(doc_id, digest, start, end, kind)` for tokens in trusted patterns that are not already in `mentions`."""
    span_keys = ["doc_id", "digest", "start", "end"]
    candidates = _extract_spans(docs, _make_context_finder(trusted_patterns))
    tokens = as_table(
        candidates.select(*span_keys, "value", F.explode("patterns").alias("pattern"))
    )
    tokens = tokens.join(mentions.select(span_keys), span_keys, "left_anti")

    confidence = F.col("evidence") / (
        F.col("doubt") + settings.unknown_weight * F.col("count")
    )
    value_counts = (
        tokens.select("pattern", "value").distinct().groupBy("pattern").count()
    )
    rescored = trusted_patterns.join(value_counts, "pattern").select(
        "pattern", "kind", confidence.alias("confidence")
    )
    predictions = make_skew_joiner(tokens, "pattern")(
        as_table(rescored.where(F.col("confidence") >= settings.min_confidence))
    )
    return predictions.groupBy(*span_keys).agg(
        F.max(F.struct("confidence", "kind")).kind.alias("kind")
    )


def _add_uncovered_tokens(spans: DataFrame, tokens: DataFrame) -> DataFrame:
    """Union `spans` with `tokens`, skipping tokens contained in a span, such as a first name within a full name."""
    combined = spans.withColumn("is_token", F.lit(False)).unionByName(
        tokens.withColumn("is_token", F.lit(True))
    )
    doc_window = Window.partitionBy("doc_id", "digest").orderBy("start")
    running_max_end = F.max(F.when(~F.col("is_token"), F.col("end"))).over(doc_window)
    return combined.withColumn("through", running_max_end).where(
        "NOT is_token OR end > ifnull(through, 0)"
    )


def _value_hash(col_name: str) -> Column:
    return F.xxhash64(F.lower(col_name))


def _select_best_kind(predictions: DataFrame) -> DataFrame:
    best = predictions.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _with_discovered_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> tuple[DataFrame, str]:
    """Join the discovered `spans` to `docs` with `join_as_struct`, and return the result and the struct column name.

    Only discovered spans are joined, as there are few of them; validated spans are cheaper to recompute than to join.
    """
    mentions = find_mentions(docs, seeds)
    known_values, trusted_patterns = bootstrap_patterns(mentions, seeds, settings)
    candidates = mentions.where("kind IS NULL").drop("kind", "patterns")
    matches = make_skew_joiner(candidates, "value")(known_values).drop(
        "value", "confidence"
    )
    if not trusted_patterns.isEmpty():
        matches = _add_uncovered_tokens(
            matches, _find_context_tokens(docs, mentions, trusted_patterns, settings)
        )
    span = F.struct(
        F.concat(F.lit(LIKELY_PREFIX), "kind").alias("kind"), "start", "end"
    )
    discovered = matches.groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_set(span)).alias("spans")
    )
    digest_col = temp_column_name()
    keyed_docs = docs.withColumn(digest_col, F.xxhash64("text"))
    joined, struct_col = join_as_struct(
        keyed_docs, discovered, doc_id=F.col("doc_id"), digest=F.col(digest_col)
    )
    return joined.drop(digest_col), struct_col
