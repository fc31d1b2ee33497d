"""Test validated PII matches against reference regexes, and pattern bootstrapping on small corpora.

All addresses, numbers and names are synthetic.
"""

import random
import re
import time
from collections import Counter, defaultdict
from functools import partial

import pytest

from tests.llm.corpus import conflicting_columns_preserved, documents, random_text
from tests.support import read_rows, rows, sha256
from threatlake.llm import identifiers, queries
from threatlake.llm.bloom import BloomFilter
from threatlake.llm.contexts import (
    NO_PATTERN,
    CONTEXT_SHAPES,
    CharacterTable,
    TextBuffer,
)
from threatlake.llm.personal_data import BootstrapConfig, redact, with_pii_spans

CARD_NUMBER = "4111111111111111"
TOKEN_PATTERN = r"@?\w+(?:[@._/+-]+\w+)*"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *m.span())
        for kind, pattern in PII_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid_match(kind, m[0])
    ]


def reference_context_patterns(text: str, start: int, end: int) -> list[tuple | None]:
    tokens = [
        m
        for m in re.finditer(r"[^\W\d]+|\d+|\S", text)
        if start - 64 <= m.start() and m.end() <= end + 64
    ]
    sides = [m for m in tokens if m.end() <= start][::-1], [
        m for m in tokens if m.start() >= end
    ]
    before, after = (
        ["0" if m[0].isdecimal() else m[0].lower() for m in side] for side in sides
    )
    patterns = [
        ((*before[:left], " ", *after[:right]), left + 1 + right)
        for left, right in CONTEXT_SHAPES
    ]
    return [
        (
            pattern
            if len(pattern) == size and re.search(r"[^\W\d]", "".join(pattern))
            else None
        )
        for pattern, size in patterns
    ]


def collect_detected_values(result_df) -> list[tuple]:
    spans = (
        (row, span)
        for row in result_df.collect()
        for span in row.spans
        if span.kind.startswith("likely_")
    )
    return sorted(
        (row.doc_id, span.kind, row.text[span.start : span.end]) for row, span in spans
    )


def test_validated_spans_match_reference_regexes_on_random_input():
    rng = random.Random(1)
    parts = [
        *"@@..- +()_%a0é😀٣\n",
        "25",
        "256",
        "007",
        "1.2.",
        "b.c",
        "x@y.z",
        "+1 555",
        " 123",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(20_000)]
    assert [identifiers.checked_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span[0] for text in texts for span in reference_spans(text)} == set(
        identifiers.PII_KINDS
    )


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "@", "a@", "+1", "-"):
        identifiers.mentions(f"{fragment * 300_000}.1.1.1")
    assert time.process_time() - start_time < 30


def test_masking_merges_overlaps_and_detects_adjacent_numbers():
    text = f"+1 20.30.40.50 or {CARD_NUMBER} 97.51.17.173."
    assert identifiers.masked(text) == "[PHONE] or [CARD] [IP]."


def test_bootstrapping_discovers_new_identifiers_each_iteration(spark):
    local_numbers = [f"0171/55501{n:02}" for n in range(12)]
    lines = [f"ring me on +49 171 5550{n:03}" for n in range(40)]
    lines += [
        f"{prefix} {number}"
        for number in local_numbers
        for prefix in ("ring me on", "mobile number:")
    ]
    lines += [
        "mobile number: 555-0199",
        "order code: 555-0100",
        *["seen at +1 202 555 0100"] * 30,
        "seen at 12.30.00",
    ]
    docs = documents(
        spark,
        enumerate(
            f"{random_text(3, n)} {line} {random_text(3, -n - 1000)}"
            for n, line in enumerate(lines)
        ),
    )

    first_iteration = sorted(
        (40 + 2 * n + occurrence, "likely_phone", local_numbers[n])
        for n in range(12)
        for occurrence in (0, 1)
    )
    assert (
        collect_detected_values(
            with_pii_spans(docs, settings=BootstrapConfig(iterations=1))
        )
        == first_iteration
    )
    assert collect_detected_values(with_pii_spans(docs)) == [
        *first_iteration,
        (64, "likely_phone", "555-0199"),
    ]


def test_custom_seeds_add_pii_kinds_and_ambiguous_patterns_are_rejected(spark):
    lines = [f"patient no. P-{n:05}" for n in range(9)]
    lines += [
        f"as in {value}"
        for n in range(6)
        for value in (f"10.0.0.{n}", f"user{n}@mail.test", "ISO-8601")
    ]
    docs = documents(spark, enumerate(lines))
    seeds = spark.createDataFrame(
        [(f"p-{n:05}", "patient") for n in range(8)], "value string, kind string"
    )
    redacted_by_id = dict(rows(redact(docs, seeds), "doc_id", "text"))
    assert set(redacted_by_id.values()) == {
        "patient no. [LIKELY_PATIENT]",
        "as in [IP]",
        "as in [EMAIL]",
        "as in ISO-8601",
    }


def test_seeds_and_trusted_patterns_match_tokens_of_any_format(spark):
    # The usernames are synthetic.
    names = [*random_text(30, 1).split(), "Kim Doe", "#42"]
    tag = "[LIKELY_USER]"
    expected = {
        f"logged in as {name}": f"logged in as {tag}"
        for name in [*names, "zoë_b", "54321", "nobody"]
    }
    expected["Größe: Logged in as jo.roe."] = f"Größe: Logged in as {tag}."
    expected["ask KIM DOE or #42, not Kim Doest or #421"] = (
        f"ask {tag} or {tag}, not Kim Doest or #421"
    )
    expected["nobody came"] = "nobody came"
    expected |= {f"thanks to {name}": f"thanks to {tag}" for name in names[:8]}
    expected |= {
        f"thanks to {word}": f"thanks to {word}" for word in random_text(30, 2).split()
    }
    seeds = spark.createDataFrame(
        [(name, "user") for name in names], "value string, kind string"
    )
    redacted_df = redact(documents(spark, enumerate(expected)), seeds)
    assert rows(redacted_df, "doc_id", "text") == list(enumerate(expected.values()))


def test_validated_spans_alone_bootstrap_short_numbers_and_words(spark):
    lines = [
        "ring me on 55501",
        "ring me on CALL-KIM",
        *(f"ring me on +49 171 5550{n:03}" for n in range(20)),
    ]
    detected = collect_detected_values(
        with_pii_spans(documents(spark, enumerate(lines)))
    )
    assert detected == [(0, "likely_phone", "55501"), (1, "likely_phone", "CALL-KIM")]


def test_context_hashes_and_tokens_match_reference_on_random_input():
    rng = random.Random(2)
    parts = [*"aAÄä_12٣ \n.@-:😀", "ring ", "x" * 40, " " * 30]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    buffer = TextBuffer(texts, CharacterTable())
    starts, ends = buffer.compounds()
    tokens = [
        (row, *match.span())
        for row, text in enumerate(texts)
        for match in re.finditer(TOKEN_PATTERN, text)
    ]
    offsets = buffer.offsets[buffer.rows(starts)]
    assert list(zip(buffer.rows(starts), starts - offsets, ends - offsets)) == tokens

    expected_patterns = [
        pattern
        for row, start, end in tokens
        for pattern in reference_context_patterns(texts[row], start, end)
    ]
    pairs = set(
        zip(
            expected_patterns,
            buffer.wordings(starts, ends).ravel().tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len(set(expected_patterns))
        == len({pattern_hash for _, pattern_hash in pairs})
        and (None, NO_PATTERN) in pairs
    )


@pytest.mark.parametrize("filter_bytes", [8, 2**20])
def test_bootstrapping_matches_reference_with_many_trusted_patterns(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(
        BloomFilter, "of", partial(BloomFilter.of, max_bytes=filter_bytes)
    )
    rng, texts = random.Random(3), []
    for prefix in (random_text(2, seed) for seed in range(2200)):
        values = [f"10.0.0.{n}" for n in range(rng.randrange(4, 14))] + [
            "a@b.test"
        ] * rng.randrange(2)
        values += [
            rng.choice([f"host-{len(texts)}-{n}", random_text(1, n)])
            for n in range(rng.randrange(4))
        ]
        texts += [f"{prefix} {value}" for value in values]

    values_by_prefix = defaultdict(list)
    expected = []
    trusted_count = 0
    for doc_id, text in enumerate(texts):
        values_by_prefix[text.rpartition(" ")[0]].append(
            (doc_id, text.rpartition(" ")[2])
        )
    for values in values_by_prefix.values():
        kind_counts = Counter(
            span[0] for _, value in values for span in reference_spans(value)
        )
        candidates = [
            (doc_id, "likely_ip", value)
            for doc_id, value in values
            if not reference_spans(value)
        ]
        structured = [candidate for candidate in candidates if "-" in candidate[2]]
        initial_confidence = kind_counts["ip"] / (
            1 + kind_counts.total() + 0.2 * len(structured)
        )
        if kind_counts["ip"] >= 5 and initial_confidence >= 0.8:
            support = kind_counts["ip"] + initial_confidence * len(structured)
            total = 1 + kind_counts.total() + len(structured)
            expected += (
                candidates
                if support / (total + 0.2 * (len(candidates) - len(structured))) >= 0.8
                else structured
            )
            trusted_count += 1
    assert trusted_count > 1000 and collect_detected_values(
        with_pii_spans(documents(spark, enumerate(texts)))
    ) == sorted(expected)


def test_edge_case_rows(spark):
    long_text = random_text(200_000, 1)
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "😀 a@b.test"),
            *[(3, CARD_NUMBER)] * 2,
            (4, f"{long_text} 10.0.0.1"),
        ],
    )
    spans_df = with_pii_spans(docs)
    redacted_df = redact(docs)
    assert rows(spans_df, "doc_id", "spans") == [
        (1, []),
        (2, []),
        *[(3, [("card", 0, 16)])] * 2,
        (4, [("ip", len(long_text) + 1, len(long_text) + 9)]),
        (None, [("email", 2, 10)]),
    ]
    expected_texts = [None, "", "[CARD]", "[CARD]", f"{long_text} [IP]", "😀 [EMAIL]"]
    assert [text for _, text in rows(redacted_df, "doc_id", "text")] == expected_texts
    assert redacted_df.columns == docs.columns and conflicting_columns_preserved(
        spans_df
    )
    assert rows(redact(documents(spark, []))) == []


def test_job_counts_and_hashes_validated_spans(spark, sample_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for row in read_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [span[0] for span in spans]
        result = results_by_id.pop(row["doc_id"])
        assert result[1:-1] == (
            *map(kinds.count, PII_PATTERNS),
            sha256(serialized),
        ) and result.spans.startswith(serialized)
    assert not results_by_id
