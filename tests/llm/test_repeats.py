"""Test line deduplication against a single-pass reference, and removal of duplicate passages within lines."""

import random
import re

from tests.llm.corpus import conflicting_columns_preserved, documents, random_text
from tests.support import read_rows, rows
from threatlake.llm import queries
from threatlake.llm.repeats import remove_duplicate_spans
from threatlake.operators import skew

BOILERPLATE_LINE = "Subscribe to our weekly letter today"


def random_sentences(count: int, seed: int) -> str:
    return " ".join(f"{random_text(6, 100 * seed + index)}." for index in range(count))


def stretches(ranges: list[range]) -> list[range]:
    """Merge adjacent or overlapping ranges."""
    positions = set().union(*ranges)
    starts, ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [range(start, end + 1) for start, end in zip(starts, ends)]


def test_keeps_first_occurrence_of_each_line_under_key_skew(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = random.Random(1)
    pool = [
        *(random_text(n % 9, n) for n in range(200)),
        *[
            BOILERPLATE_LINE,
            BOILERPLATE_LINE.upper(),
            f"  {BOILERPLATE_LINE.replace(' ', '\xa0')}\r",
        ]
        * 40,
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(9))) for _ in range(150)]

    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        cleaned_text = ""
        lines = {tuple(line.lower().split()) for line in text.split("\n")} - {()}
        all_lines_seen = lines and lines <= seen
        for line in text.replace("\n", "\n\0").split("\0"):
            words = tuple(line.lower().split())
            cleaned_text += "" if len(words) >= 5 and words in seen else line
            seen.add(words)
        expected.append((doc_id, "" if all_lines_seen else cleaned_text))
    shuffled_df = documents(spark, rng.sample(list(enumerate(texts)), len(texts)))
    assert (
        rows(remove_duplicate_spans(shuffled_df, passage_words=None), "doc_id", "text")
        == expected
    )


def test_default_settings_match_line_and_sentence_reference(spark):
    rng = random.Random(2)
    pool = [f"{random_text(rng.randrange(5, 12), n)}." for n in range(300)]
    pool += [
        "".join(rng.choices("日本語の文章です", k=rng.randrange(20, 40, 2))) + "。"
        for _ in range(100)
    ]
    texts = [
        "".join(rng.choice(pool) + rng.choice("    \n") for _ in range(9))
        for _ in range(120)
    ]

    def count_words(text: str) -> int:
        return sum(
            len(part) // 2 if part.endswith("。") else 1 for part in text.split()
        )

    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        duplicates = {}
        for unit, pattern in (("line", r".+\n?"), ("sentence", r"[^.。]+.\s")):
            duplicates[unit] = []
            for match in re.finditer(pattern, text):
                duplicates[unit] += [range(*match.span())] * (
                    (unit, match[0].strip()) in seen
                )
                seen.add((unit, match[0].strip()))
        duplicate_passages = [
            run
            for run in stretches(duplicates["sentence"])
            if count_words(text[run.start : run.stop]) >= 20
        ]
        spans = []
        for run in stretches(duplicate_passages + duplicates["line"]):
            keeps_line_break = (
                text[run.stop - 1] == "\n"
                and run.start > 0
                and text[run.start - 1] != "\n"
            )
            spans.append(
                (
                    run.start,
                    run.stop - keeps_line_break,
                    count_words(text[run.start : run.stop]),
                )
            )
        expected.append((doc_id, spans))
    actual = rows(
        remove_duplicate_spans(documents(spark, enumerate(texts))), "doc_id", "removed"
    )
    assert [
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in actual
    ] == expected


def test_removes_duplicate_lines_in_scripts_without_spaces(spark):
    footers = [
        "本网站所有内容均受版权保护。未经许可不得转载。",
        "このサイトの内容は著作権で保護されています",
        "สงวนลิขสิทธิ์ห้ามคัดลอกเนื้อหา",
    ]
    texts = [
        f"{random_text(5, 2 * n + occurrence)}\n首页\n{footer}"
        for n, footer in enumerate(footers)
        for occurrence in (0, 1)
    ]
    expected = [
        text.removesuffix(footers[n // 2]) if n % 2 else text
        for n, text in enumerate(texts)
    ]
    assert rows(
        remove_duplicate_spans(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == list(enumerate(expected))


def test_removes_short_lines_when_all_lines_are_duplicates(spark):
    texts = [
        "Thank you",
        "thank  YOU\n",
        f"Home\n\n{BOILERPLATE_LINE}\nBack",
        f"Home\n\n{BOILERPLATE_LINE}\nBack",
        "Back",
        "Back\nHome",
    ]
    texts += ["Thank you\nNews", "Again\nAgain"]
    cleaned_df = remove_duplicate_spans(documents(spark, enumerate(texts)))
    assert [text for _, text in rows(cleaned_df, "doc_id", "text")] == [
        texts[0],
        "",
        texts[2],
        "",
        "",
        "",
        *texts[6:],
    ]
    assert rows(cleaned_df.where("doc_id IN (1, 4)"), "doc_id", "removed") == [
        (1, [(0, 11, 2, 0)]),
        (4, [(0, 4, 1, 2)]),
    ]


def test_removes_inline_passage_but_keeps_isolated_duplicate_sentence(spark):
    passage = random_sentences(10, 1)
    quoting_text = f"😀 {random_sentences(2, 2)} {passage}\n{random_sentences(2, 3)}"
    incidental_match = (
        f"{random_sentences(2, 4)} {random_sentences(1, 1)} {random_sentences(2, 5)}"
    )
    docs = documents(
        spark,
        [
            (1, f"{random_sentences(2, 6)} {passage} {random_sentences(2, 7)}"),
            (2, quoting_text),
            (3, incidental_match),
        ],
    )
    start = quoting_text.index(passage)
    span = (start, start + len(passage), 60, 1)
    assert rows(remove_duplicate_spans(docs), "doc_id", "removed") == [
        (1, []),
        (2, [span]),
        (3, []),
    ]


def test_duplicate_rows_do_not_inflate_passage_length(spark):
    incidental_match = (
        f"{random_sentences(2, 2)} {random_sentences(1, 1)} {random_sentences(2, 3)}"
    )
    docs = documents(
        spark,
        [
            (1, random_sentences(3, 1)),
            *[(2, incidental_match)] * 5,
            *[(None, f"{random_sentences(1, 1)} Bye.")] * 5,
        ],
    )
    assert rows(remove_duplicate_spans(docs), "removed") == [([],)] * 11


def test_removes_most_of_unpunctuated_duplicate_passage(spark):
    passage = random_text(60, 1)
    docs = documents(
        spark,
        [
            (n, f"{random_text(30 + n, 10 + n)} {passage} {random_text(30, 20 + n)}")
            for n in range(3)
        ],
    )
    first, *rest = (
        row.removed for row in remove_duplicate_spans(docs).orderBy("doc_id").collect()
    )
    assert first == [] and all(
        len(spans) == 1 and 40 <= spans[0].words <= 60 for spans in rest
    )


def test_paragraph_matching_ignores_line_breaks(spark):
    docs = documents(
        spark,
        [
            (1, f"{BOILERPLATE_LINE}\n\nFirst"),
            (
                2,
                f"Second\n \n{BOILERPLATE_LINE.replace(' ', '\n')}\n\n\nThird\n{BOILERPLATE_LINE}",
            ),
        ],
    )
    assert rows(
        remove_duplicate_spans(docs, "paragraph").where("doc_id = 2"), "text"
    ) == [(f"Second\n \nThird\n{BOILERPLATE_LINE}",)]


def test_edge_case_rows(spark):
    long_text = random_text(200_000, 1)
    tied_text = random_text(8, 2)
    edge_cases = [
        (None, BOILERPLATE_LINE),
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (5, tied_text),
        (5, tied_text),
    ]
    edge_cases.append((6, f"{long_text}\n{tied_text}"))
    cleaned_df = remove_duplicate_spans(documents(spark, edge_cases))
    assert rows(cleaned_df, "doc_id", "text", "removed") == [
        (1, None, []),
        (2, "", []),
        (3, "\n\n", []),
        (
            4,
            f"{BOILERPLATE_LINE}\n",
            [(len(BOILERPLATE_LINE) + 1, 2 * len(BOILERPLATE_LINE) + 1, 6, 4)],
        ),
        *[(5, tied_text, [])] * 2,
        (
            6,
            f"{long_text}\n",
            [(len(long_text) + 1, len(long_text) + 1 + len(tied_text), 8, 5)],
        ),
        (None, "", [(0, len(BOILERPLATE_LINE), 6, 4)]),
    ]
    assert conflicting_columns_preserved(cleaned_df)
    assert rows(remove_duplicate_spans(documents(spark, []))) == []


def test_job_removes_only_reported_spans_and_preserves_vocabulary(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    cleaned_rows = queries.repeats_removed(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in cleaned_rows) == sorted(texts)
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    for row in cleaned_rows:
        original = expected = texts[row.doc_id]
        for span in reversed(row.removed):
            expected = expected[: span.start] + expected[span.end :]
        assert expected == row.text and row.removed_words == len(
            original.split()
        ) - len(row.text.split())
        assert row.text == "" or first_id_by_text[original] == row.doc_id
    before = " ".join(texts.values())
    after = " ".join(row.text for row in cleaned_rows)
    assert set(after.casefold().split()) == set(before.casefold().split())
