"""Test the license scan against brute-force shingle containment for every text and template pair."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, executed_plan, random_text
from tests.support import read_rows, rows
from threatlake.llm import licenses, queries
from threatlake.llm.license_templates import NO_LICENSE, TEMPLATES

MIT = next(text for _, text in TEMPLATES if text.startswith("Permission is hereby"))


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_scan_matches_brute_force_for_edited_templates_at_any_offset(spark):
    rng = random.Random(1)
    templates = [
        (f"license {num_words}", random_text(num_words, -num_words))
        for num_words in (3, 4, 7, 12, 40, 150)
    ]
    texts = []
    for doc_id in range(300):
        words = rng.choice(templates)[1].upper().split()
        for _ in range(rng.choice([0, 0, 1, 2, 9])):
            words.insert(rng.randrange(len(words)), "changed")
        texts.append(
            " ".join(
                [
                    random_text(doc_id % 23, 1000 + doc_id),
                    *words,
                    random_text(doc_id % 7, 2000 + doc_id),
                ]
            )
        )

    overlaps = [
        (
            doc_id,
            name,
            len(shingles(text) & shingles(template_text)),
            len(shingles(template_text)),
        )
        for doc_id, text in enumerate(texts)
        for name, template_text in templates
    ]
    expected = sorted(
        (doc_id, name, shared / size, shared)
        for doc_id, name, shared, size in overlaps
        if shared / size >= 0.8
    )
    assert 100 < len(expected) < 250 and any(
        containment < 1 for _, _, containment, _ in expected
    )
    assert (
        rows(licenses.scan(documents(spark, enumerate(texts)), templates)) == expected
    )


def test_each_builtin_template_matches_only_its_own_license(spark):
    texts = [
        f"{random_text(5, doc_id)}\n{text}\n{random_text(5, -doc_id)}"
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = licenses.scan(documents(spark, enumerate(texts)))
    assert rows(result_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]


def test_standard_headers_match_only_the_declared_licenses(spark):
    bsd_two_clause = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""
    third_clause = """3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""
    gpl_notice = """you can redistribute it and/or modify it under the terms of the GNU {}General Public License as
        published by the Free Software Foundation; either version {} of the License, or any later version."""
    licenses_by_header = {
        bsd_two_clause: ["BSD-2-Clause"],
        f"{bsd_two_clause} {third_clause.format('the copyright holder')}": [
            "BSD-3-Clause"
        ],
        f"Copyright (c) 2020, Example. All rights reserved. {bsd_two_clause} {third_clause.format('Example')}": [
            "BSD-3-Clause"
        ],
        "Copyright (c) 2020, Example. All rights reserved.": [NO_LICENSE],
        gpl_notice.format("", 1): ["GPL-1.0"],
        gpl_notice.format("", 3): ["GPL-3.0"],
        gpl_notice.format("", 7): [],
        gpl_notice.format("Library ", 2): ["LGPL-2.0"],
        gpl_notice.format("Lesser ", 2.1): ["LGPL-2.1"],
        gpl_notice.format("Affero ", 3): ["AGPL-3.0"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0"],
        "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Photo: CC BY-NC 3.0": ["CC-BY-NC-3.0"],
    }
    expected = [
        (doc_id, name)
        for doc_id, names in enumerate(licenses_by_header.values())
        for name in names
    ]
    assert (
        rows(
            licenses.scan(documents(spark, enumerate(licenses_by_header))),
            "doc_id",
            "license",
        )
        == expected
    )


def test_supports_full_license_text_as_template(spark):
    full_text = random_text(6000, 1)
    texts = [
        f"{random_text(50, 2)} {full_text}",
        full_text[len(full_text) // 7 :],
        full_text[len(full_text) // 3 :],
    ]
    expected = [
        (doc_id, len(shingles(text) & shingles(full_text)))
        for doc_id, text in enumerate(texts[:2])
    ]
    result_df = licenses.scan(documents(spark, enumerate(texts)), [("long", full_text)])
    assert rows(result_df, "doc_id", "shared_shingles") == expected


def test_edge_case_rows(spark):
    dual_license = "GNU General Public License, version 2, or GNU General Public License, version 3"
    commented_mit = " *\n * ".join(MIT.split(", "))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (None, "ALL RIGHTS RESERVED!"),
        (4, dual_license),
        (4, dual_license),
    ]
    result_df = licenses.scan(
        documents(
            spark, [*edge_cases, (5, f"{random_text(200_000, 1)} {commented_mit}")]
        )
    )
    assert rows(result_df, "doc_id", "license", "containment") == [
        (4, "GPL-2.0", 1),
        (4, "GPL-3.0", 1),
        (5, "MIT", 1),
        (None, "LicenseRef-all-rights-reserved", 1),
    ]
    assert rows(licenses.scan(documents(spark, []))) == []


def test_reports_all_tied_templates(spark):
    templates = [("a", "one and the same wording"), ("b", "One and the same wording.")]
    assert rows(
        licenses.scan(documents(spark, [(1, templates[0][1])]), templates), "license"
    ) == [("a",), ("b",)]


def test_lsh_bands_respect_miss_rate_for_shortest_templates(spark):
    templates = [(str(i), random_text(3, -i)) for i in range(1, 401)]
    texts = [
        f"{random_text(20, 1000 + n)} {text} {random_text(20, 2000 + n)}"
        for n, (_, text) in enumerate(templates)
    ]
    assert (
        0.75 * 400
        < licenses.scan(
            documents(spark, enumerate(texts)), templates, miss_rate=0.2
        ).count()
        < 400
    )
    band_counts = [
        licenses.required_band_count(F.lit(size), F.lit(min_shared), 1e-6)
        for size, min_shared in ((1, 1), (50, 40))
    ]
    assert rows(spark.range(1).select(*band_counts)) == [(104, 11)]


@pytest.mark.parametrize("templates", [[], [("short", "two words")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        licenses.scan(documents(spark, []), templates)


def test_job_finds_every_notice_without_python_udfs_or_nested_loop_joins(
    spark, sample_dir
):
    shingled_templates = [(name, shingles(text)) for name, text in TEMPLATES]
    shingled_docs = [
        (row["doc_id"], shingles(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    result_df = queries.license_scan(spark, sample_dir)
    doc_licenses = [
        (doc_id, {name for name, template in shingled_templates if template <= doc})
        for doc_id, doc in shingled_docs
    ]
    expected = sorted(
        (doc_id, name)
        for doc_id, names in doc_licenses
        for name in names - {NO_LICENSE} or names
    )
    assert expected and rows(result_df, "doc_id", "license") == expected
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", executed_plan(result_df)
    )
