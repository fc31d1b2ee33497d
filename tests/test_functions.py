"""Unit tests for the column expressions. All malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from threatlake.functions import hostnames, json_text, tagging, text, times
from threatlake.functions.identity import content_hash


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame([(value,) for value in cases], "value string")
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_outputs


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip,
        {
            "\xa0\u3000 a \t b\n\u2003": "a \t b",
            "\u200bx": "\u200bx",
            " \n": "",
            None: None,
        },
    )


def test_remove_first_occurrence_keeps_later_matches(check):
    check(
        lambda value: text.remove_first_occurrence(value, F.lit("ab")),
        {"😀 ab ab": "😀  ab", "ab": "", "a b": "a b"},
    )


def test_url_origin(check):
    check(
        text.url_origin,
        {
            "http://site.example:8080/files/?a=b": "http://site.example:8080",
            "https://site.example?next=/x": "https://site.example",
            "https://guest@site.example/a@b": "https://site.example",
            "/relative": "",
        },
    )


def test_instant_parses_only_valid_timestamps(check):
    valid = {
        "2025-03-01": datetime(2025, 3, 1),
        "2025-03-01 10:15": datetime(2025, 3, 1, 10, 15),
        "2025-03-01T10:15Z": datetime(2025, 3, 1, 10, 15),
        "2025-03-01T10:15+05:30": datetime(2025, 3, 1, 4, 45),
        "2025-03-01T23:30:00-05:00": datetime(2025, 3, 2, 4, 30),
        "2024-02-29T00:00:01.123456789": datetime(2024, 2, 29, 0, 0, 1, 123456),
    }
    invalid = [
        "",
        "n/a",
        "2025",
        "2025-03",
        "2025-3-1",
        "2025-02-30",
        "2025-03-01Z",
        "2025-03-01T24:00",
        "2025-03-01\n",
    ]
    check(
        lambda _: times.instant("value"),
        valid | dict.fromkeys([*invalid, " 2025-03-01", "0000-00-00", None]),
    )


def test_utc_day_floors_pre_epoch_timestamps(check):
    cases = {
        "1969-12-31T23:59:59.5": date(1969, 12, 31),
        "2025-03-01T23:30:00-05:00": date(2025, 3, 2),
    }
    check(lambda _: times.utc_day(times.parse_iso_timestamp_sql("value")), cases)


def test_feed_time_to_iso(check):
    check(
        times.feed_time_to_iso,
        {
            "Fri, 03 Jul 2026 10:00:00 GMT": "2026-07-03T10:00:00+00:00",
            "Tue, 01 Jul 2025 10:00:00 EST": "2025-07-01T15:00:00+00:00",
            "1 jul 2025 23:45 -0330": "2025-07-02T03:15:00+00:00",
            "Sun, 09 Mar 2025 02:30:07 +0000": "2025-03-09T02:30:07+00:00",
            "31 Dec 89 00:00 UT": "2089-12-31T00:00:00+00:00",
            "31 Dec 90 00:00 -0030": "1990-12-31T00:30:00+00:00",
            "30 Feb 2025 10:00 GMT": None,
            "01 Foo 2025 10:00 GMT": None,
            "01 Jul 2025 10:00 XYZ": None,
            "soon": None,
            None: None,
        },
    )


def test_only_well_formed_json_is_accepted(check):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},2]',
        "{} {}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\n"}',
        "",
    ]
    cases = dict.fromkeys([*malformed, "[{}]", "null", None]) | {
        ' {"a": 1, "a": []}\n': '{"a": 1, "a": []}'
    }
    check(json_text.whole_object, cases)
    check(
        json_text.whole_array,
        {"[]": "[]", "[1, {}]": "[1, {}]", "[1]]": None, "[1": None, "{}": None},
    )


def test_parse_object_array_nulls_only_non_object_elements(check):
    cases = {
        '{"list": [{"x": "a"}, 5, null, {"x": "b"}]}': ["a", None, None, "b"],
        '{"list": 7}': [],
        "{}": [],
    }
    check(
        lambda value: json_text.parse_object_array(value, "x string", "list")["x"],
        cases | {None: None},
    )


def test_hostnames_are_normalized_and_validated(check):
    lines = "*.*.A.Example.com\n\xa0b--1.example.com \r\n_x.example.com\nme@example.com\nlocalhost\n\na-.b\na..b\nc.d."
    check(
        hostnames.hostnames,
        {lines: ["a.example.com", "b--1.example.com"], "* .a.b": [], None: None},
    )


def test_single_pass_extraction_matches_separate_normalization_and_validation(check):
    rng = random.Random(7)
    names = {
        "".join(rng.choices("aB1..--*_ \xa0", k=rng.randint(1, 7))) for _ in range(5000)
    }
    normalized = {name: name.strip().lower().lstrip("*.") for name in names}

    def is_valid(host: str) -> bool:
        return "." in host and all(
            re.fullmatch("(?!-)[a-z0-9-]+(?<!-)", label) for label in host.split(".")
        )

    check(hostnames.normalize_hostname, normalized)
    check(hostnames.is_hostname, {host: is_valid(host) for host in normalized.values()})
    check(
        hostnames.hostnames,
        {name: [host] * is_valid(host) for name, host in normalized.items()},
    )


def test_is_hostname_handles_very_long_input(check):
    check(
        hostnames.is_hostname, {"a-b." * 50_000 + "test": True, "a-b." * 50_000: False}
    )


def test_suffixes(check):
    check(hostnames.suffixes, {"a.b.test": ["test", "b.test", "a.b.test"], None: None})


def test_domains_in_prose(check):
    prose = "See hxxps://Mail[.]Bad[.]TEST/x, (-www.bad.test-) or other.example. Not 192.0.2.1, v1.2b, e.g. or a..bc"
    check(hostnames.domains_in_prose, {prose: ["bad.test", "other.example"]})


def test_keywords_match_as_substrings_in_list_order(check):
    check(
        tagging.keyword_tags,
        {
            "EC2 laptop vulnerabilities": ["apt", "c2"],
            "Supply Chain": ["supply chain"],
            "": [],
        },
    )


def test_cve_ids(check):
    check(
        tagging.cve_ids,
        {
            "xcve-2025-12345, CVE-2025-12345 CVE-2025-123 CVE-25-1234": [
                "CVE-2025-12345"
            ]
        },
    )


def test_content_hash_prefers_external_id(spark):
    records_df = spark.createDataFrame(
        [
            ("test_source", "story-123", "Story A", None),
            ("test_source", "", "Story A", "https://example.com/a"),
            ("test_source", None, "Story A", None),
        ],
        "source_name string, external_id string, title string, url string",
    )
    assert [row[0] for row in records_df.select(content_hash()).collect()] == [
        "9c4d16b04e6a3a998db6ff3273e69b4a570c5950e85a1a579d4da2957bf30b0b",
        "e3500db2acf950fd8c6644cc8c9ec9d68040650e92cfd554899e10c17080c35c",
        "53f4428239bab2e0f6484557d971087f3594d6e1cfc0ae57d419301bdad91457",
    ]
