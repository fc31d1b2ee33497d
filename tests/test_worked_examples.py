"""Tests for reports on small inputs with hand-computed expected results. All test data is synthetic."""

import json
from datetime import date, datetime

from tests import bodies
from tests.support import at, rows, sha256


def test_dedupe_keeps_first_record_per_item_and_its_tag_links(lake):
    lake.observation("plugin", external_id="stored")
    lake.record(external_id="A|u", title=None, tags=["untitled"])
    lake.add(
        "incoming_records",
        **lake.record(external_id="A|u", title="First", tags=["a", "a", "A", "", None]),
    )
    lake.record(title="A", url="u", tags=["later"], collected_at=at(days=-1))
    lake.record(external_id="stored", title="Again", tags=["stored"])
    content_hash = sha256("plugin|A|u")
    assert rows(
        lake.run("first_seen_dedupe"),
        "record_id",
        "content_hash",
        "title",
        "collected_at",
        "deliveries",
    ) == [
        (2, content_hash, "First", at(), 2),
        (4, sha256("plugin|stored"), "Again", at(), 1),
    ]
    assert rows(lake.run("tag_links")) == [
        (content_hash, ""),
        (content_hash, "A"),
        (content_hash, "a"),
    ]


def test_record_quality_counts_each_issue_once_per_record(lake):
    lake.source("plugin")
    lake.add(
        "incoming_records",
        **lake.record(title=None, external_id="", published_at="", tags=[None]),
    )
    lake.record(external_id="a", published_at="2026-01-31T23:30-01:00", tags=[""])
    lake.record(external_id="b", published_at="2026-02-01T00:30+01:00")
    lake.record("Plugin", tags=["a"])
    assert rows(lake.run("record_quality")) == [
        ("Plugin", False, 1, 0, 0, 1, 0, 0, 0),
        ("plugin", True, 3, 1, 1, 1, 1, 1, 2),
    ]


def test_url_overlap_counts_only_existing_sources(lake):
    for source, days in (("late", 2), ("b", 0), ("a", 0), ("a", 1)):
        lake.observation(source, url="https://x.example/", collected_at=at(days=days))
        lake.observation(source, url="")
    lake.observation("a", url="https://X.example/")
    lake.observation("b", url="https://X.example/", source_id=99)
    assert rows(lake.run("cross_source_overlap")) == [
        ("https://x.example/", 3, 4, "b", at(), at(days=2))
    ]


def test_tag_cooccurrence_and_frequency(lake):
    for tags in (["a", "B", "high"], ["a", "B"], ["a"], ["malicious"], []):
        lake.observation("news", tags)
    lake.observation("news", ["B"], source_id=99)
    lake.add("observation_tags", observation_id=5, tag_id=77)
    lake.add("observation_tags", observation_id=88, tag_id=lake.tag("a"))
    expected_pairs = [
        ("B", "a", 2, 10 / 9),
        ("B", "high", 1, 5 / 3),
        ("a", "high", 1, 5 / 3),
    ]
    assert rows(lake.run("tag_cooccurrence")) == expected_pairs
    assert lake.run("other_tag_frequency").collect() == [
        ("a", 3),
        ("B", 2),
        ("malicious", 1),
    ]


def test_reprocess_raw_cves_uses_first_non_empty_cvss_metric_list(lake):
    metrics = {
        "cvssMetricV31": [],
        "cvssMetricV30": [{}],
        "cvssMetricV2": [{"cvssData": {"baseScore": 5}}],
    }
    scored_cve = {
        "metrics": {"cvssMetricV2": metrics["cvssMetricV2"]},
        "vulnStatus": "Modified",
        "references": [{}, {}],
    }
    for raw_json in (
        None,
        "[]",
        '{"id": ',
        "{}",
        json.dumps({"metrics": metrics}),
        json.dumps(scored_cve),
    ):
        lake.observation("nvd_cve", raw_json=raw_json)
    lake.observation("plugin", raw_json="{}")
    assert rows(lake.run("reprocess_raw_cves")) == [
        (1, "missing", None, None, None, None),
        (2, "malformed", None, None, None, None),
        (3, "malformed", None, None, None, None),
        (4, "ok", None, None, None, 0),
        (5, "ok", "cvssMetricV30", None, None, 0),
        (6, "ok", "cvssMetricV2", 5.0, "Modified", 2),
    ]


def test_host_discovery_uses_fetch_time_not_arrival_order(lake):
    lake.watch("a.test")
    lake.observation("crtsh_subdomains", external_id="old.a.test")
    for days, hostnames in (
        (3, "x.a.test\ny.a.test\nz.a.test"),
        (0.99, "*.X.a.test\nold.a.test\nnota.test"),
    ):
        lake.payload(
            "crtsh_subdomains",
            bodies.certificates(hostnames),
            request_key="a.test",
            fetched_at=at(days=days),
        )
    lake.payload(
        "crtsh_subdomains", bodies.certificates("x.b.test"), request_key="b.test"
    )
    assert rows(lake.run("distinct_subdomains"), "host", "first_found_at") == [
        ("old.a.test", at(days=0.99)),
        ("x.a.test", at(days=0.99)),
        ("y.a.test", at(days=3)),
        ("z.a.test", at(days=3)),
    ]
    expected_growth = [
        ("a.test", date(2026, 2, 1), 1, 1),
        ("a.test", date(2026, 2, 4), 2, 3),
    ]
    assert rows(lake.run("new_subdomains_by_day")) == expected_growth


def test_watchlist_candidates_are_unwatched_domains_mentioned_in_text(lake):
    lake.watch(" Watched.test ")
    lake.observation(
        "a",
        title="See WWW.New[.]test, or new.test.",
        summary="1.2.3.4 v1.2b mail.watched.test",
    )
    lake.observation(
        "b", summary="-cdn.new.test- a..bad.example", collected_at=at(days=-1)
    )
    assert rows(lake.run("watchlist_candidates")) == [("new.test", 2, 2, at(days=-1))]


def test_indicator_export_includes_evidence_and_replaces_previous_export(
    lake, tmp_path
):
    lake.observation(
        "a",
        ["suspicious"],
        summary="Bad[.]test, bad.test 192.0.2.1 192.0.2.01 192.0.2.256 1.2.3.4.5",
    )
    lake.run("indicator_export", work_dir=f"{tmp_path}/out")
    lake.observation("b", ["malicious", "suspicious"], title="bad.test")
    lake.observation(
        "b", ["Malicious"], title="bad.test good.test", collected_at=at(days=1)
    )
    assert rows(lake.run("indicator_export", work_dir=f"{tmp_path}/out")) == [
        ("192.0.2.1", "ipv4", "suspicious", 1, 1, at(), at(), 1, 0),
        ("bad.test", "host", "malicious", 2, 2, at(), at(), 2, 1),
    ]
    current_dir = tmp_path / "out" / (tmp_path / "out" / "CURRENT").read_text()
    assert (
        "".join(file.read_text() for file in current_dir.glob("*.csv")).count(
            "bad.test,host,"
        )
        == 1
    )


def test_published_range_and_source_coverage(lake):
    valid_timestamps = (
        "2001-01-01",
        "2001-01-01T00:30+01:00",
        "2020-05-06 07:08:09.1234567",
    )
    for published_at in (None, "1999", "2030-02-30", *valid_timestamps):
        lake.observation("nvd_cve", published_at=published_at)
    for source in ("virustotal", "crtsh_subdomains", "NVD_CVE"):
        lake.observation(source, published_at="1980-01-01")
    expected_range = (
        datetime(2000, 12, 31, 23, 30),
        datetime(2020, 5, 6, 7, 8, 9, 123456),
    )
    assert rows(lake.run("published_range")) == [expected_range]
    expected_coverage = [
        (1, "sans_isc", 0),
        (2, "nvd_cve", 6),
        (3, "virustotal", 1),
        (4, "packetstorm", 0),
    ]
    assert rows(lake.run("source_coverage")) == expected_coverage


def test_ingest_filters_missing_cve_ids_and_unsuccessful_statuses(lake):
    response_body = bodies.vulnerabilities(
        *map(bodies.vulnerability, ["CVE-2026-0001", "", None])
    )
    lake.add("payloads", **lake.payload("nvd_cve", response_body))
    lake.payload("nvd_cve", "{}")
    lake.payload("nvd_cve", "cut off")
    lake.payload("nvd_cve", response_body, status=404)
    lake.payload("virustotal", None, status=404)
    lake.payload("virustotal", None, status=None)
    assert rows(lake.run("cve_id_filter")) == [(1, 1, 2), (2, 0, 0)]
    assert rows(lake.run("lookup_status_filter")) == [
        ("nvd_cve", 200, "read", 3),
        ("nvd_cve", 404, "fail", 1),
        ("virustotal", 404, "skip", 1),
        ("virustotal", None, "fail", 1),
    ]
