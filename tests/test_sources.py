"""Test each source on small response payloads. The malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from tests import bodies
from tests.support import at, configured, rows
from threatlake.sources import watchlist
from threatlake.sources.collector import item


def test_parses_feed_items_into_tagged_records(lake):
    lake.payload(
        "sans_isc",
        bodies.feed(
            "<title><![CDATA[ Ransomware]]> &amp; <!-- x -->phishing\xa0</title><link>https://n.example/1</link>"
            '<guid isPermaLink="false">g1</guid><description>&lt;b&gt;New&lt;/b&gt;</description>'
            "<pubDate>Fri, 03 Jul 2026 10:00:00 GMT</pubDate>",
            "<link>https://n.example/2</link><guid> </guid><description/><summary>Routine day</summary>",
            "",
        ),
    )
    assert rows(
        lake.run("rss_records"),
        "item_pos",
        "title",
        "summary",
        "published_at",
        "external_id",
        "tags",
    ) == [
        (
            0,
            "Ransomware & phishing",
            "<b>New</b>",
            "2026-07-03T10:00:00+00:00",
            "g1",
            "phishing, ransomware",
        ),
        (1, "", "Routine day", None, "https://n.example/2", None),
        (2, "", "", None, None, None),
    ]


def test_failed_responses_are_reported_once_and_produce_no_records(
    spark, lake, tmp_path
):
    valid_payload = lake.payload("sans_isc", bodies.feed("<title>A</title>"))
    malformed_payload = lake.payload("sans_isc", bodies.feed("<title>B</title>")[:-3])
    lake.payload("sans_isc", bodies.feed("<title>C</title>"), status=503)
    lake.tables["payloads"] += [valid_payload, malformed_payload]
    for _ in range(2):
        assert rows(lake.run("rss_records", work_dir=str(tmp_path)), "title") == [
            ("A",)
        ]
    failures_df = spark.read.parquet(f"{tmp_path}/failed_responses.parquet")
    assert rows(failures_df, "payload_id", "outcome") == [
        (2, "malformed"),
        (3, "http_error"),
    ]


def test_payload_health_distinguishes_failed_from_empty_responses(
    spark, lake, tmp_path
):
    empty_feed = "<rss><channel/></rss>"
    cases = [
        ("sans_isc", empty_feed, {}, "ok"),
        (
            "sans_isc",
            f'\ufeff<?xml version="1.0"?><!-- a --><!DOCTYPE rss>\n{empty_feed}<!-- b -->\n',
            {},
            "ok",
        ),
        ("sans_isc", f"<?xml-stylesheet href='a.xsl'?>{empty_feed}<?end?>", {}, "ok"),
        ("sans_isc", f"<?xml version=1.0?>{empty_feed}", {}, "malformed"),
        ("sans_isc", f' <?xml version="1.0"?>{empty_feed}', {}, "malformed"),
        ("sans_isc", "<rss></rss>", {}, "malformed"),
        ("sans_isc", "<feed><channel/></feed>", {}, "malformed"),
        ("sans_isc", f"{empty_feed} trailing", {}, "malformed"),
        ("sans_isc", empty_feed * 2, {}, "malformed"),
        ("sans_isc", bodies.feed("<other>Q & A</other>"), {}, "malformed"),
        ("sans_isc", None, {}, "malformed"),
        ("sans_isc", empty_feed, {"fetch_error": ""}, "fetch_error"),
        ("sans_isc", empty_feed, {"status": None}, "fetch_error"),
        ("nvd_cve", " {} ", {}, "ok"),
        ("nvd_cve", '{"vulnerabilities": "none"}', {}, "ok"),
        ("nvd_cve", "[]", {}, "malformed"),
        ("nvd_cve", "{}", {"status": 404}, "http_error"),
        ("virustotal", "gone", {"status": 404}, "skipped"),
        ("virustotal", '{"data": 1}', {"status": 304}, "ok"),
        ("virustotal", "", {}, "malformed"),
        ("crtsh_subdomains", "[]", {}, "ok"),
        ("crtsh_subdomains", "{}", {}, "malformed"),
        ("packetstorm", '<a href="/files/1/a">A', {}, "ok"),
        (
            "packetstorm",
            '<a href="/files/1/a">&nbsp;</a>x<!-- <a href="/files/2/b">B</a> -->',
            {},
            "no_entries",
        ),
        ("packetstorm", None, {}, "no_entries"),
        ("elsewhere", None, {}, "ok"),
    ]
    expected = [
        (lake.payload(source, body, **fields)["payload_id"], outcome)
        for source, body, fields, outcome in cases
    ]
    assert rows(lake.run("payload_health"), "payload_id", "outcome") == expected

    lake.run("all_records", work_dir=str(tmp_path))
    failures_df = spark.read.parquet(f"{tmp_path}/failed_responses.parquet")
    assert rows(failures_df, "payload_id", "outcome") == [
        row for row in expected if row[1] not in ("ok", "skipped")
    ]


def test_malicious_payloads_do_not_fail_jobs(lake):
    # Synthetic attacks: deep nesting, entity expansion (billion laughs), XXE and an oversized character reference.
    depth = 100_000
    entity_bomb = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(12)
    )
    for entities in (
        f'<!ENTITY e0 "x">{entity_bomb}',
        '<!ENTITY e12 SYSTEM "file:///etc/hostname">',
    ):
        lake.payload(
            "sans_isc",
            f"<!DOCTYPE rss [{entities}]><rss><channel><item>&e12;</item></channel></rss>",
        )
    for element in ("title", "other"):
        lake.payload(
            "sans_isc", bodies.feed(f"<{element}>" * depth + f"</{element}>" * depth)
        )
    lake.payload("nvd_cve", '{"vulnerabilities": ' + "[" * depth + "]" * depth + "}")
    lake.payload(
        "packetstorm",
        "<div>" * depth + f'<a href="/files/1/">&#{"0" * 9}65;&#{"9" * depth};',
    )
    assert rows(lake.run("all_records"), "title") == [("A\ufffd",)]
    assert lake.run("payload_health").where("failed").count() == 5
    assert rows(lake.run("feed_salvage")) == []


def test_salvage_recovers_complete_items_before_first_parse_error(lake):
    first_item = "<title> A </title><link>l</link><description><![CDATA[</item><item>]]></description>"
    lake.payload(
        "sans_isc", bodies.feed(first_item, "<title>Q & A</title>", "<title>C</title>")
    )
    lake.payload(
        "sans_isc",
        bodies.feed("<guid>g</guid>", "<title>B</title>")[: -len("></channel></rss>")],
    )
    lake.payload("sans_isc", bodies.feed("<title>Sound</title>"))
    lake.payload("sans_isc", "<html><item><title>Elsewhere</title></item>")
    assert rows(lake.run("feed_salvage")) == [
        (1, 0, "A", "l", "l"),
        (2, 0, "", None, "g"),
    ]


def test_health_records_and_salvage_jobs_agree_on_well_formed_xml(lake):
    dtd_feed = bodies.feed("<title>&co; &amp; sons</title>").replace(
        "<rss", '<!DOCTYPE rss [<!ENTITY co "Acme">]><rss'
    )
    lake.payload("sans_isc", dtd_feed)
    lake.payload("sans_isc", dtd_feed[:-3])
    for invalid_text in ("\ufffe", "&#xFFFE;", "&#1;", "]]>", "&co;"):
        lake.payload(
            "sans_isc",
            bodies.feed("<title>Before</title>", f"<title>{invalid_text}</title>"),
        )
    assert rows(
        lake.run("payload_health").where("outcome != 'malformed'"),
        "payload_id",
        "outcome",
    ) == [(1, "ok")]
    assert rows(lake.run("rss_records"), "title") == [("Acme & sons",)]
    salvaged = [
        (2, "Acme & sons"),
        *((payload_id, "Before") for payload_id in range(3, 8)),
    ]
    assert rows(lake.run("feed_salvage"), "payload_id", "title") == salvaged


def test_cve_records_preserve_numeric_precision_and_skip_malformed_descriptions(lake):
    entry = r"""{"id": "CVE-2026-0001", "descriptions": ["stray", {"lang": "en", "value": "Up to: 1e999 \" times"}],
        "numbers": [1e999, -0.12345678901234567890123, 2.5E-400, 9.8, 123456789012345678901234567890], "last": 1E5}"""
    lake.payload(
        "nvd_cve", f'{{"total": 1e0, "vulnerabilities": [{{"cve": {entry}}}]}}'
    )
    [(summary, raw_json)] = rows(lake.run("cve_records"), "summary", "raw_json")
    assert summary == 'Up to: 1e999 " times'
    assert json.loads(raw_json, parse_float=Decimal) == json.loads(
        entry, parse_float=Decimal
    )


def test_cve_records_preserve_positions_and_unknown_fields(lake):
    descriptions = [
        {"lang": "es", "value": "Fallo"},
        {"lang": "en", "value": "First"},
        {"lang": "en", "value": "Second"},
    ]
    full_cve = bodies.vulnerability(
        "CVE-2026-0001",
        "HIGH",
        descriptions=descriptions,
        published="2026-07-01",
        extra=[1.5, None],
    )
    v2_metrics = {
        "cvssMetricV2": [{"baseSeverity": "LOW", "cvssData": {"baseSeverity": ""}}]
    }
    lake.payload(
        "nvd_cve",
        bodies.vulnerabilities(
            bodies.vulnerability(None),
            full_cve,
            bodies.vulnerability(""),
            bodies.vulnerability(
                "CVE-2026-0002", metrics={"cvssMetricV31": [], **v2_metrics}
            ),
            bodies.vulnerability(
                "CVE-2026-0003", metrics={"cvssMetricV30": [{}], **v2_metrics}
            ),
        ),
    )
    records_df = lake.run("cve_records")
    assert rows(
        records_df, "item_pos", "external_id", "summary", "published_at", "tags"
    ) == [
        (1, "CVE-2026-0001", "First", "2026-07-01", "cve, high"),
        (3, "CVE-2026-0002", "", None, "cve, low"),
        (4, "CVE-2026-0003", "", None, "cve"),
    ]
    assert json.loads(records_df.where("item_pos = 1").first().raw_json) == full_cve


def test_listing_entries_use_adjacent_text_as_summary(lake):
    page = """
        <script>x = '<a href="/files/9/s">Script</a>'</script><![odd section]><a href="/files/tags/">Tags</a>
        <a href="https://site.example/files/8/abs">Absolute</a>
        <dl><dt><a href="/files/1/a"><img src=i></a> <A HREF='/files/1/a'>Tool <b>One</b></A></dt>
            <dt><a href="/files/2/b?x=1&amp;y=2">Two</a></dt><dd>Shared<br>text</dd>
            <dt><a href="/files/1/a">Again</a><a href="/files/3/c">Three</a></dt></dl><dd>Elsewhere</dd>
        <ul><li><a href="/files/4/d">Four</a> — about Four</span><li><a href="/files/5/e">Five</a> - last</ul>after
    """
    lake.payload(
        "packetstorm", page, request_key="http://site.example:8080/files/?page=2"
    )
    assert rows(lake.run("listing_records"), "item_pos", "title", "url", "summary") == [
        (0, "ToolOne", "http://site.example:8080/files/1/a", "Shared text"),
        (1, "Two", "http://site.example:8080/files/2/b?x=1&y=2", "Shared text"),
        (2, "Three", "http://site.example:8080/files/3/c", ""),
        (3, "Four", "http://site.example:8080/files/4/d", "about Four Five - last"),
        (4, "Five", "http://site.example:8080/files/5/e", "last"),
    ]


def test_href_pattern_configures_link_extraction_for_other_sites(lake):
    html = '<p><a href="/news/7">Seven</a> <a href="//cdn.example/x">Far</a> <a href="/about">About</a></p>'
    lake.add("pages", page_id=1, url="https://other.example/start", html=html)
    lake.add("pages", page_id=2, url="ftp://other.example/", html=html)
    assert rows(lake.run("site_link_entries"), "page_id", "title") == [
        (1, "About"),
        (1, "Seven"),
    ]
    assert rows(lake.run("site_link_entries", href_pattern="/news/"), "url") == [
        ("https://other.example/news/7",)
    ]


def test_payload_limit_counts_entries_not_links(lake):
    lake.payload(
        "packetstorm", "".join(f'<a href="/files/{n}/x">T{n}</a>' for n in (1, 1, 2, 3))
    )
    lake.payload("sans_isc", bodies.feed(*["<title>Same</title>"] * 3))
    limited_df = lake.run("limit_per_payload", limit=2)
    assert rows(limited_df, "payload_id", "title") == [
        (1, "T1"),
        (1, "T2"),
        (2, "Same"),
        (2, "Same"),
    ]


def test_reputation_records_have_verdict_and_summary_for_watched_domains(lake):
    lake.watch("evil.test", " plain.test ", "evil.test", "# unwatched.test")
    categories = {"z": "phishing", "m": None, "a": "ads", "b": "phishing"}
    malicious_body = bodies.reputation(
        "malicious", reputation=-15, categories=categories
    )
    lake.payload("virustotal", malicious_body, request_key="evil.test")
    lake.payload("virustotal", "{}", request_key="plain.test")
    lake.payload("virustotal", "{}", request_key="plain.test", status=404)
    lake.payload("virustotal", malicious_body, request_key="unwatched.test")
    format_detections = (
        "Detections -- malicious: {}, suspicious: 0, harmless: 0.".format
    )
    assert rows(lake.run("reputation_records"), "external_id", "tags", "summary") == [
        (
            "evil.test",
            "malicious",
            f"VT reputation score: -15. {format_detections(2)} Categories: phishing, ads, phishing.",
        ),
        ("plain.test", "harmless", f"VT reputation score: 0. {format_detections(0)}"),
    ]


def test_subdomain_search_returns_sorted_distinct_hosts_under_queried_domain(lake):
    lake.watch("shop.test", "other.test", "Mixed.test")
    names = (
        "*.shop.test\nWWW.shop.test",
        None,
        "www.shop.test\na@shop.test\nmyshop.test\nshop.test.evil\nother.test",
    )
    lake.payload(
        "crtsh_subdomains", bodies.certificates(*names), request_key="shop.test"
    )
    lake.payload(
        "crtsh_subdomains", bodies.certificates("Mixed.test"), request_key="Mixed.test"
    )
    assert rows(lake.run("subdomain_records"), "item_pos", "external_id") == [
        (0, "shop.test"),
        (1, "www.shop.test"),
    ]


def test_empty_watchlist_produces_no_lookup_records(lake):
    lake.payload("virustotal", bodies.reputation(), request_key="shop.test")
    lake.payload(
        "crtsh_subdomains", bodies.certificates("shop.test"), request_key="shop.test"
    )
    assert rows(lake.run("all_records")) == []


def test_reads_watchlist_from_text_file(spark, tmp_path):
    assert rows(watchlist.read_watchlist(spark, str(tmp_path))) == []
    (tmp_path / "watchlist.txt").write_text(
        "# note\r\nB.test\n\n\xa0bücher.test # kept \nB.test", encoding="utf-8-sig"
    )
    watchlist_df = watchlist.read_watchlist(spark, str(tmp_path))
    assert rows(watchlist_df) == [
        (2, "B.test"),
        (4, "bücher.test # kept"),
        (5, "B.test"),
    ]
    assert rows(watchlist.limit_to_quota(watchlist_df, 2)) == [
        (1, "B.test"),
        (2, "bücher.test # kept"),
    ]


def test_watchlist_file_preserves_line_order_across_input_splits(spark, tmp_path):
    domains = [f"d{i * 7919 % 500}.test" for i in range(500)]
    (tmp_path / "list.txt").write_text("\n".join(domains))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        watchlist_rows = rows(
            watchlist.read_watchlist_file(spark, str(tmp_path / "list.txt"))
        )
    assert [domain for _, domain in watchlist_rows] == domains
    assert len({position for position, _ in watchlist_rows}) == len(domains)


def test_latest_response_for_domain_may_have_null_status(lake):
    lake.watch("a.test", "a.test")
    lake.payload("virustotal", "{}", request_key="a.test", fetched_at=at(hours=1))
    lake.add(
        "payloads",
        **lake.payload(
            "virustotal",
            None,
            request_key="a.test",
            fetched_at=at(hours=1),
            status=None,
        ),
    )
    lake.payload("virustotal", "{}", request_key="a.test")
    assert rows(lake.run("watchlist_lookup")) == [
        ("a.test", "crtsh_subdomains", 1, 0, None, None),
        ("a.test", "virustotal", 1, 3, at(hours=1), None),
    ]


def test_rejects_unknown_record_field():
    with pytest.raises(ValueError, match="titel"):
        item(titel=None)
