"""Row-by-row Python reference implementations of feed parsing, listing parsing and ingestion, used to verify jobs."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from email.utils import parsedate_tz
from html.parser import HTMLParser
from urllib.parse import urlsplit
from xml.etree import ElementTree

from tests.support import connect_duckdb, read_rows, sha256, get_reference_sql
from threatlake.vocabulary import BUILT_IN_SOURCES, KEYWORDS

FILE_LINK_PATTERN = r"/files/[0-9]+/"


def responses(data_dir: str) -> list[dict]:
    payloads_by_id = {row["payload_id"]: row for row in read_rows(data_dir, "payloads")}
    return [payloads_by_id[payload_id] for payload_id in sorted(payloads_by_id)]


def outcome(response: dict) -> str:
    source = response["source_name"]
    status = response["status"]
    body = response["body"] or ""
    if response["fetch_error"] is not None or status is None:
        return "fetch_error"
    if status >= 400:
        return "skipped" if (source, status) == ("virustotal", 404) else "http_error"
    if source == "packetstorm":
        return (
            "ok" if parse_listing_entries(body, "", FILE_LINK_PATTERN) else "no_entries"
        )
    try:
        if source == "sans_isc":
            root = ElementTree.fromstring(body)
            is_valid = root.tag == "rss" and root.find("channel") is not None
        else:
            expected_type = {
                "nvd_cve": dict,
                "virustotal": dict,
                "crtsh_subdomains": list,
            }.get(source)
            is_valid = expected_type is None or isinstance(
                json.loads(body.strip()), expected_type
            )
    except (ElementTree.ParseError, ValueError):
        is_valid = False
    return "ok" if is_valid else "malformed"


def feed_item(element: ElementTree.Element) -> dict:
    def get_text(name: str) -> str | None:
        return (element.findtext(name) or "").strip() or None

    title = get_text("title") or ""
    summary = get_text("description") or get_text("summary") or ""
    field_names = ("title", "link", "guid", "description", "summary", "pubDate")
    fields = {
        name: element.findtext(name).strip()
        for name in field_names
        if element.find(name) is not None
    }
    if categories := [category.text or "" for category in element.iterfind("category")]:
        fields["category"] = categories
    return {
        "raw_json": json.dumps(fields),
        "title": title,
        "url": get_text("link"),
        "summary": summary,
        "published_at": _parse_feed_time(get_text("pubDate") or ""),
        "external_id": get_text("guid") or get_text("link"),
        "tags": ", ".join(
            word for word in KEYWORDS if word in f"{title} {summary}".lower()
        )
        or None,
    }


def _parse_feed_time(text: str) -> str | None:
    parts = parsedate_tz(text)
    try:
        return (
            (datetime(*parts[:6]) - timedelta(seconds=parts[9] or 0)).isoformat()
            + "+00:00"
            if parts
            else None
        )
    except ValueError:
        return None


def recover_feed_items(body: str) -> list[dict]:
    parser = ElementTree.XMLPullParser(["start", "end"])
    path = []
    items = []
    try:
        parser.feed(body)
        for event, element in parser.read_events():
            if event == "start":
                path.append(element.tag)
                continue
            if path == ["rss", "channel", "item"]:
                items.append(feed_item(element))
            path.pop()
        parser.close()
    except ElementTree.ParseError:
        return items
    return []


class _Node:
    def __init__(self, tag: str, parent: "_Node | None", href: str = ""):
        self.tag = tag
        self.parent = parent
        self.href = href
        self.children = []

    def ancestors(self) -> list["_Node"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def pieces(self) -> list[str]:
        if self.tag in ("script", "style"):
            return []
        nested = [
            [child.strip()] if isinstance(child, str) else child.pieces()
            for child in self.children
        ]
        return [fragment for fragments in nested for fragment in fragments if fragment]


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current, self.links = _Node("", None), []

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, self.current, dict(attrs).get("href") or "")
        self.current.children.append(node)
        if tag == "a":
            self.links.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta", "wbr"):
            self.current = node

    def handle_endtag(self, tag):
        self.handle_comment("")
        for node in (self.current, *self.current.ancestors()):
            if node.tag == tag:
                self.current = node.parent
                break

    def handle_comment(self, data):
        self.current.children.append(_Node("comment", self.current))

    def handle_data(self, data):
        children = self.current.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def parse_listing_entries(html: str, page_url: str, pattern: str) -> list[dict]:
    parser = _HtmlTreeBuilder()
    url_parts = urlsplit(page_url)
    entries = {}
    parser.feed(html)
    parser.close()
    for link in parser.links:
        title = "".join(link.pieces())
        url = f"{url_parts.scheme}://{url_parts.netloc}{link.href}"
        if title and re.match(pattern, link.href):
            entries.setdefault(
                url,
                {
                    "title": title,
                    "url": url,
                    "summary": _adjacent_text(link, title),
                    "external_id": url,
                },
            )
    return list(entries.values())


def _adjacent_text(link: _Node, title: str) -> str:
    for node in link.ancestors():
        if node.tag in ("li", "div", "p"):
            before, _, after = " ".join(node.pieces()).partition(title)
            return (before + after).strip(" -—")
    dt_nodes = [node for node in link.ancestors() if node.tag == "dt"]
    siblings = (
        dt_nodes[0].parent.children[dt_nodes[0].parent.children.index(dt_nodes[0]) :]
        if dt_nodes
        else []
    )
    return next(
        (
            " ".join(node.pieces())
            for node in siblings
            if isinstance(node, _Node) and node.tag == "dd"
        ),
        "",
    )


def parse_markup_records(data_dir: str, source: str) -> list[dict]:
    records = []
    for response in responses(data_dir):
        if response["source_name"] != source or outcome(response) != "ok":
            continue
        if source == "sans_isc":
            items = map(
                feed_item,
                ElementTree.fromstring(response["body"]).iterfind("channel/item"),
            )
        else:
            items = parse_listing_entries(
                response["body"], response["request_key"], FILE_LINK_PATTERN
            )
        metadata = {
            name: response[name] for name in ("run_id", "payload_id", "source_name")
        }
        records += [
            metadata | {"item_pos": index} | item for index, item in enumerate(items)
        ]
    return records


def all_records(data_dir: str) -> list[dict]:
    """Return the records of all five sources in arrival order. The JSON sources are parsed with DuckDB."""
    records = parse_markup_records(data_dir, "sans_isc") + parse_markup_records(
        data_dir, "packetstorm"
    )
    responses_by_id = {
        response["payload_id"]: response for response in responses(data_dir)
    }
    for job in ("cve_records", "reputation_records", "subdomain_records"):
        result = connect_duckdb(data_dir).sql(get_reference_sql(job))
        records += [dict(zip(result.columns, row)) for row in result.fetchall()]
    for record in records:
        response = responses_by_id[record["payload_id"]]
        dedup_key = record["external_id"] or "|".join(
            [record["title"], record["url"] or ""]
        )
        record["source_name"] = response["source_name"]
        record["collected_at"] = response["fetched_at"].replace(microsecond=0)
        record["content_hash"] = sha256(f"{record['source_name']}|{dedup_key}")
    return sorted(
        records,
        key=lambda record: (record["run_id"], record["payload_id"], record["item_pos"]),
    )


def ingest(data_dir: str, started_only: bool = True) -> tuple[list[tuple], list[dict]]:
    """Return `(run_id, source, fetched, new, duplicates, error)` per built-in collector run, and the new records."""
    started_runs = [
        (row["run_id"], row["source_name"])
        for row in read_rows(data_dir, "collector_runs")
    ]
    errors = {}
    for response in responses(data_dir):
        if (result := outcome(response)) not in ("ok", "skipped"):
            errors.setdefault((response["run_id"], response["source_name"]), result)

    seen_hashes = {row["content_hash"] for row in read_rows(data_dir, "observations")}
    is_new_flags, new_records = defaultdict(list), []
    for record in all_records(data_dir):
        run = (record["run_id"], record["source_name"])
        if run in errors or (started_only and run not in started_runs):
            continue
        is_new_flags[run].append(record["content_hash"] not in seen_hashes)
        if is_new_flags[run][-1]:
            seen_hashes.add(record["content_hash"])
            new_records.append(record)
    statistics = [
        (
            *run,
            len(is_new_flags[run]),
            is_new_flags[run].count(True),
            is_new_flags[run].count(False),
            errors.get(run),
        )
        for run in started_runs
        if run[1] in BUILT_IN_SOURCES
    ]
    return statistics, new_records


def _feed_salvage(data_dir: str) -> list[dict]:
    return [
        item | {"payload_id": response["payload_id"], "item_pos": index}
        for response in responses(data_dir)
        if response["source_name"] == "sans_isc" and outcome(response) == "malformed"
        for index, item in enumerate(recover_feed_items(response["body"] or ""))
    ]


def _site_link_entries(data_dir: str) -> list[dict]:
    return [
        entry | {"page_id": page["page_id"], "item_pos": index}
        for page in read_rows(data_dir, "pages")
        if page["html"] and (page["url"] or "").startswith(("http://", "https://"))
        for index, entry in enumerate(
            parse_listing_entries(page["html"], page["url"], "/(?!/)")
        )
    ]


def _entry_link_filter(data_dir: str) -> list[dict]:
    links = [
        entry
        | {
            "payload_id": response["payload_id"],
            "href": entry["url"].removeprefix("://"),
        }
        for response in responses(data_dir)
        if response["source_name"] == "packetstorm"
        and outcome(response) in ("ok", "no_entries")
        for entry in parse_listing_entries(response["body"] or "", "", ".")
    ]
    return [
        link | {"is_entry": bool(re.match(FILE_LINK_PATTERN, link["href"]))}
        for link in links
    ]


def _feed_time_to_iso(data_dir: str) -> list[dict]:
    pub_date_counts = Counter(
        json.loads(record["raw_json"]).get("pubDate")
        for record in parse_markup_records(data_dir, "sans_isc")
    )
    return [
        {"pub_date": text, "published_at": _parse_feed_time(text or ""), "items": n}
        for text, n in pub_date_counts.items()
    ]


def _payload_health(data_dir: str) -> list[dict]:
    classified = [
        response | {"outcome": outcome(response)} for response in responses(data_dir)
    ]
    return [
        response | {"failed": response["outcome"] not in ("ok", "skipped")}
        for response in classified
    ]


def _run_stats(data_dir: str) -> list[dict]:
    columns = ("run_id", "source", "fetched", "new", "duplicates", "error")
    plugin_stats = (
        connect_duckdb(data_dir)
        .sql(get_reference_sql("plugin_ingest"))
        .select(*columns)
        .fetchall()
    )
    return [
        dict(zip(columns, row), failed=row[-1] is not None)
        for row in ingest(data_dir)[0] + plugin_stats
    ]


def _run_totals(data_dir: str) -> list[dict]:
    totals = defaultdict(
        lambda: {"new_records": 0, "failed_sources": 0, "total_sources": 0}
    )
    for row in _run_stats(data_dir):
        totals[row["run_id"]]["new_records"] += row["new"]
        totals[row["run_id"]]["failed_sources"] += row["failed"]
        totals[row["run_id"]]["total_sources"] += 1
    return [total | {"run_id": run_id} for run_id, total in totals.items()]


def _incremental_ingest(data_dir: str) -> list[dict]:
    new_records = ingest(data_dir, started_only=False)[1]
    return [
        row | {"tags": row.get("tags") and ", ".join(sorted(row["tags"].split(", ")))}
        for row in new_records
    ]


def _source_outages(data_dir: str) -> list[dict]:
    failures = defaultdict(list)
    for response in _payload_health(data_dir):
        failures[response["source_name"], response["run_id"]] += [
            response["fetched_at"]
        ] * response["failed"]
    outages, open_outages = [], {}
    for (source, run_id), failure_times in sorted(failures.items()):
        if not failure_times:
            open_outages.pop(source, {})["recovered_run_id"] = run_id
            continue
        if source not in open_outages:
            open_outages[source] = {
                "source_name": source,
                "first_run_id": run_id,
                "failed_runs": 0,
                "times": [],
            }
            outages.append(open_outages[source])
        outage = open_outages[source]
        outage["times"] += failure_times
        outage["failed_runs"] += 1
        outage.update(
            last_run_id=run_id,
            started_at=min(outage["times"]),
            ended_at=max(outage["times"]),
        )
    return outages


# Functions that compute the expected rows for jobs without a DuckDB reference query. Missing columns count as null.
REFERENCE_IMPLEMENTATIONS = {
    "rss_records": lambda data_dir: parse_markup_records(data_dir, "sans_isc"),
    "listing_records": lambda data_dir: parse_markup_records(data_dir, "packetstorm"),
    "limit_per_payload": lambda data_dir: [
        record
        for source in ("sans_isc", "packetstorm")
        for record in parse_markup_records(data_dir, source)
        if record["item_pos"] < 20
    ],
    "all_records": all_records,
    "entry_link_filter": _entry_link_filter,
    "feed_time_to_iso": _feed_time_to_iso,
    "feed_salvage": _feed_salvage,
    "site_link_entries": _site_link_entries,
    "payload_health": _payload_health,
    "collect_all_sources": lambda data_dir: [
        row for row in _run_stats(data_dir) if row["source"] in BUILT_IN_SOURCES
    ],
    "isolated_ingest": _run_stats,
    "run_stats": _run_stats,
    "run_totals": _run_totals,
    "incremental_ingest": _incremental_ingest,
    "source_outages": _source_outages,
}
