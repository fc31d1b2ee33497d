"""Generate small random tables with ties, duplicates, nulls and orphaned foreign keys. All data is synthetic."""

import json
import random

from tests import bodies
from tests.support import LakeBuilder, at
from threatlake.vocabulary import BUILT_IN_SOURCES, SEVERITIES, VERDICTS

_DOMAINS = [
    "ab.test",
    "abc.test",
    "b.test",
    "x.ab.test",
    "AB.test",
    "ab.example",
    "a-b.test",
    "c9.example",
]
_TAGS = [*SEVERITIES, *VERDICTS, "cve", "HIGH", "scan", "", " a, b", "é", "😀", "Ａ"]
_IDS = [None, "", "a|b", "A", " a", "CVE-2026-0001", "CVE-2026-0002", *_DOMAINS]
_URLS = [None, "", "b", "https://shared.example/1", "https://shared.example/2"]
_TIMES = [
    None,
    "",
    "2026-02",
    "2026-02-30",
    "2026-01-31T23:59-00:30",
    "1969-12-31 23:59:59.9",
    "2026-01-05",
]
_WORDS = [
    "a",
    "Scan",
    "supply",
    "chain",
    "cve-2026-0001",
    "CVE-2026-0002,",
    "CVE-2026-00031",
    "new[.]test.",
    "AB.test",
]


def populate_edge_cases(lake: LakeBuilder, seed: int) -> LakeBuilder:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_up_to(values: list, max_size: int) -> list:
        return rng.sample(values, rng.randint(0, max_size))

    def random_timestamp():
        return at(
            days=choice([-40, -1, 0, 0, 9, 30, 31]),
            minutes=choice([0, 0, 10, 30, 61, 359, 360]),
        )

    def random_record_fields() -> dict:
        return {
            "title": " ".join(sample_up_to(_WORDS, 2)),
            "summary": choice([None, " ".join(sample_up_to(_WORDS, 3))]),
            "external_id": choice(_IDS),
            "url": choice(_URLS),
            "published_at": choice(_TIMES),
            "collected_at": random_timestamp(),
        }

    def random_vulnerability() -> dict:
        severity = choice([None, "LOW", "High", "NONE"])
        return bodies.vulnerability(
            choice(_IDS),
            severity,
            published=choice(_TIMES),
            lastModified=choice(_TIMES),
        )

    def random_cert_names() -> str:
        return "\n".join(
            choice(["", "*.", "www.", "\xa0", "_x."]) + domain
            for domain in sample_up_to(_DOMAINS, 2)
        )

    def random_body(source: str) -> str:
        if source == "sans_isc":
            return bodies.feed(
                *[
                    f"<title>{word}</title><guid>{choice(_IDS[1:])}</guid>"
                    for word in sample_up_to(_WORDS, 4)
                ]
            )
        if source == "nvd_cve":
            return bodies.vulnerabilities(
                *[random_vulnerability() for _ in sample_up_to(_WORDS, 4)]
            )
        if source == "packetstorm":
            return "".join(
                f'<li><a href="/files/{choice("123")}/">{word}</a> - text'
                for word in sample_up_to(_WORDS, 4)
            )
        return (
            bodies.reputation(choice(VERDICTS))
            if source == "virustotal"
            else bodies.certificates(random_cert_names(), random_cert_names())
        )

    lake.watch(
        "", " # note", *(choice(["", "\xa0"]) + choice(_DOMAINS) for _ in range(6))
    )
    lake.source("silent")
    lake.watch("seed.test")
    lake.observation("virustotal", ["malicious"], external_id="seed.test")
    lake.certificate("www.seed.test", "seeds.test", choice(_DOMAINS))
    lake.payload(
        "sans_isc", bodies.feed("<title>Whole</title>", "<title>Cut off</title>")[:-30]
    )
    for _ in range(250):
        raw = json.dumps(random_vulnerability())
        source = choice([*BUILT_IN_SOURCES, "plugin", "gone"])
        lake.observation(
            source,
            sample_up_to(_TAGS, 4),
            raw_json=choice([raw, raw, raw[:-1], None]),
            **random_record_fields(),
        )
    lake.tables["observations"] = list(
        {row["content_hash"]: row for row in lake.tables["observations"]}.values()
    )
    lake.tables["sources"] = [
        row for row in lake.tables["sources"] if row["name"] != "gone"
    ]
    lake.tables["tags"] = [row for row in lake.tables["tags"] if row["name"] != "é"]

    runs = [
        (source, run_id)
        for source in (*BUILT_IN_SOURCES, "plugin", "unregistered")
        for run_id in range(12)
    ]
    for source, run_id in rng.sample(runs, 70):
        lake.start(
            source,
            run_id,
            source_type=choice(["api", "rss"]),
            started_at=random_timestamp(),
        )
    for source, run_id in rng.choices(runs, k=250):
        if source in BUILT_IN_SOURCES:
            body = random_body(source)
            status = choice([*[200] * 12, 404, 500, None])
            request_key = (
                choice(_DOMAINS)
                if source in ("virustotal", "crtsh_subdomains")
                else "https://site.example/"
            )
            body = choice([*[body] * 10, body[:-20], None])
            lake.payload(
                source,
                body,
                run_id=run_id,
                request_key=request_key,
                status=status,
                fetched_at=random_timestamp(),
            )
        else:
            fields = random_record_fields() | choice([*[{}] * 15, {"title": None}])
            lake.record(
                source,
                run_id=run_id,
                tags=choice([None, sample_up_to([None, *_TAGS * 2, "fresh"], 4)]),
                **fields,
            )
    for _ in range(25):
        logged_at = choice([random_timestamp(), None])
        lake.certificate(
            cert_id=rng.randrange(20),
            name_value=choice([random_cert_names(), None]),
            entry_timestamp=logged_at,
        )
    for row_id in range(12):
        lake.add(
            "documents",
            doc_id=row_id,
            text=choice([None, "", "a", "A", "a "]),
            lang=choice([None, "", "en"]),
        )
        url = choice([None, "ftp://a.test", "http://a.test:81/x"])
        lake.add(
            "pages",
            page_id=row_id,
            url=url,
            html=choice([None, random_body("packetstorm")]),
        )

    for name in ("payloads", "incoming_records", "cert_entries"):
        lake.tables[name] += rng.choices(lake.tables[name], k=20)
    for table in lake.tables.values():
        rng.shuffle(table)
    for row_id, name in enumerate([*_WORDS, *_TAGS, "\xa0Supply chain "]):
        lake.add(
            "entity_names",
            entity_id=row_id,
            kind=choice(["malware", "actor", "product"]),
            name=name,
        )
    return lake
