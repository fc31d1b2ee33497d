"""Builders for mock response bodies from each source."""

import json


def feed(*items: str) -> str:
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    return f'<?xml version="1.0"?>\n<rss version="2.0"><channel><title>Desk</title>{items_xml}</channel></rss>'


def vulnerability(cve_id: str | None, severity: str | None = None, **fields) -> dict:
    metrics = (
        {"cvssMetricV31": [{"cvssData": {"baseSeverity": severity}}]}
        if severity
        else {}
    )
    return {"id": cve_id, "metrics": metrics} | fields


def vulnerabilities(*entries: dict) -> str:
    return json.dumps(
        {"vulnerabilities": [{"cve": entry} for entry in entries]}, indent=1
    )


def reputation(verdict: str = "harmless", **attributes) -> str:
    return json.dumps(
        {"data": {"attributes": {"last_analysis_stats": {verdict: 2}} | attributes}}
    )


def certificates(*name_values: str | None) -> str:
    return json.dumps([{"id": 2**40, "name_value": names} for names in name_values])
