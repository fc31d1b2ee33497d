"""Parse JSON vulnerability responses into one severity-tagged item per `vulnerabilities[].cve`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once
from threatlake.functions.json_text import (
    parse_object_array,
    whole_object,
    preserve_number_precision,
)
from threatlake.functions.text import first_non_empty, null_to_empty
from threatlake.sources.collector import Collector, filter_successful_responses, item
from threatlake.sources.tables import spread
from threatlake.vocabulary import CVE_TAG, VULNERABILITIES

# The fields that hold CVSS rating arrays, in order of preference.
CVSS_METRICS = ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2")
DETAIL_URL = "https://nvd.nist.gov/vuln/detail/"

_RATINGS_SCHEMA = "array<struct<cvssData struct<baseScore double, baseSeverity string>, baseSeverity string>>"
_METRICS_FIELD = (
    f"metrics struct<{', '.join(f'{name} {_RATINGS_SCHEMA}' for name in CVSS_METRICS)}>"
)
_DESCRIPTION_SCHEMA = "lang string, value string"
CVE_SCHEMA = (
    "id string, published string, lastModified string, vulnStatus string, references array<string>, "
    f"descriptions array<struct<{_DESCRIPTION_SCHEMA}>>, {_METRICS_FIELD}"
)


def extract_cve_objects(body: Column, schema: str | None = None) -> Column:
    """Return a response's `cve` objects, or null unless the entire body is a JSON object.

    The objects are parsed into structs if `schema` is given, and otherwise returned as JSON strings with all fields.
    """

    def parse_cves(text: Column) -> Column:
        return parse_object_array(
            text, f"cve struct<{schema}>" if schema else "cve string", "vulnerabilities"
        )["cve"]

    return bind_once(
        whole_object(body),
        (
            parse_cves
            if schema
            else lambda text: preserve_number_precision(text, parse_cves)
        ),
    )


def get_preferred_metric(cve: Column) -> Column:
    """Return the name of the first non-empty ratings array."""
    return F.coalesce(
        *[F.when(F.size(cve["metrics"][name]) > 0, name) for name in CVSS_METRICS]
    )


def get_preferred_rating(cve: Column) -> Column:
    """Return the first element of the first non-empty ratings array, with no fallback if it is incomplete."""
    return F.get(
        F.concat(
            *[F.coalesce(cve["metrics"][name], F.array()) for name in CVSS_METRICS]
        ),
        0,
    )


def severity(cve: Column) -> Column:
    """Return the lowercase severity of the preferred rating, or null if there is none."""
    return bind_once(
        get_preferred_rating(cve),
        lambda rating: F.lower(
            first_non_empty(rating["cvssData"]["baseSeverity"], rating["baseSeverity"])
        ),
    )


def get_english_description(cve: Column, raw_json: Column) -> Column:
    """Return the English description, reparsing `raw_json` per element if a malformed one nulled the parsed array."""
    descriptions = F.coalesce(
        cve["descriptions"],
        parse_object_array(raw_json, _DESCRIPTION_SCHEMA, "descriptions"),
    )
    english_descriptions = F.filter(
        descriptions, lambda description: description["lang"] == "en"
    )
    return null_to_empty(F.get(english_descriptions, 0)["value"])


def parse_response(body: Column) -> Column:
    """Parse a response into items. Elements without an ID become null items, so that the others keep their positions."""
    return F.transform(
        extract_cve_objects(body),
        lambda raw: bind_once(
            F.from_json(raw, CVE_SCHEMA), lambda cve: _build_item(cve, raw)
        ),
    )


def extract_cve_versions(payloads_df: DataFrame) -> DataFrame:
    """Return `(payload_id, item_pos, cve)` with each CVE's ID, modification time and ratings, including duplicates."""
    cves = extract_cve_objects(
        F.col("body"), f"id string, lastModified string, {_METRICS_FIELD}"
    )
    responses_df = spread(filter_successful_responses(payloads_df, VULNERABILITIES))
    return responses_df.select(
        "payload_id", F.posexplode(cves).alias("item_pos", "cve")
    ).where("cve.id != ''")


def _build_item(cve: Column, raw_json: Column) -> Column:
    cve_id = cve["id"]
    item_struct = item(
        title=cve_id,
        url=F.concat(F.lit(DETAIL_URL), cve_id),
        summary=get_english_description(cve, raw_json),
        published_at=cve["published"],
        external_id=cve_id,
        raw_json=raw_json,
        tags=F.array_compact(F.array(F.lit(CVE_TAG), severity(cve))),
    )
    return F.when(cve_id != "", item_struct)


COLLECTOR = Collector(
    VULNERABILITIES,
    "api",
    "https://services.nvd.nist.gov/rest/json/cves/2.0",
    parse=lambda body, _: parse_response(body),
    is_usable=lambda body: whole_object(body).isNotNull(),
)
