"""Parse JSON domain reputation reports into one verdict-tagged item per lookup."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once, with_pushdown_barrier
from threatlake.functions.json_text import whole_object
from threatlake.functions.text import fill_template
from threatlake.sources.collector import Collector, filter_successful_responses, item
from threatlake.sources.tables import spread
from threatlake.vocabulary import REPUTATION

# Text and URL templates for reputation records.
TITLE_TEMPLATE = "VirusTotal domain reputation: %s"
URL_TEMPLATE = "https://www.virustotal.com/gui/domain/%s"
SUMMARY_TEMPLATE = "VT reputation score: %s. Detections -- malicious: %s, suspicious: %s, harmless: %s."
CATEGORIES_TEMPLATE = "Categories: %s."

_STATS_SCHEMA = (
    "last_analysis_stats struct<malicious bigint, suspicious bigint, harmless bigint>"
)
_ATTRIBUTES_SCHEMA = (
    f"reputation bigint, categories map<string, string>, {_STATS_SCHEMA}"
)


def verdict(stats: Column) -> Column:
    """Return the most severe verdict of any engine, or `harmless` if there are no detections or no statistics."""
    return (
        F.when(stats["malicious"] > 0, "malicious")
        .when(stats["suspicious"] > 0, "suspicious")
        .otherwise("harmless")
    )


def summary(attributes: Column) -> Column:
    """Format the score, detection counts and vendor categories as text. Categories keep their document order."""
    detections = [
        attributes["last_analysis_stats"][name]
        for name in ("malicious", "suspicious", "harmless")
    ]
    categories = F.array_compact(F.map_values(attributes["categories"]))
    return F.concat_ws(
        " ",
        fill_template(
            SUMMARY_TEMPLATE,
            *map(F.zeroifnull, [attributes["reputation"], *detections]),
        ),
        F.when(
            F.size(categories) > 0,
            fill_template(CATEGORIES_TEMPLATE, F.array_join(categories, ", ")),
        ),
    )


def parse_report(body: Column, domain: Column) -> Column:
    def build_items(attributes: Column) -> Column:
        return F.array(
            item(
                title=fill_template(TITLE_TEMPLATE, domain),
                url=fill_template(URL_TEMPLATE, domain),
                summary=summary(attributes),
                external_id=domain,
                tags=F.array(verdict(attributes["last_analysis_stats"])),
            )
        )

    return _transform_attributes(body, _ATTRIBUTES_SCHEMA, build_items)


def lookups(payloads_df: DataFrame) -> DataFrame:
    """Return deduplicated `(payload_id, domain, fetched_at, verdict)` for all usable reports, watchlisted or not."""
    verdict_col = _transform_attributes(
        F.col("body"),
        _STATS_SCHEMA,
        lambda attributes: verdict(attributes["last_analysis_stats"]),
    )
    return (
        with_pushdown_barrier(
            spread(filter_successful_responses(payloads_df, REPUTATION)),
            "verdict",
            verdict_col,
        )
        .where("verdict IS NOT NULL")
        .selectExpr("payload_id", "request_key AS domain", "fetched_at", "verdict")
        .distinct()
    )


def _transform_attributes(
    body: Column, attributes_schema: str, transform: Callable[[Column], Column]
) -> Column:
    """Apply `transform` to `data.attributes`. Return null unless the entire body is a JSON object."""
    schema = f"data struct<attributes struct<{attributes_schema}>>"
    return bind_once(
        whole_object(body),
        lambda text: F.when(
            text.isNotNull(),
            bind_once(F.from_json(text, schema)["data"]["attributes"], transform),
        ),
    )


COLLECTOR = Collector(
    REPUTATION,
    "api",
    "https://www.virustotal.com/api/v3/domains/",
    parse=parse_report,
    is_usable=lambda body: whole_object(body).isNotNull(),
    skipped_statuses=(404,),
    watched_only=True,
)
