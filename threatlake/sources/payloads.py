"""Derive health outcomes and records from the table of landed responses.

A response can land more than once. Rows with the same `payload_id` are duplicates and are counted once.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.expressions import with_pushdown_barrier
from threatlake.functions.text import first_non_empty, non_empty, null_to_empty, strip
from threatlake.functions.times import truncate_to_seconds
from threatlake.operators.copies import deduplicate_by_key
from threatlake.operators.history import is_broadcastable
from threatlake.sources import certificates, cve, listing, reputation, rss
from threatlake.sources.collector import (
    SUCCESS_CONDITION,
    Collector,
    filter_successful_responses,
)
from threatlake.sources.tables import spread
from threatlake.sources.watchlist import get_distinct_domains
from threatlake.sources.xml_reading import (
    parse_items_before_error,
    expand_doctype_entities,
)
from threatlake.vocabulary import NEWS_FEED

BUILT_IN_COLLECTORS = (
    rss.COLLECTOR,
    cve.COLLECTOR,
    listing.COLLECTOR,
    reputation.COLLECTOR,
    certificates.COLLECTOR,
)
FAILURE_CONDITION = "outcome NOT IN ('ok', 'skipped')"

_RESPONSE_COLUMNS = ("payload_id", "run_id", "source_name", "fetched_at")


def check_response_health(
    payloads_df: DataFrame, collectors: Sequence[Collector] = BUILT_IN_COLLECTORS
) -> DataFrame:
    """Return each response's `outcome` and `failed` flag. A valid response without items is not a failure.

    Duplicates are dropped after the check to avoid shuffling response bodies.
    """

    def classify(responses_df: DataFrame, group: Sequence[Collector]) -> DataFrame:
        usable = (
            _dispatch_by_source(
                group, lambda collector, body: collector.is_usable(body)
            )
            if group
            else F.lit(True)
        )
        return _prepare_for_parsing(responses_df, group).select(
            *_RESPONSE_COLUMNS, _classify_outcome(group, usable)
        )

    html_collectors = [c for c in collectors if c.format == "html"]
    jvm_collectors = [c for c in collectors if c not in html_collectors]
    is_html = _is_from_collectors(html_collectors).eqNullSafe(True)
    outcomes_df = classify(payloads_df.where(~is_html), jvm_collectors).union(
        classify(payloads_df.where(is_html), html_collectors)
    )
    return outcomes_df.distinct().withColumn("failed", F.expr(FAILURE_CONDITION))


def summarize_statuses(
    payloads_df: DataFrame, collectors: Sequence[Collector] = BUILT_IN_COLLECTORS
) -> DataFrame:
    """Count responses by source, status and `action`: `read` if the body is parsed, otherwise `skip` or `fail`."""
    return (
        payloads_df.withColumn(
            "outcome", _classify_outcome(collectors, usable=F.lit(True))
        )
        .groupBy(
            "source_name",
            "status",
            F.expr(
                "decode(outcome, 'ok', 'read', 'skipped', 'skip', 'fail') AS action"
            ),
        )
        .agg(F.count_distinct("payload_id").alias("responses"))
    )


def parse(
    payloads_df: DataFrame,
    collectors: Sequence[Collector] = BUILT_IN_COLLECTORS,
    watchlist_df: DataFrame | None = None,
) -> DataFrame:
    """Return the `outcome` and `items` of each response from these collectors' sources, including duplicates.

    If a watchlist is given, lookups of unlisted domains keep their outcome but get null items. Domain lookup
    sources are scanned separately only if the watchlist is too large to broadcast, so that the join does not
    shuffle other sources' items. Only sources that need Python go through a Python UDF.
    """
    needs_separate_scan = watchlist_df is not None and not is_broadcastable(
        watchlist_df
    )
    collector_groups = defaultdict(list)
    for collector in collectors:
        collector_groups[
            collector.watched_only and needs_separate_scan, collector.format == "html"
        ].append(collector)
    parsed_dfs = []
    for group in collector_groups.values():
        parsed_df = _parse_all(payloads_df, group)
        lookup_collectors = [c for c in group if c.watched_only]
        if lookup_collectors and watchlist_df is not None:
            watched_df = get_distinct_domains(watchlist_df).selectExpr(
                "domain AS request_key", "true AS watched"
            )
            items = F.when(
                F.col("watched") | ~_is_from_collectors(lookup_collectors),
                F.col("items"),
            )
            parsed_df = (
                parsed_df.join(watched_df, "request_key", "left")
                .withColumn("items", items)
                .drop("watched")
            )
        parsed_dfs.append(parsed_df)
    return reduce(DataFrame.unionByName, parsed_dfs)


def parse_deduplicated(
    payloads_df: DataFrame,
    collectors: Sequence[Collector] = BUILT_IN_COLLECTORS,
    watchlist_df: DataFrame | None = None,
) -> DataFrame:
    """Run `parse` and deduplicate. The few duplicates are found by ID alone, so no body is sorted or shuffled.

    Parsed items are shuffled only if the duplicate IDs are too many to broadcast, and then mostly just the duplicates'.
    """
    return deduplicate_by_key(
        parse(payloads_df, collectors, watchlist_df), "payload_id"
    )


def records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one record per item."""
    return (
        parsed_df.select(
            *_RESPONSE_COLUMNS, F.posexplode("items").alias("item_pos", "item")
        )
        .where("item IS NOT NULL")
        .select(
            *_RESPONSE_COLUMNS,
            "item_pos",
            "item.*",
            truncate_to_seconds("fetched_at").alias("collected_at")
        )
    )


def failures(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that failed, with their `outcome`."""
    return parsed_df.where(FAILURE_CONDITION).drop("items")


def recover_malformed_feeds(
    payloads_df: DataFrame, source_name: str = NEWS_FEED
) -> DataFrame:
    """Recover the complete items that precede the first XML error in each malformed feed.

    Valid feeds are filtered out in the JVM, so only the few malformed ones reach Python.
    """
    feeds_df = spread(filter_successful_responses(payloads_df, source_name))
    validated_df = with_pushdown_barrier(
        feeds_df.where("body IS NOT NULL"), "sound", rss.is_feed(F.col("body"))
    )
    malformed_df = validated_df.where("NOT sound").dropDuplicates(["payload_id"])
    items_df = malformed_df.select(
        "payload_id",
        F.posexplode(parse_items_before_error(F.col("body"))).alias("item_pos", "item"),
    )
    return items_df.select(
        "payload_id",
        "item_pos",
        null_to_empty(strip("item.title")).alias("title"),
        non_empty(strip("item.link")).alias("url"),
        first_non_empty(strip("item.guid"), strip("item.link")).alias("external_id"),
    )


def _is_from_collectors(collectors: Sequence[Collector]) -> Column:
    return F.col("source_name").isin([c.name for c in collectors])


def _prepare_for_parsing(
    payloads_df: DataFrame, collectors: Sequence[Collector]
) -> DataFrame:
    """Distribute responses across tasks for parsing. XML with a DOCTYPE is handled separately to expand its entities."""
    xml_collectors = [c for c in collectors if c.format == "xml"]
    if not xml_collectors:
        return spread(payloads_df)
    has_doctype = _is_from_collectors(xml_collectors) & F.col("body").contains(
        "<!DOCTYPE"
    )
    expanded_df = payloads_df.where(has_doctype).withColumn(
        "body", expand_doctype_entities(F.col("body"))
    )
    return spread(payloads_df.where(~has_doctype.eqNullSafe(True))).union(expanded_df)


def _parse_all(payloads_df: DataFrame, collectors: Sequence[Collector]) -> DataFrame:
    responses_df = _prepare_for_parsing(
        payloads_df.where(_is_from_collectors(collectors)), collectors
    )
    items, outcome = _get_parser_expressions(
        tuple(collectors), payloads_df.sparkSession.sparkContext.applicationId
    )
    return with_pushdown_barrier(responses_df, "items", items).select(
        *_RESPONSE_COLUMNS, "request_key", outcome, "items"
    )


@lru_cache(maxsize=16)
def _get_parser_expressions(
    collectors: tuple[Collector, ...], _application: str
) -> tuple[Column, Column]:
    """Build the `items` and `outcome` expressions. Cached, as rebuilding them would cost a second per micro-batch."""
    items = _dispatch_by_source(
        collectors, lambda collector, body: collector.parse(body, F.col("request_key"))
    )
    return items, _classify_outcome(collectors, F.col("items").isNotNull())


def _dispatch_by_source(
    collectors: Sequence[Collector], build_expr: Callable[[Collector, Column], Column]
) -> Column:
    """Apply each collector to the successful responses from its own source.

    The body is masked as well as the result, because Spark evaluates a Python UDF on every row,
    even inside a `CASE` branch.
    """
    branches = []
    for collector in collectors:
        should_parse = (F.col("source_name") == collector.name) & F.expr(
            SUCCESS_CONDITION
        )
        branches.append(
            F.when(
                should_parse, build_expr(collector, F.when(should_parse, F.col("body")))
            )
        )
    return F.coalesce(*branches)


def _classify_outcome(collectors: Sequence[Collector], usable: Column) -> Column:
    source = F.col("source_name")
    status = F.col("status")
    outcome = F.when(F.col("fetch_error").isNotNull() | status.isNull(), "fetch_error")
    for collector in collectors:
        if collector.skipped_statuses:
            outcome = outcome.when(
                (source == collector.name) & status.isin(*collector.skipped_statuses),
                "skipped",
            )
    outcome = outcome.when(status >= 400, "http_error").when(usable, "ok")
    for collector in collectors:
        outcome = outcome.when(source == collector.name, collector.unusable_outcome)
    return outcome.otherwise("ok").alias("outcome")
