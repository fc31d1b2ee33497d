"""Parsers for certificate transparency data: per-domain search responses and bulk log dumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once
from threatlake.functions.hostnames import (
    extract_domain,
    hostnames,
    is_hostname,
    is_within_domain,
    normalize_hostname,
)
from threatlake.functions.json_text import parse_object_array, whole_array
from threatlake.functions.text import fill_template
from threatlake.sources.collector import Collector, item
from threatlake.vocabulary import CERTIFICATE_SEARCH, SUBDOMAIN_TAG

# Text and URL templates for subdomain records.
TITLE_TEMPLATE = "Subdomain via certificate transparency: %s"
URL_TEMPLATE = "https://crt.sh/?q=%s"
SUMMARY_TEMPLATE = "Observed in a public CA certificate for %s, found via crt.sh."


def extract_hosts(body: Column, domain: Column) -> Column:
    """Return the sorted, distinct hosts under `domain`, or null unless the entire body is a JSON array."""

    def parse_hosts(json_text: Column) -> Column:
        lines = F.concat_ws(
            "\n", parse_object_array(json_text, "name_value string")["name_value"]
        )
        hosts = F.filter(
            F.array_distinct(hostnames(lines)),
            lambda host: is_within_domain(host, domain),
        )
        return F.when(json_text.isNotNull(), F.sort_array(hosts))

    return bind_once(whole_array(body), parse_hosts)


def parse_search(body: Column, domain: Column) -> Column:
    def build_item(host: Column) -> Column:
        return item(
            title=fill_template(TITLE_TEMPLATE, host),
            url=fill_template(URL_TEMPLATE, host),
            summary=fill_template(SUMMARY_TEMPLATE, domain),
            external_id=host,
            tags=F.array(F.lit(SUBDOMAIN_TAG)),
        )

    return F.transform(extract_hosts(body, domain), build_item)


def summarize_log_names(entries_df: DataFrame) -> DataFrame:
    """Return each distinct `name` in a log with its normalized `host`, `occurrences` count and `accepted` flag."""
    return (
        entries_df.select(F.explode(F.split("name_value", "\n")).alias("name"))
        .groupBy("name")
        .agg(
            normalize_hostname(F.col("name")).alias("host"),
            F.count("*").alias("occurrences"),
        )
        .withColumn("accepted", is_hostname(F.col("host")))
    )


def explode_log_hosts(entries_df: DataFrame) -> DataFrame:
    """Explode each log entry into one row per valid `host`."""
    return entries_df.withColumn("host", F.explode(hostnames("name_value"))).drop(
        "name_value"
    )


def get_cert_domain_pairs(entries_df: DataFrame) -> DataFrame:
    """Return the distinct `(cert_id, domain)` pairs in a log."""
    return (
        explode_log_hosts(entries_df)
        .select("cert_id", extract_domain("host").alias("domain"))
        .distinct()
    )


COLLECTOR = Collector(
    CERTIFICATE_SEARCH,
    "api",
    "https://crt.sh/",
    parse=parse_search,
    is_usable=lambda body: whole_array(body).isNotNull(),
    watched_only=True,
)
