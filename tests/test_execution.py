"""Tests for job execution: physical plans, scratch storage, and the CLI."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests import bodies
from tests.metering import (
    NO_BROADCAST_CONF,
    BROADCAST_DIMENSIONS_ONLY_CONF,
    measure_execution,
)
from tests.support import JOBS, configured, rows
from threatlake import files, scratch
from threatlake.__main__ import main
from threatlake.models import mentions
from threatlake.sources.tables import read_table, spread
from threatlake.sources.watchlist import read_watchlist, join_watched_domains
from threatlake.store import Store
from threatlake.streaming.alerts import CertificateAlertJob
from threatlake.streaming.ingest import PayloadIngestJob


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "name",
    [
        "domain_scope_match",
        "domain_profile",
        "lookalike_domains",
        "keyword_spikes",
        "cve_mentions",
    ],
)
def test_matching_jobs_avoid_nested_loop_joins_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan_of(JOBS[name](spark, sample_dir))
    )


def test_only_feeds_with_doctype_reach_python_udf(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["feed_time_to_iso"](spark, sample_dir))
    nodes = re.findall(r"(?m)^\(\d+\) (\w+).*\n((?:.+\n)*)", plan)
    [udf_index] = [
        i
        for i, (name, _) in enumerate(nodes)
        if re.search("Cartesian|NestedLoop|Python|Arrow", name)
    ]
    assert "expand_entities" in nodes[udf_index][1]
    condition = [details for name, details in nodes[:udf_index] if name == "Filter"][-1]
    assert re.search(r"Contains\(body#\d+, <!DOCTYPE\)", condition)


@pytest.mark.parametrize(
    "name", ["severity_by_month", "top_keywords", "source_activity", "verdict_by_month"]
)
def test_trend_jobs_prune_text_columns(spark, sample_dir, plan_of, name):
    read_schemas = re.findall("ReadSchema: .*", plan_of(JOBS[name](spark, sample_dir)))
    assert read_schemas and not re.search(
        "title|summary|raw_json", " ".join(read_schemas)
    )


def test_trend_without_tag_counts_does_not_scan_observation_tags(
    spark, sample_dir, plan_of
):
    assert "observation_id" not in plan_of(
        JOBS["volume_by_source_day"](spark, sample_dir)
    )


def test_source_filter_is_pushed_down_to_payload_scan(spark, sample_dir, plan_of):
    assert "EqualTo(source_name,virustotal)" in plan_of(
        JOBS["verdict_tags"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["entry_link_filter", "feed_time_to_iso", "limit_per_payload", "payload_health"],
)
def test_payloads_are_deduplicated_without_sorting(spark, sample_dir, plan_of, name):
    assert "Sort" not in plan_of(JOBS[name](spark, sample_dir))


def test_deduplication_does_not_shuffle_parsed_items(spark, sample_dir):
    with configured(spark, NO_BROADCAST_CONF):
        shuffled_cols = measure_execution(
            spark, lambda: JOBS["cve_records"](spark, sample_dir).collect()
        ).columns_shuffled
    assert "payload_id" in shuffled_cols and "items" not in shuffled_cols


def test_name_search_shuffles_few_non_matching_ngrams(spark):
    filler_expr = "repeat(id || ' red owls and ', 20)"
    texts_df = spark.range(1000).selectExpr(
        "id AS observation_id", f"{filler_expr} || if(id < 10, 'Red Owl', '') AS text"
    )
    matches_df = mentions.occurrences(
        texts_df,
        spark.sql("SELECT explode(array('red owl', 'owl', 'red fox kit')) AS name"),
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert 20 <= measure_execution(spark, matches_df.collect).rows_shuffled < 100


def test_name_search_tokenizes_and_builds_ngrams_once(spark, plan_of):
    texts_df = spark.range(10).selectExpr(
        "id AS observation_id", "id || ' Red Owl' AS text"
    )
    matches_df = mentions.occurrences(texts_df, spark.sql("SELECT 'red owl' AS name"))
    assert re.findall(r"regexp_extract\w*|array_join", plan_of(matches_df)) == [
        "regexp_extract_all",
        "array_join",
    ]
    assert rows(matches_df, "observation_id", "name") == [
        (i, "red owl") for i in range(10)
    ]


def test_tokens_are_lowercased_once_and_filtered_without_regex(spark, plan_of):
    tokens_expr = "array(string(id), 'Red', '-Owl', 'kit') AS tokens"
    texts_df = spark.range(10).selectExpr(
        "id AS observation_id", "0 AS sentence", tokens_expr
    )
    matches_df = mentions.find_listed_names(
        texts_df, spark.sql("SELECT 'red-owl' AS tag")
    )
    assert re.findall(r"regexp_extract|lower\(token#", plan_of(matches_df)) == [
        "lower(token#"
    ]
    assert rows(matches_df, "lead", "tag", "trail") == [
        (str(i), "red-owl", "kit") for i in range(10)
    ]


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(JOBS["unseen_records"](spark, sample_dir)),
    )


@pytest.mark.parametrize("limit", [100, 1_000_000])
def test_batch_keys_are_broadcast_only_within_size_limit(
    spark, sample_dir, plan_of, monkeypatch, limit
):
    expected = rows(JOBS["unseen_records"](spark, sample_dir))
    monkeypatch.setattr("threatlake.operators.history.MAX_BROADCAST_KEYS", limit)
    with configured(spark, BROADCAST_DIMENSIONS_ONLY_CONF):
        unseen_df = JOBS["unseen_records"](spark, sample_dir)
    assert ("xxhash64" in plan_of(unseen_df)) == (limit > 100)
    assert rows(unseen_df) == expected


def count_shuffled_rows(spark, action) -> int:
    return measure_execution(spark, action).rows_shuffled


def test_small_batch_does_not_shuffle_large_history(spark, lake, tmp_path):
    history_df = spark.range(1, 50_001).selectExpr(
        "id", "concat('h', id, '.shop.test') AS host"
    )
    lake.watch("shop.test")
    lake.certificate("h1.shop.test", "new.shop.test")
    lake.payload(
        "crtsh_subdomains",
        bodies.certificates("h1.shop.test", "new.shop.test"),
        request_key="shop.test",
    )
    source_id = lake.source("crtsh_subdomains")
    data_dir = lake.write()
    store = Store(spark, f"{tmp_path}/store", data_dir)
    watchlist_df = read_watchlist(spark, data_dir)
    alert_job = CertificateAlertJob(store, watchlist_df, f"{tmp_path}/watch")
    ingest_job = PayloadIngestJob(store, watchlist_df)
    hash_expr = "sha2('crtsh_subdomains|' || host, 256) AS content_hash"
    observation_exprs = (
        "id",
        f"{source_id}L AS source_id",
        "host AS external_id",
        hash_expr,
    )
    history_df.selectExpr(*observation_exprs).write.parquet(
        f"{store.path}/observations.parquet"
    )
    history_df.selectExpr(
        "'shop.test' AS domain", "'old-' || host AS host"
    ).write.parquet(alert_job.output)

    with configured(spark, BROADCAST_DIMENSIONS_ONLY_CONF):
        assert (
            0
            < count_shuffled_rows(
                spark,
                lambda: alert_job.process(
                    read_table(spark, data_dir, "cert_entries"), 0
                ),
            )
            < 500
        )
        assert (
            0
            < count_shuffled_rows(
                spark,
                lambda: ingest_job.process(read_table(spark, data_dir, "payloads"), 0),
            )
            < 500
        )
    assert alert_job.result().count() == store.observations.count() == 50_001


def test_later_certificate_batch_avoids_full_store_scan(spark, lake, tmp_path):
    lake.watch("shop.test")
    lake.certificate("h1.shop.test", "later.shop.test", "new.shop.test")
    source_id = lake.source("crtsh_subdomains")
    data_dir = lake.write()
    store = Store(spark, f"{tmp_path}/store", data_dir)
    alert_job = CertificateAlertJob(
        store, read_watchlist(spark, data_dir), f"{tmp_path}/watch"
    )

    def append_hosts(count: int, host_expr: str) -> None:
        hosts_df = spark.range(0, count, 1, 1).selectExpr(
            f"{source_id}L AS source_id", f"{host_expr} AS external_id"
        )
        hosts_df.write.mode("append").parquet(f"{store.path}/observations.parquet")

    append_hosts(100_000, "concat('h', id, '.shop.test')")
    alert_job.learn_stored_hosts()
    append_hosts(1, "'later.shop.test'")
    with configured(spark, BROADCAST_DIMENSIONS_ONLY_CONF):
        assert (
            measure_execution(
                spark,
                lambda: alert_job.process(
                    read_table(spark, data_dir, "cert_entries"), 0
                ),
            ).rows_read
            < 2000
        )
    assert rows(alert_job.result(), "host") == [("new.shop.test",)]


def test_skewed_domain_uses_skew_join_when_watchlist_is_not_broadcast(spark, plan_of):
    hosts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "concat(md5(string(id)), '.hot.test') AS host"
    )
    watchlist_df = spark.range(100).selectExpr(
        "if(id = 0, 'hot.test', string(id)) AS domain"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_join_conf):
        matches_df = join_watched_domains(hosts_df, watchlist_df)
        assert len(matches_df.collect()) == 60_000
    assert "skew=true" in plan_of(matches_df)


def test_only_scans_with_too_few_files_are_repartitioned(spark, data_root, tmp_path):
    single_file_df = read_table(spark, str(data_root / "sf0.1"), "payloads")
    assert (spread(single_file_df) is single_file_df) == (
        spark.sparkContext.defaultParallelism == 1
    )
    single_file_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/payloads.parquet"
    )
    multi_file_df = read_table(spark, str(tmp_path), "payloads")
    assert spread(multi_file_df) is multi_file_df


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.as_table(spark.range(1)).inputFiles()[0]
    )


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = scratch.as_table(spark.range(1))
    with scratch.short_lived_tables():
        scoped_file = scratch.as_table(outer_df).inputFiles()[0]
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr("threatlake.__main__.build_session", lambda: spark)
    lake.start("plugin")
    main(
        [
            "source_register",
            lake.write(),
            "--work-dir",
            f"{tmp_path}/store",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    for output_path in ("result", "store/sources.parquet"):
        assert rows(spark.read.parquet(f"{tmp_path}/{output_path}"), "name") == [
            ("plugin",)
        ]
    with pytest.raises(SystemExit):
        main(["dim_tag", lake.write(), "--work-dir", str(tmp_path)])
