"""Tests for ingestion: deduplication, failure isolation, idempotency, and crash recovery."""

import os

import pytest
from pyspark.sql import functions as F

from tests import bodies
from tests.metering import NO_BROADCAST_CONF, measure_execution
from tests.support import (
    JOBS,
    assert_matches_reference_sql,
    at,
    configured,
    rows,
    sha256,
)
from threatlake import files
from threatlake.ingest import merge, runs
from threatlake.sources import listing, rss
from threatlake.sources.custom import TableSource
from threatlake.sources.tables import read_table
from threatlake.sources.watchlist import read_watchlist
from threatlake.store import Store, lease
from threatlake.store.audit import audit_constraints
from threatlake.store.derived import UpsertTable
from threatlake.warehouse.facts import FactTables
from threatlake.warehouse.star import relation


def collect_observations(store: Store) -> list[tuple]:
    return rows(relation(store, "v_observations_tagged"), "source", "title", "tags")


def violations(store: Store) -> list[tuple]:
    return rows(audit_constraints(store).where("violations > 0"))


def test_deduplication_keeps_first_record_without_merging_fields(spark, lake, tmp_path):
    lake.observation("plugin", external_id="stored", title="Stored")
    lake.record(external_id="x", title=None, tags=["rejected"])
    lake.add(
        "incoming_records",
        **lake.record(
            external_id="x", title="First", tags=["b", "a", None, "a", "A", ""]
        ),
    )
    lake.record(
        external_id="x", title="Edited", tags=["late"], collected_at=at(days=-1)
    )
    lake.record(external_id="stored", tags=["late"])
    lake.record("other", external_id="x", title="", tags=[])
    lake.record(external_id="", title="T", url="u")
    lake.record(external_id="T|u", title="Collides")

    work_dir = str(tmp_path / "store")
    inserted_df = lake.run("observation_append", work_dir=work_dir)
    assert rows(inserted_df, "source_name", "title", "tags", "content_hash") == [
        ("other", "", None, sha256("other|x")),
        ("plugin", "First", ", A, a, b", sha256("plugin|x")),
        ("plugin", "T", None, sha256("plugin|T|u")),
    ]
    store = Store(spark, work_dir, lake.write())
    before = collect_observations(store)
    assert rows(lake.run("observation_append", work_dir=work_dir)) == []
    assert collect_observations(store) == before
    assert rows(store.tags, "name") == [("",), ("A",), ("a",), ("b",)]
    assert rows(
        spark.read.parquet(f"{work_dir}/rejected_records.parquet"), "record_id"
    ) == [(1,)]
    assert violations(store) == []


def test_dedupe_outcome_is_reported_for_every_record(lake):
    stored_id = lake.observation("plugin", external_id="old")
    for external_id in ("new", "old", "new"):
        lake.record(external_id=external_id)
    assert rows(
        lake.run("dedupe_outcome"),
        "record_id",
        "stored_id",
        "first_record_id",
        "was_new",
    ) == [
        (1, None, 1, True),
        (2, stored_id, 2, False),
        (3, None, 1, False),
    ]


def test_new_ids_follow_arrival_order_and_skip_orphaned_foreign_keys(
    spark, lake, tmp_path
):
    lake.observation("plugin", source_id=2)
    lake.add("observation_tags", observation_id=2, tag_id=lake.tag("left behind"))
    lake.add("observation_tags", observation_id=1, tag_id=2)
    for record_id in (30, 10, 20):
        lake.record("fresh", record_id=record_id, title=f"R{record_id}", tags=["new"])
    assert (
        rows(lake.run("observation_append", work_dir=str(tmp_path)), "tags")
        == [("new",)] * 3
    )
    store = Store(spark, str(tmp_path), lake.write())
    assert [
        title for _, title in rows(store.sourced_observations(), "id", "title")
    ] == ["R10", "R20", "R30"]
    assert violations(store) == violations(Store(spark, lake.write()))


def test_payload_failure_is_isolated_to_its_source_and_run(spark, lake, tmp_path):
    lake.watch("a.test")
    for source, run_id in [
        ("sans_isc", 1),
        ("virustotal", 1),
        ("nvd_cve", 1),
        ("virustotal", 2),
        ("plugin", 2),
    ]:
        lake.start(source, run_id, source_url=f"https://run{run_id}.example/")
    lake.payload("virustotal", bodies.reputation("malicious"), request_key="a.test")
    lake.payload("virustotal", None, request_key="unwatched.test", status=500)
    lake.payload("virustotal", "cut off", request_key="a.test")
    lake.add(
        "payloads",
        **lake.payload("sans_isc", bodies.feed(*["<title>Botnet</title>"] * 2)),
    )
    lake.payload(
        "virustotal", bodies.reputation("suspicious"), request_key="a.test", run_id=2
    )
    lake.payload("sans_isc", bodies.feed("<title>Never started</title>"), run_id=3)

    work_dir = str(tmp_path / "store")
    expected_stats = [
        (1, "nvd_cve", 0, 0, 0, None),
        (1, "sans_isc", 2, 1, 1, None),
        (1, "virustotal", 0, 0, 0, "http_error"),
        (2, "virustotal", 1, 1, 0, None),
    ]
    assert rows(lake.run("collect_all_sources", work_dir=work_dir)) == expected_stats
    assert rows(lake.run("collect_all_sources", work_dir=work_dir), "new") == [(0,)] * 4

    store = Store(spark, work_dir, lake.write())
    assert collect_observations(store) == [
        ("sans_isc", "Botnet", "botnet"),
        ("virustotal", "VirusTotal domain reputation: a.test", "suspicious"),
    ]
    assert rows(store.sources, "url") == [("https://run1.example/",)] * 3
    assert rows(runs.read_run_stats(store).drop("failed")) == expected_stats


def test_record_with_null_title_fails_entire_run(lake):
    for run_id in (1, 2, 3):
        lake.start("plugin", run_id)
    lake.record(external_id="x")
    lake.record(title=None)
    lake.add("incoming_records", **lake.record(external_id="x", run_id=2))
    lake.record(external_id="never started", run_id=4)
    assert rows(lake.run("plugin_ingest")) == [
        (1, "plugin", 0, 0, 0, True, "record 2 has no title"),
        (2, "plugin", 1, 1, 0, False, None),
        (3, "plugin", 0, 0, 0, False, None),
    ]
    assert rows(lake.run("run_totals")) == [(1, 0, 1, 1), (2, 1, 0, 1), (3, 0, 0, 1)]


@pytest.mark.parametrize("table", ["tags", "observation_tags", "observations"])
def test_rerun_completes_partial_append(spark, lake, tmp_path, monkeypatch, table):
    lake.start("plugin")
    for name in "abc":
        lake.record(title=name, tags=[name, "shared"])
    original_append = Store.append
    work_dir = str(tmp_path / "store")

    def crash_after_one_row(store, name, new, links=None):
        if links is not None:
            crash_after_one_row(store, "observation_tags", links)
        original_append(store, name, new.limit(1) if name == table else new)
        if name == table:
            raise OSError("simulated crash")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Store, "append", crash_after_one_row)
        lake.run("plugin_ingest", work_dir=work_dir)
    store = Store(spark, work_dir, lake.write())
    facts = FactTables(spark, str(tmp_path / "facts"))
    facts.refresh(store)
    assert facts.loaded_through() is None

    assert rows(lake.run("plugin_ingest", work_dir=work_dir), "fetched", "new") == [
        (3, 3)
    ]
    assert collect_observations(store) == [
        ("plugin", name, f"{name}, shared") for name in "abc"
    ]
    assert violations(store) == []
    assert rows(lake.run("plugin_ingest", work_dir=work_dir), "fetched", "new") == [
        (3, 0)
    ]


@pytest.mark.parametrize(
    "folder", ["observation_tags.parquet", "observations_by_day.parquet"]
)
def test_crash_during_publish_never_exposes_observations_without_tags(
    spark, lake, tmp_path, monkeypatch, folder
):
    lake.record(title="a", tags=["shared"])
    store = Store(spark, f"{tmp_path}/store")
    original_move = files.move
    records_df = read_table(spark, lake.write(), "incoming_records")

    def crash_before_move(_, source, target):
        if target.endswith(folder):
            raise OSError("simulated crash")
        original_move(spark, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "move", crash_before_move)
        merge.add_records(store, records_df)
    assert store.observations.isEmpty() and store.keys().count() == 1
    assert rows(merge.merge_records(store, records_df), "title", "tags") == [
        ("a", "shared")
    ]


def test_writer_without_lease_does_not_write_rejected_records(spark, lake, tmp_path):
    lake.record(title=None)
    store = Store(spark, f"{tmp_path}/store")
    records_df = read_table(spark, lake.write(), "incoming_records")
    with lease.sole_writer(store), pytest.raises(lease.StoreBusy):
        merge.merge_records(store, records_df)
    assert not files.exists(spark, f"{store.path}/rejected_records.parquet")


def test_merge_table_creates_store_and_registers_source(spark, tmp_path):
    schema = "number int, subject string, code string, queue string"
    tickets_df = spark.createDataFrame(
        [(2, "Later", "T-1", "x"), (1, "Leak", "T-1", "y")], schema
    )
    field_mapping = {"title": "subject", "external_id": "code", "tags": "array(queue)"}
    source = TableSource(
        "tickets", "api", "https://tickets.example/", field_mapping, order_by="number"
    )
    store = Store(spark, str(tmp_path / "new"))
    assert rows(
        merge.merge_table(store, source, tickets_df), "title", "url", "tags"
    ) == [("Leak", None, "y")]
    assert rows(store.sources, "name", "type", "url") == [
        ("tickets", "api", "https://tickets.example/")
    ]


def test_ingest_supports_custom_feed_and_listing_collectors(spark, lake, tmp_path):
    collectors = [
        rss.create_feed_collector(
            "vendor_blog", "https://blog.example/", keywords=["wiper"]
        ),
        listing.create_listing_collector(
            "advisories", "https://site.example/", "/advisory/"
        ).limited_to(1),
    ]
    lake.payload("vendor_blog", bodies.feed("<title>Wiper malware</title>"))
    lake.payload(
        "advisories", '<a href="/advisory/1">One</a><a href="/advisory/2">Two</a>'
    )
    data_dir = lake.write()
    store = Store(spark, str(tmp_path / "store"))
    payloads_df = read_table(spark, data_dir, "payloads")
    runs.ingest(
        store,
        runs.build_batch_from_payloads(
            payloads_df, read_watchlist(spark, data_dir), collectors=collectors
        ),
    )
    assert collect_observations(store) == [
        ("advisories", "One", None),
        ("vendor_blog", "Wiper malware", "wiper"),
    ]
    assert rows(store.sources, "name", "type") == [
        ("advisories", "scrape"),
        ("vendor_blog", "rss"),
    ]


def test_source_registration_keeps_first_declaration(lake, tmp_path):
    stored_id = lake.source("old", "rss")
    lake.start("old", source_type="scrape")
    lake.start("new", 2, source_type="api", started_at=at(hours=-1))
    lake.start("new", 1, source_type="scrape", started_at=at(seconds=1.9))
    expected = [("new", "scrape", at(seconds=1), None), ("old", "rss", at(), stored_id)]
    first_run_df, rerun_df = (
        lake.run("source_register", work_dir=str(tmp_path)) for _ in range(2)
    )
    assert rows(first_run_df, "name", "type", "added_at", "stored_id") == expected
    assert rows(rerun_df, "name", "is_new") == [("new", False), ("old", False)]


def test_ingests_in_place_when_work_dir_is_data_dir(spark, lake, tmp_path):
    lake.start("plugin")
    data_dir = str(tmp_path / "live")
    read_table(spark, lake.write(), "collector_runs").write.parquet(
        f"{data_dir}/collector_runs.parquet"
    )
    assert rows(
        JOBS["source_register"](spark, data_dir, work_dir=f"file:{data_dir}/"), "name"
    ) == [("plugin",)]
    assert rows(Store(spark, data_dir).sources, "name") == [("plugin",)]


def test_tag_dictionary_inserts_new_tags_once(lake, tmp_path):
    stored_id = lake.tag("a")
    lake.record(external_id="x", tags=["a", "A "])
    lake.record(external_id="x", tags=["only on a repeat"])
    assert rows(lake.run("tag_dictionary", work_dir=str(tmp_path))) == [
        ("A ", None, True),
        ("a", stored_id, False),
    ]
    assert (
        rows(lake.run("tag_dictionary", work_dir=str(tmp_path)), "is_new")
        == [(False,)] * 2
    )


def test_audit_counts_violations_per_constraint(spark, lake):
    lake.observation("plugin", ["a", "a", "a"], content_hash="same")
    lake.observation("plugin", content_hash="same", source_id=9, title=None)
    for _ in range(2):
        lake.add("observation_tags", observation_id=7, tag_id=None)
    assert lake.run("integrity_audit").count() == 24
    assert violations(Store(spark, lake.write())) == [
        ("observation_tags", "observation_id", "foreign_key", 2),
        ("observation_tags", "observation_id,tag_id", "unique", 2),
        ("observation_tags", "tag_id", "not_null", 2),
        ("observations", "content_hash", "unique", 1),
        ("observations", "source_id", "foreign_key", 1),
        ("observations", "title", "not_null", 1),
    ]


def test_upsert_table_reads_latest_committed_row_per_key(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], revisions_per_snapshot=2
    )
    assert not table.exists() and rows(table.read()) == []
    for value in (1, 2, 3, 4):
        table.upsert(spark.range(value, value + 2).withColumn("value", F.lit(value)))
    spark.range(9).withColumn("value", F.lit(-1)).write.parquet(
        f"{tmp_path}/revision=40"
    )
    assert rows(table.read()) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert not any("revision=1/" in file for file in table.read().inputFiles())
    table.replace(spark.range(1).withColumn("value", F.lit(0)))
    assert rows(table.read()) == [(0, 0)]


def test_concurrent_writer_is_rejected_and_stale_lease_is_ignored(
    spark, lake, tmp_path
):
    lake.record()
    work_dir = tmp_path / "store"
    with lease.sole_writer(Store(spark, str(work_dir))):
        for job in ("observation_append", "keyword_backfill"):
            with pytest.raises(lease.StoreBusy, match="another job is writing"):
                lake.run(job, work_dir=str(work_dir))

    (work_dir / "_writers" / "writer-killed").mkdir()
    (work_dir / "_writers" / "writer-killed" / "claim").touch()
    os.utime(work_dir / "_writers" / "writer-killed" / "claim", (1, 1))
    assert lake.run("observation_append", work_dir=str(work_dir)).count() == 1


def test_new_ids_exceed_ids_inserted_manually_since_last_load(spark, lake, tmp_path):
    store = Store(spark, f"{tmp_path}/store", lake.write())
    for manual_id in (50, 900):
        store.append(
            "observation_tags",
            spark.range(1).selectExpr(f"{manual_id} AS observation_id", "1 AS tag_id"),
        )
        lake.record()
        lake.run("observation_append", work_dir=store.path)
    assert rows(store.observations, "id") == [(51,), (901,)]


def test_record_revisions_lists_every_version_with_changed_fields(lake):
    edits = [
        {},
        {"tags": [None], "raw_json": "{}"},
        {"url": "", "tags": [*"ba"]},
        {"url": "", "tags": [*"aba"]},
        {},
    ]
    for edit in [*edits, {"title": None}]:
        lake.add(
            "incoming_records",
            **lake.record(**{"external_id": "x", "title": "T"} | edit),
        )
    assert rows(
        lake.run("record_revisions"),
        "version",
        "record_id",
        "deliveries",
        "changed",
        "is_current",
    ) == [
        (1, 1, 2, None, False),
        (2, 3, 2, "url, tags", False),
        (3, 5, 1, "url, tags", True),
    ]


def test_record_revisions_continue_across_chunks_with_duplicates_and_nulls(spark, lake):
    assert rows(lake.run("record_revisions")) == []
    for i in range(120):
        lake.record(
            external_id="every time", title=f"Edit {i % 2}", url=[None, "", "a"][i % 3]
        )
        lake.record(
            external_id="now and then", title="T", summary=[None, ""][i // 25 % 2]
        )
        lake.add(
            "incoming_records",
            **lake.record(external_id="never", title="T" if i % 9 else None),
        )
        lake.record(title=f"Short {i % 50}", tags=[None, str(i // 70)])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            assert_matches_reference_sql(spark, "record_revisions", lake.write()) > 200
        )


def test_record_revisions_avoids_redundant_scans_and_shuffles(spark, lake):
    for i in range(1000):
        lake.record(external_id=str(i % 400))
    with configured(spark, NO_BROADCAST_CONF):
        metrics = measure_execution(
            spark, lambda: lake.run("record_revisions").collect()
        )
    assert metrics.rows_read <= 3000 and metrics.rows_shuffled < 6100


def test_record_revisions_numbers_deliveries_of_skewed_key_once(spark, lake):
    for i in range(1000):
        lake.record(external_id="endless", title=f"Edit {i // 300}")
    revisions = []
    with configured(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        metrics = measure_execution(
            spark,
            lambda: revisions.extend(
                rows(lake.run("record_revisions"), "version", "deliveries")
            ),
        )
    assert revisions == [(1, 300), (2, 300), (3, 300), (4, 100)]
    assert metrics.rows_read == 2000 and metrics.rows_shuffled < 4100


def test_repair_remaps_foreign_keys_and_quarantines_invalid_rows(spark, lake, tmp_path):
    lake.observation("gone", ["a"], source_id=9, content_hash="same")
    lake.add("sources", **lake.tables["sources"][0] | {"id": 5})
    lake.add("tags", id=4, name="a")
    lake.observation("gone", ["a"], source_id=5, content_hash="same", title="Stays")
    lake.observation("gone", ["b"], content_hash="same", title="Goes")
    for tag_id in (4, 77, 77):
        lake.add("observation_tags", observation_id=2, tag_id=tag_id)
    work_dir = f"{tmp_path}/repaired"
    assert rows(lake.run("store_repair", work_dir=work_dir)) == [
        *[("observation_tags", key, "orphan", None) for key in ("1,1", "2,77", "3,5")],
        ("observations", "1", "orphan", None),
        ("observations", "3", "duplicate", 2),
        ("sources", "5", "duplicate", 1),
        ("tags", "4", "duplicate", 1),
    ]
    assert collect_observations(Store(spark, work_dir)) == [("gone", "Stays", "a")]
    assert rows(
        spark.read.parquet(f"{work_dir}/quarantine/observations.parquet"), "title"
    ) == [("Goes",), ("Item 1",)]
    assert rows(JOBS["store_repair"](spark, work_dir)) == []
