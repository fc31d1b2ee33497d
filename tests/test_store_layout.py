"""Tests for partition pruning and data skipping in store lookups and ingests, and for fencing of stalled writers."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.metering import BROADCAST_DIMENSIONS_ONLY_CONF, measure_execution
from tests.support import at, configured, rows, sha256
from threatlake import files
from threatlake.ingest import dedupe, merge
from threatlake.operators import history
from threatlake.schemas import STORE_TABLES
from threatlake.sources.tables import read_table
from threatlake.store import Store, layout, lease
from threatlake.store.compaction import compact
from threatlake.store.keys import audit_keys, repair_keys
from threatlake.warehouse import star

NUM_STORED_ROWS = 120_000


def items(spark, start: int, end: int) -> DataFrame:
    """Generate observations for eight sources over four days. Source 1 rows have `plugin` record content hashes."""
    return (
        spark.range(start, end, numPartitions=1)
        .selectExpr(
            "id",
            "id % 8 AS source_id",
            "string(id) AS external_id",
            "'Item' AS title",
            "string(date_add(DATE'2020-01-01', int(id % 1999))) AS published_at",
            "TIMESTAMP'2026-02-01 23:30:00Z' + make_dt_interval(int(id div 8 % 4)) AS collected_at",
            "sha2('plugin|' || id, 256) AS content_hash",
        )
        .to(STORE_TABLES["observations"])
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("large")))
    store.append(
        "sources",
        spark.sql("SELECT 1 AS id, 'plugin' AS name").to(STORE_TABLES["sources"]),
    )
    for start in (0, NUM_STORED_ROWS // 2):
        store.append("observations", items(spark, start, start + NUM_STORED_ROWS // 2))
    compact(store)
    return store


@pytest.fixture
def batch(spark, lake) -> DataFrame:
    for external_id in ("9", "70001", "new", "new"):
        lake.record(external_id=external_id)
    return read_table(spark, lake.write(), "incoming_records")


def test_new_rows_are_partitioned_by_utc_date_and_read_with_flat_files(
    spark, lake, tmp_path, capsys
):
    lake.observation("plugin", title="Flat", collected_at=at(days=1))
    for title, hours in (("Before", 23.99), ("Early", 24), ("Late", 47.99)):
        lake.record(title=title, collected_at=at(hours=hours))
    lake.run("observation_append", work_dir=f"{tmp_path}/store")
    partitions = sorted(
        path.name
        for path in tmp_path.glob("store/observations_by_day.parquet/collected_date=*")
    )
    assert partitions == ["collected_date=2026-02-01", "collected_date=2026-02-02"]

    day_df = Store(spark, f"{tmp_path}/store", lake.write()).find(
        collected=(date(2026, 2, 2), date(2026, 2, 2))
    )
    assert rows(day_df, "title") == [("Early",), ("Flat",), ("Late",)]
    day_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(collected_date" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("wanted", "condition", "share"),
    [
        ({"collected": (date(2026, 2, 2), date(2026, 2, 2))}, "id div 8 % 4 = 1", 0.26),
        ({"source": "plugin"}, "id % 8 = 1", 0.3),
        (
            {"source": "plugin", "published": (date(2020, 1, 1), date(2020, 1, 2))},
            "id % 8 = 1 AND id % 1999 < 2",
            0.3,
        ),
        ({"published": (date(2019, 1, 1), date(2019, 12, 31))}, "false", 0.001),
        ({"hashes": [sha256("plugin|9"), "unknown"]}, "id = 9", 0.27),
    ],
)
def test_lookup_skips_non_matching_data(spark, large, wanted, condition, share):
    actual = []
    assert (
        measure_execution(
            spark, lambda: actual.extend(rows(large.find(**wanted), "id"))
        ).rows_read
        < share * NUM_STORED_ROWS
    )
    assert actual == rows(spark.range(NUM_STORED_ROWS).where(condition))


def test_date_key_filter_is_pushed_down_in_star_relations_and_registered_views(
    spark, large, tmp_path
):
    store = Store(spark, f"{tmp_path}/a copy", large.path)
    date_filter = "collected_date_key = DATE'2026-02-02'"
    star.register_views(store)
    store.append(
        "observations", items(spark, NUM_STORED_ROWS, NUM_STORED_ROWS + 32_000)
    )
    expected = rows(spark.range(NUM_STORED_ROWS + 32_000).where("id div 8 % 4 = 1"))
    results = []
    for facts_df in (
        star.relation(store, "fact_observations"),
        spark.table("fact_observations"),
    ):
        metrics = measure_execution(
            spark,
            lambda: results.append(
                rows(facts_df.where(date_filter), "observation_key")
            ),
        )
        assert results.pop() == expected and metrics.rows_read < len(expected) + 200
        out_of_range_df = facts_df.where(
            "published_date_key < DATE'2020-01-01'"
        ).select("observation_key")
        assert measure_execution(spark, out_of_range_df.collect).rows_read < 200


def test_compaction_does_not_rewrite_much_larger_key_files(spark, large, tmp_path):
    store = Store(spark, f"{tmp_path}/copy", large.path)
    base_files = large.files(layout.KEYS)
    for start in (NUM_STORED_ROWS, NUM_STORED_ROWS + 4):
        store.append("observations", items(spark, start, start + 4))
    compact(store, target_bytes=500_000)
    assert (
        set(base_files) < set(store.files(layout.KEYS))
        and len(store.files(layout.KEYS)) == len(base_files) + 1
    )
    assert rows(audit_keys(store).groupBy().sum()) == [(NUM_STORED_ROWS + 8, 0, 0)]


def test_repair_rebuilds_keys_after_file_loss_and_manual_restore(
    spark, batch, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    store.append("observations", items(spark, 70_001, 70_002))
    table_path = f"{store.path}/{layout.append_dir('observations')}"
    [lost_file] = Path(table_path).glob("*/*.parquet")
    lost_file.unlink()
    restored_df = layout.conform_to_storage_schema("observations", items(spark, 9, 10))
    restored_df.write.mode("append").partitionBy(layout.DAY).parquet(table_path)

    assert rows(repair_keys(store)) == [
        (date(2026, 2, 2), 1, 1, 0),
        (date(2026, 2, 3), 0, 0, 1),
    ]
    rebuilt_files = store.files(layout.KEYS)
    assert (
        rows(repair_keys(store)) == [(date(2026, 2, 2), 1, 0, 0)]
        and store.files(layout.KEYS) == rebuilt_files
    )
    assert rows(merge.merge_records(store, batch), "external_id") == [
        ("70001",),
        ("new",),
    ]
    assert rows(store.observations.where("id <= 70001"), "id") == [(9,)]


def test_small_batch_reads_few_stored_hashes_after_first_ingest(
    spark, large, batch, tmp_path
):
    store = Store(spark, f"{tmp_path}/copy", large.path)
    results = []
    merge.merge_records(store, batch.limit(0))
    with configured(spark, BROADCAST_DIMENSIONS_ONLY_CONF):
        classify_metrics = measure_execution(
            spark,
            lambda: results.append(
                rows(dedupe.classify_records(store, batch), "stored_id", "was_new")
            ),
        )
        merge_metrics = measure_execution(
            spark,
            lambda: results.append(
                rows(merge.merge_records(store, batch), "external_id")
            ),
        )
    assert results == [
        [(9, False), (70_001, False), (None, False), (None, True)],
        [("new",)],
    ]
    for metrics in (classify_metrics, merge_metrics):
        assert (
            0 < metrics.rows_read < NUM_STORED_ROWS / 50
            and 0 < metrics.rows_shuffled < 100
        )


def test_flat_files_are_reindexed_only_when_changed(spark, batch, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    items(spark, 10, NUM_STORED_ROWS).write.parquet(
        f"{store.path}/observations.parquet"
    )
    with configured(spark, BROADCAST_DIMENSIONS_ONLY_CONF):
        store.index_flat_files()
        assert measure_execution(spark, store.index_flat_files).rows_read < 10
        assert (
            measure_execution(spark, dedupe.unseen(store, batch).collect).rows_read
            < NUM_STORED_ROWS / 50
        )
        assert rows(dedupe.unseen(store, batch), "external_id") == [("9",), ("new",)]
        items(spark, 9, 10).write.mode("append").parquet(
            f"{store.path}/observations.parquet"
        )
        assert rows(dedupe.unseen(store, batch), "external_id") == [("new",)]


def listed_date_partitions(df: DataFrame) -> set[str]:
    dir_names = (Path(file).parent.name for file in df.inputFiles())
    return {
        name.partition("=")[2]
        for name in dir_names
        if name.startswith("collected_date=")
    }


def test_date_lookup_lists_only_matching_partitions(spark, large, tmp_path):
    store = Store(spark, f"{tmp_path}/my store", large.path)
    date_range = (date(2026, 2, 2), date(2026, 2, 3))
    store.append("observations", items(spark, NUM_STORED_ROWS, NUM_STORED_ROWS + 64))
    result_df = store.find(collected=date_range)
    assert listed_date_partitions(result_df) == {"2026-02-02", "2026-02-03"}
    assert rows(result_df, "id") == [
        (n,) for n in range(NUM_STORED_ROWS + 64) if n // 8 % 4 in (1, 2)
    ]
    assert store.find(collected=(date.min, date(2026, 1, 31))).isEmpty()


def test_merge_result_reads_only_affected_partitions(spark, large, lake, tmp_path):
    lake.record(title="Dated", collected_at=at(days=2), tags=["new"])
    lake.record(title="Undated", collected_at=None)
    store = Store(spark, f"{tmp_path}/store", large.path)
    inserted_df = merge.merge_records(
        store, read_table(spark, lake.write(), "incoming_records")
    )
    assert rows(inserted_df, "title", "tags") == [("Dated", "new"), ("Undated", None)]
    assert listed_date_partitions(inserted_df) == {"2026-02-03", layout.NO_DAY}


def test_lookup_handles_more_keys_than_fit_in_one_filter(spark, large):
    hashes = [sha256(f"plugin|{number}") for number in range(-20, 600)]
    assert rows(
        history.lookup_by_values(large.keys(), "content_hash", hashes * 2), "id"
    ) == [(n,) for n in range(600)]


@pytest.fixture
def stalled(monkeypatch):
    """Disable lease renewal and return a function that expires a store's writer leases."""
    monkeypatch.setattr(lease, "RENEW_SECONDS", 3600)
    return lambda store: [
        os.utime(lease_file, (1, 1))
        for lease_file in Path(store.path).glob("_writers/*/claim")
    ]


def test_writer_with_expired_lease_cannot_append(spark, tmp_path, stalled):
    store = Store(spark, str(tmp_path))
    with lease.sole_writer(store) as writer:
        stalled(store)
        for _ in range(2):
            with pytest.raises(lease.LeaseLostError):
                writer.append("observations", items(spark, 0, 1))
    assert rows(store.observations) == rows(store.keys()) == []


def test_writer_stalled_mid_ingest_creates_no_duplicates(
    spark, batch, tmp_path, monkeypatch, stalled
):
    store = Store(spark, f"{tmp_path}/store")
    original_write = layout.write

    def write_with_concurrent_ingest(name, *args):
        original_write(name, *args)
        if name == "observations":
            monkeypatch.setattr(layout, "write", original_write)
            stalled(store)
            merge.merge_records(store, batch)

    monkeypatch.setattr(layout, "write", write_with_concurrent_ingest)
    with pytest.raises(Exception, match="has lapsed|_writers"):
        merge.merge_records(store, batch)
    assert rows(store.observations, "external_id") == [("70001",), ("9",), ("new",)]


def test_writer_stalled_after_lease_check_cannot_commit_staged_files(
    spark, tmp_path, monkeypatch, stalled
):
    store = Store(spark, str(tmp_path))
    original_move = files.move

    def move_after_lease_takeover(*args):
        monkeypatch.setattr(files, "move", original_move)
        stalled(store)
        with lease.sole_writer(store):
            original_move(*args)

    with lease.sole_writer(store) as writer, pytest.raises(Exception, match="staged-"):
        monkeypatch.setattr(files, "move", move_after_lease_takeover)
        writer.append("tags", spark.sql("SELECT 1 AS id, 'late' AS name"))
    assert rows(store.tags) == []
