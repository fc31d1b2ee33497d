"""Tests for store compaction, retraction, and dump export/import, including concurrent access and crashes."""

import random
from datetime import date

import pytest

from tests.support import at, read_rows, rows
from threatlake import files
from threatlake.ingest import merge
from threatlake.plans import imports
from threatlake.schemas import STORE_TABLES
from threatlake.sources.tables import read_table
from threatlake.store import Store, compaction, dump, layout
from threatlake.store.checksums import ChecksumMismatchError
from threatlake.store.retraction import FALSE_POSITIVE_TAG, retract
from threatlake.store.rewrite import RewriteTransaction
from threatlake.streaming.ingest import PayloadIngestJob
from threatlake.warehouse import star
from threatlake.warehouse.facts import FactTables


def tables(store: Store) -> dict[str, list]:
    return {name: rows(store.table(name)) for name in STORE_TABLES}


def live_files_by_table(store: Store) -> dict[str, list]:
    return {name: store.files(name) for name in layout.SCHEMAS}


def stop(*_):
    raise OSError("simulated stop")


def assert_exported_facts_match_views(store: Store) -> None:
    for name in ("fact_observations", "fact_observation_tags"):
        view_df = star.relation(store, name)
        assert rows(
            store.spark.read.parquet(f"{store.path}/{name}.parquet"), *view_df.columns
        ) == rows(view_df)


@pytest.fixture
def fragmented(spark, lake, tmp_path) -> Store:
    """Return a working copy with two days in an unpartitioned file, plus two appends to the first day."""
    lake.observation("plugin", ["a", "a"])
    lake.observation("plugin", ["b"], collected_at=at(days=1), source_id=99)
    lake.add("observation_tags", observation_id=77, tag_id=1)
    store = Store(spark, f"{tmp_path}/it's a copy", lake.write())
    observation_df = store.observations.where("id = 1")
    links_df = store.links.where("observation_id = 1")
    for new_id in (10, 11):
        store.append(
            "observations", observation_df.withColumn("id", observation_df.id * new_id)
        )
        store.append(
            "observation_tags",
            links_df.withColumn("observation_id", links_df.observation_id * new_id),
        )
    return store


def test_compaction_writes_one_file_per_day_and_preserves_rows_for_all_readers(
    spark, fragmented
):
    star.register_views(fragmented)
    before = tables(fragmented)
    in_flight_df = fragmented.observations
    file_counts = compaction.count_files_per_day(fragmented)
    compaction.compact(fragmented)
    assert rows(compaction.build_daily_report(fragmented, file_counts)) == [
        (date(2026, 2, 1), 3, 1, 11, 6, 3, 1),
        (date(2026, 2, 2), 1, 2, 2, 1, 1, 1),
    ]
    assert (
        tables(fragmented)
        == {name: rows(spark.table(name)) for name in STORE_TABLES}
        == before
    )
    assert rows(in_flight_df) == before["observations"] and rows(
        fragmented.keys(), "id"
    ) == [(1,), (2,), (10,), (11,)]
    assert PayloadIngestJob(fragmented, spark.range(0)).result().count() == 2

    compacted_files = live_files_by_table(fragmented)
    assert [
        len(compacted_files[name]) for name in ("observation_tags", layout.KEYS)
    ] == [1, 1]
    compaction.compact(fragmented)
    assert (
        live_files_by_table(fragmented) == compacted_files
        and len(fragmented.files("observations", live=False)) == 2
    )


def test_compaction_leaves_store_unchanged_on_crash_or_checksum_mismatch(
    spark, fragmented, monkeypatch
):
    star.register_views(fragmented)
    before = (tables(fragmented), live_files_by_table(fragmented))
    original_put = RewriteTransaction.put
    with monkeypatch.context() as patched, pytest.raises(ChecksumMismatchError):
        patched.setattr(
            RewriteTransaction,
            "put",
            lambda txn, name, df: original_put(txn, name, df.distinct()),
        )
        compaction.compact(fragmented)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(layout.RewriteLog, "add", stop)
        compaction.compact(fragmented)
    assert (tables(fragmented), live_files_by_table(fragmented)) == before
    assert rows(spark.table("observations")) == before[0]["observations"]


def test_rows_ingested_during_compaction_are_not_lost_or_duplicated(
    spark, lake, fragmented, monkeypatch
):
    lake.record(title="Meanwhile", tags=["a"])
    records_df = read_table(spark, lake.write(), "incoming_records")
    original_add = layout.RewriteLog.add

    def ingest_before_commit(*args):
        merge.merge_records(fragmented, records_df)
        original_add(*args)

    monkeypatch.setattr(layout.RewriteLog, "add", ingest_before_commit)
    compaction.compact(fragmented)
    assert rows(
        merge.observations_with_source_and_tags(fragmented).where("id > 11"),
        "title",
        "tags",
    ) == [("Meanwhile", "a")]
    assert fragmented.observations.count() == fragmented.keys().count() == 5


def test_large_partition_is_split_by_target_size_and_relocated_store_is_readable(
    spark, tmp_path
):
    store = Store(spark, f"{tmp_path}/here")
    large_df = spark.range(20_000).selectExpr(
        "id", "sha2(string(id), 256) AS content_hash"
    )
    large_df.write.parquet(f"{store.path}/observations.parquet")
    compaction.compact(store, target_bytes=300_000)
    compacted_files = store.files("observations")
    assert 4 <= len(compacted_files) <= 6 and all(
        150_000 < file.size < 330_000 for file in compacted_files
    )
    compaction.compact(store, target_bytes=300_000)
    assert store.files("observations") == compacted_files

    (tmp_path / "here").rename(tmp_path / "there")
    working_copy = Store(spark, f"{tmp_path}/copy", f"{tmp_path}/there")
    star.register_views(working_copy)
    assert (
        working_copy.observations.count()
        == spark.table("observations").count()
        == 20_000
    )


@pytest.fixture
def marked(lake):
    lake.observation("plugin", ["a"], external_id="stays", collected_at=at(days=-1))
    lake.observation("plugin", ["a", "False Positive"], external_id="stays too")
    lake.observation(
        "gone", [FALSE_POSITIVE_TAG], source_id=99, collected_at=at(days=40)
    )
    false_positive_id = lake.observation(
        "plugin", ["a", FALSE_POSITIVE_TAG, FALSE_POSITIVE_TAG], external_id="goes"
    )
    lake.add("observation_tags", observation_id=false_positive_id, tag_id=77)
    return lake


EXPECTED_WITHDRAWAL_ROWS = [
    (date(2026, 1, 31), 0, 0, 1, 1, 1),
    (date(2026, 2, 1), 1, 4, 1, 2, 2),
    (date(2026, 3, 13), 1, 1, 0, 0, 0),
]


def test_retracted_item_is_removed_from_store_views_and_facts_and_not_reingested(
    spark, marked, tmp_path
):
    for external_id in ("goes", "stays", "new"):
        marked.record(external_id=external_id)
    store = Store(spark, f"{tmp_path}/my copy", marked.write())
    star.register_views(store)
    FactTables(spark, store.path).refresh(store)
    january_files = sorted(
        tmp_path.glob("my copy/fact_*/collected_month=2026-01-01/*.parquet")
    )

    assert (
        rows(marked.run("observation_retraction", work_dir=store.path))
        == EXPECTED_WITHDRAWAL_ROWS
    )
    assert rows(spark.table("observation_tags"), "observation_id") == [(1,), (2,), (2,)]
    assert_exported_facts_match_views(store)
    assert (
        sorted(tmp_path.glob("my copy/fact_*/collected_month=2026-01-01/*.parquet"))
        == january_files
        != []
    )

    assert rows(
        marked.run("observation_append", work_dir=store.path), "external_id"
    ) == [("new",)]
    assert rows(spark.table("observations"), "id") == [(1,), (2,), (5,)]


def test_retraction_recovers_from_crashes_in_store_rewrite_and_fact_refresh(
    spark, marked, tmp_path, monkeypatch
):
    store = Store(spark, f"{tmp_path}/copy", marked.write())
    original_move = files.move
    facts = FactTables(spark, store.path)
    facts.refresh(store)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(layout.RewriteLog, "add", stop)
        retract(store)
    assert store.observations.count() == 4

    retract(store)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(
            files,
            "move",
            lambda _, source, target: (stop if "/new/" in source else original_move)(
                spark, source, target
            ),
        )
        facts.refresh(store)
    assert rows(facts.table("fact_observation_tags"), "observation_key") == [
        (1,),
        (2,),
        (2,),
    ]
    assert (
        rows(marked.run("observation_retraction", work_dir=store.path))
        == EXPECTED_WITHDRAWAL_ROWS
    )
    assert_exported_facts_match_views(store)


def test_dump_round_trip_preserves_arbitrary_text(spark, lake, tmp_path):
    rng = random.Random(1)
    fragments = [*"\",\\\n\r\t #'\0\x85 ﻿é😀a", "\r\n", '""', "null", "\\N", "NaN"]

    def random_text() -> str | None:
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=count)) for count in range(5))]
        )

    for _ in range(1500):
        fields = {
            name: random_text()
            for name in (
                "external_id",
                "title",
                "url",
                "summary",
                "published_at",
                "raw_json",
            )
        }
        lake.observation("plugin", [random_text()], **fields)
    source_store = Store(spark, lake.write())
    target_store = Store(spark, f"{tmp_path}/new")
    dump.export_dump(source_store, f"{tmp_path}/dump")
    report_df = imports.dump_import(spark, f"{tmp_path}/dump", target_store.path)
    assert tables(target_store) == tables(source_store)
    assert rows(report_df) == sorted(
        (name, *[len(read_rows(source_store.path, name))] * 2, 0)
        for name in STORE_TABLES
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_interrupted_import_of_malformed_dump_resumes_idempotently(
    spark, lake, tmp_path, monkeypatch, ending
):
    content_hash = lake.tables["observations"][
        lake.observation("plugin", external_id="imported") - 1
    ]["content_hash"]
    # The malformed records are synthetic.
    csv_records_by_table = {
        "sources": [
            "﻿id,name,type,url,added_at",
            "1,plugin,api,,2026-02-01 00:00:00",
            "2,x,api,,yesterday",
        ],
        "tags": ["note,name,id", 'ignored,"a\r\n""b""",1', "too,few"],
        "observations": [
            ",".join(STORE_TABLES["observations"].names),
            f'40,1,imported,"",,,,2026-02-01 00:00:00,{content_hash},',
            f'forty,1,x,,,,,2026-02-01 00:00:00,{content_hash},""',
        ],
        "observation_tags": ["observation_id,tag_id", "40,1", "40,1", "90,1", "1,2,3"],
    }
    (tmp_path / "dump").mkdir()
    for name, records in csv_records_by_table.items():
        (tmp_path / "dump" / f"{name}.csv").write_bytes(
            "".join(record + ending for record in records).encode()
        )
    store = Store(spark, f"{tmp_path}/store")
    original_append = Store.append
    importer = dump.DumpImporter(store)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(
            Store,
            "append",
            lambda self, name, df: stop(original_append(self, name, df.limit(1))),
        )
        importer.run(f"{tmp_path}/dump")

    expected = [
        ("observation_tags", 4, 3, 1),
        ("observations", 2, 1, 1),
        ("sources", 2, 1, 1),
        ("tags", 2, 1, 1),
    ]
    assert rows(importer.run(f"{tmp_path}/dump")) == expected
    assert rows(
        merge.observations_with_source_and_tags(store),
        "id",
        "title",
        "raw_json",
        "tags",
    ) == [(40, "", None, 'a\r\n"b"')]
    assert rows(store.sources, "added_at") == [(at(),)]
    assert [record[:5] for (record,) in rows(importer.quarantine.read(), "record")] == [
        "1,2,3",
        "2,x,a",
        "forty",
        "too,f",
    ]
    if ending == "\n":
        for external_id in ("imported", "new"):
            lake.record(external_id=external_id)
        merge.merge_records(store, read_table(spark, lake.write(), "incoming_records"))
        assert rows(importer.run(f"{tmp_path}/dump")) == expected
        assert rows(store.observations, "id", "external_id") == [
            (40, "imported"),
            (91, "new"),
        ]
    else:
        (tmp_path / "dump" / "tags.csv").write_text("id,name\n1,other\n")
        with pytest.raises(ValueError, match="another dump"):
            importer.run(f"{tmp_path}/dump")
