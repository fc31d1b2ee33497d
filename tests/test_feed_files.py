"""Tests for importing feed files from a directory, including parity with landed payloads."""

import gzip

from tests import bodies
from tests.support import JOBS, read_rows, rows
from threatlake.functions.tagging import format_tags
from threatlake.plans import imports
from threatlake.sources.feed_files import FeedFiles
from threatlake.store import Store
from threatlake.vocabulary import NEWS_FEED


def test_feed_files_yield_same_records_as_landed_payloads(spark, sample_dir, tmp_path):
    for row in read_rows(sample_dir, "payloads"):
        if (
            row["source_name"] == NEWS_FEED
            and row["fetch_error"] is None
            and row["status"] < 400
        ):
            (tmp_path / f"{row['payload_id']}.xml").write_bytes(
                (row["body"] or "").encode()
            )
    expected_df = JOBS["rss_records"](spark, sample_dir).drop("run_id")
    records_df = (
        FeedFiles.read(spark, str(tmp_path))
        .records(NEWS_FEED)
        .withColumn("tags", format_tags("tags"))
    )
    actual_df = records_df.selectExpr(
        "*", r"bigint(regexp_extract(file, r'(\d+)\.xml$')) AS payload_id"
    )
    assert rows(actual_df, *expected_df.columns) == rows(expected_df) != []


def test_archive_import_follows_file_name_order_and_reports_malformed_files(
    spark, tmp_path
):
    archive_dir = tmp_path / "archive"
    work_dir = f"{tmp_path}/store"
    (archive_dir / "2025").mkdir(parents=True)
    items = [f"<guid>{i}</guid><title>Edited</title>" for i in range(3000)]
    (archive_dir / "2026.xml.gz").write_bytes(
        gzip.compress(bodies.feed(*items).encode())
    )
    (archive_dir / "2025" / "12.xml").write_text(
        bodies.feed("<guid>7</guid><title>First botnet</title>")
    )
    # Deliberately truncated to produce malformed XML.
    (archive_dir / "2024.xml").write_text(
        bodies.feed("<guid>7</guid><title>Lost</title>", "<guid>8</guid>")[:-30]
    )

    imported_df = imports.feed_file_import(spark, str(archive_dir), work_dir)
    assert imported_df.count() == 3000
    assert rows(
        imported_df.where("title != 'Edited'"), "external_id", "title", "tags"
    ) == [("7", "First botnet", "botnet")]
    assert rows(Store(spark, work_dir).sources, "name", "type") == [(NEWS_FEED, "rss")]
    assert rows(spark.read.parquet(f"{work_dir}/broken_feed_files.parquet")) == [
        (f"file:{archive_dir}/2024.xml",)
    ]
