"""Tests for the star schema, its reports and its materialized fact tables, using small stores."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import bodies
from tests.metering import NO_BROADCAST_CONF, FULL_PATHS_CONF, measure_execution
from tests.support import (
    JOBS,
    assert_same_rows,
    at,
    configured,
    connect_duckdb,
    rows,
    get_reference_sql,
)
from threatlake import files
from threatlake.__main__ import main
from threatlake.operators.history import filter_matching
from threatlake.schemas import STORE_TABLES
from threatlake.store import Store
from threatlake.warehouse import star
from threatlake.warehouse.facts import FactTables
from threatlake.warehouse.reconciliation import (
    compare_daily_counts,
    compute_daily_totals,
    link_counts,
    report_differences,
)


@pytest.fixture
def stocked(lake):
    lake.observation(
        "nvd_cve", ["cve", "high", "low"], published_at="2025-02-28T23:30:00-05:00"
    )
    lake.observation("nvd_cve", ["cve", "high"], published_at="n/a")
    lake.observation("virustotal", ["malicious"], collected_at=at(days=30))
    lake.observation("virustotal")
    lake.observation(
        "sans_isc", ["HIGH", "subdomain", "malicious"], collected_at=at(seconds=-1)
    )
    lake.observation("gone", ["high"], source_id=99, published_at="2025-03-01 04:30")
    lake.add("observation_tags", observation_id=4, tag_id=77)
    lake.add("observation_tags", observation_id=88, tag_id=lake.tag("subdomain"))
    return lake


def test_date_dimension_has_one_null_row_for_invalid_dates(stocked):
    assert rows(stocked.run("dim_date"), "date_key", "day_of_week", "year_month") == [
        (date(2025, 3, 1), 6, "2025-03"),
        (date(2026, 1, 31), 6, "2026-01"),
        (date(2026, 2, 1), 0, "2026-02"),
        (date(2026, 3, 3), 2, "2026-03"),
        (None, None, None),
    ]


def test_trend_report_writes_each_trend_with_its_columns_and_row_order(
    spark, stocked, tmp_path
):
    report_df = stocked.run("trend_report", work_dir=str(tmp_path))
    assert rows(report_df.where("report NOT LIKE '%source%'").drop("tagged")) == [
        ("severity_by_month", "2025-03", "high", 2),
        ("severity_by_month", "2025-03", "low", 1),
        ("top_keywords", "all", "HIGH", 1),
        ("top_keywords", "all", "subdomain", 1),
        ("verdict_by_month", "2026-03", "malicious", 1),
    ]
    for name in (
        "volume_by_source_day",
        "severity_by_month",
        "top_keywords",
        "source_activity",
        "verdict_by_month",
    ):
        written_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        expected_df = stocked.run(name)
        assert (written_df.columns, written_df.collect()) == (
            expected_df.columns,
            expected_df.collect(),
        )


@pytest.mark.parametrize("job", ["trend_report", "warehouse_trends"])
def test_date_range_report_matches_report_on_filtered_store(
    spark, stocked, tmp_path, monkeypatch, job
):
    stocked.observation("sans_isc", ["botnet"], collected_at=at(days=31))
    monkeypatch.setattr("threatlake.__main__.build_session", lambda: spark)
    with configured(spark, NO_BROADCAST_CONF):
        main(
            [
                job,
                stocked.write(),
                "--collected",
                "2026-02-01",
                "2026-03-03",
                "--output",
                f"{tmp_path}/report",
            ]
        )
    observations = stocked.tables["observations"]
    observations[:] = [
        row for row in observations if at() <= row["collected_at"] < at(days=31)
    ]
    expected = connect_duckdb(stocked.write()).sql(get_reference_sql(job)).fetchall()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report").collect(), expected)


def test_exploratory_report_writes_detail_tables(spark, stocked, tmp_path):
    summary = {
        row[:2]: row[2]
        for row in stocked.run("exploratory_report", work_dir=str(tmp_path)).collect()
    }
    assert summary["corpus", "observations"] == 5
    assert summary["coverage", "packetstorm"] == summary["severity", "critical"] == 0
    assert spark.read.parquet(f"{tmp_path}/preview.parquet").count() == 5
    assert rows(spark.read.parquet(f"{tmp_path}/reputation_detail.parquet"), "tag") == [
        ("malicious",),
        (None,),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/cve_timeline.parquet"),
        "position",
        "published_at",
    ) == [
        (1, datetime(2025, 3, 1, 4, 30)),
        (2, None),
    ]
    for name in ("other_tag_detail", "run_matrix"):
        assert rows(spark.read.parquet(f"{tmp_path}/{name}.parquet")) == rows(
            stocked.run(name)
        )


def test_registered_views_reflect_later_appends(spark, stocked, tmp_path):
    stocked.record(title="Appended", tags=["fresh"])
    work_dir = str(tmp_path / "store")
    counts = rows(stocked.run("build_star_schema", work_dir=work_dir))
    assert rows(stocked.run("build_star_schema", work_dir=work_dir)) == counts
    query = "SELECT source, tags FROM v_observations_tagged WHERE title = 'Appended'"
    assert rows(spark.sql(query)) == []
    stocked.run("observation_append", work_dir=work_dir)
    assert rows(spark.sql(query)) == [("plugin", "fresh")]


def test_sql_on_registered_views_matches_severity_trend(spark, stocked):
    stocked.run("build_star_schema")
    sql_df = spark.sql("""SELECT year_month, tag_name, count(*)
           FROM dim_date JOIN fact_observation_tags ON published_date_key = date_key JOIN dim_tag USING (tag_key)
           WHERE tag_category = 'severity' GROUP BY ALL""")
    assert rows(sql_df) == rows(stocked.run("severity_by_month"))
    assert spark.table("observations").count() == 6


@pytest.mark.parametrize("in_place", [True, False])
def test_views_on_missing_store_start_empty_and_reflect_first_append(
    spark, tmp_path, in_place
):
    data_dir = tmp_path / "it's new"
    work_dir = None if in_place else str(tmp_path / "work")
    assert (
        rows(JOBS["build_star_schema"](spark, str(data_dir), work_dir), "row_count")
        == [(0,)] * 6
    )

    # Simulate an external writer that appends a file with missing columns.
    partial_table = pa.table(
        {"id": [1], "title": ["First"], "collected_at": [datetime(2026, 2, 1, 23, 30)]}
    )
    pq.write_table(
        partial_table, f"{work_dir or data_dir}/observations.parquet/a.parquet"
    )
    facts_df = spark.table("fact_observations")
    assert rows(facts_df, "title", "url", "collected_date_key", "tag_count") == [
        ("First", None, date(2026, 2, 1), 0)
    ]
    assert spark.table("observations").schema == STORE_TABLES["observations"]


def test_refresh_picks_up_late_tag_links_for_loaded_observations(
    spark, stocked, tmp_path
):
    stocked.observation("sans_isc", ["scan"], title="Botnet scan for a backdoor")
    work_dir = f"{tmp_path}/my work"
    facts = FactTables(spark, work_dir)
    for job in ("build_star_schema", "warehouse_refresh", "keyword_backfill"):
        stocked.run(job, work_dir=work_dir)
    assert rows(report_differences(facts)) == [
        ("fact_observation_tags", 7, 2),
        ("fact_observations", 7, 2),
    ]

    store = Store(spark, work_dir, stocked.write())
    for _ in range(2):
        facts.refresh(store)
    for name in ("fact_observations", "fact_observation_tags"):
        view_df = star.relation(store, name)
        assert rows(
            spark.read.parquet(f"{facts.path}/{name}.parquet"), *view_df.columns
        ) == rows(view_df)


def test_late_link_refresh_scans_store_once_and_handles_nulls_and_duplicates(
    spark, stocked, tmp_path
):
    stocked.observation(
        "sans_isc", ["scan", "scan"], id=1, title=None, collected_at=None
    )
    stocked.add("observation_tags", observation_id=None, tag_id=1)
    store = Store(spark, f"{tmp_path}/store", stocked.write())
    facts = FactTables(spark, f"{tmp_path}/facts")
    facts.refresh(store)
    late_links_sql = "VALUES (1, 2), (1, NULL), (4, 2), (4, 2), (NULL, 2) AS late(observation_id, tag_id)"
    store.append("observation_tags", spark.sql(late_links_sql))
    with configured(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        metrics = measure_execution(spark, lambda: facts.refresh(store))
    for table in ("observations", "observation_tags"):
        assert metrics.rows_read_from(f"{store.base}/{table}.parquet") == len(
            stocked.tables[table]
        )
    for name in ("fact_observations", "fact_observation_tags"):
        view_df = star.relation(store, name)
        assert rows(facts.table(name), *view_df.columns) == rows(view_df)


@pytest.mark.parametrize("limit", [1, 100])
def test_filter_matching_is_exact_and_avoids_shuffle_for_broadcast_keys(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("threatlake.operators.history.MAX_BROADCAST_KEYS", limit)
    history_df = spark.range(20).selectExpr(
        "string(id) AS title", "nullif(id % 10, 0) AS id"
    )
    ids_df = spark.sql("VALUES (2L), (2L), (7L), (11L), (NULL)")
    actual = []
    with configured(spark, NO_BROADCAST_CONF):
        metrics = measure_execution(
            spark,
            lambda: actual.extend(rows(filter_matching(history_df, "id", ids_df))),
        )
        assert rows(filter_matching(history_df, "id", ids_df.limit(0))) == []
    assert actual == [(2, "12"), (2, "2"), (7, "17"), (7, "7")]
    assert ("title" in metrics.columns_shuffled) == (limit == 1)


def test_reconciliation_computes_differences_and_counts_in_one_scan(
    spark, stocked, tmp_path
):
    store = Store(spark, f"{tmp_path}/store", stocked.write())
    facts = FactTables(spark, f"{tmp_path}/facts")
    star.register_views(store)
    facts.refresh(store)
    baseline_counts = link_counts(facts)

    def reconcile() -> None:
        totals = compute_daily_totals(facts)
        assert rows(report_differences(facts, totals=totals)) == []
        assert rows(
            compare_daily_counts(facts, baseline_counts, totals), "links", "view_links"
        ) == [(1, 1), (1, 1), (3, 3), (5, 5)]

    with configured(spark, FULL_PATHS_CONF):
        metrics = measure_execution(spark, reconcile)
    assert metrics.rows_read_from(f"{facts.path}/fact_observations.parquet") == 6
    assert "row" not in metrics.columns_shuffled


def test_reconciliation_detects_differences_with_equal_counts_or_null_dates(
    spark, stocked, tmp_path
):
    stocked.observation("sans_isc", collected_at=None, source_id=None)
    facts = FactTables(spark, f"{tmp_path}/facts")
    observations = stocked.tables["observations"]
    facts.refresh(Store(spark, stocked.write()))
    (
        observations[0]["title"],
        observations[6]["url"],
        observations[2]["collected_at"],
    ) = (None, "", at(days=31))
    observations += [observations[4]] * 2
    assert rows(report_differences(facts, Store(spark, stocked.write()))) == [
        ("fact_observation_tags", 3, 2),
        ("fact_observation_tags", 5, 6),
        *[("fact_observations", key, 2) for key in (1, 3, 5, 7)],
    ]


def test_bootstrap_produces_fact_tables_consistent_with_views(lake, tmp_path):
    lake.observation("plugin", external_id="stored elsewhere")
    for source in ("plugin", "sans_isc"):
        lake.start(source)
    lake.record(external_id="stored elsewhere", title="Botnet scan", tags=["scan"])
    lake.record(title="Quiet day")
    lake.payload(
        "sans_isc", bodies.feed("<title>Phishing</title>"), fetched_at=at(days=1)
    )
    for backfilled in (1, 0):
        assert rows(lake.run("bootstrap_warehouse", work_dir=f"{tmp_path}/new")) == [
            ("plugin", date(2026, 2, 1), 2, 1, 2, 2, backfilled, 2, 2),
            ("sans_isc", date(2026, 2, 2), 1, 1, 1, 1, 0, 1, 1),
        ]


def test_repeated_and_interrupted_refreshes_match_full_rebuild(
    spark, stocked, tmp_path, monkeypatch
):
    store = Store(spark, stocked.write())
    facts = FactTables(spark, str(tmp_path / "facts"))
    facts.refresh(store, 2)
    facts.refresh(store, 2)
    with monkeypatch.context() as patch:
        patch.setattr(files, "touch", lambda *_: None)
        facts.refresh(store, 4)
    assert facts.loaded_through() == 2
    stocked.add("observation_tags", observation_id=3, tag_id=stocked.tag("added since"))
    facts.refresh(Store(spark, stocked.write()))
    assert facts.loaded_through() == 6
    for name in ("fact_observations", "fact_observation_tags"):
        view_df = star.relation(store, name)
        assert rows(
            spark.read.parquet(f"{facts.path}/{name}.parquet"), *view_df.columns
        ) == rows(view_df)
