"""Compare sketch estimates with exact results on sample data, edge cases and inputs too large to sketch exactly."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import JOBS, connect_duckdb, rows
from threatlake.analytics import sketches
from threatlake.plans.shared_sql import (
    HASH_BASIS_EXPR,
    HOSTS_CTE,
    OBSERVATION_SOURCES_CTE,
    instant,
    month,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in estimates] == [row[:-1] for row in sorted(exact)]
    for estimate, expected in zip(estimates, sorted(exact)):
        assert abs(estimate[-1] - expected[-1]) <= max(2, 0.05 * expected[-1]), (
            estimate,
            expected,
        )


def test_hosts_per_domain(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"WITH {HOSTS_CTE} SELECT domain, count(DISTINCT host) FROM hosts GROUP BY ALL"
    )
    assert_estimates_close(
        rows(JOBS["approx_hosts_per_domain"](spark, data_dir)), exact.fetchall()
    )


def test_hosts_per_domain_with_high_cardinality(spark):
    hosts_df = spark.range(400_000).selectExpr(
        "concat('h', id % 200000, '.big.test') AS name_value"
    )
    assert_estimates_close(
        rows(sketches.hosts_per_domain(hosts_df)), [("big.test", 200_000)]
    )


def test_distinct_counts_are_idempotent_on_redelivery(spark, data_dir, tmp_path):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT source_name, period, count(DISTINCT {HASH_BASIS_EXPR})
            FROM (SELECT *, unnest([{month("collected_at")}, 'all']) AS period FROM incoming_records)
            WHERE title IS NOT NULL GROUP BY ALL"""
    )
    exact = exact.fetchall()
    for _ in range(2):
        assert_estimates_close(
            rows(JOBS["approx_distinct_records"](spark, data_dir, str(tmp_path))), exact
        )


def test_lag_percentiles_are_within_rank_error(spark, data_dir):
    lag_expr = f"floor(epoch(collected_at)) - floor(epoch({instant('published_at')}))"
    query = f"WITH {OBSERVATION_SOURCES_CTE} SELECT source, list_sort(list({lag_expr})) FROM sourced WHERE {lag_expr} IS NOT NULL GROUP BY ALL"
    exact = dict(connect_duckdb(data_dir).sql(query).fetchall())
    estimates = rows(JOBS["approx_collection_lag"](spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (source, len(lags)) for source, lags in exact.items()
    )
    for source, count, *percentiles in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in exact[source]
            assert bisect_left(exact[source], value) <= (quantile + 0.005) * count + 1
            assert bisect_right(exact[source], value) >= (quantile - 0.005) * count - 1


def assert_frequent_items_match(approx: list[tuple], exact: list[tuple]) -> None:
    estimates, counts = (
        {row[:2]: row[2] for row in result} for result in (approx, exact)
    )
    total = sum(counts.values())
    assert (
        estimates.keys()
        >= {item for item, count in counts.items() if count >= total / 1000}
        != set()
    )
    for item, estimate in estimates.items():
        assert counts[item] >= total / 2000 >= abs(estimate - counts[item])


def test_frequent_items(spark, data_dir):
    query = f"SELECT source_name, {HASH_BASIS_EXPR}, count(*) FROM incoming_records WHERE title IS NOT NULL GROUP BY ALL"
    assert_frequent_items_match(
        rows(JOBS["frequent_repeats"](spark, data_dir)),
        connect_duckdb(data_dir).sql(query).fetchall(),
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 3 = 0 THEN 'a|\"b' WHEN id % 3 = 1 THEN 'edge' || id % 999 ELSE string(id) END"
    columns = (
        "'s' AS source_name",
        "'' AS title",
        "'' AS url",
        f"{item_expr} AS external_id",
    )
    records_df = spark.range(0, 999_000, 1, 12).selectExpr(*columns)
    exact = records_df.groupBy("source_name", "external_id").count().collect()
    assert_frequent_items_match(rows(sketches.frequent_items(records_df)), exact)
