"""Test every exact (non-approximate) job against an independent reference on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.plain_python import REFERENCE_IMPLEMENTATIONS
from tests.support import (
    JOBS,
    LakeBuilder,
    assert_same_rows,
    connect_duckdb,
    get_reference_sql,
)

JOBS_WITH_REFERENCE = [
    name
    for name in JOBS
    if get_reference_sql(name) or name in REFERENCE_IMPLEMENTATIONS
]
PUBLISHING_JOBS = ("build_star_schema", "bootstrap_warehouse")
CASES = [
    (tables, name) for tables in ("sample", "odd") for name in JOBS_WITH_REFERENCE
] + [("empty", name) for name in JOBS]


@pytest.fixture(scope="module")
def folders(spark, sample_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "empty": LakeBuilder(spark, tmp_path_factory.mktemp("empty")).write(),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since each spends most of its time waiting on tables this small."""

    def run_job(tables: str, name: str) -> tuple[list[str], list]:
        result_df = JOBS[name](
            spark.newSession() if name in PUBLISHING_JOBS else spark, folders[tables]
        )
        return result_df.columns, result_df.collect()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference(folders, results, tables, name):
    columns, actual = results[tables, name].result()
    if get_reference_sql(name):
        reference = connect_duckdb(folders[tables]).sql(get_reference_sql(name))
        assert columns == reference.columns
        expected = reference.fetchall()
    elif name in REFERENCE_IMPLEMENTATIONS:
        expected = [
            tuple(map(row.get, columns))
            for row in REFERENCE_IMPLEMENTATIONS[name](folders[tables])
        ]
    else:
        expected = []
    assert expected or tables == "empty"
    assert_same_rows(actual, expected)
