"""Tests that each job with a reference SQL query returns the same rows as that query does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from almoner.jobs import find_jobs
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    records,
    settings,
    sql_file,
    sql_rows,
)

JOBS = {name: job for name, job in find_jobs().items() if sql_file(job).exists()}

CASES = {
    "messy": ("messy", {}),
    "messy_as_if_large": ("messy", LARGE_SCALE_CONF),
    # This threshold falls between the sample's table sizes, so joins mix broadcastable and non-broadcastable tables.
    "sample": ("small_sample", {"spark.sql.autoBroadcastJoinThreshold": "10k"}),
    "blank": ("blank", {}),
}


@pytest.fixture(scope="module", params=CASES)
def results(request, spark):
    """Return the data folder and a result future per selected job. The jobs are small, so they run concurrently."""
    folder_fixture, conf_overrides = CASES[request.param]
    folder = request.getfixturevalue(folder_fixture)
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return folder, {
            name: pool.submit(lambda job: records(job(spark, folder)), JOBS[name])
            for name in job_names
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, name):
    folder, futures = results
    assert_same_rows(
        futures[name].result(),
        sql_rows(folder, sql_file(JOBS[name]).read_text(encoding="utf-8")),
    )
