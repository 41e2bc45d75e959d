"""Compare each job with its DuckDB reference query, if any, on sample, edge-case and empty data."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from curbside.cli import jobs
from curbside.workspace import run_concurrently
from tests.comparison import assert_same_rows, run_sql


def _get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = {name: job for name, job in jobs().items() if _get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    job = JOBS_WITH_SQL[name]
    data_dirs = [sample_dir, odd_dir, empty_dir]
    results = run_concurrently(
        spark, lambda data_dir: job(spark, data_dir).toArrow(), data_dirs
    )
    for data_dir, result in zip(data_dirs, results):
        expected = run_sql(_get_reference_sql(job), data_dir)
        assert expected.num_rows or data_dir == empty_dir
        assert_same_rows(result, expected)
