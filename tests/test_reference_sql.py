"""Every job with reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

import os

import pytest

from compare import diff, duckdb_result
from pnlcube.plans import cube_reports, current_results, portfolio, quality, store_jobs, sweep
from pnlcube.plans.reference_sql import reference_sql

MODULES = (cube_reports, current_results, sweep, portfolio, quality, store_jobs)
SQL = reference_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    expected = duckdb_result(root, SQL[name])
    got = job(name)(spark, root).toPandas()
    problems = diff(got, expected)
    assert not problems, problems
