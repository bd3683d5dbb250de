"""Every job with SQL is compared with DuckDB over the same tables."""

import pytest

from compare import assert_same_rows, duckdb_rows
from reelstream.plans import blocks, feed, recommender, reports, sql_names, sql_text, streams

MODULES = [reports, feed, recommender, streams, blocks]
JOBS = [name for name in sql_names() if any(hasattr(m, name) for m in MODULES)]


def job_of(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_rows(data_dir, sql_text(name))
    assert_same_rows(job_of(name)(spark, data_dir), expected)
