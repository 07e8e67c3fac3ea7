"""Every job that has a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from ludex import jobs
from ludex.plans import duckdb_sql, market_sql

STATEMENTS = duckdb_sql.STATEMENTS | market_sql.STATEMENTS
# Statements whose jobs consume a stream or publish; compared like the others.
NAMES = sorted(STATEMENTS)
# Jobs that fail unless the clean table is stored.
FROM_STORED_TABLE = {"publish_dashboard_data", "replace_redelivered_feeds"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if name in FROM_STORED_TABLE:
        jobs.clean_catalog(spark, tables_dir)
    got = [tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect()]
    _, want = duckdb_rows(tables_dir, STATEMENTS[name])
    only_spark, only_sql, n_spark, n_sql = diff(got, want)
    assert (n_spark, n_sql) == (0, 0), (only_spark, only_sql)
