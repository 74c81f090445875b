"""Each job against its expected-result SQL in DuckDB, on the smallest tables and on
the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from demandflow.jobs import JOBS
from demandflow.plans.sql import oracle_queries
from tests.oracle import diff, duck_connection, rows_of_spark, rows_of_sql

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in JOBS if n in SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = rows_of_spark(JOBS[name](spark, tables))
    want = rows_of_sql(duck_connection(tables), SQL[name])
    assert not diff(got, want), diff(got, want)
