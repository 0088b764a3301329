"""Every job that has reference SQL returns exactly the rows DuckDB
computes from the same tables (as multisets)."""

import os

import pytest

from compare import diff, duck_connection, rows_of_duck, rows_of_spark
from tandemhouse.plans import (
    crawl,
    dimension_queries,
    fact_queries,
    feed_queries,
    files,
    loads,
    reports,
    runs,
)
from tandemhouse.plans.sql import reference_sql

MODULES = [feed_queries, dimension_queries, fact_queries, reports, runs, loads, files, crawl]
SQL = reference_sql()


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def test_every_statement_names_a_job():
    for name in SQL:
        assert callable(job(name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    expected = rows_of_duck(duck_connection(root), SQL[name])
    got = rows_of_spark(job(name)(spark, root))
    assert got == expected, diff(got, expected)


ODD = os.path.join(os.environ.get("TEST_DATA_DIR", "/nonexistent"), "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd-row tables beside the scale folders")
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_odd_rows(spark, name):
    expected = rows_of_duck(duck_connection(ODD), SQL[name])
    got = rows_of_spark(job(name)(spark, ODD))
    assert got == expected, diff(got, expected)
