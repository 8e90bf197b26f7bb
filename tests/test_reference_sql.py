"""Every job with a SQL statement returns the same rows as DuckDB does for that statement."""

import importlib

import pytest

from fulgur.plans import reference_sql, reference_sql_names
from tests.compare import assert_same

MODULES = ["fulgur.plans.scoring", "fulgur.plans.attribution", "fulgur.plans.gridded"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(job(name)(spark, odd), reference_sql(name), odd)
