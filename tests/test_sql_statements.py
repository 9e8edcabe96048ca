"""Each query with a SQL statement of its result must return the same rows."""

import pytest

from tenantcast.jobs import feeds, loads, quality, runs, subscriptions, vendor
from tenantcast.plans.sql_statements import available, statement_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

JOBS = {}
for module in (feeds, loads, subscriptions, vendor, quality, runs):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            JOBS[name] = fn


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, sf):
    source = data_dir(sf)
    result = JOBS[name](spark, source)
    cols, rows = duck(source, statement_sql(name))
    assert_same_rows(result, cols, rows)
