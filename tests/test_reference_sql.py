"""Every query with reference SQL returns exactly the SQL's rows (DuckDB) on real and odd data."""

import pytest

from trellis.plans import networks, reference_sql, reference_sql_names, rings, social, votes, web
from trellis.streaming import jobs as streams

from comparing import duck_rows, rows_of

MODULES = (social, web, networks, rings, votes, streams)


def query(name):
    for module in MODULES:
        found = getattr(module, name, None)
        if found is not None and found.__module__ == module.__name__:
            return found
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    assert rows_of(query(name)(spark, sf001)) == duck_rows(sf001, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert rows_of(query(name)(spark, odd)) == duck_rows(odd, reference_sql(name))
